"""All PII in these tests is synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltline.llm import crf, queries
from smeltline.llm.crf import Crf, Tokens
from smeltline.llm.pii import train_pii_tagger
from smeltline.llm.pii_examples import SCHEMA, generate_examples
from smeltline.llm.pii_patterns import KINDS, find_patterns
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    dataset,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_.@+- ()é٣10",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0000",
    "4111 1111",
    "+49 30",
]


def reference_matches(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_examples(spark))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_find_patterns_matches_reference_regexes(text):
    assert [span[:3] for span in find_patterns(text)] == list(reference_matches(text))


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_patterns("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def test_personal_data_query_reports_every_pattern_match(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] or "" for row in dataset(corpus_dir)}
    rows = queries.personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for doc_id, *counts, digest, spans in rows:
        matches = sorted(reference_matches(texts[doc_id]), key=lambda span: span[1])
        expected_spans = [":".join(map(str, span)) for span in matches]
        assert counts == [sum(span[0] == kind for span in matches) for kind in KINDS]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


def test_tags_held_out_lines_with_high_precision_and_recall(spark, tagger):
    lines = generate_examples(spark, 1000, seed=1).collect()
    expected = {(n, *span) for n, line in enumerate(lines) for span in line.spans}
    spans_by_line = enumerate(tagger.find([line.text for line in lines]))
    predicted = {
        (n, *span[:3])
        for n, spans in spans_by_line
        for span in spans
        if not span.by_pattern
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_false_positive_rate_is_low_on_prose_without_pii(tagger, larger_data_dir):
    texts = [
        row["text"]
        for row in dataset(larger_data_dir)
        if not re.search(r"\d", row["text"])
    ]
    assert sum(map(bool, tagger.find(texts))) <= 0.005 * len(texts)


def test_long_line_is_decoded_in_short_segments(tagger, monkeypatch):
    lattice_cls, max_lengths = crf._Lattice, []
    monkeypatch.setattr(
        crf,
        "_Lattice",
        lambda sizes: max_lengths.append(max(sizes)) or lattice_cls(sizes),
    )
    (spans,) = tagger.find(
        ["so it goes on and on, please call (415) 555-0132 or not " * 20_000]
    )
    assert [span.kind for span in spans] == ["phone"] * 20_000 and max(max_lengths) < 12


def test_masking_replaces_only_pii_spans(frame, tagger):
    cases = {
        "🍜 a.b@c.org, 10.0.0.1 or 10.0.0.256": "🍜 [EMAIL], [IP] or 10.0.0.256",
        "Dear Ana Lomb, please call (415) 555-0132.": "Dear [NAME], please call [PHONE].",
        "so +4222222222222 is both": "so [PHONE] is both",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert apply_to_texts(frame, tagger.masked, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, None),
            ("a b", [None, {"kind": None, "start": 0, "end": 1}]),
            ("a b", []),
        ]
        * 2,
    ],
)
def test_falls_back_to_patterns_without_valid_labels(frame, rows):
    untrained = train_pii_tagger(with_clashing_columns(frame(SCHEMA, rows)))
    email = {"kind": "email", "start": 4, "end": 9, "by_pattern": True}
    assert apply_to_texts(frame, untrained.spans, [None, " ", "Dr. a@b.c"]) == [
        [],
        [],
        [email],
    ]


@pytest.mark.parametrize("lead_of_zero", [0, 0.5, 1, 10])
@pytest.mark.parametrize("seed", range(5))
def test_decoding_matches_brute_force_search(seed, lead_of_zero):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 1, 6, 2, 6, 4])
    tokens = Tokens(list(rng.integers(0, 4, (2, lengths.sum()), np.uint64)), lengths)
    trained = Crf.train(tokens, rng.integers(0, 3, lengths.sum()), 3, steps=1)
    weights = [
        rng.normal(size=param.shape) for param in (trained.weights, trained.transitions)
    ]
    weights[0][..., 0] += lead_of_zero
    model = Crf(trained.vocabularies, weights[0], 3 * weights[1])

    def find_best_path(scores):
        return max(
            itertools.product(range(3), repeat=len(scores)),
            key=lambda p: scores[range(len(p)), p].sum()
            + model.transitions[p[:-1], p[1:]].sum(),
        )

    sequence_scores = np.split(model.token_scores(tokens), np.cumsum(lengths)[:-1])
    assert model.decode(tokens).tolist() == [
        label for s in sequence_scores for label in find_best_path(s)
    ]
