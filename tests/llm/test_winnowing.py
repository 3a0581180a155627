import re

import pytest
import xxhash
from pyspark.sql import functions as F

from smeltline.llm.winnowing import (
    BASE,
    MODULUS,
    format_fingerprint,
    jaccard_similarity,
    matches,
    winnow,
)
from tests.building import get_physical_plan
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, apply_to_texts, generate_text, words

UNSPACED_SCRIPT_RANGES = "฀-໿぀-ヿ㐀-鿿"


def reference_winnow(text, gram_words, window):
    """Compute a winnowing fingerprint with a true rolling hash and a linear scan of each window."""
    tokens = re.findall(
        rf"[^ \t-\r{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]",
        (text or "").lower(),
    )
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), seed=42) >> 12 for token in tokens
    ]
    hashes, rolling_hash = [], 0
    for index, token_hash in enumerate(token_hashes):
        outgoing_term = (
            token_hashes[index - gram_words] * BASE**gram_words
            if index >= gram_words
            else 0
        )
        rolling_hash = (rolling_hash * BASE + token_hash - outgoing_term) % MODULUS
        if index + 1 >= min(gram_words, len(token_hashes)):
            hashes.append(rolling_hash)
    positions = {
        min(
            range(len(hashes))[start : start + window],
            key=lambda pos: (hashes[pos], -pos),
        )
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    }
    return [{"hash": hashes[pos], "position": pos} for pos in sorted(positions)]


@pytest.mark.parametrize(("gram_words", "window"), [(5, 4), (1, 1), (2, 9)])
def test_fingerprints_match_reference(frame, gram_words, window):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(12)),
        generate_text(300, letters="a"),
    ]
    actual = apply_to_texts(frame, lambda text: winnow(text, gram_words, window), texts)
    assert actual == [reference_winnow(text, gram_words, window) for text in texts]


def test_detects_shared_passages_of_eight_words_but_not_four(frame):
    def pad_passage(passage, prefix_length, seed, letters):
        return " ".join(
            [
                *words(prefix_length, seed, letters),
                *passage,
                *words(20, seed + 1, letters),
            ]
        )

    cases = [(size, seed, words(size, seed)) for size in (4, 8) for seed in range(100)]
    pairs = [
        (n, pad_passage(p, 10, s, "klmnop"), pad_passage(p, 17, s, "uvwxyz"))
        for n, s, p in cases
    ]
    df = frame("size int, a string, b string", pairs)
    for size, actual in collect_rows(
        df.select("size", matches(winnow("a"), winnow("b")))
    ):
        assert bool(actual) == (size == 8)
        assert all(
            10 <= pair["position"] == pair["other_position"] - 7 <= 13
            for pair in actual
        )


def test_matches_report_first_occurrence_for_any_text_length(frame):
    long_text = generate_text(200_000)
    pairs = [
        (long_text, f"so {long_text} {long_text}"),
        ("la " * 20, "la " * 30),
        (None, "a"),
        ("a", ""),
    ]
    df = frame("a string, b string", pairs).withColumns(
        {name: winnow(name) for name in "ab"}
    )
    for row in (
        df.withColumn("found", matches(F.col("a"), F.col("b"))).toArrow().to_pylist()
    ):
        first_positions = {
            entry["hash"]: entry["position"] for entry in reversed(row["b"])
        }
        assert row["found"] == [
            {
                "position": entry["position"],
                "other_position": first_positions[entry["hash"]],
            }
            for entry in row["a"]
            if entry["hash"] in first_positions
        ]


def test_jaccard_similarity_of_identical_overlapping_and_disjoint_texts(frame):
    text = generate_text(400)
    pairs = [
        (text, f" {text.upper()}\n"),
        (None, " "),
        (text, text[:1000]),
        (text, ""),
        ("a", "b"),
    ]
    df = frame("a string, b string", pairs).withColumns(
        {name: winnow(name) for name in "ab"}
    )
    same_fingerprint = format_fingerprint(F.col("a")) == format_fingerprint(F.col("b"))
    assert collect_rows(
        df.select(jaccard_similarity(F.col("a"), F.col("b")), same_fingerprint)
    ) == [
        (1.0, True),
        (1.0, True),
        (pytest.approx(1000 / len(text), abs=0.1), False),
        (0.0, False),
        (0.0, False),
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, frame):
    plan = get_physical_plan(spark.range(9).select(winnow(F.col("id").cast("string"))))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert apply_to_texts(frame, winnow, []) == []
