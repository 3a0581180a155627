"""Detection and masking of personally identifiable information (PII).

Emails, IP addresses, card numbers and international phone numbers are detected by regex. A
conditional random field (CRF) over word-shape features adds PII that depends on both format and
context, such as names, street addresses, national phone numbers and credentials.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from smeltline.llm import tasks
from smeltline.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    MARK,
    SPACE,
    Characters,
    flag_changes,
    find_runs,
    hash_spans,
)
from smeltline.llm.crf import Crf, Tokens
from smeltline.llm.pii_patterns import KINDS, Span, find_patterns

MAX_TRAINING_ROWS = 20_000

# Weights are summed once per word type per slice, so large slices amortise the cost.
_SLICE_BYTES = 768 * 1024
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(zip(Span._fields, [pa.string(), pa.int32(), pa.int32(), pa.bool_()]))
)
# Bin edges for the word-length feature.
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 5, 7, 12, 16, 24, 32])


@dataclass(frozen=True)
class PiiTagger:
    """Tags PII using regexes and a trained CRF, whose label ``n`` maps to ``kinds[n - 1]``.

    Each text is processed in full and independently, so duplicate rows, empty tables and other
    column names need no special handling.
    """

    kinds: tuple[str, ...]
    field: Crf

    def spans(self, text: Column | str) -> Column:
        """Return PII spans as an array of ``kind``, ``start``, ``end`` and ``by_pattern`` structs.

        Offsets are in code points, zero-based and end-exclusive. Spans are sorted by start, then by
        kind with regex kinds first. All regex matches are included, and CRF spans are added unless
        fully covered by regex matches. A null text gives an empty array.
        """
        broadcast_tagger = SparkSession.active().sparkContext.broadcast(self)

        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_tagger.value.find(texts.to_pylist()), _SPANS_ARROW_TYPE
            )

        return tasks.map_texts(text, find_spans, _SPANS_SCHEMA, _SLICE_BYTES)

    def masked(self, text: Column | str) -> Column:
        """Replace each PII span with its kind, such as ``[EMAIL]``, preserving nulls.

        Overlapping spans are merged and take the kind of the first.
        """
        broadcast_tagger = SparkSession.active().sparkContext.broadcast(self)

        def mask_texts(texts: pa.Array) -> pa.Array:
            originals = texts.to_pylist()
            return pa.array(
                map(_mask_spans, originals, broadcast_tagger.value.find(originals)),
                pa.string(),
            )

        masked_text = tasks.map_texts(text, mask_texts, "string", _SLICE_BYTES)
        return F.when(tasks.column(text).isNotNull(), masked_text)

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Find PII spans in a local list of texts. See :meth:`spans`."""
        spans_by_text = [find_patterns(text) for text in texts]
        words = _Words.of(texts)
        is_matched = np.zeros(words.text_bounds[-1], bool)
        for offset, spans in zip(words.text_bounds, spans_by_text):
            for span in spans:
                is_matched[offset + span.start : offset + span.end] = True
        for label, start, end in words.labelled_stretches(
            self.field.decode(words.tokens)
        ):
            if not is_matched[start:end].all():
                text_index = np.searchsorted(words.text_bounds, start, "right") - 1
                offset = int(words.text_bounds[text_index])
                span = Span(
                    self.kinds[label - 1],
                    start - offset,
                    end - offset,
                    by_pattern=False,
                )
                spans_by_text[text_index].append(
                    _include_opening_bracket(span, texts[text_index])
                )
        kind_order = [*KINDS, *self.kinds]
        for spans in spans_by_text:
            spans.sort(
                key=lambda span: (span.start, kind_order.index(span.kind), span.end)
            )
        return spans_by_text


def train_pii_tagger(
    labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> PiiTagger:
    """Train a tagger on ``text`` and ``spans`` (an array of ``kind``, ``start`` and ``end``).

    Collects a deterministic sample of at most ``max_rows`` distinct rows to the driver. Null texts
    and null span arrays are treated as empty, and spans with a null field are skipped. If there
    are no training spans, the tagger returns regex matches only.
    """
    distinct_rows = labelled.select(
        tasks.sanitize_text("text").alias("text"), "spans"
    ).distinct()
    return _fit(
        distinct_rows.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    )


def _fit(sample: list[Row]) -> PiiTagger:
    words = _Words.of([row.text for row in sample])
    annotations = [
        (span.kind, offset + max(span.start, 0), offset + min(span.end, len(row.text)))
        for row, offset in zip(sample, words.text_bounds)
        for span in row.spans or ()
        if span and None not in span
    ]
    kinds = sorted({kind for kind, _, _ in annotations})
    labels = np.zeros(len(words.starts), np.intp)
    for kind, start, end in annotations:
        word_range = np.searchsorted(words.ends, start, "right"), np.searchsorted(
            words.starts, end
        )
        labels[slice(*word_range)] = kinds.index(kind) + 1
    return PiiTagger(tuple(kinds), Crf.train(words.tokens, labels, len(kinds) + 1))


def _include_opening_bracket(span: Span, text: str) -> Span:
    """Extend the span to include a preceding bracket that it closes, as in an area code."""
    span_text = text[span.start : span.end]
    needs_bracket = text.endswith("(", 0, span.start) and span_text.count(
        ")"
    ) > span_text.count("(")
    return span._replace(start=span.start - needs_bracket)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


@dataclass(frozen=True)
class _Words:
    """Whitespace-delimited words from a batch of texts, with one CRF sequence per line.

    ``starts`` and ``ends`` are word offsets after trimming leading and trailing symbols.
    """

    tokens: Tokens
    starts: np.ndarray
    ends: np.ndarray
    starts_line: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "_Words":
        characters = Characters.of(texts)
        code_points = characters.points
        kinds = characters.kinds
        word_bounds = find_runs(kinds != SPACE)
        trimmed_bounds = _trim_word_bounds(kinds >= DIGIT, *word_bounds)
        starts_line = np.zeros(len(word_bounds[0]) + 1, bool)
        starts_line[
            [
                0,
                *np.searchsorted(
                    word_bounds[0], np.flatnonzero(code_points == ord("\n"))
                ),
            ]
        ] = True

        # "Ab-12" has shape capital, letter, "-", digit, digit. The short shape collapses repeats.
        shape = np.where(
            kinds >= DIGIT,
            kinds + (kinds == MARK) * np.uint8(LETTER - MARK),
            code_points,
        )
        is_run_start = flag_changes(shape)
        short_shape = shape[is_run_start]
        short_offsets = np.cumsum(is_run_start, dtype=np.int32) - is_run_start
        lower_case = code_points + (kinds == CAPITAL) * np.uint32(ord("a") - ord("A"))
        kind_bitmask = np.bitwise_or.reduceat(
            np.uint8(1) << kinds, np.column_stack(trimmed_bounds).ravel()
        )[::2]
        length_bins = np.searchsorted(
            _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 1), "right"
        )
        features = [
            hash_spans(shape, *trimmed_bounds),
            hash_spans(short_shape, *map(short_offsets.take, trimmed_bounds)),
            hash_spans(short_shape, *map(short_offsets.take, word_bounds)),
            (
                length_bins.take(trimmed_bounds[1] - trimmed_bounds[0], mode="clip")
                << 8
                | kind_bitmask
            ).view(np.uint64),
            hash_spans(lower_case, *trimmed_bounds),
        ]
        tokens = Tokens(features, np.diff(np.flatnonzero(starts_line)))
        return cls(tokens, *trimmed_bounds, starts_line[:-1], characters.bounds)

    def labelled_stretches(self, labels: np.ndarray) -> list[list[int]]:
        """Return ``[label, start, end]`` for each run of the same nonzero label within a line."""
        run_bounds = np.flatnonzero(
            np.append(flag_changes(labels) | self.starts_line, True)
        )
        first, last = run_bounds[:-1], run_bounds[1:] - 1
        spans = np.column_stack([labels[first], self.starts[first], self.ends[last]])
        return spans[labels[first] > 0].tolist()


def _trim_word_bounds(
    is_alnum: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each word to its first and last alphanumeric characters, if it has any."""
    alnum_starts, alnum_ends = find_runs(is_alnum)
    words_to_trim = np.flatnonzero(~(is_alnum.take(starts) & is_alnum.take(ends - 1)))
    first_run = np.searchsorted(alnum_starts, starts[words_to_trim])
    last_run = np.searchsorted(alnum_ends, ends[words_to_trim], "right") - 1
    has_alnum = first_run <= last_run
    trimmed_starts = starts.copy()
    trimmed_ends = ends.copy()
    trimmed_starts[words_to_trim[has_alnum]] = alnum_starts[first_run[has_alnum]]
    trimmed_ends[words_to_trim[has_alnum]] = alnum_ends[last_run[has_alnum]]
    return trimmed_starts, trimmed_ends
