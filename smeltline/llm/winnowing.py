"""Document fingerprinting by winnowing, implemented with native Spark SQL expressions.

Each n-gram of ``gram_words`` words is hashed, and the minimum of every ``window`` consecutive
hashes is kept with its position (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms
for Document Fingerprinting", 2003). Two texts that share ``window + gram_words - 1`` consecutive
words are guaranteed to share a fingerprint hash. Matches shorter than ``gram_words`` are ignored.

All functions are row-level expressions. They require no shuffle and no special handling for
duplicate rows, empty tables or column name collisions.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltline.llm.tasks import sanitize_text

NGRAM_SIZE = 5
WINDOW_SIZE = 4
# The Karp-Rabin base and prime modulus. Their product stays below 2^63 to avoid overflow.
BASE = 1021
MODULUS = 2**53 - 111

# Thai, Lao, kana and Han are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPTS = r"฀-໿぀-ヿ㐀-鿿"
_WORD = rf"[^\s{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"


def winnow(
    text: Column | str, gram_words: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Compute a text's fingerprint: an array of ``hash`` and ``position``, sorted by position.

    Positions are zero-based word offsets. Case and extra whitespace are ignored. Ties for the
    minimum hash in a window resolve to the rightmost. A text shorter than one n-gram is treated
    as a single n-gram, and one shorter than a window as a single window. Null, empty or blank text
    produces an empty fingerprint. Runtime is linear in the length of the text.
    """
    if gram_words < 1 or not 1 <= window <= BASE:
        raise ValueError(f"A gram needs a word, and a window 1 to {BASE} grams.")
    words = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(_WORD), 0)
    word_hashes = F.transform(
        words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 12)
    )
    ngram_hashes = _evaluate_once(
        word_hashes, lambda hashes: _rolling_hashes(hashes, gram_words)
    )
    return _evaluate_once(ngram_hashes, lambda hashes: _window_minima(hashes, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes; 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matches(left: Column, right: Column) -> Column:
    """Return fingerprint matches as an array of ``position`` (left) and ``other_position`` (right).

    Each entry of ``left`` whose hash is in ``right`` is paired with its first occurrence there.
    The lookup uses binary search, so it scales to very long texts.
    """

    def find_positions(sorted_right: Column) -> Column:
        def match_entry(entry: Column) -> Column:
            right_pos = _first_position(sorted_right, entry["hash"])
            return F.struct(
                entry["position"].alias("position"), right_pos.alias("other_position")
            )

        return F.transform(left, match_entry)

    pairs = _evaluate_once(F.sort_array(right), find_positions)
    return F.filter(pairs, lambda pair: pair["other_position"].isNotNull())


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs with hexadecimal hashes."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(
            ":", F.hex(entry["hash"]), entry["position"].cast("string")
        ),
    )
    return F.array_join(entries, ",")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.get(F.transform(F.array(value), func), 0)


def _first_position(sorted_entries: Column, target_hash: Column) -> Column:
    """Find the lowest position of a hash in a fingerprint sorted by hash, or null if absent."""

    def advance(lower_bound: Column, step: Column) -> Column:
        is_below_target = (
            F.get(sorted_entries, lower_bound + step - 1)["hash"] < target_hash
        )
        return F.when(is_below_target, lower_bound + step).otherwise(lower_bound)

    def get_position(lower_bound: Column) -> Column:
        entry = F.get(sorted_entries, lower_bound)
        return F.when(entry["hash"] == target_hash, entry["position"])

    steps = F.lit([2**power for power in reversed(range(31))])
    return F.aggregate(steps, F.lit(0), advance, get_position)


def _window_starts(values: Column, length: int) -> Column:
    """Return the start index of each sliding window of ``length`` values."""
    return F.sequence(F.lit(0), F.size(values) - length)


def _rolling_hashes(hashes: Column, gram_words: int) -> Column:
    """Compute the Karp-Rabin hash of each n-gram from per-word ``hashes``.

    An array transform cannot carry state between elements, so the rolling recurrence is unrolled
    for each n-gram. The resulting hashes are identical.
    """

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return (acc * BASE + word_hash) % MODULUS

    def hash_ngram(start: Column) -> Column:
        return reduce(update_hash, (hashes[start + i] for i in range(gram_words)))

    return (
        F.when(
            F.size(hashes) >= gram_words,
            F.transform(_window_starts(hashes, gram_words), hash_ngram),
        )
        .when(
            F.size(hashes) > 0,
            F.array(F.aggregate(hashes, F.lit(0).cast("bigint"), update_hash)),
        )
        .otherwise(hashes)
    )


def _window_minima(hashes: Column, window: int) -> Column:
    last_offset = window - 1

    def find_min_position(start: Column) -> Column:
        # Pack the distance from the window's right edge into the key as a low-order tiebreaker.
        keys = [
            F.get(hashes, start + i) * window + (last_offset - i) for i in range(window)
        ]
        min_key = F.least(*keys) if window > 1 else keys[0]
        return start + last_offset - (min_key % window).cast("int")

    def make_entry(position: Column) -> Column:
        return F.struct(hashes[position].alias("hash"), position.alias("position"))

    starts = F.when(F.size(hashes) >= window, _window_starts(hashes, window)).otherwise(
        F.array_repeat(F.lit(0), F.least(F.size(hashes), F.lit(1)))
    )
    return F.transform(
        F.array_distinct(F.transform(starts, find_min_position)), make_entry
    )
