"""Text as NumPy arrays, for vectorised word splitting and hashing."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

# Character classes, ordered so that any class >= DIGIT is a word character.
SPACE, SYMBOL, DIGIT, MARK, LETTER, CAPITAL = range(6)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Characters:
    """The concatenated code points of a batch of texts, each followed by a newline."""

    points: np.ndarray
    # Start offset of each text, followed by the total length including the final newline.
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        return cls(code_points, sizes_to_offsets([len(text) + 1 for text in texts]))

    @cached_property
    def kinds(self) -> np.ndarray:
        return _build_char_class_table().take(self.points)


@cache
def _build_char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.full(len(characters), SYMBOL, np.uint8)
    table[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = MARK
    table[np.strings.isspace(characters)] = SPACE
    table[np.strings.isdecimal(characters)] = DIGIT
    table[np.strings.isalpha(characters)] = LETTER
    table[(table == LETTER) & np.strings.isupper(characters)] = CAPITAL
    return table


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group id and its position within the group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes).take(
        group_ids
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def flag_changes(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. The first value is always flagged."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit hash of each ``values[start:end]``.

    Uses a polynomial hash computed from prefix sums, so spans may be long and may overlap.
    """
    powers, inverse_powers = _get_powers(len(values) + 1)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[:-1], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    polynomial = (
        prefix_sums.take(ends) - prefix_sums.take(starts)
    ) * inverse_powers.take(starts)
    return mix64(polynomial * GOLDEN_GAMMA + (ends - starts).astype(np.uint64))


def _get_powers(count: int) -> np.ndarray:
    cached = _get_cached_powers()
    return cached[:, :count] if count <= cached.shape[1] else _compute_powers(count)


@cache
def _get_cached_powers() -> np.ndarray:
    return _compute_powers(2**20)


def _compute_powers(count: int) -> np.ndarray:
    return np.cumprod(
        np.broadcast_to([[GOLDEN_GAMMA], [_GOLDEN_GAMMA_INVERSE]], (2, count)), axis=1
    )
