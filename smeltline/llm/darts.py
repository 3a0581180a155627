"""DartMinHash signatures for weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted
Sets", 2020).

Each element has a weight-by-rank plane of darts, the points of a unit-rate Poisson process. Their
positions are derived from hashes, so all sets share the same darts. A dart hits a set if it lies
below the element's weight in that set. Each dart hashes to one signature bucket, which keeps its
lowest-ranked hit. Two sets match in a bucket with probability equal to their weighted Jaccard
similarity.

Only low-ranked darts can affect the signature, so the cost is roughly the number of elements plus
``size * log(size)`` for a signature of length ``size``. In classic MinHash the two multiply.
"""

import math
from collections.abc import Iterator

import numpy as np

from smeltline.llm.characters import GOLDEN_GAMMA, members, mix64

# CDF of the Poisson distribution with mean 1, scaled to the uint32 range.
_POISSON_CDF = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(12)]
).astype(np.uint32)


def compute_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` dart ids for each set, one row per set.

    The inputs are parallel arrays with one entry per distinct element of each set: the set id
    (contiguous from 0), the 64-bit element and its positive weight.
    """
    total_weights = np.bincount(set_ids, weights)
    min_ranks = np.full(len(total_weights) * size, np.inf)
    signatures = np.zeros(len(total_weights) * size, np.uint64)
    # Enough darts to fill every bucket 95% of the time. Incomplete sets retry with twice as many.
    darts_per_set = size * (math.log(size) + 3)
    while len(set_ids):
        hits = _generate_darts(
            elements, weights, (darts_per_set / total_weights).take(set_ids)
        )
        element_idx, darts, ranks = map(np.concatenate, zip(*hits))
        buckets = ((darts * GOLDEN_GAMMA >> 32) * np.uint64(size) >> 32).astype(np.intp)
        slots = set_ids.take(element_idx) * size + buckets
        np.minimum.at(min_ranks, slots, ranks)
        min_idx = np.flatnonzero(ranks == min_ranks.take(slots))
        signatures[slots[min_idx]] = darts[min_idx]

        incomplete = np.isinf(min_ranks).reshape(-1, size).any(axis=1).take(set_ids)
        set_ids = set_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        darts_per_set *= 2
    return signatures.reshape(-1, size)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element index, id and rank of darts within each element's weight and rank limit.

    Both axes are split into bands that double in length: 0 to 1, 1 to 3, 3 to 7 and so on. Each
    intersection of two bands is a grid of unit-area cells with Poisson-distributed dart counts.
    """
    for width, candidate_idx in _iter_bands(weights, np.arange(len(elements))):
        for height, element_idx in _iter_bands(rank_limits, candidate_idx):
            # Each element's extent within the region, measured in cells.
            max_x = _band_fraction(weights.take(element_idx), width) * height
            max_y = _band_fraction(rank_limits.take(element_idx), height) * width
            row_counts = np.ceil(max_y).astype(np.int64)
            local_idx, x = members(np.ceil(max_x).astype(np.int64) * row_counts)
            x, y = (
                np.divmod(x, row_counts.take(local_idx))
                if width > 1
                else (x, np.zeros_like(x))
            )

            region_hash = mix64(mix64(np.array([width], np.uint64)) + np.uint64(height))
            salts = (x * width + y).view(np.uint64) * GOLDEN_GAMMA
            cell_hashes = mix64(
                (elements.take(element_idx) ^ region_hash).take(local_idx) + salts
            )
            cell_idx, dart_idx = members(_sample_dart_counts(cell_hashes))
            darts = mix64(cell_hashes.take(cell_idx) + dart_idx.view(np.uint64))

            local_idx = local_idx.take(cell_idx)
            dart_x = x.take(cell_idx) + darts.astype(np.uint32) / 2**32
            dart_y = y.take(cell_idx) + (darts >> 32).astype(np.uint32) / 2**32
            hits = np.flatnonzero(
                (dart_x < max_x.take(local_idx)) & (dart_y < max_y.take(local_idx))
            )
            ranks = (height - 1) + dart_y.take(hits) * (height / width)
            yield element_idx.take(local_idx.take(hits)), darts.take(hits), ranks


def _iter_bands(
    extents: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each band's length and the subset of ``indices`` whose extent overlaps it."""
    length = 1
    while len(indices := indices[extents.take(indices) > length - 1]):
        yield length, indices
        length *= 2


def _band_fraction(extents: np.ndarray, length: int) -> np.ndarray:
    return np.minimum((extents - (length - 1)) / length, 1)


def _sample_dart_counts(cell_hashes: np.ndarray) -> np.ndarray:
    uniform = cell_hashes.astype(np.uint32)
    counts = np.zeros(len(cell_hashes), np.uint8)
    for threshold in _POISSON_CDF:
        counts += uniform >= threshold
    return counts
