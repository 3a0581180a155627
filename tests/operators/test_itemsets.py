import itertools
import random
from collections import Counter

import pytest

from smeltline.operators.itemsets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from tests.comparing import assert_same_rows

BASKET_ITEM_SCHEMA = "basket bigint, item bigint"


@pytest.fixture(scope="module")
def baskets():
    """Return many small random baskets, a few large ones, and a repeated five-item basket."""
    rng = random.Random(6)
    sizes = [rng.randint(1, 3) for _ in range(40)] + [9, 10, 10, 12]
    return [sorted(rng.sample(range(14), size)) for size in sizes] + [
        [1, 2, 3, 20, 21]
    ] * 4


@pytest.fixture
def members(frame, baskets):
    return frame(
        BASKET_ITEM_SCHEMA,
        [(index, item) for index, items in enumerate(baskets) for item in items],
    )


def count_itemsets(baskets, sizes):
    subsets = (
        itertools.combinations(basket, size) for basket in baskets for size in sizes
    )
    return Counter(itertools.chain.from_iterable(subsets))


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 4), (3, 4), (5, 2), (5, 48)]
)
def test_pair_counts_are_exact(baskets, members, min_baskets, block_size):
    expected = [
        (*pair, n)
        for pair, n in count_itemsets(baskets, [2]).items()
        if n >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(Baskets.of(members, block_size), min_baskets), expected
    )


def test_finds_frequent_itemsets_of_all_sizes(baskets, members):
    counts = count_itemsets(baskets, range(1, 13))
    expected = [(list(items), n) for items, n in counts.items() if n >= 4]
    assert max(len(items) for items, _ in expected) >= 5
    assert_same_rows(
        find_frequent_itemsets(Baskets.of(members, block_size=4), 4), expected
    )


def test_empty_input_returns_no_itemsets(frame):
    assert_same_rows(
        find_frequent_itemsets(Baskets.of(frame(BASKET_ITEM_SCHEMA, [])), 2), []
    )
