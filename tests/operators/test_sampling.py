from collections import Counter

import pytest

from smeltline.operators.sampling import sample_n
from tests.comparing import assert_same_rows, collect_rows

ROWS = [(None if number % 3 == 0 else number,) for number in range(6_000)]


def test_sample_depends_on_seed_not_row_order_or_partitioning(frame):
    sample = collect_rows(sample_n(frame("id int", ROWS), 20, seed=1))
    assert len(sample) == 20 and Counter(sample) <= Counter(ROWS)
    assert_same_rows(
        sample_n(frame("id int", ROWS[::-1]).repartition(7), 20, seed=1), sample
    )
    assert Counter(
        collect_rows(sample_n(frame("id int", ROWS), 20, seed=2))
    ) != Counter(sample)


def test_sampling_is_uniform_with_duplicate_rows(frame):
    sampled_ids = [
        row_id
        for (row_id,) in collect_rows(sample_n(frame("id int", ROWS), 1_500, seed=0))
    ]
    bucket_counts = Counter(
        "copy" if n is None else "low" if n < 3_000 else "high" for n in sampled_ids
    )
    assert bucket_counts == pytest.approx(
        {"copy": 500, "low": 500, "high": 500}, abs=60
    )


def test_returns_all_rows_when_sample_size_exceeds_row_count(frame):
    assert_same_rows(sample_n(frame("id int", ROWS[:7]), 20, seed=0), ROWS[:7])
