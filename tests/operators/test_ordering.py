import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltline.operators.ordering import (
    Ordering,
    next_non_null,
    previous_non_null,
    preceding_sum,
)
from smeltline.operators.ranking import Slices, assign_chunks, nulls_last, with_rank
from smeltline.scratch import materialize
from tests.building import get_physical_plan, count_scanned_rows
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "key string, at int, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with two hot keys (one null), many rare keys, and mostly null values."""
    rng = random.Random(2)
    keys = [rng.choice(["large", "large", None, f"k{n % 90}"]) for n in range(3_000)]
    return [
        (key, index, index if rng.random() < 0.01 else None)
        for index, key in enumerate(keys)
    ]


def reference_scan(rows):
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        values = [value for _, _, value in group_rows if value is not None]
        for row in group_rows:
            preceding = [v for v in values if v < row[1]]
            following = [v for v in values if v > row[1]]
            yield (
                *row,
                max(preceding, default=None),
                min(following, default=None),
                sum(preceding),
            )


@pytest.mark.parametrize("is_cut", [False, True])
def test_scans_match_python_reference(request, frame, rows, is_cut):
    if is_cut:
        request.getfixturevalue("small_slices")
    df = frame(SCHEMA, rows)
    ordering = Ordering.of(df, ["key"], ["at"])
    assert bool(ordering.cuts) == is_cut
    scans = {
        "before": previous_non_null("value"),
        "after": next_non_null("value"),
        "sum": preceding_sum("value"),
    }
    assert_same_rows(ordering.scan(df, scans), reference_scan(rows))


def test_hot_keys_are_split_across_slices(frame, rows, small_slices):
    df = frame(SCHEMA, rows)
    sliced_df = Ordering.of(df, ["key"], ["at"]).with_slice(df)
    assert (
        max(Counter(collect_rows(sliced_df.select("key", "_slice"))).values())
        < len(rows) / 5
    )


RANK_CASES = {
    "small ties": [n % 200 or None for n in range(1_500)],
    "large ties": [
        None if n % 7 == 0 else 5 if n % 3 == 0 else n % 200 for n in range(1_500)
    ],
}


@pytest.mark.parametrize("values", RANK_CASES.values(), ids=RANK_CASES)
def test_with_rank_sorts_rows_and_ranks_ties_equally(frame, small_slices, values):
    df = frame("value int", [(value,) for value in values])
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    expected = [(value, sorted_values.index(value) + 1) for value in sorted_values]
    assert collect_rows(with_rank(df, nulls_last(F.col("value")), "rank")) == expected


@pytest.mark.parametrize(
    ("count", "chunks", "copy_every"),
    [(0, 3, 3), (5, 8, 3), (8, 8, 3), (1_000, 7, 3), (1_000, 1, 3), (1_000, 7, 200)],
)
def test_chunks_are_contiguous_and_evenly_sized(
    frame, small_slices, count, chunks, copy_every
):
    rows = [(n * 7 % 50 or None, str(n % 4)) for n in range(count)]
    rows[::copy_every] = [(3, "copy")] * len(rows[::copy_every])
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
    splits = np.array_split(np.arange(count), chunks)
    expected = [
        (*sorted_rows[index], chunk)
        for chunk, indices in enumerate(splits)
        for index in indices
    ]
    assert_same_rows(
        assign_chunks(frame("id int, text string", rows), chunks), expected
    )


def test_chunking_uses_single_shuffle(spark, small_slices):
    chunked_df = assign_chunks(
        spark.range(0, 1000, 1, 3).selectExpr("id * 7 % 1000 AS id"), 30
    )
    partition_ids_df = chunked_df.selectExpr("id", "chunk", "spark_partition_id()")
    rows = partition_ids_df.collect()
    assert [row.id for row in rows] == list(range(1000))
    assert len({row[1:] for row in rows}) == 30 and len({row[2] for row in rows}) > 1
    assert (
        get_physical_plan(partition_ids_df)
        .partition("== Initial Plan ==")[0]
        .count("Exchange")
        == 1
    )


ID_CASES = {
    "repeated": [n * 7 % 400 for n in range(1_000)],
    "far apart": [
        *(n % 3 * 2**40 + n for n in range(1_000)),
        -(2**63),
        2**63 - 1,
        None,
        None,
    ],
    "beyond a double": [2**55 + n for n in range(1_000)],
    "one hot": [n if n % 5 else 500 for n in range(1_000)],
    "many nulls": [n if n % 5 else None for n in range(1_000)],
}


@pytest.mark.parametrize("max_quantiles", [0, 100])
@pytest.mark.parametrize("ids", ID_CASES.values(), ids=ID_CASES)
def test_edge_case_ids_produce_small_slices_and_exact_chunks(
    frame, monkeypatch, ids, max_quantiles
):
    monkeypatch.setattr("smeltline.operators.ordering.MAX_QUANTILES", max_quantiles)
    rows = [(row_id, index % 101 or None) for index, row_id in enumerate(ids)]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    splits = np.array_split(np.arange(len(rows)), 333)
    expected = [
        (*sorted_rows[index], chunk)
        for chunk, indices in enumerate(splits)
        for index in indices
    ]
    df = frame("id bigint, value int", rows)
    slices = Slices.of(df)
    assert max(np.diff([*slices.starts, slices.rows])) < len(rows) / 10
    assert_same_rows(assign_chunks(df, 333, slices), expected)


def test_chunking_supports_non_numeric_first_column(frame):
    rows = [(f"{n:03d}", -n) for n in range(200)]
    expected = [(*row, index // 50) for index, row in enumerate(rows)]
    assert_same_rows(
        assign_chunks(frame("text string, id int", rows[::-1]), 4), expected
    )


@pytest.mark.parametrize(("ids", "passes"), [("id", 3), ("if(id % 5 = 0, 0, id)", 4)])
def test_chunking_avoids_extra_scan_for_row_count(spark, ids, passes):
    materialized_df = materialize(
        spark.range(0, 1000, 1, 3).selectExpr(f"{ids} AS id", "id AS value")
    )
    assert (
        count_scanned_rows(spark, lambda: assign_chunks(materialized_df, 30).collect())
        == passes * 1000
    )


def test_chunk_count_must_be_positive(frame):
    with pytest.raises(ValueError, match="positive"):
        assign_chunks(frame("id int", []), 0)
