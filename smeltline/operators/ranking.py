"""Global ranking and chunking without a single-partition sort.

Rows are range-partitioned into slices and numbered within each slice. Per-slice row counts,
computed up front, give each slice its global offset.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from smeltline.functions.names import quoted
from smeltline.operators.columns import repeat_rows
from smeltline.operators.joins import enrich
from smeltline.operators.ordering import Ordering, preceding_sum
from smeltline.scratch import materialize

# Adjacent runs of chunks share a boundary slice, so about one row in this many is shuffled twice.
SLICES_PER_RUN = 8

_MAX_BIGINT = 2**63 - 1


def _compute_slice_offsets(ordering: Ordering, df: DataFrame) -> list[int]:
    """Return each slice's row offset, followed by the total row count if there are split points."""
    if not ordering.cuts:
        return [0]
    size_by_slice = dict(ordering.with_slice(df).groupBy("_slice").count().collect())
    slice_sizes = (
        size_by_slice.get(index, 0) for index in range(len(ordering.cuts) + 1)
    )
    return list(itertools.accumulate(slice_sizes, initial=0))


def _lookup_by_slice(values: Sequence[int]) -> str:
    return f"bigint(array({', '.join(map(str, values))})[_slice])"


def nulls_last(*columns: Column) -> Column:
    """Build a sort key that orders by each column ascending, with nulls last."""
    parts = [part for column in columns for part in (column.isNull(), column)]
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def sort_stored_table(table: DataFrame, *columns: str) -> DataFrame:
    """Sort a materialized table, breaking ties by partition ID to spread them across tasks."""
    return table.orderBy(*map(quoted, columns), F.spark_partition_id())


def with_rank(
    df: DataFrame, sort_key: Column, name: str, share_ties: bool = True
) -> DataFrame:
    """Sort ``df`` globally by ``sort_key`` and add a 1-based rank in the column ``name``.

    Ties follow ``rank`` semantics, or ``row_number`` if ``share_ties`` is false. ``df`` is read
    several times, so it should be materialized.
    """
    keyed = df.withColumn("_sort_key", sort_key)
    ordering = Ordering.of(keyed, [], ["_sort_key"])
    if share_ties and ordering.has_large_tie:
        counts = keyed.groupBy("_sort_key").agg(F.expr("count(*) AS _rows"))
        key_offsets = ordering.scan(counts, {"_before": preceding_sum("_rows")})
        joined = enrich(keyed, key_offsets, ["_sort_key"], match_nulls=True)
        ranked = joined.select(
            *map(quoted, df.columns), (F.col("_before") + 1).alias(name)
        )
        return sort_stored_table(materialize(ranked), name)

    slice_offset = F.expr(_lookup_by_slice(_compute_slice_offsets(ordering, keyed)))
    window = Window.partitionBy("_slice").orderBy("_sort_key")
    # Range-partition by slice so that the window and the final sort share one shuffle.
    return (
        ordering.with_slice(keyed)
        .repartitionByRange("_slice")
        .withColumn(
            name,
            slice_offset + (F.rank() if share_ties else F.row_number()).over(window),
        )
        .orderBy("_slice", "_sort_key")
        .drop("_slice", "_sort_key")
    )


@dataclass(frozen=True)
class Slices:
    """A range partitioning over all columns, nulls last, with exact slice offsets and row count."""

    sort_key: Column
    ordering: Ordering
    starts: Sequence[int]
    rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "Slices":
        sort_key, ordering = _choose_range_partitioning(df)
        keyed = df.withColumn("_sort_key", sort_key)
        *starts, rows = (
            _compute_slice_offsets(ordering, keyed)
            if ordering.cuts
            else (0, df.count())
        )
        return cls(sort_key, ordering, starts, rows)


def _choose_range_partitioning(df: DataFrame) -> tuple[Column, Ordering]:
    """Choose a sort key consistent with ordering by all columns, and balanced split points for it.

    A leading integer column, such as an ID, is sufficient and far cheaper to read and compare than
    a full row. The other columns are needed only if one of its values would fill a slice.
    """
    build_ordering = partial(
        Ordering.of,
        keys=[],
        order=["_sort_key"],
        min_slice_rows=1,
        slices_per_partition=SLICES_PER_RUN,
    )
    columns = [F.col(quoted(name)) for name in df.columns]
    full_row_key = nulls_last(*columns)
    row_count = None
    if isinstance(df.schema[0].dataType, IntegralType):
        leading_key = F.coalesce(columns[0], F.lit(_MAX_BIGINT))
        obs = Observation()
        keys = df.select(leading_key.alias("_sort_key")).observe(
            obs, F.expr("count(*) AS rows")
        )
        ordering = build_ordering(keys, by_quantiles=True)
        if not ordering.has_large_tie:
            return leading_key, ordering
        row_count = obs.get["rows"]
    return full_row_key, build_ordering(
        df.withColumn("_sort_key", full_row_key), rows=row_count
    )


def assign_chunks(
    df: DataFrame, num_chunks: int, slices: Slices | None = None
) -> DataFrame:
    """Sort by all columns, nulls last, and split the rows into contiguous, evenly sized chunks.

    Adds a 0-based ``chunk`` column. The first ``rows mod num_chunks`` chunks get one extra row.
    Each chunk is sorted and in a single partition. Pass ``slices`` to avoid recomputing them.

    Uses a single shuffle. Each task handles a run of consecutive chunks, receives every slice that
    overlaps the run, and filters out rows outside it. If any row is heavily duplicated, duplicates
    are shuffled as one row with a count, so they can span many chunks without overloading a task.
    """
    if num_chunks < 1:
        raise ValueError(f"chunks must be positive, not {num_chunks}")
    slices = slices or Slices.of(df)
    sort_key = slices.sort_key
    ordering = slices.ordering
    starts = slices.starts
    rows = slices.rows
    columns = [quoted(name) for name in df.columns]
    keyed = df.withColumn("_sort_key", sort_key)
    slice_start = _lookup_by_slice(starts)
    slice_end = _lookup_by_slice([*starts[1:], rows])
    size, remainder = divmod(rows, num_chunks)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_size = -(-num_chunks // min(num_partitions, -(-len(starts) // SLICES_PER_RUN)))

    def chunk_id(index: str) -> str:
        return f"greatest(({index}) div {size + 1}, ({index} - {remainder}) div {max(size, 1)})"

    def offset(chunk: str) -> str:
        return f"({chunk}) * {size} + least({chunk}, {remainder})"

    weight = "1"
    if ordering.has_large_tie:
        deduplicated = df.groupBy(*columns).agg(F.expr("count(*) AS _copies"))
        keyed = deduplicated.withColumn("_sort_key", sort_key)
        weight = "_copies"
    runs = ", ".join(
        f"{chunk_id(pos)} div {run_size}" for pos in (slice_start, f"{slice_end} - 1")
    )
    order_by = ", ".join(f"{column} NULLS LAST" for column in columns)
    window = f"OVER (PARTITION BY _run ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    numbered = (
        ordering.with_slice(keyed)
        .selectExpr(
            "* EXCEPT (_sort_key)", f"explode(sequence({runs})::array<int>) AS _run"
        )
        .repartitionById(-(-num_chunks // run_size), "_run")
        .selectExpr(
            "*", f"first({slice_start}) {window} + sum({weight}) {window} AS _end"
        )
    )
    if not ordering.has_large_tie:
        chunked = numbered.selectExpr(
            *columns, f"int({chunk_id('_end - 1')}) AS chunk", "_run"
        )
        return chunked.filter(f"chunk div {run_size} = _run").drop("_run")

    first_chunk = f"greatest({chunk_id('_end - _copies')}, _run * {run_size})"
    last_chunk = f"least({chunk_id('_end - 1')}, _run * {run_size} + {run_size - 1})"
    overlap = f"least(_end, {offset('chunk + 1')}) - greatest(_end - _copies, {offset('chunk')})"
    copies_per_chunk = (
        numbered.filter(f"{first_chunk} <= {last_chunk}")
        .selectExpr("*", f"explode(sequence({first_chunk}, {last_chunk})) AS chunk")
        .selectExpr(*columns, "int(chunk) AS chunk", f"{overlap} AS _copies")
    )
    return repeat_rows(copies_per_chunk, "_copies").drop("_copies")


def compute_chunk_sizes(df: DataFrame, n: int) -> DataFrame:
    """Return the ``row_count`` of each non-empty ``chunk`` from ``assign_chunks(df, n)``."""
    return (
        df.selectExpr("count(*) AS rows")
        .selectExpr("rows", f"explode(sequence(0, {n - 1:d})) AS chunk")
        .selectExpr("chunk", f"rows div {n} + int(chunk < rows % {n}) AS row_count")
        .filter("row_count > 0")
    )
