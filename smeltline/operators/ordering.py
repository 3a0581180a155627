"""Skew-tolerant window computations: previous value, next value and running total.

A window function sorts all rows for a key in a single task, or the whole table if there is no
partition key. This module samples the data to detect oversized keys and splits each into
contiguous ranges, called slices. The window is evaluated per slice, and a one-row aggregate of
each slice is propagated to the key's other slices. Sampling only affects load balancing: the
result is exact for any choice of split points.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from smeltline.functions.names import quoted, quote_identifiers
from smeltline.operators.columns import select_once
from smeltline.scratch import materialize

SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLE_ROWS_PER_SLICE = 20
# Each task sends a sketch that grows with the quantile count. Above this, a sample is smaller.
MAX_QUANTILES = 2_500
# Default threshold: keys with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS = 25_000

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_PRECEDING_ROWS_WINDOW = "({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@dataclass(frozen=True)
class Scan:
    """A window function over the SQL expression ``value``, defined by three SQL templates.

    ``over_rows`` is the window function itself. ``per_slice`` aggregates a slice to a single
    value, and ``combine`` merges the within-slice and cross-slice results.
    """

    value: str
    over_rows: str
    per_slice: str
    combine: str = "coalesce({within}, {across})"


def previous_non_null(value: str) -> Scan:
    """Build a scan for the last non-null ``value`` in the key's preceding rows."""
    over_rows = f"last({{value}}, true) OVER {_PRECEDING_ROWS_WINDOW}"
    return Scan(value, over_rows, "max_by({value}, {position})")


def next_non_null(value: str) -> Scan:
    """Build a scan for the first non-null ``value`` in the key's following rows."""
    return Scan(
        value,
        "lead({value}) IGNORE NULLS OVER ({window})",
        "min_by({value}, {position})",
    )


def preceding_sum(value: str) -> Scan:
    """Build a scan that sums ``value`` over the key's preceding rows, defaulting to 0."""
    over_rows = f"coalesce(sum({{value}}) OVER {_PRECEDING_ROWS_WINDOW}, 0)"
    return Scan(value, over_rows, "sum({value})", "{within} + coalesce({across}, 0)")


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    The order of tied rows is nondeterministic, so they should be interchangeable. Tied rows always
    share a slice, and ``has_large_tie`` indicates whether any group of them would fill one.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Split points: the lower bound of each slice after the first, as JSON of type ``point_type``.
    cuts: tuple[str, ...] = ()
    point_type: StructType | None = None
    has_large_tie: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        ties_merge: bool = False,
        rows: int | None = None,
        min_slice_rows: int | None = None,
        slices_per_partition: int = SLICES_PER_PARTITION,
        by_quantiles: bool = False,
    ) -> "Ordering":
        """Choose split points from a bounded-size sample of ``df``.

        The ordering can be applied to any DataFrame with these columns, so prefer sampling a
        materialized table over an expensive result derived from it. Set ``ties_merge`` if tied
        rows in ``df`` will be merged into one before the ordering is applied. Pass the row count
        as ``rows`` to avoid counting ``df``.

        Use ``by_quantiles`` when ordering by a single numeric column with no keys. It replaces
        the sample with approximate quantiles, which do not require a row count.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(slices_per_partition * num_partitions, MAX_SLICES)
        if by_quantiles and num_slices <= MAX_QUANTILES:
            (column,) = *keys, *order
            sample = _compute_quantiles(df.coalesce(num_partitions), column, num_slices)
            step = 1
        else:
            rows = df.count() if rows is None else rows
            step = SAMPLE_ROWS_PER_SLICE
            rows_per_slice = max(
                rows / num_slices, min_slice_rows or MIN_SLICE_ROWS, step
            )
            if rows <= rows_per_slice:
                return cls(tuple(keys), tuple(order))
            sample = df.sample(step / rows_per_slice, seed=0).select(
                *map(quoted, [*keys, *order])
            )

        split_points, has_large_tie = _choose_split_points(
            sample, keys, step, ties_merge
        )
        return cls(
            tuple(keys), tuple(order), tuple(split_points), sample.schema, has_large_tie
        )

    def scan(
        self, df: DataFrame, scans: Mapping[str, Scan], is_stored: bool = False
    ) -> DataFrame:
        """Add one column per scan, using a regular window if no key needs splitting.

        Otherwise ``df`` is read twice, so it is materialized first unless ``is_stored`` is set.
        """
        if not self.cuts:
            return df.withColumns(_build_window_columns(scans, self.keys, self.order))

        sliced = self.with_slice(df) if is_stored else materialize(self.with_slice(df))
        slice_keys = (*self.keys, "_slice")
        combined_columns = {
            name: F.expr(
                scan.combine.format(
                    within=quoted(name), across=f"_carry.{quoted(name)}"
                )
            )
            for name, scan in scans.items()
        }
        join_condition = F.expr(f"struct({quote_identifiers(slice_keys)}) = _slice_id")
        return (
            sliced.withColumns(_build_window_columns(scans, slice_keys, self.order))
            .join(F.broadcast(self._carried(sliced, scans)), join_condition, "left")
            .withColumns(combined_columns)
            .drop("_slice", "_slice_id", "_carry")
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index ``_slice``: the number of split points at or before the row.

        The binary search is unrolled into one projection per step so that Spark can generate code
        for it, which it cannot do for a loop.
        """
        point = F.struct(*map(quoted, self.keys + self.order))
        node = F.col("_node")
        search_df = select_once(
            df, [point.alias("_point"), F.lit(0).alias("_node")], df.columns
        )
        for height in reversed(range(len(self.cuts).bit_length())):
            pivots = self._as_points(self.cuts[2**height - 1 :: 2 ** (height + 1)])
            branch_bit = F.when(F.get(pivots, node) <= F.col("_point"), 1).otherwise(0)
            search_df = search_df.withColumn("_node", 2 * node + branch_bit)
        return select_once(search_df, [node.alias("_slice")], df.columns)

    def _as_points(self, docs: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(docs)}]"), ArrayType(self.point_type), _JSON_OPTIONS
        )

    def _carried(self, sliced: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Compute cross-slice results for oversized keys, at most two rows per split point."""

        def aggregate_slice(name: str, scan: Scan) -> Column:
            position = f"if(({scan.value}) IS NULL, NULL, struct({quote_identifiers(self.order)}))"
            return F.expr(
                scan.per_slice.format(value=scan.value, position=position)
            ).alias(name)

        slice_scans = {
            name: replace(scan, value=quoted(name)) for name, scan in scans.items()
        }
        return (
            sliced.filter(self._key_is_sliced())
            .groupBy(*map(quoted, self.keys), "_slice")
            .agg(*(aggregate_slice(name, scan) for name, scan in scans.items()))
            .withColumns(_build_window_columns(slice_scans, self.keys, ["_slice"]))
            .selectExpr(
                f"struct({quote_identifiers([*self.keys, '_slice'])}) AS _slice_id",
                f"struct({quote_identifiers(scans)}) AS _carry",
            )
        )

    def _key_is_sliced(self) -> Column:
        """Check whether the row's key matches the split point at either end of its slice."""
        if not self.keys:
            return F.lit(True)

        def matches_key(bound: Column) -> Column:
            bound_key = F.struct(*(bound[key].alias(key) for key in self.keys))
            return bound_key == F.struct(*map(quoted, self.keys))

        bounds = self._as_points(self.cuts)
        return matches_key(F.get(bounds, F.col("_slice") - 1)) | matches_key(
            F.get(bounds, "_slice")
        )


def _compute_quantiles(df: DataFrame, column: str, num_slices: int) -> DataFrame:
    """Estimate the lower bounds of equal-sized slices, to within a quarter of a slice."""
    percentiles = [index / num_slices for index in range(num_slices)]
    lower_bounds = F.percentile_approx(
        quoted(column), percentiles, accuracy=4 * num_slices
    )
    return df.select(F.explode(lower_bounds).alias(column))


def _choose_split_points(
    sample: DataFrame, keys: Sequence[str], step: int, ties_merge: bool
) -> tuple[list[str], bool]:
    """Return every ``step``-th sorted point of oversized keys, and whether a tie spans a step."""
    # Round-trip through JSON before sorting, so the order holds even if serialization is lossy.
    point = F.from_json(
        F.to_json(F.struct("*"), _JSON_OPTIONS), sample.schema, _JSON_OPTIONS
    )
    lagged_point = f"get(points, i - {step})"
    is_split_point = " AND ".join(
        [f"i > 0 AND i % {step} = 0"]
        + [f"point.{quoted(key)} <=> {lagged_point}.{quoted(key)}" for key in keys]
    )
    bounds = F.expr(f"filter(points, (point, i) -> {is_split_point})")
    has_tie = F.expr(
        f"size(filter(points, (point, i) -> point <=> {lagged_point})) > 0"
    )
    collect_fn = F.collect_set if ties_merge else F.collect_list
    df = sample.select(F.sort_array(collect_fn(point)).alias("points"))
    return df.select(
        F.transform(bounds, lambda x: F.to_json(x, _JSON_OPTIONS)), has_tie
    ).first()


def _build_window_columns(
    scans: Mapping[str, Scan], keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    partition_clause = f"PARTITION BY {quote_identifiers(keys)} " if keys else ""
    window = f"{partition_clause}ORDER BY {quote_identifiers(order)}"
    return {
        name: F.expr(scan.over_rows.format(value=scan.value, window=window))
        for name, scan in scans.items()
    }
