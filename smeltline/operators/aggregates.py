"""Grouping and top-k operators. Each reduces its input map-side before shuffling."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltline.operators.joins import enrich


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def count_rows_per_frame(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Return one row per DataFrame with its name in ``label_col`` and its ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.expr("count(*) AS row_count"))
        for name, df in dfs.items()
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, match_nulls: bool = False
) -> DataFrame:
    """Add group-level aggregates to each row.

    Uses a join because a window would send an entire group to one task. Rows with a null key
    get null aggregates unless ``match_nulls`` enables a null-safe join.
    """
    return enrich(df, df.groupBy(*keys).agg(*aggregates), keys, match_nulls=match_nulls)


def arg_max(label_col: str, measure_col: str) -> Column:
    """Aggregate to the label with the largest non-null measure; ties go to the smallest label."""
    # Multiply by a bigint to widen ints first, since negating the minimum int would overflow.
    sort_key = F.struct(F.col(measure_col) * F.lit(-1).cast("bigint"), F.col(label_col))
    return F.min_by(label_col, F.when(F.col(measure_col).isNotNull(), sort_key))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per group, with a one-based row number in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only
    its local top ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``order`` columns descending, nulls last."""
    descending = [F.desc(name) for name in order]
    return top_k_per_group(df, keys, descending, 1, "_position").drop("_position")
