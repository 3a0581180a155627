"""Helpers for DataFrame partitioning and caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism (the number of concurrent tasks)."""
    return spark.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has too few partitions to keep them busy.

    Compressed text takes far longer to parse than its size suggests. Large inputs already have
    enough partitions and are returned unchanged, as are streaming DataFrames.
    """
    target_partitions = get_parallelism(df.sparkSession)
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > target_partitions:
        return df
    return df.repartition(target_partitions)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
