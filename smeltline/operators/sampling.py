"""Deterministic random sampling with an exact sample size."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.names import quoted, quote_identifiers
from smeltline.operators.joins import enrich

NUM_BUCKETS = 2**16
MAX_SAMPLE_ROWS = 1_000_000


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    The sample depends on the seed and the row values, not on row order or partitioning. Duplicate
    rows count as separate candidates.

    Rows are logically ordered by hash bucket and then by value. The first scan counts the rows per
    bucket, and ``n`` positions are sampled. The second scan keeps only the buckets that contain a
    sampled position.
    """
    if not 0 <= n <= MAX_SAMPLE_ROWS:
        raise ValueError(f"n must be between 0 and {MAX_SAMPLE_ROWS}, not {n}")
    columns = [quoted(name) for name in df.columns]
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*columns), F.lit(NUM_BUCKETS))
    )
    sizes = bucketed.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    positions = F.broadcast(
        df.sparkSession.createDataFrame(_sample_positions(sizes, n, seed))
    )

    bucket_window = f"PARTITION BY _bucket ORDER BY {quote_identifiers(df.columns)}"
    ranges = (
        enrich(bucketed, positions, ["_bucket"], "left_semi")
        .groupBy("_bucket", *columns)
        .agg(F.expr("count(*) AS _copies"))
        .selectExpr("*", f"sum(_copies) OVER ({bucket_window}) AS _end")
    )
    is_sampled = "_end - _copies <= _place AND _place < _end"
    return enrich(ranges, positions, ["_bucket"], "inner", condition=is_sampled).select(
        *columns
    )


def _sample_positions(bucket_sizes: pa.Table, n: int, seed: int) -> pa.Table:
    """Sample ``n`` row positions, each as a ``_bucket`` and an offset within it (``_place``)."""
    bucket_offsets = np.concatenate([[0], np.cumsum(bucket_sizes["count"].to_numpy())])
    row_count = int(bucket_offsets[-1])
    positions = np.array(
        random.Random(seed).sample(range(row_count), min(n, row_count)), np.int64
    )
    bucket_indices = np.searchsorted(bucket_offsets, positions, side="right") - 1
    buckets = bucket_sizes["_bucket"].to_numpy()[bucket_indices]
    return pa.table(
        {"_bucket": buckets, "_place": positions - bucket_offsets[bucket_indices]}
    )
