"""Clustering of territories by population, density and growth."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from smeltline.operators.partitioning import cached
from smeltline.scratch import materialize_and_measure

ROWS_PER_PARTITION = 50_000
MAX_PARTITIONS = 20_000

_MEASURES = ("population_2022", "density_per_km2", "growth_rate")
_FEATURES = ("ln(population_2022)", "ln(density_per_km2)", "growth_rate")


def segment_territories(
    census: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return one row per country code with valid measures, with its ``segment`` (1 is the largest).

    Uses k-means on standardised log population, log density and growth. K-means can converge to a
    poor local optimum, so the lowest-cost model from several seeded runs is kept.
    """
    is_valid = " AND ".join(f"{m} > 0 AND {m} < double('Infinity')" for m in _MEASURES)
    stats_sql = ", ".join(
        f"struct(avg({f}) AS mean, stddev_pop({f}) AS spread)" for f in _FEATURES
    )
    territories, (row_count, feature_stats) = materialize_and_measure(
        census.filter(f"cca3 IS NOT NULL AND {is_valid}")
        .groupBy(F.expr("trim(cca3) AS cca3"))
        .agg(F.max(F.struct(*_MEASURES)).alias("figures"))
        .select("cca3", "figures.*"),
        F.expr(f"struct(count(*), array({stats_sql}))"),
    )
    if row_count <= 1:
        return territories.withColumn("segment", F.lit(1))

    standardised = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    features_df = territories.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # Reproducible runs need the same partitioning and row order on any cluster or file layout.
    num_partitions = min(row_count // ROWS_PER_PARTITION + 2, MAX_PARTITIONS)
    with cached(
        features_df.repartition(num_partitions, "cca3").sortWithinPartitions("cca3")
    ) as training_df:
        model = _fit_best_model(training_df, num_segments, num_runs)
        cluster_sizes = model.summary.clusterSizes

    clusters_by_size = sorted(
        range(len(cluster_sizes)), key=lambda cluster: -cluster_sizes[cluster]
    )
    segment = F.array_position(F.lit(clusters_by_size), F.col("prediction")).cast("int")
    return model.transform(features_df).select(
        "cca3", *_MEASURES, segment.alias("segment")
    )


def _fit_best_model(
    training_df: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    @inheritable_thread_target(training_df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(
            training_df
        )

    with ThreadPoolExecutor(num_runs) as pool:
        return min(
            pool.map(fit, range(num_runs)), key=lambda model: model.summary.trainingCost
        )
