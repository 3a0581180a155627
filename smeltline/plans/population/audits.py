"""Data quality audits for census cleaning, and entity resolution for territories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.operators.aggregates import count_rows_per_frame, with_group_totals
from smeltline.operators.graph import connected_components
from smeltline.operators.joins import enrich
from smeltline.plans.population import layers
from smeltline.scratch import materialize


def _count_directory_rows_per_code(directory_df: DataFrame) -> DataFrame:
    by_code = layers.clean_directory(directory_df).groupBy(
        F.col("alpha3code").alias("cca3")
    )
    return by_code.agg(F.expr("count(*) AS directory_rows"))


def count_rows_per_stage(census_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Count the rows at each stage from raw data to silver.

    Join cardinality is derived from the counts per code, avoiding the row-level join.
    """
    census_counts_df = (
        layers.distinct_census(census_df)
        .groupBy("cca3")
        .agg(
            F.expr("count(*) AS distinct_rows"),
            F.expr("count_if(cca3 IS NOT NULL AND country IS NOT NULL) AS keyed_rows"),
        )
    )
    stage_count_exprs = {
        "population_distinct": "distinct_rows",
        "population_keyed": "keyed_rows",
        "countries_keyed": "directory_rows",
        "unmatched": "if(directory_rows IS NULL, keyed_rows, 0)",
        "silver": "keyed_rows * coalesce(directory_rows, 1)",
    }
    stage_counts_df = (
        census_counts_df.join(
            _count_directory_rows_per_code(directory_df), "cca3", "full"
        )
        .selectExpr(
            *(
                f"coalesce(sum({expr}), 0) AS {stage}"
                for stage, expr in stage_count_exprs.items()
            )
        )
        .unpivot([], list(stage_count_exprs), "stage", "row_count")
    )
    return count_rows_per_frame(
        "stage", population_raw=census_df, countries_raw=directory_df
    ).unionByName(stage_counts_df)


def find_code_conflicts(census_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Find country codes with multiple silver rows and the resulting population overcount."""
    census_stats_df = (
        layers.clean_census(census_df)
        .groupBy("cca3")
        .agg(
            F.expr("count(*) AS census_rows"),
            F.expr("sum(population_2022) AS summed"),
            F.expr("max(population_2022) AS largest"),
        )
    )
    return (
        enrich(census_stats_df, _count_directory_rows_per_code(directory_df), ["cca3"])
        .selectExpr("*", "coalesce(directory_rows, 1) AS fan_out")
        .filter("census_rows * fan_out > 1")
        .selectExpr(
            "cca3",
            "census_rows",
            "coalesce(directory_rows, 0) AS directory_rows",
            "census_rows * fan_out AS silver_rows",
            "summed * fan_out AS reported_population",
            "summed * fan_out - largest AS excess_population",
        )
    )


def resolve_identity_groups(census_df: DataFrame) -> DataFrame:
    """Group distinct (code, name) pairs that are transitively linked by a shared code or name."""
    listings_df = materialize(
        census_df.selectExpr("trim(cca3) AS cca3", "trim(country_territory) AS country")
        .filter("cca3 != '' AND country != ''")
        .distinct()
    )
    # Link each code to the smallest code with the same name to avoid generating all pairwise edges.
    edges_df = with_group_totals(
        listings_df, ["country"], F.expr("min(cca3) AS namesake")
    )
    components_df = connected_components(edges_df.select("cca3", "namesake"))
    grouped_df = enrich(listings_df, components_df, {"cca3": "node"}).selectExpr(
        "cca3", "country", "coalesce(component, cca3) AS group_code"
    )
    return with_group_totals(
        grouped_df, ["group_code"], F.expr("count(*) AS group_size")
    )
