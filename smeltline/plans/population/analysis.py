"""Population analyses that are not part of the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.operators.aggregates import with_group_totals
from smeltline.operators.columns import trim_strings
from smeltline.operators.joins import enrich
from smeltline.sources.datasets import CENSUS_YEARS

_HAS_REQUIRED_KEYS = "cca3 IS NOT NULL AND country_territory IS NOT NULL"


def compute_region_rollup(territories_df: DataFrame) -> DataFrame:
    """Roll up totals by region, continent and world, with ``level`` identifying the grain.

    Density is total population over total area, for territories with a known population and a
    positive area.
    """
    has_density_inputs = "population_2022 IS NOT NULL AND area_km2 > 0"
    return (
        territories_df.rollup("continent", "region")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'region', 1, 'continent', 'world') AS level"
            ),
            F.expr("count(*) AS territory_count"),
            F.expr("sum(population_2022) AS population"),
            F.expr("sum(area_km2) AS area_km2"),
            F.expr(
                f"sum(population_2022) FILTER (WHERE {has_density_inputs})"
                f" / sum(area_km2) FILTER (WHERE {has_density_inputs}) AS density_km2"
            ),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def compute_census_trend(census_df: DataFrame) -> DataFrame:
    """Compute population, world share and annual growth factor per continent and census year.

    Growth uses only territories counted in both censuses, so missing data does not appear as decline.
    """
    years = sorted(CENSUS_YEARS)
    stack_rows = [f"{years[0]}, population_{years[0]}, NULL, NULL"] + [
        f"{year}, population_{year}, population_{previous_year}, {year - previous_year}"
        for previous_year, year in zip(years, years[1:])
    ]
    totals_df = (
        trim_strings(census_df.filter(_HAS_REQUIRED_KEYS).drop("source_rank"))
        .distinct()
        .selectExpr(
            "continent",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (census_year, people, earlier, years)",
        )
        .groupBy("continent", "census_year", "years")
        .agg(
            F.expr("count(people) AS territory_count"),
            F.expr("sum(people) AS population"),
            F.expr("sum(people) FILTER (WHERE earlier IS NOT NULL) AS paired_now"),
            F.expr("sum(earlier) FILTER (WHERE people IS NOT NULL) AS paired_before"),
        )
    )
    world_population = F.expr("sum(population) AS world")
    return with_group_totals(totals_df, ["census_year"], world_population).selectExpr(
        "continent",
        "census_year",
        "territory_count",
        "population",
        "try_divide(population, world) AS world_share",
        "if(paired_now > 0 AND paired_before > 0,"
        " pow(paired_now / paired_before, 1 / years), NULL) AS yearly_factor",
    )


def summarize_currency_usage(
    census_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Total territories and population per currency. A territory counts fully toward each it lists."""
    population_df = (
        census_df.filter(_HAS_REQUIRED_KEYS)
        .groupBy(F.expr("trim(cca3) AS code"))
        .agg(F.expr("max(population_2022) AS people"))
    )
    currency_usage_df = (
        directory_df.selectExpr(
            "alpha3code AS code", "posexplode(currencies.code) (i, currency_code)"
        )
        .filter("code IS NOT NULL AND currency_code IS NOT NULL")
        .groupBy("code", "currency_code")
        .agg(F.expr("min(i) = 0 AS is_main"))
    )
    return (
        enrich(currency_usage_df, population_df, ["code"], "inner")
        .groupBy("currency_code")
        .agg(
            F.expr("count(*) AS territory_count"),
            F.expr("count_if(is_main) AS main_count"),
            F.expr("sum(people) AS population"),
        )
    )
