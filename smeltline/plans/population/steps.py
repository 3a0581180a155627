"""Individual steps of the population job and dashboard, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.operators.aggregates import (
    arg_max,
    count_rows_per_frame,
    with_group_totals,
)
from smeltline.operators.columns import trim_strings, with_first_field
from smeltline.operators.joins import enrich
from smeltline.operators.ranking import nulls_last, with_rank
from smeltline.plans.population import layers, reports
from smeltline.plans.population.queries import (
    population_gold,
    load_raw_inputs,
    load_territories,
)
from smeltline.scratch import Workspace
from smeltline.sources import readers, tables
from smeltline.sources.datasets import CENSUS_ROW, extract_to_landing, load


def _load_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "population_rows")


def _write_census_table(spark: SparkSession, data_dir: str) -> str:
    table = Workspace.create(spark).table(layers.CENSUS_TABLE)
    tables.overwrite_table(_load_census(spark, data_dir), table)
    return table


def landed_census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed census CSV files, applying the declared schema by column position."""
    return readers.read_csv(
        spark, extract_to_landing(spark, data_dir, "population_files"), CENSUS_ROW
    )


def landed_directory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed JSON responses and count the currencies in each record."""
    landing_dir = extract_to_landing(spark, data_dir, "country_files")
    records, _ = readers.read_json_arrays(spark, landing_dir, layers.RESPONSE_SCHEMA)
    return layers.parse_directory_records(records).selectExpr(
        "* EXCEPT (currencies)", "array_size(currencies) AS currency_count"
    )


def census_by_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw census to a table and read it back by its qualified name."""
    return tables.read_table(spark, _write_census_table(spark, data_dir))


def preview_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows from the raw census table."""
    return tables.preview_table(spark, _write_census_table(spark, data_dir))


def census_cleaned_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw census table's data and schema with the cleaned census and return it."""
    table = _write_census_table(spark, data_dir)
    return tables.overwrite_table(
        layers.clean_census(tables.read_table(spark, table)), table
    )


def current_census_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the census columns used by the cleaning step."""
    return layers.select_current_metrics(_load_census(spark, data_dir))


def census_with_reporting_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw census columns to the names used in reports."""
    return _load_census(spark, data_dir).withColumnsRenamed(layers.REPORTING_NAMES)


def trimmed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from every string column of the raw census."""
    return trim_strings(_load_census(spark, data_dir))


def census_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the census rows after trimming."""
    return layers.distinct_census(_load_census(spark, data_dir))


def keyed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw census rows with a null country code or name."""
    return _load_census(spark, data_dir).dropna(subset=["cca3", "country_territory"])


def shrinking_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return census rows whose population or growth rate shows a decline.

    Only rows with a country code and a population change since 2020 are included.
    """
    return _load_census(spark, data_dir).filter(
        "cca3 IS NOT NULL AND population_2022 != population_2020"
        " AND (population_2022 < population_2020 OR growth_rate < 1 OR population_2022 = 0)"
    )


def main_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country code and first currency code of each directory record."""
    records = load(spark, data_dir, "country_records")
    with_currency = with_first_field(records, "currencies", "code", "currency_code")
    return with_currency.select("alpha3code", "currency_code")


def raw_census_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw inputs to show the key mismatches and duplicates that cleaning removes."""
    census, records = load_raw_inputs(spark, data_dir)
    return enrich(
        census.select("cca3", "country_territory"),
        records.select("alpha3code", "region"),
        {"cca3": "alpha3code"},
    )


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw input."""
    census, records = load_raw_inputs(spark, data_dir)
    return count_rows_per_frame(
        "dataset", population_rows=census, country_records=records
    )


def territories_of_continent(
    spark: SparkSession, data_dir: str, continent_filter: str = "Borlune"
) -> DataFrame:
    """Return the cleaned territories that match ``continent_filter``."""
    return reports.select_continent(load_territories(spark, data_dir), continent_filter)


def continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population and country count per continent, including the null group."""
    return (
        load_territories(spark, data_dir)
        .groupBy("continent")
        .agg(*layers.build_continent_aggregates())
    )


def territories_with_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the region's total population to each territory, or null if its region is null."""
    territories = load_territories(spark, data_dir).select(
        "region", "cca3", "country", "population_2022"
    )
    return with_group_totals(
        territories, ["region"], F.expr("sum(population_2022) region_population")
    )


def totals_carried_by_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct continent totals denormalised into the gold table."""
    total_columns = [
        "continent",
        "continent_total_population",
        "continent_num_countries",
    ]
    return population_gold(spark, data_dir).select(*total_columns).distinct()


def world_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global KPIs as a single row."""
    return reports.kpis(load_territories(spark, data_dir))


def most_populous_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of each region's most populous territory."""
    most_populous = arg_max("country", "population_2022").alias("most_populous_country")
    return load_territories(spark, data_dir).groupBy("region").agg(most_populous)


def distinct_names_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct territory names per continent."""
    country_count = F.expr("count(DISTINCT country) AS country_count")
    return load_territories(spark, data_dir).groupBy("continent").agg(country_count)


def growing_territories_per_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and growing territories for each dashboard selection."""
    return reports.compute_facet_counts(
        load_territories(spark, data_dir), F.col("growth_rate") > 1
    )


def census_ranked_afresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the raw census by descending population, keeping the source rank for comparison."""
    census = _load_census(spark, data_dir).select(
        "source_rank", "cca3", "population_2022"
    )
    sort_key = nulls_last(-F.col("population_2022").cast("bigint"))
    return with_rank(census, sort_key, "true_rank")


def ten_most_populous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the world's ten most populous territories."""
    return reports.get_top_countries(load_territories(spark, data_dir))


def continent_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``'All'`` and the distinct continents of the cleaned territories."""
    return reports.get_continent_choices(load_territories(spark, data_dir))


def raw_continent_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drop-down options from the raw census, with ``'All'`` first."""
    return reports.get_filter_options(_load_census(spark, data_dir))


def directory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each territory by the completeness of its directory fields."""
    return load_territories(spark, data_dir).selectExpr(
        "cca3",
        "country",
        """CASE
            WHEN coalesce(capital, currency_code, region) IS NULL THEN 'none'
            WHEN capital IS NULL OR currency_code IS NULL OR region IS NULL THEN 'partial'
            ELSE 'full'
        END AS coverage""",
    )
