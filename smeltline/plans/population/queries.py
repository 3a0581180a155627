"""Entry points that run the population jobs and reports against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.operators.aggregates import count_rows_per_frame
from smeltline.plans.population import analysis, audits, layers, reports, segments
from smeltline.scratch import Workspace, materialize
from smeltline.sources.datasets import landed, load
from smeltline.sources.tables import read_table

# Filter selections covering all continents, a single continent and a value with no matches.
SELECTIONS = (reports.ALL, "Borlune", "Nowhere")


def load_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw census and country directory datasets."""
    return load(spark, data_dir, "population_rows"), load(
        spark, data_dir, "country_records"
    )


def load_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned territories with capital, main currency and region, without writing a table."""
    return layers.silver(*load_raw_inputs(spark, data_dir))


def population_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into the bronze census table and return it.

    Header names vary by publisher, so columns are mapped by position. Values that cannot be parsed
    as their numeric type become null; the record itself is always kept.
    """
    workspace = Workspace.create(spark)
    with landed(spark, data_dir, "population_files") as census_folder:
        layers.load_census(spark, census_folder, workspace.namespace)
    return read_table(spark, workspace.table(layers.CENSUS_TABLE))


def countries_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSON responses into the bronze country table and return its parsed records.

    Each object in a response becomes a row. Truncated downloads and error pages produce no rows and
    are recorded in the rejected files table.
    """
    workspace = Workspace.create(spark)
    with landed(spark, data_dir, "country_files") as directory_folder:
        layers.load_directory(spark, directory_folder, workspace.namespace)
    return layers.parse_directory_records(
        read_table(spark, workspace.table(layers.DIRECTORY_TABLE))
    )


def bronze_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources and return the row count of each bronze table."""
    workspace = Workspace.create(spark)
    with landed(spark, data_dir, "population_files") as census_folder:
        layers.load_census(spark, census_folder, workspace.namespace)
    with landed(spark, data_dir, "country_files") as directory_folder:
        layers.load_directory(spark, directory_folder, workspace.namespace)
    table_names = (
        layers.CENSUS_TABLE,
        layers.DIRECTORY_TABLE,
        layers.REJECTED_FILES_TABLE,
    )
    return count_rows_per_frame(
        "table_name",
        **{name: read_table(spark, workspace.table(name)) for name in table_names},
    )


def population_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table.

    Census rows are trimmed, deduplicated and required to have a code and a name. Capital, main
    currency and region come from the directory and are null for unmatched codes.
    """
    return layers.build_silver(
        *load_raw_inputs(spark, data_dir), Workspace.create(spark).namespace
    )


def population_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of territories with their continent totals.

    Totals are denormalized onto each row so the dashboard can filter without reaggregating. They
    are computed over rows, so a territory with two distinct directory entries is counted twice.
    """
    workspace = Workspace.create(spark)
    layers.build_silver(*load_raw_inputs(spark, data_dir), workspace.namespace)
    return layers.build_gold(spark, workspace.namespace)


def population_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job end to end on the landed files and return the gold table.

    Every table is overwritten, so the job is idempotent.
    """
    namespace = Workspace.create(spark).namespace
    with (
        landed(spark, data_dir, "population_files") as census_folder,
        landed(spark, data_dir, "country_files") as directory_folder,
    ):
        return layers.run_population_job(
            spark, census_folder, directory_folder, namespace
        )


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for the world and for each continent.

    Returns one row per selection with total population, most populous territory, mean density and
    distinct name count. ``continent`` is the last of the selection's continents in sort order.
    """
    return reports.compute_kpis_per_selection(load_territories(spark, data_dir))


def report_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four counters across all territories."""
    return reports.compute_counters(load_territories(spark, data_dir))


def report_country_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all territories by descending population.

    Ties share a ``position``, and null populations sort last.
    """
    return reports.country_detail(materialize(load_territories(spark, data_dir)))


def report_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population and country count per continent.

    Territories without a continent appear as a single row of nulls, as they have no totals in gold.
    """
    return reports.by_continent(load_territories(spark, data_dir))


def report_countries_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country count per continent for the dashboard's pie chart."""
    return reports.countries_per_continent(load_territories(spark, data_dir))


def report_population_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population per continent for the dashboard's bar chart."""
    return reports.population_by_continent(load_territories(spark, data_dir))


def report_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most populous territories worldwide and per continent.

    Ties are broken by name, continent, capital and region, so the result is deterministic.
    """
    return reports.get_top_countries_per_selection(load_territories(spark, data_dir))


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's continent filter options.

    ``'All'`` has position 1, followed by the continents of the cleaned census in sort order.
    """
    return reports.get_filter_options(
        layers.clean_census(load(spark, data_dir, "population_rows"))
    )


def report_population_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population per country name for the dashboard's map.

    The map looks up territories by name, so territories sharing a name are summed into one row.
    """
    return reports.population_by_country(load_territories(spark, data_dir))


def report_dashboard_refresh(
    spark: SparkSession, data_dir: str, selections: tuple[str, ...] = SELECTIONS
) -> DataFrame:
    """Return counter, pie chart and bar chart data for each selection.

    A selection with no matching territories still returns its four counters, so widgets are cleared
    instead of showing stale values.
    """
    return reports.dashboard(load_territories(spark, data_dir), selections)


def report_datasets_from_gold(
    spark: SparkSession, data_dir: str, selections: tuple[str, ...] = SELECTIONS
) -> DataFrame:
    """Serve every dashboard dataset for each selection from the stored gold table.

    Raw data is cleaned once; after that, each selection reads only gold. Columns that do not apply
    to a dataset are null.
    """
    workspace = Workspace.create(spark)
    layers.build_silver(*load_raw_inputs(spark, data_dir), workspace.namespace)
    layers.build_gold(spark, workspace.namespace)
    return reports.serve_all_datasets(
        spark, workspace.table(layers.GOLD_TABLE), selections
    )


def report_facet_counts(
    spark: SparkSession,
    data_dir: str,
    other_filter: str = "population_2022 >= 1000000 AND currency_code IS NOT NULL",
) -> DataFrame:
    """Count the territories matching ``other_filter`` for each continent filter option.

    The dashboard shows these counts beside the options so users can avoid empty selections.
    """
    return reports.compute_facet_counts(
        load_territories(spark, data_dir), F.expr(other_filter)
    )


def population_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage from raw data to silver.

    The counts show rows dropped by deduplication and null key filtering, territories with no
    directory match, and rows added by duplicate directory codes.
    """
    return audits.count_rows_per_stage(*load_raw_inputs(spark, data_dir))


def population_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate country codes that inflate the reported population.

    A code has multiple silver rows when the census or directory has conflicting records for it.
    ``excess_population`` is the total population of those rows minus the largest value.
    """
    return audits.find_code_conflicts(*load_raw_inputs(spark, data_dir))


def population_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population, area and density by region, continent and world.

    Unlike the dashboard's simple mean, density is area-weighted: total population over total area.
    """
    return analysis.compute_region_rollup(load_territories(spark, data_dir))


def population_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continent's population trend across census years.

    Returns one row per continent and year, with its share of world population and its average
    annual growth factor since the previous census.
    """
    return analysis.compute_census_trend(load(spark, data_dir, "population_rows"))


def population_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the territory count and population per currency.

    Every currency listed in the directory is included, not just the first. ``main_count`` is the
    number of territories that list the currency first.
    """
    return analysis.summarize_currency_usage(*load_raw_inputs(spark, data_dir))


def territory_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group census listings that are transitively linked by a shared code or name.

    A territory that was renamed and later recoded has listings that are connected only through an
    intermediate one. Each group is identified by its smallest code.
    """
    return audits.resolve_identity_groups(load(spark, data_dir, "population_rows"))


def territory_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group territories into four segments by size, density and growth.

    Returns one row per code with positive values for all three. Segment 1 has the most territories.
    """
    return segments.segment_territories(load(spark, data_dir, "population_rows"))
