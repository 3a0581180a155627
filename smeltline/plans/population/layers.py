"""Build the population job's bronze, silver and gold layers from landed files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.operators.columns import trim_strings, with_first_field
from smeltline.operators.joins import broadcast_if_small, enrich
from smeltline.schemas import STRING, columns
from smeltline.session import small_file_settings, run_concurrently
from smeltline.sources import readers, tables
from smeltline.sources.datasets import CENSUS_ROW, CURRENCIES

logger = logging.getLogger(__name__)

CENSUS_TABLE = "brz_world_population"
DIRECTORY_TABLE = "brz_countries_api"
REJECTED_FILES_TABLE = "brz_countries_rejected_files"
SILVER_TABLE = "slv_population"
GOLD_TABLE = "gld_population"

# Directory response fields required by downstream layers. Any other fields are stored as is.
RESPONSE_SCHEMA = columns(
    alpha3Code=STRING, name=STRING, capital=STRING, region=STRING, currencies=CURRENCIES
)
REPORTING_NAMES = {"country_territory": "country", "density_per_km2": "density_km2"}

_CENSUS_COLUMNS = [
    "cca3",
    "country",
    "continent",
    "population_2022",
    "area_km2",
    "density_km2",
    "growth_rate",
]


def _replace(df: DataFrame, namespace: str, table: str) -> DataFrame:
    tables.ensure_schema(df.sparkSession, namespace)
    return tables.overwrite_table(df, f"{namespace}.{table}")


def load_census(spark: SparkSession, folder: str, namespace: str) -> int:
    """Overwrite the bronze census table from the CSV files in ``folder``; return its row count."""
    tables.ensure_schema(spark, namespace)
    with small_file_settings(spark):
        census = readers.read_csv(spark, folder, CENSUS_ROW)
        row_count = tables.overwrite_and_count(census, f"{namespace}.{CENSUS_TABLE}")
    logger.info("%s: loaded %d rows", CENSUS_TABLE, row_count)
    return row_count


def load_directory(spark: SparkSession, folder: str, namespace: str) -> int:
    """Overwrite the bronze country table from the JSON files in ``folder``; return its row count.

    Files that do not contain a single JSON array are recorded in the rejected files table.
    """
    tables.ensure_schema(spark, namespace)
    with small_file_settings(spark):
        directory_df, rejected_df = readers.read_json_arrays(
            spark, folder, RESPONSE_SCHEMA
        )
        rejected_count = tables.overwrite_and_count(
            rejected_df, f"{namespace}.{REJECTED_FILES_TABLE}"
        )
    if rejected_count:
        logger.warning(
            "%d files are not a JSON array; see %s",
            rejected_count,
            REJECTED_FILES_TABLE,
        )
    row_count = tables.overwrite_and_count(
        directory_df, f"{namespace}.{DIRECTORY_TABLE}"
    )
    logger.info("%s: loaded %d rows", DIRECTORY_TABLE, row_count)
    return row_count


def parse_directory_records(responses_df: DataFrame) -> DataFrame:
    """Select the known fields from raw responses and rename them to match the directory schema."""
    return responses_df.selectExpr(
        "alpha3Code AS alpha3code",
        "name AS country_name",
        "capital",
        "region",
        "transform(currencies, c -> if(c IS NULL, NULL,"
        " struct(c.code AS code, c.name AS name, c.symbol AS symbol))) AS currencies",
    )


def select_current_metrics(census: DataFrame) -> DataFrame:
    """Apply reporting column names and drop the source rank and historical population columns."""
    renamed_df = census.withColumnsRenamed(REPORTING_NAMES)
    return renamed_df.select(*_CENSUS_COLUMNS, "capital", "world_population_percentage")


def distinct_census(census: DataFrame) -> DataFrame:
    """Select the current metrics, trim strings, then deduplicate."""
    return trim_strings(select_current_metrics(census)).distinct()


def clean_census(census: DataFrame) -> DataFrame:
    """Return deduplicated census rows with a non-null country code and name."""
    valid_df = distinct_census(census).where("cca3 IS NOT NULL AND country IS NOT NULL")
    return valid_df.select(*_CENSUS_COLUMNS)


def clean_directory(directory_df: DataFrame) -> DataFrame:
    """Return distinct capital, main currency and region rows per code, without normalizing values."""
    return (
        with_first_field(directory_df, "currencies", "code", "currency_code")
        .where("alpha3code IS NOT NULL")
        .select("alpha3code", "capital", "currency_code", "region")
        .distinct()
    )


def silver(census: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Enrich the cleaned census with directory details. Duplicate join keys produce multiple rows."""
    return enrich(
        clean_census(census), clean_directory(directory_df), {"cca3": "alpha3code"}
    )


def build_continent_aggregates() -> list[Column]:
    """Return the per-continent aggregate expressions for the gold table."""
    return [
        F.expr("sum(population_2022) AS continent_total_population"),
        F.expr("count(*) AS continent_num_countries"),
    ]


def gold(territories_df: DataFrame) -> DataFrame:
    """Add continent totals to silver rows. Rows without a continent get null totals."""
    totals_df = broadcast_if_small(
        territories_df.groupBy("continent").agg(*build_continent_aggregates())
    )
    enriched_df = enrich(territories_df, totals_df, ["continent"])
    return enriched_df.selectExpr("continent", "* EXCEPT (continent)")


def build_silver(
    census: DataFrame, directory_df: DataFrame, namespace: str
) -> DataFrame:
    """Overwrite and return the silver table, logging its schema and a five-row preview."""
    silver_df = _replace(silver(census, directory_df), namespace, SILVER_TABLE)
    if logger.isEnabledFor(logging.INFO):
        preview_df = tables.preview_table(
            silver_df.sparkSession, f"{namespace}.{SILVER_TABLE}"
        )
        logger.info(
            "%s:\n%s%s",
            SILVER_TABLE,
            preview_df.schema.treeString(),
            preview_df.toPandas(),
        )
    return silver_df


def build_gold(spark: SparkSession, namespace: str) -> DataFrame:
    """Overwrite the gold table from the stored silver table and return it."""
    territories_df = tables.read_table(spark, f"{namespace}.{SILVER_TABLE}")
    return _replace(gold(territories_df), namespace, GOLD_TABLE)


def run_population_job(
    spark: SparkSession, census_folder: str, directory_folder: str, namespace: str
) -> DataFrame:
    """Reload the landed files, rebuild each layer from its upstream tables and return gold."""
    tables.ensure_schema(spark, namespace)
    with small_file_settings(spark):
        run_concurrently(
            spark,
            lambda: load_census(spark, census_folder, namespace),
            lambda: load_directory(spark, directory_folder, namespace),
        )
    build_silver(
        tables.read_table(spark, f"{namespace}.{CENSUS_TABLE}"),
        parse_directory_records(
            tables.read_table(spark, f"{namespace}.{DIRECTORY_TABLE}")
        ),
        namespace,
    )
    return build_gold(spark, namespace)
