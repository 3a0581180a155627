"""One-time setup of the namespaces and tables populated by the menu and message jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.operators.aggregates import union_all
from smeltline.schemas import BIGINT, INT, STRING, TIMESTAMP, columns
from smeltline.sources import tables
from smeltline.sources.datasets import MENU_ITEM

MENU_TABLE = "brz_menu_items"
RAW_EVENTS_TABLE = "brz_order_details"

BRONZE_TABLES = {
    MENU_TABLE: columns(MENU_ITEM, _source_file=STRING, _ingestion_timestamp=TIMESTAMP),
    RAW_EVENTS_TABLE: columns(
        raw_json=STRING,
        topic=STRING,
        partition=INT,
        offset=BIGINT,
        timestamp=TIMESTAMP,
        _ingestion_timestamp=TIMESTAMP,
    ),
}


def create_layers(
    spark: SparkSession, bronze: str, silver: str, storage_root: str | None = None
) -> None:
    """Create the bronze and silver namespaces, under ``storage_root`` if given, and bronze tables.

    Idempotent: existing objects are left unchanged, so this is safe to run before every job.
    """
    for namespace in (bronze, silver):
        tables.ensure_schema(
            spark, namespace, f"{storage_root}/{namespace}" if storage_root else None
        )
    for table_name, schema in BRONZE_TABLES.items():
        tables.ensure_table(spark, f"{bronze}.{table_name}", schema)


def describe_bronze_tables(spark: SparkSession, bronze: str) -> DataFrame:
    """Return one row per bronze table column, with its data type and the table's row count."""

    def describe_table(table_name: str) -> DataFrame:
        df = tables.read_table(spark, f"{bronze}.{table_name}")
        names_and_types = F.lit([list(pair) for pair in df.dtypes])
        return (
            df.agg(F.expr("count(*) AS row_count"))
            .select(
                F.lit(table_name).alias("table_name"),
                "row_count",
                F.posexplode(names_and_types),
            )
            .selectExpr(
                "table_name",
                "pos + 1 AS position",
                "col[0] AS column_name",
                "col[1] AS data_type",
                "row_count",
            )
        )

    return union_all(map(describe_table, BRONZE_TABLES))
