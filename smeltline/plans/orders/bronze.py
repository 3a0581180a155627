"""Ingest landed order files into the bronze table."""

from pyspark.sql import DataFrame, SparkSession

from smeltline.plans.orders.export import (
    EXPORTED_LINE_SCHEMA,
    export_batches,
    land_export,
)
from smeltline.schemas import STRING, columns, get_field_types
from smeltline.sources import tables
from smeltline.streaming.csv_ingest import CsvIngestion

BRONZE_TABLE = "bronze_orders"

# Known order file columns. Types for any other columns are inferred from their values.
KNOWN_SCHEMA = columns(EXPORTED_LINE_SCHEMA, discount_code=STRING)


def create_order_ingestion(
    spark: SparkSession,
    landing_dir: str,
    namespace: str,
    checkpoint: str,
    folder: str | None = None,
) -> CsvIngestion:
    """Configure ingestion into ``bronze_orders``, stored in ``folder`` or its default location."""
    tables.ensure_schema(spark, namespace)
    table = f"{namespace}.{BRONZE_TABLE}"
    folder = folder or tables.get_default_location(spark, table)
    return CsvIngestion(
        spark, landing_dir, folder, table, checkpoint, get_field_types(KNOWN_SCHEMA)
    )


def run_order_batch_job(
    orders: DataFrame,
    staging_dir: str,
    landing_dir: str,
    namespace: str,
    checkpoint: str,
) -> DataFrame:
    """Export the order lines, land and ingest the files, and return the registered bronze table.

    Landing starts only once the export is complete, and no path is landed or ingested twice.
    If the lines have changed since they were landed, the job raises to prevent silent data loss.
    """
    spark = orders.sparkSession
    export_batches(orders, staging_dir)
    land_export(spark, staging_dir, landing_dir)
    ingestion = create_order_ingestion(spark, landing_dir, namespace, checkpoint)
    ingestion.run()
    return tables.read_table(spark, ingestion.table)
