"""Audits of landed order files: structure, duplicates and reconciliation with the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltline.functions.csv_text import split_fields
from smeltline.operators import csv_records
from smeltline.operators.aggregates import with_group_totals
from smeltline.operators.joins import enrich
from smeltline.schemas import select_fields
from smeltline.sources.datasets import ORDER_LINE

_RECONCILIATION_SCHEMA = select_fields(
    ORDER_LINE, "order_details_id", "order_id", "item_id"
)


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's header, record count, ragged record count and any file it duplicates.

    A ragged record has a different field count than the header. Duplicates are detected by SHA-256
    digest, and the earliest landed file is treated as the original.
    """
    blocks = csv_records.split_files(files.select("file_path", "content"))
    is_ragged = F.array_size(split_fields("line")) != F.col("width")
    file_stats = (
        csv_records.explode_lines(
            blocks.withColumn("width", F.size(split_fields("header"))), keep_empty=True
        )
        .groupBy("file_path", "header")
        .agg(
            F.count("line").alias("record_count"),
            F.count_if(is_ragged).alias("ragged_records"),
        )
    )
    files_with_original = with_group_totals(
        files.selectExpr("file_path", "landed_at", "sha2(content, 256) AS digest"),
        ["digest"],
        F.expr("min(struct(landed_at, file_path)).file_path AS original"),
    )
    duplicates = files_with_original.filter("original != file_path").select(
        "file_path", "original"
    )
    return enrich(file_stats, duplicates, ["file_path"]).selectExpr(
        *file_stats.columns, "if(record_count > 0, original, NULL) AS duplicate_of"
    )


def reconcile_files(orders: DataFrame, files: DataFrame) -> DataFrame:
    """Return line ids that are missing, unexpected, changed or miscounted in the landed files."""
    landed_lines = csv_records.parse_files(
        files.select("content"), _RECONCILIATION_SCHEMA
    )
    return (
        orders.selectExpr(*_RECONCILIATION_SCHEMA.names, "true AS in_source")
        .unionByName(landed_lines.selectExpr("*", "false AS in_source"))
        .filter("order_details_id IS NOT NULL")
        .groupBy(*_RECONCILIATION_SCHEMA.names)
        .agg(
            F.expr("count_if(in_source) AS source"),
            F.expr("count_if(NOT in_source) AS landed"),
        )
        .groupBy("order_details_id")
        .agg(
            F.expr("""CASE
                WHEN sum(landed) = 0 THEN 'missing'
                WHEN sum(source) = 0 THEN 'unexpected'
                WHEN bool_or(source = 0 OR landed = 0) THEN 'changed'
                WHEN sum(source) != sum(landed) THEN 'miscounted'
            END AS status"""),
            F.expr("sum(source) AS source_rows"),
            F.expr("sum(landed) AS landed_rows"),
        )
        .filter("status IS NOT NULL")
    )


def audit_schema_evolution(bronze: DataFrame, run_number: Column) -> DataFrame:
    """Report the first run to ingest each source column, and row counts with and without it."""
    total_rows = bronze.agg(F.count("*")).scalar()
    column_names = F.array_distinct(split_fields("_source_header"))
    return (
        bronze.groupBy("_source_path", "_source_header", run_number.alias("run_no"))
        .agg(F.expr("count(*) AS records"))
        .withColumn("column_name", F.explode(column_names))
        .groupBy("column_name")
        .agg(
            F.expr("min(run_no) AS first_run"),
            F.expr("count(*) AS file_count"),
            F.expr("sum(records) AS rows_with_column"),
        )
        .withColumn("rows_without_column", total_rows - F.col("rows_with_column"))
    )
