"""Compact small order files into a single table partitioned by order date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltline.functions.names import quoted
from smeltline.functions.times import utc_date
from smeltline.operators import csv_records
from smeltline.operators.joins import broadcast_if_small, enrich
from smeltline.operators.partitioning import get_parallelism
from smeltline.plans.orders.bronze import KNOWN_SCHEMA
from smeltline.schemas import STRING
from smeltline.scratch import passing_tables
from smeltline.sources import tables

ROWS_PER_FILE = 2_000_000


def _build_merged_schema(files: DataFrame) -> StructType:
    """Extend the known schema with any additional header columns, typed as strings."""
    header_names = csv_records.collect_header_names(csv_records.with_header(files))
    extra_fields = {
        name: STRING for name in header_names if name not in KNOWN_SCHEMA.names
    }
    reserved_names = [*files.columns, "order_date", "_date_rows"]
    return csv_records.add_header_fields(KNOWN_SCHEMA, extra_fields, reserved_names)


def compact_by_date(
    files: DataFrame, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Overwrite ``table`` with all order lines in a file archive, partitioned by ``order_date``.

    The files are parsed once. The number of output files and tasks per date scales with row count.
    """
    spark = files.sparkSession
    parsed = csv_records.parse_files(files, _build_merged_schema(files))
    with passing_tables(spark) as materialize:
        lines = materialize(parsed.withColumn("order_date", utc_date("ordered_at")))
        expected_count = lines.count()
        date_counts = lines.groupBy("order_date").agg(F.expr("count(*) AS _date_rows"))
        file_number = F.pmod(
            F.xxhash64(*map(quoted, lines.columns)),
            F.ceil(F.col("_date_rows") / rows_per_file),
        )
        repartitioned = (
            enrich(
                lines, broadcast_if_small(date_counts), ["order_date"], match_nulls=True
            )
            .repartition(
                max(get_parallelism(spark), expected_count // rows_per_file),
                "order_date",
                file_number,
            )
            .drop("_date_rows")
        )
        compacted = tables.overwrite_table(
            repartitioned, table, partition_by=["order_date"]
        )
    if (actual_count := compacted.count()) != expected_count:
        raise RuntimeError(
            f"{table} holds {actual_count} rows, but the files have {expected_count} lines."
        )
    return compacted


def summarize_date_partitions(table: DataFrame) -> DataFrame:
    """Count the rows, source files and data files in each date partition of a compacted table."""
    return (
        table.selectExpr("order_date", "file_path", "_metadata.file_path AS data_file")
        .groupBy("order_date", "file_path", "data_file")
        .count()
        .groupBy("order_date")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(DISTINCT file_path) AS source_files"),
            F.expr("count(DISTINCT data_file) AS data_files"),
        )
    )
