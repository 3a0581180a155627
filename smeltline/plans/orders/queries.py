"""Order file jobs and audits that run against a dataset directory."""

import dataclasses
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.operators import csv_records
from smeltline.operators.aggregates import union_all
from smeltline.operators.columns import conform_to_schema
from smeltline.plans.orders import audits, bronze, compaction, export, silver
from smeltline.schemas import columns, select_fields
from smeltline.scratch import (
    Workspace,
    materialize,
    staging_folder,
    create_scratch_folder,
)
from smeltline.sources import readers
from smeltline.sources.datasets import landed, load, load_stream
from smeltline.sources.landing import land_files
from smeltline.sources.tables import read_table
from smeltline.streaming import replay
from smeltline.streaming.batch_tables import BATCH
from smeltline.streaming.csv_ingest import LINEAGE, CsvIngestion, IngestRun
from smeltline.streaming.runner import AVAILABLE_NOW, stop_when_caught_up

_BRONZE_LINE_SCHEMA = columns(
    bronze.KNOWN_SCHEMA,
    select_fields(LINEAGE, "_ingest_timestamp", "_source_file", "_source_path"),
)


def _create_scratch_ingestion(spark: SparkSession, landing_dir: str) -> CsvIngestion:
    """Configure ingestion from a landing folder into a new scratch workspace."""
    workspace = Workspace.create(spark)
    return bronze.create_order_ingestion(
        spark, landing_dir, workspace.namespace, workspace.path("checkpoint")
    )


def ingest_in_single_run(
    spark: SparkSession, data_dir: str, trigger: str = AVAILABLE_NOW, **overrides
) -> CsvIngestion:
    """Land and ingest all order files in one run, applying any ``CsvIngestion`` field overrides."""
    with landed(spark, data_dir, "order_files") as landing_dir:
        ingestion = dataclasses.replace(
            _create_scratch_ingestion(spark, landing_dir), **overrides
        )
        stop_when_caught_up(ingestion.run(trigger).query)
    return ingestion


def ingest_in_stages(
    spark: SparkSession, data_dir: str, interrupt: bool = False
) -> tuple[CsvIngestion, list[IngestRun]]:
    """Replay the order files in arrival order, running the ingestion after each delivery."""
    files = load(spark, data_dir, "order_files")
    with staging_folder(spark) as landing_dir:
        ingestion = _create_scratch_ingestion(spark, landing_dir)
        land_batch = partial(land_files, folder=landing_dir)
        ingestion.define_stream()
        return ingestion, replay.replay_archive(
            files, "landed_at", land_batch, ingestion.run, interrupt
        )


def _get_run_number(runs: list[IngestRun]) -> Column:
    return replay.get_run_number(BATCH, [run.query for run in runs])


def orders_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all order lines to CSV and read them back with their file paths.

    The sorted lines are split evenly across 1,000 files, 100 per batch folder, to balance the load
    on consumers. Each record includes its batch id, source name and export timestamp.
    """
    export_dir = create_scratch_folder(spark)
    export.export_batches(load(spark, data_dir, "order_details"), export_dir)
    lines = readers.read_csv(spark, export_dir, export.EXPORTED_LINE_SCHEMA)
    return readers.with_file_lineage(lines, export_dir, path_column="file_path")


def orders_file_bronze(
    spark: SparkSession, data_dir: str, trigger: str = AVAILABLE_NOW
) -> DataFrame:
    """Ingest all landed order files and return the bronze table.

    Each record becomes one row with source file lineage. Fields are matched by header name, so
    files may reorder, omit or add columns. Nothing is deduplicated at this layer.
    """
    return conform_to_schema(
        read_table(spark, ingest_in_single_run(spark, data_dir, trigger).table),
        _BRONZE_LINE_SCHEMA,
    )


def orders_export_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job and summarize the bronze table by source file.

    The job exports the lines, lands the files and ingests them. Use the row counts and id ranges to
    verify that every file was fully ingested.
    """
    workspace = Workspace.create(spark)
    orders = load(spark, data_dir, "order_details")
    with staging_folder(spark) as staging_dir, staging_folder(spark) as landing_dir:
        bronze_df = bronze.run_order_batch_job(
            orders,
            staging_dir,
            landing_dir,
            workspace.namespace,
            workspace.path("checkpoint"),
        )
    return (
        conform_to_schema(bronze_df, _BRONZE_LINE_SCHEMA)
        .groupBy("_source_file", "batch_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(item_id IS NULL) AS rows_without_item"),
            F.expr("min(order_details_id) AS first_id"),
            F.expr("max(order_details_id) AS last_id"),
        )
    )


def orders_extract_and_ingest(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Land and ingest each scenario's extract in sequence and return the bronze rows.

    This tests ingestion using real order lines with offset ids: first with the existing schema,
    then with a new ``discount_code`` column that requires schema evolution.
    """
    orders = load(spark, data_dir, "order_details")
    scenario_col = F.lit(None)
    with staging_folder(spark) as landing_dir:
        ingestion = _create_scratch_ingestion(spark, landing_dir)
        for name in export.SCENARIOS:
            path = export.land_extract(orders, landing_dir, name, seed)
            ingestion.run()
            scenario_col = F.when(F.col("_source_path") == path, name).otherwise(
                scenario_col
            )
    fields = silver.LINE_SCHEMA.names
    return (
        conform_to_schema(read_table(spark, ingestion.table), _BRONZE_LINE_SCHEMA)
        .withColumn("scenario", scenario_col)
        .selectExpr(
            "scenario",
            f"row_number() OVER (PARTITION BY scenario ORDER BY {', '.join(fields)}) AS draw_no",
            *fields,
        )
    )


def orders_file_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery and return row counts by source file and run.

    Of the four ingestion runs, one is idle, and the third fails after writing a batch and is
    restarted. A count above the file's record count would mean that the replay duplicated rows.
    """
    ingestion, runs = ingest_in_stages(spark, data_dir, interrupt=True)
    return (
        read_table(spark, ingestion.table)
        .groupBy(
            F.col("_source_path").alias("file_path"),
            _get_run_number(runs).alias("run_no"),
        )
        .agg(F.expr("count(*) AS row_count"))
    )


def orders_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each column first appeared across four ingestion runs.

    This distinguishes empty values from columns missing in the source file, as both read as null.
    """
    ingestion, runs = ingest_in_stages(spark, data_dir)
    return audits.audit_schema_evolution(
        read_table(spark, ingestion.table), _get_run_number(runs)
    )


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows, batch count and duration for each of four ingestion runs.

    Metrics come from each run's streaming query progress, so the idle run reports zeros.
    """
    _, runs = ingest_in_stages(spark, data_dir)
    return union_all(
        run.progress().selectExpr(
            f"{run_number} AS run_no",
            "coalesce(sum(input_rows), 0) AS input_rows",
            "count_if(input_rows > 0) AS batch_count",
            "coalesce(sum(durations_ms['triggerExecution']), 0) AS duration_ms",
        )
        for run_number, run in enumerate(runs, 1)
    )


def order_files_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each file layout.

    Files with the same header share a layout. All values are scanned without sampling, so the
    result is safe to use when declaring a schema: a single ``n/a`` makes a column a string.
    """
    return csv_records.describe_layouts(load(spark, data_dir, "order_files"))


def orders_silver_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with the latest valid version of each order line.

    Later files correct earlier ones, so deduplication keeps the most recently landed version.
    Lines with a missing line id, order id or item id go to the quarantine table instead.
    """
    workspace = Workspace.create(spark)
    lines = silver.parse_archive_lines(load_stream(spark, data_dir, "order_files"))
    silver.build_silver_lines(lines, workspace.namespace, workspace.path("checkpoint"))
    return read_table(spark, workspace.table(silver.SILVER_TABLE)).drop("landed_at")


def order_files_rollback(
    spark: SparkSession, data_dir: str, file_name: str = export.EXTRACT_FILE
) -> DataFrame:
    """Roll back all files named ``file_name`` and report the outcome for each silver order line.

    A line from one of these files is ``restored`` to its latest version in the remaining files, or
    ``removed`` if there is none. Other lines are ``kept``, though they may have fewer duplicates.
    """

    def matches_file_name(path: Column) -> Column:
        # endswith can be pushed down to Parquet, which skips row groups with no matching path.
        return path.endswith(file_name) & (
            F.substring_index(path, "/", -1) == file_name
        )

    ingestion = ingest_in_single_run(
        spark, data_dir, arrivals=load(spark, data_dir, "order_files")
    )
    workspace = Workspace.create(spark)
    table = workspace.table(silver.SILVER_TABLE)
    silver.refine_bronze(ingestion, workspace.namespace)
    original_lines = read_table(spark, table).select("order_details_id", "file_path")
    affected_lines = materialize(
        original_lines.filter(matches_file_name(F.col("file_path")))
    )
    silver.withdraw_files(ingestion, workspace.namespace, matches_file_name)
    return silver.build_rollback_report(affected_lines, read_table(spark, table))


def stream_daily_totals_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily line counts and list price totals as late files and corrections arrive.

    Only the latest version of each line is counted. If a correction changes a line's date, its
    contribution moves to the new date.
    """
    workspace = Workspace.create(spark)
    menu = load(spark, data_dir, "menu_items")
    table = workspace.table(silver.DAILY_TOTALS_TABLE)
    replay.replay(
        lambda files: silver.maintain_daily_totals(
            silver.parse_archive_lines(files), menu, table, workspace.path("checkpoint")
        ),
        [load(spark, data_dir, "order_files")],
        arrival="landed_at",
    )
    return read_table(spark, table)


def orders_bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all order files into one table and return row and file counts per date.

    Queries that filter by date then read one file instead of thousands. No rows are dropped, and
    those without a timestamp go to the null date partition.
    """
    table = Workspace.create(spark).table("bronze_orders_by_date")
    files = load(spark, data_dir, "order_files")
    return compaction.summarize_date_partitions(
        compaction.compact_by_date(files, table)
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order file's header, record count, ragged record count and duplicate status.

    A ragged record has more or fewer fields than its header. ``duplicate_of`` is the path of the
    earliest landed file with the same content.
    """
    return audits.audit_files(load(spark, data_dir, "order_files"))


def order_files_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed files with the source table and return the mismatched line ids.

    ``status`` is ``missing`` if the id is only in the source, ``unexpected`` if it is only in the
    files, ``changed`` if its order or item differs, and ``miscounted`` if only row counts differ.
    """
    return audits.reconcile_files(
        load(spark, data_dir, "order_details"), load(spark, data_dir, "order_files")
    )
