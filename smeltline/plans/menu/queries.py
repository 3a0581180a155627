"""Menu jobs and audits that run against a dataset directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltline.operators import history
from smeltline.plans.menu import audits, categories, layers
from smeltline.plans.setup import MENU_TABLE
from smeltline.scratch import Workspace
from smeltline.sources.datasets import landed, load
from smeltline.sources.tables import overwrite_table, read_table
from smeltline.streaming.replay import replay

MERGE_TIME = datetime(2025, 4, 14, 12, tzinfo=UTC)
MONTH_STARTS = tuple(datetime(2025, month, 1, 12, tzinfo=UTC) for month in (1, 2, 3, 4))


def read_menu_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the menu snapshots, renaming columns to match the bronze table."""
    return load(spark, data_dir, "menu_snapshots").withColumnsRenamed(
        {"source_file": "_source_file", "ingestion_timestamp": "_ingestion_timestamp"}
    )


def read_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing price history, renaming columns to match the history table."""
    versions = load(spark, data_dir, "menu_versions")
    return versions.withColumnRenamed("processed_timestamp", "_processed_timestamp")


def copy_history(spark: SparkSession, data_dir: str, workspace: Workspace) -> str:
    """Copy the price history into a workspace and return the table name."""
    table = workspace.table(layers.HISTORY_TABLE)
    overwrite_table(read_stored_versions(spark, data_dir), table)
    return table


def menu_bronze_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into the bronze menu table and return it.

    Fields are mapped by position to id, name, category and price. An id or price that is not a
    plain number becomes null. Each row records its source file and a shared ingestion timestamp.
    """
    table = Workspace.create(spark).table(MENU_TABLE)
    with landed(spark, data_dir, "menu_files") as landing_dir:
        return layers.load_menu_files(spark, landing_dir, table)


def menu_silver_history(
    spark: SparkSession, data_dir: str, merged_at: datetime = MERGE_TIME
) -> DataFrame:
    """Merge each item's latest row into the price history and return the result.

    A price change closes the current version and opens a new one at ``merged_at`` (SCD Type 2).
    A name change is a correction and overwrites the current version (SCD Type 1). Items missing
    from the snapshots remain active.
    """
    table = copy_history(spark, data_dir, Workspace.create(spark))
    return layers.merge_into_history(read_menu_loads(spark, data_dir), table, merged_at)


def menu_files_to_history(
    spark: SparkSession, data_dir: str, merged_at: datetime = MERGE_TIME
) -> DataFrame:
    """Run the full menu job on the landed files and return the price history.

    Items are deduplicated by keeping the row with the greatest file path, then the highest price.
    """
    bronze = Workspace.create(spark)
    silver = Workspace.create(spark)
    copy_history(spark, data_dir, silver)
    with landed(spark, data_dir, "menu_files") as landing_dir:
        return layers.run_menu_job(
            spark, landing_dir, bronze.namespace, silver.namespace, merged_at
        )


def stream_menu_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each snapshot in arrival order and return the price history.

    Unlike merging only the latest rows, this preserves prices that appear in just one snapshot.
    """
    workspace = Workspace.create(spark)
    table = copy_history(spark, data_dir, workspace)
    replay(
        lambda loads: layers.merge_menu_load_stream(
            loads, table, workspace.path("checkpoint")
        ),
        [read_menu_loads(spark, data_dir)],
        arrival="_ingestion_timestamp",
    )
    return read_table(spark, table)


def menu_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history with the latest item names applied to current versions.

    No version is opened or closed, even if the price has changed. ``renamed`` flags updated rows.
    """
    table = copy_history(spark, data_dir, Workspace.create(spark))
    return layers.correct_names(read_menu_loads(spark, data_dir), table).drop(
        "_processed_timestamp"
    )


def menu_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the next merge would insert.

    This is a dry run and writes nothing. ``reason`` is ``new``, ``returning`` or ``repriced``.
    """
    return audits.find_pending_changes(
        read_menu_loads(spark, data_dir), read_stored_versions(spark, data_dir)
    )


def menu_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rows into the menu lookup table and return the result.

    Producers only need current values, so no history is kept. ``action`` is ``inserted``,
    ``updated``, ``unchanged``, or ``kept`` for an item that is absent from all snapshots.
    """
    return layers.upsert_lookup_menu(
        load(spark, data_dir, "menu_items"),
        read_menu_loads(spark, data_dir),
        Workspace.create(spark).table("menu_items"),
    )


def menu_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price history using only the stored snapshots.

    Use this when the history is lost or unreliable. Consecutive snapshots of an item at the same
    price are collapsed into one version.
    """
    table = Workspace.create(spark).table(layers.HISTORY_TABLE)
    return layers.rebuild_history(read_menu_loads(spark, data_dir), table).select(
        "menu_item_id", "valid_from", "item_name", "price", "valid_to", "is_current"
    )


def menu_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of items added, changed or removed between consecutive snapshots.

    Consumers can apply this feed instead of reading every full snapshot. All items in the first
    snapshot are reported as added.
    """
    return audits.build_change_feed(read_menu_loads(spark, data_dir))


def menu_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose price history fails integrity checks, with counts per violation type.

    A valid item has exactly one current version, no null prices, and no gaps or overlaps between
    consecutive versions.
    """
    return audits.find_history_violations(read_stored_versions(spark, data_dir))


def menu_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the price history without gaps, overlaps or duplicates.

    Each version ends when the next starts, and adjacent versions with the same price are merged.
    """
    repaired = history.repair_history(
        read_stored_versions(spark, data_dir), layers.MENU_DIMENSION
    )
    return overwrite_table(
        repaired, Workspace.create(spark).table("slv_menu_items_repaired")
    )


def menu_point_in_time(
    spark: SparkSession, data_dir: str, instants: tuple[datetime, ...] = MONTH_STARTS
) -> DataFrame:
    """Return the menu as of each timestamp in ``instants``.

    If versions overlap, the latest by ``valid_from`` is used and ``covering_rows`` exceeds 1.
    """
    return history.get_versions_as_of(
        read_stored_versions(spark, data_dir), layers.MENU_DIMENSION, instants
    )


def menu_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for held-out and uncategorized items.

    The model uses name tokens and a price bucket as features. Items whose id is a multiple of five
    form the holdout set, and the holdout accuracy is logged.
    """
    predictions, _ = categories.predict_categories(load(spark, data_dir, "menu_items"))
    return predictions
