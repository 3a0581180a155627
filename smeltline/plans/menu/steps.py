"""Individual steps of the menu job, for inspecting intermediate results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltline.operators import history
from smeltline.operators.columns import with_ingest_time
from smeltline.operators.joins import anti_join
from smeltline.plans.menu import audits, layers
from smeltline.plans.menu.queries import (
    MERGE_TIME,
    read_menu_loads,
    read_stored_versions,
)
from smeltline.plans.setup import MENU_TABLE, create_layers
from smeltline.scratch import Workspace
from smeltline.sources import readers, tables
from smeltline.sources.datasets import MENU_ITEM, extract_to_landing, load


def _write_lookup_menu(spark: SparkSession, data_dir: str, workspace: Workspace) -> str:
    table = workspace.table("menu_items")
    tables.overwrite_table(load(spark, data_dir, "menu_items"), table)
    return table


def landed_items_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed menu records with the relative path and name of each source file."""
    landing_dir = extract_to_landing(spark, data_dir, "menu_files")
    records = readers.read_csv(spark, landing_dir, MENU_ITEM)
    return readers.with_file_lineage(
        records, landing_dir, "_source_path", "_source_file"
    )


def snapshot_at_given_time(
    spark: SparkSession, data_dir: str, loaded_at: datetime = MERGE_TIME
) -> DataFrame:
    """Create the bronze table and load the landed files with ingestion time ``loaded_at``."""
    workspace = Workspace.create(spark)
    landing_dir = extract_to_landing(spark, data_dir, "menu_files")
    create_layers(spark, workspace.namespace, workspace.namespace)
    return layers.load_menu_files(
        spark, landing_dir, workspace.table(MENU_TABLE), loaded_at
    )


def menu_with_load_time(
    spark: SparkSession, data_dir: str, loaded_at: datetime = MERGE_TIME
) -> DataFrame:
    """Return the menu lookup table with a constant ingestion timestamp."""
    return with_ingest_time(
        load(spark, data_dir, "menu_items"), "_ingestion_timestamp", loaded_at
    )


def latest_menu_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded row for each item."""
    return layers.get_latest_updates(read_menu_loads(spark, data_dir))


def latest_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's price range with SQL over the temp view ``latest_menu_rows``."""
    latest_menu_rows(spark, data_dir).createOrReplaceTempView("latest_menu_rows")
    return spark.sql("""
        SELECT category, count(*) AS items, min(price) AS lowest_price, max(price) AS highest_price
        FROM latest_menu_rows
        GROUP BY category""")


def unmerged_menu_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows that do not match a current version on item id and price."""
    return audits.find_unmerged_updates(
        read_menu_loads(spark, data_dir), read_stored_versions(spark, data_dir)
    )


def history_after_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close repriced versions and insert new items, without adding replacement versions."""
    versions = read_stored_versions(spark, data_dir)
    updates = latest_menu_rows(spark, data_dir)
    return history.close_or_insert(versions, updates, layers.MENU_DIMENSION, MERGE_TIME)


def history_after_renaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with only the item names of current versions updated."""
    updates = latest_menu_rows(spark, data_dir)
    return history.update_current(
        read_stored_versions(spark, data_dir), updates, layers.MENU_DIMENSION, "renamed"
    )


def history_after_merging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the history after the next SCD merge without writing it."""
    updates = latest_menu_rows(spark, data_dir)
    return history.apply_scd(
        read_stored_versions(spark, data_dir),
        updates,
        layers.MENU_DIMENSION,
        MERGE_TIME,
    )


def history_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored versions sorted by item, then by time."""
    return layers.sort_history(read_stored_versions(spark, data_dir))


def lookup_menu_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the lookup table with the latest menu rows and return it."""
    table = _write_lookup_menu(spark, data_dir, Workspace.create(spark))
    return tables.overwrite_table(
        latest_menu_rows(spark, data_dir).select(*MENU_ITEM.names), table
    )


def lookup_menu_widened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the lookup table with the current versions, merging the two schemas."""
    table = _write_lookup_menu(spark, data_dir, Workspace.create(spark))
    current_versions = read_stored_versions(spark, data_dir).filter("is_current")
    return tables.overwrite_table(current_versions, table, schema="merge")


def lookup_menu_with_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append loaded items that are missing from the lookup table and return the table."""
    table = _write_lookup_menu(spark, data_dir, Workspace.create(spark))
    latest = latest_menu_rows(spark, data_dir).select(*MENU_ITEM.names)
    new_items = anti_join(
        latest, tables.read_table(spark, table), layers.MENU_DIMENSION.keys
    )
    tables.append_table(new_items, table)
    return tables.read_table(spark, table)


def lookup_menu_in_new_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table through a new namespace created at the same storage location."""
    workspace = Workspace.create(spark)
    _write_lookup_menu(spark, data_dir, workspace)
    namespace = f"{workspace.namespace}_restored"
    tables.ensure_schema(spark, namespace, workspace.path("tables"))
    return tables.read_table(spark, f"{namespace}.menu_items")


def first_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history produced by the initial merge, when the table does not exist yet."""
    table = Workspace.create(spark).table(layers.HISTORY_TABLE)
    return layers.merge_into_history(
        read_menu_loads(spark, data_dir), table, MERGE_TIME
    )
