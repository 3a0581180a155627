"""Menu job: load landed CSV files into a bronze snapshot and merge it into the price history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltline.operators import history
from smeltline.operators.aggregates import latest_per_key
from smeltline.operators.columns import with_ingest_time
from smeltline.operators.joins import enrich, semi_join, anti_join
from smeltline.operators.ranking import sort_stored_table
from smeltline.plans.setup import MENU_TABLE, create_layers
from smeltline.schemas import TIMESTAMP, columns
from smeltline.scratch import materialize
from smeltline.session import small_file_settings
from smeltline.sources import readers, tables
from smeltline.sources.datasets import MENU_ITEM, MENU_VERSION
from smeltline.streaming import runner
from smeltline.streaming.batch_tables import BATCH, BatchTable

HISTORY_TABLE = "slv_menu_items"
HISTORY_SCHEMA = columns(MENU_VERSION, _processed_timestamp=TIMESTAMP)

# A price change creates a new version (SCD Type 2); a name change updates the current one in place.
MENU_DIMENSION = history.Dimension(
    keys=("menu_item_id",), tracked=("price",), overwritten=("item_name",)
)

# Duplicate rows for an item within a load are resolved by keeping the greatest by these columns.
_TIEBREAK_COLUMNS = ["_source_file", "price", "item_name", "category"]


def load_menu_files(
    spark: SparkSession, landing_dir: str, table: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the bronze table with the CSV files in ``landing_dir`` and return it."""
    with small_file_settings(spark):
        df = readers.read_csv(spark, landing_dir, MENU_ITEM)
        df = readers.with_file_lineage(df, landing_dir, path_column="_source_file")
        df = with_ingest_time(df, "_ingestion_timestamp", loaded_at)
        return tables.overwrite_table(df, table, schema="merge")


def get_latest_updates(bronze: DataFrame) -> DataFrame:
    """Return the most recently ingested row for each item."""
    keyed = bronze.filter(MENU_DIMENSION.has_key)
    return latest_per_key(
        keyed, MENU_DIMENSION.keys, ["_ingestion_timestamp", *_TIEBREAK_COLUMNS]
    )


def get_updates_per_load(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze to one row per item per load."""
    keyed = bronze.filter(MENU_DIMENSION.has_key)
    return latest_per_key(
        keyed, [*MENU_DIMENSION.keys, "_ingestion_timestamp"], _TIEBREAK_COLUMNS
    )


def build_versions_from_loads(bronze: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from a series of loads, using ingestion time as ``valid_from``."""
    snapshots = bronze.selectExpr(
        "*", "_ingestion_timestamp AS valid_from", "timestamp(NULL) AS valid_to"
    )
    return history.collapse_into_versions(snapshots, MENU_DIMENSION, _TIEBREAK_COLUMNS)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Read the history table, creating an empty one if it does not exist."""
    tables.ensure_table(spark, table, HISTORY_SCHEMA)
    return tables.read_table(spark, table)


def sort_history(versions: DataFrame) -> DataFrame:
    """Sort stored versions by item id, then by ``valid_from``."""
    return sort_stored_table(versions, *MENU_DIMENSION.keys, "valid_from")


def merge_into_history(
    bronze: DataFrame, table: str, merged_at: datetime | None = None
) -> DataFrame:
    """Merge each item's latest bronze row into the history table and return the sorted history.

    Version closes, inserts and name updates are atomic, so an interrupted run is safe to retry.
    """
    existing = read_history(bronze.sparkSession, table)
    merged = history.apply_scd(
        existing,
        get_latest_updates(bronze),
        MENU_DIMENSION,
        merged_at or datetime.now(UTC),
    )
    return sort_history(tables.overwrite_table(merged, table))


def run_menu_job(
    spark: SparkSession,
    landing_dir: str,
    bronze_namespace: str,
    silver_namespace: str,
    merged_at: datetime | None = None,
    storage_root: str | None = None,
) -> DataFrame:
    """Set up the namespaces, load the landed files and merge them; return the history."""
    create_layers(spark, bronze_namespace, silver_namespace, storage_root)
    snapshot = load_menu_files(spark, landing_dir, f"{bronze_namespace}.{MENU_TABLE}")
    return merge_into_history(
        snapshot, f"{silver_namespace}.{HISTORY_TABLE}", merged_at
    )


def merge_menu_load_stream(
    loads: DataFrame, table: str, checkpoint: str, trigger: str = runner.AVAILABLE_NOW
) -> StreamingQuery:
    """Merge a stream of bronze rows into the history, effective at each load's ingestion time.

    Rows may arrive out of order, and a load may span micro-batches or be redelivered: the result
    always equals a single merge of all rows received so far. To support this, ``<table>_loads``
    stages the rows and ``<table>_start`` holds a snapshot of the initial history. Items with
    late-arriving rows are recomputed from those two tables. No other job may write to the table
    while the checkpoint is in use.
    """
    spark = loads.sparkSession
    baseline_table = f"{table}_start"
    staging = BatchTable.named(spark, f"{table}_loads", loads.schema, checkpoint)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        existing = read_history(spark, table)
        last_batch_id = tables.get_table_stamp(spark, table)
        if last_batch_id == batch_id:
            return
        if batch_id == 0:
            tables.overwrite_table(existing, baseline_table)
        elif last_batch_id != batch_id - 1:
            raise ValueError(
                f"{table} has been rewritten by another job since the last batch."
            )
        updates = staging.write(batch, batch_id)
        prior_updates = staging.read(before=batch_id).drop(BATCH)
        if (
            batch_id
            and not (
                late_keys := _find_items_with_late_rows(updates, prior_updates)
            ).isEmpty()
        ):
            baseline = semi_join(
                read_history(spark, baseline_table), late_keys, MENU_DIMENSION.keys
            )
            existing = anti_join(existing, late_keys, MENU_DIMENSION.keys).unionByName(
                baseline
            )
            updates = updates.unionByName(
                semi_join(prior_updates, late_keys, MENU_DIMENSION.keys)
            )
        merged = history.merge_versions(
            existing, materialize(build_versions_from_loads(updates)), MENU_DIMENSION
        )
        tables.overwrite_table(merged, table, stamp=batch_id)

    return runner.for_each_batch(loads, merge_batch, checkpoint, trigger)


def _find_items_with_late_rows(
    updates: DataFrame, prior_updates: DataFrame
) -> DataFrame:
    """Return item keys with an update ingested at or before one already merged for that item."""
    min_ingestion_micros = updates.select(
        F.min(F.unix_micros("_ingestion_timestamp"))
    ).first()[0]
    candidates = prior_updates.filter(
        F.col("_ingestion_timestamp") >= F.timestamp_micros(F.lit(min_ingestion_micros))
    )
    earliest_per_item = updates.groupBy(*MENU_DIMENSION.keys).agg(
        F.expr("min(_ingestion_timestamp) AS _first")
    )
    is_late = "_first <= _ingestion_timestamp"
    out_of_order = enrich(
        candidates,
        earliest_per_item,
        MENU_DIMENSION.keys,
        "left_semi",
        condition=is_late,
    )
    return materialize(out_of_order.select(*MENU_DIMENSION.keys).distinct())


def rebuild_history(bronze: DataFrame, table: str) -> DataFrame:
    """Overwrite the history table with versions rebuilt from the bronze loads and return it."""
    versions = build_versions_from_loads(bronze).withColumn(
        "_processed_timestamp", F.col("valid_from")
    )
    return tables.overwrite_table(versions.select(*HISTORY_SCHEMA.names), table)


def correct_names(bronze: DataFrame, table: str) -> DataFrame:
    """Update current versions with the latest names; return all rows with a ``renamed`` flag."""
    existing = read_history(bronze.sparkSession, table)
    corrected = materialize(
        history.update_current(
            existing, get_latest_updates(bronze), MENU_DIMENSION, "renamed"
        )
    )
    tables.overwrite_table(corrected.drop("renamed"), table)
    return corrected


def upsert_lookup_menu(menu: DataFrame, bronze: DataFrame, table: str) -> DataFrame:
    """Upsert the latest bronze rows into ``menu`` and write the result to ``table``.

    Returns the result with each row's ``action``.
    """

    def pack_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "menu_item_id", f"struct(item_name, category, price) AS {alias}"
        )

    upserted = materialize(
        pack_attributes(menu, "old")
        .join(
            pack_attributes(get_latest_updates(bronze), "new"), "menu_item_id", "full"
        )
        .selectExpr(
            "menu_item_id",
            "coalesce(new, old) AS item",
            """CASE
                WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'kept'
                WHEN old = new THEN 'unchanged'
                ELSE 'updated'
            END AS action""",
        )
        .select("menu_item_id", "item.*", "action")
    )
    tables.overwrite_table(upserted.drop("action"), table)
    return upserted
