"""Individual steps of the event pipelines, for inspecting intermediate results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.functions.times import format_iso_utc
from smeltline.operators.joins import broadcast_if_small, enrich
from smeltline.operators.payloads import parse_json
from smeltline.plans.events import bronze, publish
from smeltline.plans.events.queries import (
    SEND_TIME,
    read_message_log,
    read_message_stream,
    orders_events_raw,
)
from smeltline.plans.orders.export import SCENARIOS
from smeltline.plans.sales.facts import ITEM_JOIN_KEYS
from smeltline.plans.setup import RAW_EVENTS_TABLE, create_layers
from smeltline.scratch import Workspace, create_scratch_folder
from smeltline.sources import tables
from smeltline.sources.datasets import load, load_all
from smeltline.sources.topics import FolderTopic
from smeltline.streaming import runner
from smeltline.streaming.replay import replay


def decode_messages(messages: DataFrame, *keep_columns: str) -> DataFrame:
    """Decode each message's key and value as UTF-8, passing through ``keep_columns``."""
    return messages.selectExpr(
        *keep_columns,
        "make_valid_utf8(string(key)) AS msg_key",
        f"{bronze.PAYLOAD_TEXT} AS payload",
    )


def lines_with_menu_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with item name and price, broadcasting the menu if it is small."""
    orders, menu = load_all(spark, data_dir, "order_details", "menu_items")
    return enrich(orders, broadcast_if_small(menu.drop("category")), ITEM_JOIN_KEYS)


def order_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order line's timestamp as the ISO-8601 string used in messages."""
    iso_timestamp = format_iso_utc(F.col("ordered_at")).alias("event_timestamp")
    return load(spark, data_dir, "order_details").select(
        "order_details_id", iso_timestamp
    )


def slim_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and JSON payload of each order line's slim message."""
    orders = load(spark, data_dir, "order_details")
    return decode_messages(publish.build_keyed_messages(orders, sent_at=SEND_TIME))


def discounted_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's slim message with an offset order id and a discount code."""
    orders = load(spark, data_dir, "order_details")
    scenario = SCENARIOS["schema_change"]
    messages = publish.build_keyed_messages(
        orders, scenario.id_offset, scenario.discount_code, SEND_TIME
    )
    return decode_messages(messages)


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all order lines to a scratch topic and read back the decoded messages."""
    topic = FolderTopic(create_scratch_folder(spark))
    topic.publish(
        publish.build_keyed_messages(
            load(spark, data_dir, "order_details"), sent_at=SEND_TIME
        )
    )
    return decode_messages(topic.read(spark), "topic")


def messages_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slim message log with keys and values decoded as UTF-8."""
    return decode_messages(
        read_message_log(spark, data_dir), "topic", "partition", "offset"
    )


def parsed_enriched_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload in the enriched message log and flag whether it is a JSON object."""
    messages = read_message_log(spark, data_dir, "priced_messages").select(
        "partition", "offset", "value"
    )
    return parse_json(messages, "value", publish.ENRICHED_EVENT_SCHEMA).drop("value")


def _ingest_raw_to_folder(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> str:
    raw_events = bronze.to_raw_events(read_message_stream(spark, data_dir))
    runner.write_stream(
        raw_events, workspace.path("checkpoint"), folder=workspace.path("raw")
    )
    return workspace.path("raw")


def capture_in_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into a plain Parquet folder and read them back."""
    folder = _ingest_raw_to_folder(spark, data_dir, Workspace.create(spark))
    return spark.read.parquet(folder).drop("_ingestion_timestamp")


def capture_registered_later(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into a folder, then register and read it as an external table."""
    workspace = Workspace.create(spark)
    table = workspace.table(RAW_EVENTS_TABLE)
    tables.register_table(
        spark, table, _ingest_raw_to_folder(spark, data_dir, workspace)
    )
    return tables.read_table(spark, table).drop("_ingestion_timestamp")


def capture_in_prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages into the table created during setup and read them back."""
    workspace = Workspace.create(spark)
    create_layers(spark, workspace.namespace, workspace.namespace)
    bronze.capture_raw(
        read_message_stream(spark, data_dir),
        workspace.namespace,
        workspace.path("checkpoint"),
    )
    return tables.read_table(spark, workspace.table(RAW_EVENTS_TABLE)).drop(
        "_ingestion_timestamp"
    )


def capture_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw messages after stopping ingestion halfway and resuming from the checkpoint."""
    workspace = Workspace.create(spark)
    job = partial(
        bronze.capture_raw,
        namespace=workspace.namespace,
        checkpoint=workspace.path("checkpoint"),
    )
    replay(job, [read_message_log(spark, data_dir)], arrival="timestamp")
    return tables.read_table(spark, workspace.table(RAW_EVENTS_TABLE)).drop(
        "_ingestion_timestamp"
    )


def capture_of_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog in size-limited micro-batches and return the raw messages."""
    return orders_events_raw(spark, data_dir, runner.AVAILABLE_NOW).drop(
        "_ingestion_timestamp"
    )


def capture_in_one_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog in a single micro-batch and return the raw messages."""
    return orders_events_raw(spark, data_dir, runner.ONCE).drop("_ingestion_timestamp")


def capture_until_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a processing-time trigger until caught up and return the raw messages."""
    return orders_events_raw(spark, data_dir, runner.PROCESSING_TIME).drop(
        "_ingestion_timestamp"
    )
