"""Run the event jobs and audits against a dataset directory, using folder-backed topics."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltline.lakehouse import Lakehouse
from smeltline.operators.aggregates import union_all
from smeltline.operators.ordering import Ordering, preceding_sum
from smeltline.plans.events import audits, bronze, live, publish, silver
from smeltline.plans.orders.export import SCENARIOS
from smeltline.plans.setup import RAW_EVENTS_TABLE
from smeltline.scratch import Workspace, create_scratch_folder
from smeltline.sources import datasets
from smeltline.sources.datasets import load, load_all
from smeltline.sources.tables import overwrite_table, read_table
from smeltline.sources.topics import FolderTopic, Topic, from_archive
from smeltline.streaming import replay, runner
from smeltline.streaming.batch_tables import BATCH

SEND_TIME = datetime(2025, 4, 14, 12, 0, 0, 250_000, tzinfo=UTC)


def read_message_log(
    spark: SparkSession, data_dir: str, name: str = "order_messages"
) -> DataFrame:
    """Read an archived topic as a batch DataFrame."""
    return from_archive(load(spark, data_dir, name))


def read_message_stream(
    spark: SparkSession, data_dir: str, name: str = "order_messages"
) -> DataFrame:
    """Read an archived topic as a stream, starting from its earliest message."""
    return from_archive(datasets.load_stream(spark, data_dir, name))


def _publish_and_read(messages: DataFrame, schema: StructType) -> DataFrame:
    """Publish messages to a new topic, then read them back and decode them."""
    spark = messages.sparkSession
    topic = FolderTopic(create_scratch_folder(spark))
    topic.publish(messages)
    received = topic.read(spark).selectExpr(
        "string(key) AS msg_key", "string(value) AS payload"
    )
    fields = F.col("fields")
    return received.withColumn(
        "fields", F.from_json("payload", "map<string, string>")
    ).select(
        *received.columns,
        *(
            fields[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        ),
        F.size(fields).alias("field_count"),
    )


def _replay_through_job(
    spark: SparkSession, data_dir: str, job: Callable, *topics: str
) -> DataFrame:
    """Replay archived topics through a job, restarting it halfway, and return its output table."""
    workspace = Workspace.create(spark)
    table = workspace.table("live")
    replay.replay(
        partial(job, table=table, checkpoint=workspace.path("checkpoint")),
        [read_message_log(spark, data_dir, name).drop("key") for name in topics],
        arrival="timestamp",
    )
    return read_table(spark, table)


def orders_publish_enriched(
    spark: SparkSession, data_dir: str, sent_at: datetime = SEND_TIME
) -> DataFrame:
    """Publish order lines as enriched messages and read them back from the topic.

    Each message includes the item's name and price, so consumers need no menu lookup. All five
    fields are always present, with JSON nulls for values missing from the menu.
    """
    orders, menu = load_all(spark, data_dir, "order_details", "menu_items")
    messages = publish.build_enriched_messages(orders, menu, sent_at)
    received = _publish_and_read(messages, publish.ENRICHED_EVENT_SCHEMA)
    return received.select(*publish.ENRICHED_EVENT_SCHEMA.names, "payload")


def orders_publish_keyed(
    spark: SparkSession, data_dir: str, sent_at: datetime = SEND_TIME
) -> DataFrame:
    """Publish order lines as slim keyed messages and read them back from the topic.

    The key is the order id, so a broker keeps the lines of an order in one partition.
    """
    messages = publish.build_keyed_messages(
        load(spark, data_dir, "order_details"), sent_at=sent_at
    )
    return _publish_and_read(messages, publish.SLIM_EVENT_SCHEMA).select(
        "msg_key", "order_id", "item_id", "event_timestamp", "field_count", "payload"
    )


def orders_publish_extracts(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Publish each scenario's extract as keyed messages and read them back from the topic.

    The extracts test consumers with real order lines under offset order ids: first with the
    existing schema, then with an added ``discount_code``.
    """
    orders = load(spark, data_dir, "order_details")

    def publish_scenario(scenario: str) -> DataFrame:
        messages = publish.build_extract_messages(orders, scenario, seed)
        received = _publish_and_read(messages, publish.SLIM_EVENT_SCHEMA)
        return received.withColumn("scenario", F.lit(scenario))

    return union_all(map(publish_scenario, SCENARIOS)).selectExpr(
        "scenario",
        "row_number() OVER (PARTITION BY scenario ORDER BY order_id, item_id) AS draw_no",
        "msg_key",
        "order_id",
        "item_id",
        "discount_code",
        "field_count",
    )


def orders_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all enriched messages and return the typed bronze table.

    Each message yields one row. Fields with the wrong JSON type become null, malformed messages
    become rows of nulls, and fields outside the five-field schema are dropped.
    """
    workspace = Workspace.create(spark)
    messages = read_message_stream(spark, data_dir, "priced_messages")
    bronze.capture_typed(messages, workspace.namespace, workspace.path("checkpoint"))
    return read_table(spark, workspace.table(bronze.TYPED_EVENTS_TABLE))


def orders_events_raw(
    spark: SparkSession, data_dir: str, trigger: str = runner.AVAILABLE_NOW
) -> DataFrame:
    """Ingest all slim messages and return the raw bronze table.

    Payloads are stored as text with their topic, partition and offset, so malformed messages and
    fields added later can still be inspected.
    """
    workspace = Workspace.create(spark)
    messages = read_message_stream(spark, data_dir)
    query = bronze.capture_raw(
        messages, workspace.namespace, workspace.path("checkpoint"), trigger
    )
    if trigger == runner.PROCESSING_TIME:
        runner.stop_when_caught_up(query)
    return read_table(spark, workspace.table(RAW_EVENTS_TABLE))


def orders_publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event job end to end and summarize the typed bronze table by item.

    The job publishes every order line that has an item, then consumes the topic. The resulting
    names and prices match the menu.
    """
    workspace = Workspace.create(spark)
    events = bronze.run_event_job(
        *load_all(spark, data_dir, "order_details", "menu_items"),
        FolderTopic(workspace.path("topic")),
        workspace.namespace,
        workspace.path("checkpoint"),
    )
    return events.groupBy("item_id", "item_name", "price").agg(
        F.expr("count(*) AS event_count"),
        F.expr("count(DISTINCT order_id) AS order_count"),
    )


def orders_events_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise checkpoint recovery and report what each of four ingestion runs wrote.

    One run has no new data. The third fails after writing a batch and is restarted. The counts
    still sum to the number of messages.
    """
    workspace = Workspace.create(spark)
    topic = FolderTopic(workspace.path("topic"))
    table = workspace.table(RAW_EVENTS_TABLE)
    capture_job = partial(
        bronze.capture_raw_by_batch,
        topic.subscribe(spark),
        table,
        workspace.path("checkpoint"),
    )
    runs = replay.replay_archive(
        read_message_log(spark, data_dir),
        "timestamp",
        topic.publish,
        capture_job,
        interrupt=True,
    )
    return (
        read_table(spark, table)
        .groupBy(
            replay.get_run_number(BATCH, runs).alias("run_no"),
            "topic",
            F.col("partition").alias("partition_no"),
        )
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("min(offset) AS first_offset"),
            F.expr("max(offset) AS last_offset"),
        )
    )


def stream_trigger_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the output of raw ingestion across trigger modes.

    A trigger controls when batches run, not what they write, so all three modes give the same result.
    """
    raw_events = union_all(
        orders_events_raw(spark, data_dir, trigger).withColumn(
            "trigger_type", F.lit(trigger)
        )
        for trigger in runner.TRIGGERS
    )
    return raw_events.groupBy(
        "trigger_type", "topic", F.col("partition").alias("partition_no")
    ).agg(
        F.expr("count(*) AS message_count"),
        F.expr("count_if(raw_json IS NULL) AS null_values"),
        F.expr("max(offset) AS last_offset"),
    )


def transport_check(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish the slim messages, consume from the earliest offset, and reconcile delivery.

    To test a broker and its credentials, pass an empty ``KafkaTopic`` with no other consumers.
    """
    workspace = Workspace.create(spark)
    sent = read_message_log(spark, data_dir).select("key", "value")
    topic = topic or FolderTopic(workspace.path("topic"))
    table = workspace.table("received")
    topic.publish(sent)
    runner.write_stream(
        topic.subscribe(spark), workspace.path("checkpoint"), table=table
    )
    delivery_counts = audits.reconcile_delivery(sent, read_table(spark, table))
    return delivery_counts.select(F.lit(type(topic).__name__).alias("transport"), "*")


def order_events_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table of deduplicated order events.

    Producer retries collapse into one row, which counts them in ``copies`` and keeps the discount
    code and log position of the first message to arrive.
    """
    table = Workspace.create(spark).table(silver.SILVER_TABLE)
    events, _ = silver.build_silver_events(read_message_log(spark, data_dir), table)
    return events.drop("topic")


def order_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of messages that fail validation.

    ``reason`` is the first of ``no_value``, ``not_object``, ``bad_order_id``, ``bad_item_id`` and
    ``bad_timestamp`` that applies.
    """
    rejected = silver.get_rejected_messages(read_message_log(spark, data_dir))
    table = Workspace.create(spark).table(silver.QUARANTINE_TABLE)
    return overwrite_table(rejected, table).drop("msg_ts")


def _build_lakehouse_with_raw_messages(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Lakehouse.in_scratch(spark)
    checkpoint = lakehouse.checkpoint(RAW_EVENTS_TABLE)
    bronze.capture_raw(
        read_message_stream(spark, data_dir), lakehouse.bronze, checkpoint
    )
    return lakehouse


def order_events_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw bronze messages and return the union of the silver and quarantine tables.

    ``destination`` identifies each row's table. Every message goes to one of the two, so ``copies``
    sums to the number of messages.
    """
    events, rejected = _build_lakehouse_with_raw_messages(
        spark, data_dir
    ).refine_events()
    metadata_columns = [*silver.POSITION_COLUMNS, "msg_ts"]
    valid_events = events.selectExpr(
        "'silver' AS destination",
        *metadata_columns,
        *silver.EVENT_KEY,
        "discount_code",
        "copies",
    )
    quarantined = rejected.drop(BATCH).selectExpr(
        "'quarantine' AS destination", "*", "1 AS copies"
    )
    return valid_events.unionByName(quarantined, allowMissingColumns=True)


def order_events_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined messages with lenient type coercion and report each outcome.

    An id may be a string of digits or a number like 7.0, and a timestamp may be Unix seconds. A
    recovered duplicate is added to the event's ``copies``, so the sale is not double-counted.
    """
    lakehouse = _build_lakehouse_with_raw_messages(spark, data_dir)
    lakehouse.refine_events()
    return lakehouse.recover_events()


def orders_publish_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all order lines, ingest them through bronze, and return the silver events.

    Each line gets its own send timestamp, so an item ordered twice yields two events. ``event_no``
    is the sequence number within each order and item.
    """
    topic = FolderTopic(create_scratch_folder(spark))
    orders = load(spark, data_dir, "order_details")
    events, _ = Lakehouse.in_scratch(spark).run_keyed_events(orders, topic)
    ordering = Ordering.of(events, ["order_id", "item_id"], ["event_ts"])
    return ordering.scan(
        events, {"earlier": preceding_sum("1")}, is_stored=True
    ).selectExpr("order_id", "item_id", "earlier + 1 AS event_no", "event_ts", "copies")


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: payload fields, their JSON types, and when each appeared.

    A new field or a changed JSON type is the first sign that a producer has changed.
    """
    return audits.detect_schema_drift(read_message_log(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and partition skew in the message log.

    A gap between a partition's first and last offset indicates messages that were never ingested.
    """
    return audits.find_offset_gaps(read_message_log(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per topic partition.

    Latency is measured from event time to arrival at the broker, in microseconds. The quantiles
    come from a sketch; the count and the maximum are exact.
    """
    return audits.compute_delivery_delays(read_message_log(spark, data_dir))


def order_events_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and surplus events for each published order.

    Distinct lines and distinct events are compared per item, so a missing event is not masked by a
    surplus event for another item.
    """
    orders = load(spark, data_dir, "order_details")
    return audits.reconcile_events(orders, read_message_log(spark, data_dir))


def event_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched events whose price does not match the price history.

    Producers look up prices in a menu that may be stale. ``status`` is ``no_version``, ``no_price``,
    or ``mismatch`` for a difference of more than half a cent.
    """
    return audits.find_price_mismatches(
        read_message_log(spark, data_dir, "priced_messages"),
        load(spark, data_dir, "menu_versions"),
    )


def discount_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly usage of each discount code.

    Events without a code form a separate group, so each week's shares sum to 1. The list value is
    before any discount.
    """
    return audits.summarize_discount_usage(
        read_message_log(spark, data_dir), load(spark, data_dir, "menu_items")
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate enriched events by dropping producer retries.

    A retry has the same order, item, timestamp and price as an earlier event, and may arrive days
    later.
    """
    return _replay_through_job(spark, data_dir, live.drop_retries, "priced_messages")


def stream_menu_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich slim events with menu details.

    Events with no matching menu item are kept, with ``on_menu`` set to false.
    """
    job = partial(live.enrich_events, menu=load(spark, data_dir, "menu_items"))
    return _replay_through_job(spark, data_dir, job, "order_messages")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, revenue and late event counts per hour.

    Events that reach the broker more than two hours after their event time are excluded from
    revenue and counted separately, to show how much each hourly total omits.
    """
    return _replay_through_job(
        spark, data_dir, live.maintain_hourly_revenue, "priced_messages"
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each order's events.

    A new session starts after more than 30 minutes of inactivity.
    """
    return _replay_through_job(
        spark, data_dir, live.maintain_sessions, "order_messages"
    )


def stream_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join slim events to their enriched counterparts.

    Matching events have the same order and item and are at most five seconds apart. An unmatched
    slim event has a null ``priced_ts``.
    """
    topics = ("order_messages", "priced_messages")
    return _replay_through_job(spark, data_dir, live.maintain_topic_matches, *topics)


def stream_item_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per item.

    All events are counted, including retries. First and last refer to event time, not arrival time.
    """
    return _replay_through_job(
        spark, data_dir, live.maintain_item_totals, "order_messages"
    )


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent items in the order stream.

    A fixed-size sketch finds the items that account for about 0.4% or more of all events.
    """
    return _replay_through_job(
        spark, data_dir, live.maintain_popular_items, "order_messages"
    )
