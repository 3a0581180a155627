"""Ingest order messages into bronze tables, either raw or parsed with a fixed schema.

The jobs accept a stream from any topic, such as ``KafkaTopic(...).subscribe(spark)``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltline.operators.columns import with_ingest_time
from smeltline.operators.payloads import parse_json
from smeltline.plans.events.publish import (
    ENRICHED_EVENT_SCHEMA,
    build_enriched_messages,
)
from smeltline.plans.setup import RAW_EVENTS_TABLE
from smeltline.sources import tables
from smeltline.sources.topics import Topic
from smeltline.streaming import runner
from smeltline.streaming.batch_tables import BatchTable

TYPED_EVENTS_TABLE = "brz_event_orders"

# Decode the payload as UTF-8. Invalid bytes become replacement characters; the rest is unchanged.
PAYLOAD_TEXT = "make_valid_utf8(string(value))"


def to_raw_events(messages: DataFrame) -> DataFrame:
    """Return unparsed payloads with their log positions, so fields added later are not lost."""
    raw_events = messages.selectExpr(
        f"{PAYLOAD_TEXT} AS raw_json", "topic", "partition", "offset", "timestamp"
    )
    return with_ingest_time(raw_events, "_ingestion_timestamp")


def raw_to_messages(raw_events: DataFrame) -> DataFrame:
    """Convert raw table rows back to messages for downstream parsing."""
    return raw_events.selectExpr(
        "binary(raw_json) AS value", "topic", "partition", "offset", "timestamp"
    )


def parse_typed_events(messages: DataFrame) -> DataFrame:
    """Parse enriched messages into typed columns. A malformed message yields a row of nulls."""
    parsed = parse_json(
        messages.select("value"), "value", ENRICHED_EVENT_SCHEMA, lenient_text=True
    )
    return with_ingest_time(
        parsed.select(*ENRICHED_EVENT_SCHEMA.names), "_ingest_timestamp"
    )


def capture_raw(
    messages: DataFrame,
    namespace: str,
    checkpoint: str,
    trigger: str = runner.AVAILABLE_NOW,
) -> StreamingQuery:
    """Append new messages to ``brz_order_details``."""
    table = f"{namespace}.{RAW_EVENTS_TABLE}"
    return runner.write_stream(
        to_raw_events(messages), checkpoint, trigger, table=table
    )


def capture_raw_by_batch(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = runner.AVAILABLE_NOW,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Ingest messages like :func:`capture_raw`, also recording each message's micro-batch.

    ``after_write`` is called with each batch id. If it raises, the next run replays that batch.
    """
    raw_events = to_raw_events(messages)
    target = BatchTable.named(
        messages.sparkSession, table, raw_events.schema, checkpoint
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target.write(batch, batch_id)
        if after_write:
            after_write(batch_id)

    return runner.for_each_batch(raw_events, write_batch, checkpoint, trigger)


def capture_typed(
    messages: DataFrame,
    namespace: str,
    checkpoint: str,
    trigger: str = runner.AVAILABLE_NOW,
) -> StreamingQuery:
    """Append new enriched messages to ``brz_event_orders``."""
    table = f"{namespace}.{TYPED_EVENTS_TABLE}"
    return runner.write_stream(
        parse_typed_events(messages), checkpoint, trigger, table=table
    )


def run_event_job(
    orders: DataFrame, menu: DataFrame, topic: Topic, namespace: str, checkpoint: str
) -> DataFrame:
    """Publish order lines as enriched messages, consume them, and return the typed table."""
    spark = orders.sparkSession
    tables.ensure_schema(spark, namespace)
    topic.publish(build_enriched_messages(orders, menu))
    capture_typed(topic.subscribe(spark), namespace, checkpoint)
    return tables.read_table(spark, f"{namespace}.{TYPED_EVENTS_TABLE}")
