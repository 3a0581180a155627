"""Silver layer: parse, validate and deduplicate order events from raw messages.

A valid event is a JSON object with an integer ``order_id`` and ``item_id`` and an RFC 3339
``event_timestamp``. Producers retry, so messages that match on all three fields are duplicates.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltline.functions.parsing import parse_rfc3339
from smeltline.operators.columns import create_empty_df, select_once
from smeltline.operators.joins import enrich
from smeltline.operators.partitioning import cached, ensure_parallelism
from smeltline.operators.payloads import parse_json
from smeltline.plans.events.bronze import PAYLOAD_TEXT, raw_to_messages
from smeltline.plans.events.publish import ENRICHED_EVENT_SCHEMA, SLIM_EVENT_SCHEMA
from smeltline.schemas import BIGINT, INT, STRING, TIMESTAMP, columns
from smeltline.scratch import materialize
from smeltline.sources import tables
from smeltline.streaming.batch_tables import BATCH, BatchTable
from smeltline.streaming.runner import for_each_batch, stream_folder
from smeltline.streaming.state_tables import StateTable

logger = logging.getLogger(__name__)

SILVER_TABLE = "slv_order_events"
QUARANTINE_TABLE = "slv_order_events_quarantine"

EVENT_KEY = ["order_id", "item_id", "event_ts"]
POSITION_COLUMNS = ["topic", "partition_no", "msg_offset"]

_REJECTION_REASON = """CASE
    WHEN coalesce(length(value), 0) = 0 THEN 'no_value'
    WHEN NOT is_object THEN 'not_object'
    WHEN order_id IS NULL THEN 'bad_order_id'
    WHEN item_id IS NULL THEN 'bad_item_id'
    WHEN event_ts IS NULL THEN 'bad_timestamp'
END"""
_IS_VALID_EVENT = " AND ".join(f"{name} IS NOT NULL" for name in EVENT_KEY)
_STRING_PAYLOAD_SCHEMA = columns(**dict.fromkeys(SLIM_EVENT_SCHEMA.names, STRING))
_MESSAGE_METADATA_SCHEMA = columns(
    topic=STRING, partition_no=INT, msg_offset=BIGINT, msg_ts=TIMESTAMP
)
_SALE_SCHEMA = columns(
    order_id=BIGINT, item_id=BIGINT, event_ts=TIMESTAMP, discount_code=STRING
)
_EVENT_SCHEMA = columns(_SALE_SCHEMA, _MESSAGE_METADATA_SCHEMA, copies=BIGINT)
_QUARANTINE_SCHEMA = columns(_MESSAGE_METADATA_SCHEMA, reason=STRING, raw_json=STRING)


def _parse_messages(messages: DataFrame, payload_schema: StructType) -> DataFrame:
    projected = messages.selectExpr(
        "value",
        "topic",
        "partition AS partition_no",
        "offset AS msg_offset",
        "timestamp AS msg_ts",
    )
    parsed = parse_json(ensure_parallelism(projected), "value", payload_schema)
    event_ts = parse_rfc3339("event_timestamp").alias("event_ts")
    return select_once(parsed, [event_ts], keep=parsed.columns).drop("event_timestamp")


def _events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(_IS_VALID_EVENT).drop("value", "is_object")


def _select_slim_events(parsed: DataFrame) -> DataFrame:
    return _events(parsed).withColumn(
        "discount_code", F.expr("nullif(discount_code, '')")
    )


def _select_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(f"NOT ({_IS_VALID_EVENT})").selectExpr(
        *POSITION_COLUMNS,
        "msg_ts",
        f"{_REJECTION_REASON} AS reason",
        f"{PAYLOAD_TEXT} AS raw_json",
    )


def parse_slim_events(messages: DataFrame) -> DataFrame:
    """Parse slim messages (batch or streaming) into valid events with position and ``msg_ts``.

    ``discount_code`` is null unless the payload field is a non-empty string.
    """
    return _select_slim_events(_parse_messages(messages, SLIM_EVENT_SCHEMA))


def parse_enriched_events(messages: DataFrame) -> DataFrame:
    """Like :func:`parse_slim_events`, with ``item_name`` and ``price`` where correctly typed."""
    return _events(_parse_messages(messages, ENRICHED_EVENT_SCHEMA))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload and the first failed check as ``reason``."""
    return _select_rejected(_parse_messages(messages, SLIM_EVENT_SCHEMA))


def _deduplicate_events(
    events: DataFrame, repaired: DataFrame | None = None
) -> DataFrame:
    """Deduplicate on the event key and sum ``copies``.

    Keeps the earliest message's attributes, preferring originally valid messages to repaired ones.
    """
    events = events.withColumn("is_mended", F.lit(False))
    if repaired is not None:
        repaired_events = repaired.filter(_IS_VALID_EVENT).selectExpr(
            "*", "1 AS copies", "true AS is_mended"
        )
        events = events.unionByName(repaired_events.select(*events.columns))
    first_message = F.min(
        F.struct("is_mended", "msg_ts", *POSITION_COLUMNS, "discount_code")
    )
    detail_columns = [
        f"first.{name}" for name in ("discount_code", *POSITION_COLUMNS, "msg_ts")
    ]
    return (
        events.groupBy(*EVENT_KEY)
        .agg(first_message.alias("first"), F.expr("sum(copies) AS copies"))
        .select(*EVENT_KEY, *detail_columns, "copies")
    )


def build_silver_events(messages: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Overwrite ``table`` with deduplicated events; return it and the invalid message count.

    Each event keeps the attributes of its earliest message; ``copies`` is its message count.
    """
    observation = Observation()
    deduplicated = _deduplicate_events(
        parse_slim_events(messages).withColumn("copies", F.lit(1))
    )
    stored = tables.overwrite_table(
        deduplicated.observe(observation, F.expr("sum(copies) AS copies")), table
    )
    skipped_count = messages.count() - (observation.get["copies"] or 0)
    logger.info("%s: skipped %d messages that are no event", table, skipped_count)
    return stored, skipped_count


def get_or_create_silver_tables(
    spark: SparkSession, namespace: str, checkpoint: str | None = None
) -> tuple[StateTable, BatchTable]:
    """Return the silver events table and the quarantine table, creating them if missing."""
    silver_table = f"{namespace}.{SILVER_TABLE}"
    quarantine_table = f"{namespace}.{QUARANTINE_TABLE}"
    return (
        StateTable.named(
            spark, silver_table, _EVENT_SCHEMA, "order_id", EVENT_KEY, checkpoint
        ),
        BatchTable.named(spark, quarantine_table, _QUARANTINE_SCHEMA, checkpoint),
    )


def _get_next_write_state(silver: StateTable) -> tuple[int, dict[str, int]]:
    """Return the silver table's next write id and the high-water marks of its two sources.

    ``raw`` is the last processed raw batch id. ``recovered`` is the id of the last write that
    recovered events from the quarantine, which uses silver write ids as its batch ids.
    """
    last_write_id, position = silver.last_write()
    return last_write_id + 1, position or {"raw": -1, "recovered": -1}


def refine_raw_events(
    spark: SparkSession, raw_table: str, namespace: str, checkpoint: str
) -> None:
    """Incrementally upsert new raw rows into the silver table and quarantine invalid messages.

    A duplicate increments its event's ``copies`` no matter how late it arrives.
    """
    silver, quarantine = get_or_create_silver_tables(spark, namespace, checkpoint)
    schema = tables.read_table(spark, raw_table).schema
    raw_stream = stream_folder(
        spark, tables.get_table_location(spark, raw_table), schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_id, position = _get_next_write_state(silver)
        if position["raw"] == batch_id:
            return
        with cached(
            _parse_messages(raw_to_messages(batch), SLIM_EVENT_SCHEMA)
        ) as parsed:
            quarantine.write(_select_rejected(parsed), write_id)
            incoming = (
                _select_slim_events(parsed)
                .withColumn("copies", F.lit(1))
                .select(*_EVENT_SCHEMA.names)
            )
            events = _deduplicate_events(
                incoming.union(silver.lookup(incoming, EVENT_KEY, before=write_id))
            )
            silver.write(events, write_id, position=position | {"raw": batch_id})

    for_each_batch(raw_stream, process_batch, checkpoint)


def recover_events(spark: SparkSession, namespace: str) -> DataFrame:
    """Repair quarantined messages that only have type errors and move them to the silver table.

    Returns every quarantined message with its ``outcome``: ``recovered`` as a new event, counted
    as a ``duplicate``, or still ``rejected``. Silver is written first, with a high-water mark, so
    retrying a run that failed before cleaning up the quarantine is idempotent.
    """
    silver, quarantine = get_or_create_silver_tables(spark, namespace)
    write_id, position = _get_next_write_state(silver)
    quarantine.finish_deleting()
    # Clear any rows left by an interrupted refine_raw_events batch; its retry will rewrite them.
    quarantine.write(create_empty_df(spark, _QUARANTINE_SCHEMA), write_id)
    repaired = materialize(_repair_rejected_messages(quarantine.read()))
    pending = repaired.filter(_IS_VALID_EVENT).filter(
        F.col(BATCH) > position["recovered"]
    )
    if not pending.isEmpty():
        merged = _deduplicate_events(
            silver.lookup(pending, EVENT_KEY, before=write_id), pending
        )
        silver.write(merged, write_id, position=position | {"recovered": write_id})
    quarantine.delete(F.expr(_IS_VALID_EVENT), repaired)

    events = silver.lookup(
        repaired.filter(_IS_VALID_EVENT),
        EVENT_KEY,
        before=_get_next_write_state(silver)[0],
    )
    return materialize(_classify_recovery_outcomes(repaired, events))


def _classify_recovery_outcomes(repaired: DataFrame, events: DataFrame) -> DataFrame:
    message_position = F.struct("msg_ts", *POSITION_COLUMNS)
    first_positions = events.select(*EVENT_KEY, message_position.alias("first"))
    outcome = (
        F.when(F.isnull("first"), "rejected")
        .when(F.col("first") == message_position, "recovered")
        .otherwise("duplicate")
    )
    key_columns = [
        F.when(F.isnotnull("first"), F.col(name)).alias(name) for name in EVENT_KEY
    ]
    joined = enrich(repaired, first_positions, EVENT_KEY)
    return joined.select(
        *POSITION_COLUMNS, "reason", outcome.alias("outcome"), *key_columns
    )


def _repair_rejected_messages(rejected: DataFrame) -> DataFrame:
    """Add event columns to quarantined messages, coercing common producer type errors.

    Accepts ids as digit strings or numbers with a zero fraction, and timestamps as Unix seconds.
    """
    lenient = parse_json(
        rejected, "raw_json", _STRING_PAYLOAD_SCHEMA, lenient_text=True
    )
    lenient = lenient.select(
        *rejected.columns, F.struct(*_STRING_PAYLOAD_SCHEMA.names).alias("written")
    )
    parsed = parse_json(lenient, "raw_json", _STRING_PAYLOAD_SCHEMA)

    def get_non_string_literal(name: str) -> Column:
        return F.when(F.isnull(name), F.col("written")[name])

    def parse_integer(name: str) -> Column:
        return F.when(
            get_non_string_literal(name).rlike(r"^-?[0-9]+\z"),
            get_non_string_literal(name).try_cast("bigint"),
        )

    def coerce_id(name: str) -> Column:
        from_string = F.when(
            F.col(name).rlike(r"^[0-9]+\z"), F.col(name).try_cast("bigint")
        )
        as_decimal = get_non_string_literal(name).try_cast("decimal(38, 22)")
        as_bigint = as_decimal.cast("bigint")
        is_integral = (as_decimal % 1 == 0) & (
            get_non_string_literal(name).try_cast("double") == as_bigint
        )
        from_float = F.when(is_integral & (F.abs(as_bigint) < 2**53), as_bigint)
        return F.coalesce(parse_integer(name), from_string, from_float).alias(name)

    epoch_seconds = parse_integer("event_timestamp")
    epoch_ts = F.when(
        epoch_seconds.between(0, 9_999_999_999), F.timestamp_seconds(epoch_seconds)
    )
    return parsed.select(
        *rejected.columns,
        coerce_id("order_id"),
        coerce_id("item_id"),
        F.coalesce(parse_rfc3339("event_timestamp"), epoch_ts).alias("event_ts"),
        F.expr("nullif(discount_code, '') AS discount_code"),
    )
