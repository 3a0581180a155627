"""Serialize order lines as JSON messages, one per line with an item, including duplicates.

Consumers treat messages with the same order, item and timestamp as retries. Repeated items in an
order therefore get distinct timestamps, unless ``sent_at`` sets one timestamp for all messages.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.json_text import encode_json, finite_or_null
from smeltline.functions.times import format_iso_utc
from smeltline.operators.columns import offset_ids, repeat_rows
from smeltline.operators.joins import enrich
from smeltline.operators.sampling import sample_n
from smeltline.plans.orders.export import get_scenario
from smeltline.schemas import BIGINT, DOUBLE, STRING, columns

# Payload schemas, with fields in serialization order.
SLIM_EVENT_SCHEMA = columns(
    order_id=BIGINT, item_id=BIGINT, event_timestamp=STRING, discount_code=STRING
)
ENRICHED_EVENT_SCHEMA = columns(
    order_id=BIGINT,
    item_id=BIGINT,
    item_name=STRING,
    price=DOUBLE,
    event_timestamp=STRING,
)
# Number of salt buckets. Duplicate lines are numbered in one interleaved sequence per bucket, so a
# large order can be spread across tasks.
_SERIES = 64


def _filter_publishable_lines(orders: DataFrame) -> DataFrame:
    return orders.filter("item_id IS NOT NULL").select("order_id", "item_id")


def _with_event_timestamp(orders: DataFrame, sent_at: datetime | None) -> DataFrame:
    """Return publishable lines with an ``event_timestamp`` that is stable across task retries."""
    lines = _filter_publishable_lines(orders)
    if sent_at:
        return lines.withColumn("event_timestamp", format_iso_utc(F.lit(sent_at)))
    salted_lines = lines.withColumn("series", F.spark_partition_id() % _SERIES)
    numbered_lines = repeat_rows(
        salted_lines.groupBy(*salted_lines.columns).count(), "count"
    )
    micros = (
        F.unix_micros(F.lit(datetime.now(UTC)))
        + F.col("count") * _SERIES
        + F.col("series")
    )
    event_timestamp = format_iso_utc(F.timestamp_micros(micros)).alias(
        "event_timestamp"
    )
    return numbered_lines.select(*lines.columns, event_timestamp)


def build_enriched_messages(
    orders: DataFrame, menu: DataFrame, sent_at: datetime | None = None
) -> DataFrame:
    """Build unkeyed messages with each item's menu name and price, or JSON nulls if unknown."""
    menu_lookup = menu.select(
        "menu_item_id", "item_name", finite_or_null("price").alias("price")
    )
    return enrich(
        _with_event_timestamp(orders, sent_at), menu_lookup, {"item_id": "menu_item_id"}
    ).select(
        F.expr("binary(NULL) AS key"),
        encode_json(ENRICHED_EVENT_SCHEMA.names, keep_nulls=True).alias("value"),
    )


def build_keyed_messages(
    orders: DataFrame,
    id_offset: int = 0,
    discount_code: str | None = None,
    sent_at: datetime | None = None,
) -> DataFrame:
    """Build slim messages keyed by the offset order id, omitting a null or empty discount code."""
    discount_col = F.lit(discount_code or None).cast("string").alias("discount_code")
    fields = ["order_id", "item_id", "event_timestamp", discount_col]
    return offset_ids(
        _with_event_timestamp(orders, sent_at), "order_id", id_offset
    ).select(
        F.expr("binary(string(order_id)) AS key"),
        encode_json(fields, keep_nulls=False).alias("value"),
    )


def sample_publishable_lines(orders: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Return a random sample of ``n`` publishable order lines."""
    return sample_n(_filter_publishable_lines(orders), n, seed)


def build_extract_messages(
    orders: DataFrame, scenario: str, seed: int = 0, sent_at: datetime | None = None
) -> DataFrame:
    """Build slim messages from sampled lines, using the scenario's id offset and discount code."""
    config = get_scenario(scenario)
    sampled_lines = sample_publishable_lines(
        orders, config.rows, seed + config.id_offset
    )
    return build_keyed_messages(
        sampled_lines, config.id_offset, config.discount_code, sent_at
    )
