"""Data quality checks and reports for a captured message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.times import utc_date, week_start
from smeltline.operators.aggregates import with_group_totals
from smeltline.operators.joins import enrich
from smeltline.operators.ordering import Ordering, previous_non_null
from smeltline.operators.partitioning import ensure_parallelism
from smeltline.operators.payloads import explode_json_fields
from smeltline.plans.events.silver import (
    EVENT_KEY,
    POSITION_COLUMNS,
    parse_enriched_events,
    parse_slim_events,
)
from smeltline.plans.sales.facts import ITEM_JOIN_KEYS, with_menu_version
from smeltline.scratch import materialize

PRICE_TOLERANCE = 0.005
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level payload field's JSON types and when each was first and last seen."""
    return (
        explode_json_fields(
            ensure_parallelism(messages.select("topic", "timestamp", "value")), "value"
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("min(timestamp) AS first_seen"),
            F.expr("max(timestamp) AS last_seen"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Report each partition's offset range, offset gaps and share of the topic's messages.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap is either a run of zero
    bits within a word, or the range between one word's last offset and the next word's first.
    """
    partition_keys = ["topic", "partition_no"]
    offsets = messages.selectExpr(
        "topic", "partition AS partition_no", "offset", "shiftright(offset, 6) AS word"
    )
    bitmaps = offsets.groupBy(*partition_keys, "word").agg(
        F.expr("bit_or(shiftleft(1L, int(offset & 63))) AS bits"),
        F.expr("count(*) AS messages"),
        F.expr("min(offset) AS first"),
        F.expr("max(offset) AS last"),
    )
    inner_gaps = (
        "transform(split(trim(BOTH '0' FROM bin(bits)), '1+'), zeros -> length(zeros))"
    )
    outer_gap = "coalesce(first - before - 1, 0)"
    partition_stats = (
        Ordering.of(offsets, partition_keys, ["word"])
        .scan(bitmaps, {"before": previous_non_null("last")})
        .selectExpr(
            "*", f"array_remove(concat({inner_gaps}, array({outer_gap})), 0) AS gaps"
        )
        .groupBy(*partition_keys)
        .agg(
            F.expr("sum(messages) AS message_count"),
            F.expr("min(first) AS first_offset"),
            F.expr("max(last) AS last_offset"),
            F.expr("sum(size(gaps)) AS gap_count"),
            F.expr(
                "max(last) - min(first) - sum(bit_count(bits)) + 1 AS missing_offsets"
            ),
            F.expr("coalesce(max(array_max(gaps)), 0) AS largest_gap"),
        )
    )
    topic_share = (
        "message_count / sum(message_count) OVER (PARTITION BY topic) AS topic_share"
    )
    return partition_stats.selectExpr("*", topic_share)


def compute_delivery_delays(messages: DataFrame) -> DataFrame:
    """Compute event-to-broker latency quantiles per topic partition, in microseconds."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    return (
        parse_slim_events(messages)
        .withColumn("delay", F.expr("unix_micros(msg_ts) - unix_micros(event_ts)"))
        .groupBy("topic", "partition_no")
        .agg(
            F.expr("count(*) AS event_count"),
            F.percentile_approx(
                "delay", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("at"),
            F.expr("max(delay) AS max_delay_us"),
        )
        .selectExpr(
            "topic",
            "partition_no",
            "event_count",
            *(
                f"least(at[{i}], max_delay_us) AS {name}"
                for i, name in enumerate(quantiles)
            ),
            "max_delay_us",
        )
    )


def reconcile_events(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Count missing and surplus events against the lines of each order that has events."""
    lines = orders.filter("item_id IS NOT NULL").selectExpr(
        "order_id",
        "item_id",
        "ordered_at AS event_ts",
        "order_details_id",
        "true AS is_line",
    )
    events = parse_slim_events(messages).selectExpr(*EVENT_KEY, "false AS is_line")
    return (
        lines.unionByName(events, allowMissingColumns=True)
        .distinct()
        .groupBy("order_id", "item_id")
        .agg(
            F.expr("count_if(is_line) AS lines"),
            F.expr("count_if(NOT is_line) AS events"),
        )
        .groupBy("order_id")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(events) AS event_count"),
            F.expr("sum(greatest(lines - events, 0)) AS missing_events"),
            F.expr("sum(greatest(events - lines, 0)) AS surplus_events"),
        )
        .filter("event_count > 0")
    )


def find_price_mismatches(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Return enriched events whose price does not match the menu history as of event time."""
    return (
        with_menu_version(parse_enriched_events(messages), history, "event_ts")
        .selectExpr(
            *POSITION_COLUMNS,
            "item_id",
            "event_ts",
            "price AS sent_price",
            "version.price AS menu_price",
            f"""CASE
                WHEN version IS NULL THEN 'no_version'
                WHEN price IS NULL OR version.price IS NULL THEN 'no_price'
                WHEN abs(price - version.price) > {PRICE_TOLERANCE}D THEN 'mismatch'
            END AS status""",
        )
        .filter("status IS NOT NULL")
    )


def summarize_discount_usage(messages: DataFrame, menu: DataFrame) -> DataFrame:
    """Aggregate events, orders, list value and weekly event share by UTC week and discount code.

    Events without a code form a separate group.
    """
    distinct_events = (
        parse_slim_events(messages).select(*EVENT_KEY, "discount_code").distinct()
    )
    weekly_usage = (
        enrich(distinct_events, menu.select("menu_item_id", "price"), ITEM_JOIN_KEYS)
        .groupBy(week_start(utc_date("event_ts")).alias("week_start"), "discount_code")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("coalesce(sum(price), 0) AS list_value"),
        )
    )
    week_events = F.expr("sum(event_count) AS week_events")
    return with_group_totals(
        materialize(weekly_usage), ["week_start"], week_events
    ).selectExpr(*weekly_usage.columns, "event_count / week_events AS week_share")


def reconcile_delivery(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Return a single row with counts of sent, received, lost and surplus messages.

    Messages are compared by a 64-bit hash of their key and value. Duplicates count individually.
    """
    # xxhash64 skips nulls, so include null flags to distinguish a null key from a null value.
    digest = "xxhash64(key, key IS NULL, value, value IS NULL) AS digest"
    return (
        sent.selectExpr(digest, "true AS is_sent")
        .unionByName(received.selectExpr(digest, "false AS is_sent"))
        .groupBy("digest")
        .agg(
            F.expr("count_if(is_sent) AS sent"),
            F.expr("count_if(NOT is_sent) AS received"),
        )
        .selectExpr(
            "sum(sent) AS sent_messages",
            "sum(received) AS received_messages",
            "sum(greatest(sent - received, 0)) AS lost_messages",
            "sum(greatest(received - sent, 0)) AS surplus_messages",
        )
        .fillna(0)
    )
