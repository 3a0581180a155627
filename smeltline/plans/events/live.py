"""Streaming jobs that incrementally maintain tables from order events.

Events can arrive days late and must not be dropped, so no job sets a watermark. Small state is kept
in Spark's state store. State that grows with the menu or the orders is kept in tables instead, and
each micro-batch reads back only the affected orders. Exact results are independent of micro-batch
boundaries, and every job resumes from its checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltline.functions.times import utc_hour_start
from smeltline.operators.joins import enrich, anti_join
from smeltline.operators.ordering import Ordering
from smeltline.operators.partitioning import cached
from smeltline.operators.temporal import join_within_tolerance, with_session_start
from smeltline.plans.events.silver import (
    EVENT_KEY,
    POSITION_COLUMNS,
    parse_enriched_events,
    parse_slim_events,
)
from smeltline.plans.sales.facts import ITEM_JOIN_KEYS
from smeltline.schemas import BIGINT, TIMESTAMP, columns
from smeltline.streaming.batch_tables import FoldedTable
from smeltline.streaming.runner import (
    AVAILABLE_NOW,
    for_each_batch,
    write_aggregate,
    write_stream,
)
from smeltline.streaming.state_tables import StateTable

WATERMARK_DELAY = "INTERVAL 2 HOURS"
SESSION_GAP_SECONDS = 30 * 60
MATCH_TOLERANCE_SECONDS = 5
# This many sketch counters keep the count error below 0.04% of all events.
MAX_TRACKED_ITEMS = 10_000

_SESSION_SCHEMA = columns(
    order_id=BIGINT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    event_count=BIGINT,
    item_count=BIGINT,
)
_MATCH_SCHEMA = columns(
    order_id=BIGINT, item_id=BIGINT, event_ts=TIMESTAMP, priced_ts=TIMESTAMP
)


def _get_order_state_table(
    stream: DataFrame,
    table: str,
    schema: StructType,
    checkpoint: str,
    keys: Sequence[str] = (),
) -> StateTable:
    return StateTable.named(
        stream.sparkSession, table, schema, "order_id", keys, checkpoint
    )


def enrich_events(
    messages: DataFrame,
    menu: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each slim event, enriched with its item's name, category and price."""
    menu_items = menu.withColumn("on_menu", F.lit(True))
    enriched = enrich(
        parse_slim_events(messages), menu_items, ITEM_JOIN_KEYS
    ).selectExpr(
        *POSITION_COLUMNS,
        *EVENT_KEY,
        "item_name",
        "category",
        "price",
        "on_menu IS NOT NULL AS on_menu",
    )
    return write_stream(enriched, checkpoint, trigger, table=table)


def drop_retries(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate and append enriched events, regardless of how late a retry arrives."""
    events = parse_enriched_events(messages).select(*EVENT_KEY, "price")
    target = _get_order_state_table(events, table, events.schema, checkpoint)

    def append_new_events(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            existing_events = target.lookup(batch, ["order_id"], before=batch_id)
            target.write(
                anti_join(batch.distinct(), existing_events, batch.columns), batch_id
            )

    return for_each_batch(events, append_new_events, checkpoint, trigger)


def maintain_hourly_revenue(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain event counts and revenue per event-time hour. Late events are counted separately."""
    hourly_totals = (
        parse_enriched_events(messages)
        .withColumn("is_late", F.expr(f"msg_ts > event_ts + {WATERMARK_DELAY}"))
        .groupBy(utc_hour_start("event_ts").alias("window_start"))
        .agg(
            F.expr("count_if(NOT is_late) AS event_count"),
            F.expr("coalesce(sum(if(is_late, NULL, price)), 0) AS revenue"),
            F.expr("count_if(is_late) AS late_events"),
        )
    )
    return write_aggregate(hourly_totals, table, checkpoint, trigger)


def maintain_item_totals(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each item's event counts, first and last event time, and latest order.

    Each event is mapped to a partial aggregate, so one aggregation merges a micro-batch into the
    stored totals.
    """
    partial_totals = parse_slim_events(messages).selectExpr(
        "item_id",
        "1L AS event_count",
        "if(discount_code IS NULL, 0L, 1L) AS discounted_events",
        "event_ts AS first_event_ts",
        "event_ts AS last_event_ts",
        "order_id AS last_order_id",
    )
    target = FoldedTable.named(
        messages.sparkSession, table, partial_totals.schema, checkpoint
    )

    def merge_totals(existing_totals: DataFrame, batch: DataFrame) -> DataFrame:
        return (
            existing_totals.unionByName(batch)
            .groupBy("item_id")
            .agg(
                F.expr("sum(event_count) AS event_count"),
                F.expr("sum(discounted_events) AS discounted_events"),
                F.expr("min(first_event_ts) AS first_event_ts"),
                F.expr("max(struct(last_event_ts, last_order_id)) AS last"),
            )
            .selectExpr("* EXCEPT (last)", "last.*")
        )

    def upsert_totals(batch: DataFrame, batch_id: int) -> None:
        target.fold(
            lambda existing_totals: merge_totals(existing_totals, batch), batch_id
        )

    return for_each_batch(partial_totals, upsert_totals, checkpoint, trigger)


def maintain_popular_items(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    min_share: float = 0.004,
) -> StreamingQuery:
    """Maintain the items whose estimated share of all events is at least ``min_share``.

    The only streaming state is a fixed-size frequent-items sketch.
    """
    # Request twice as many items as could reach min_share, since the sketch may overestimate.
    num_candidates = int(2 / min_share)
    sketch = parse_slim_events(messages).selectExpr(
        f"approx_top_k(item_id, {num_candidates}, {MAX_TRACKED_ITEMS}) AS top",
        "count(*) AS total_events",
    )
    item_counts = sketch.selectExpr(
        "inline(top) AS (item_id, approx_events)", "total_events"
    )
    popular_items = item_counts.filter(
        F.col("approx_events") >= min_share * F.col("total_events")
    )
    return write_aggregate(popular_items, table, checkpoint, trigger)


def _sessionize(events: DataFrame, ordering: Ordering) -> DataFrame:
    """Group each order's events into sessions, splitting on gaps of more than 30 minutes."""
    return (
        with_session_start(events.distinct(), ordering, SESSION_GAP_SECONDS)
        .groupBy("order_id", "session_start")
        .agg(
            F.expr("max(event_ts) AS session_end"),
            F.expr("count(*) AS event_count"),
            F.expr("count(DISTINCT item_id) AS item_count"),
        )
    )


def maintain_sessions(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each order's sessions. A late event can extend a session or merge two sessions."""
    stream = parse_slim_events(messages).select(*EVENT_KEY)
    event_state = _get_order_state_table(
        stream, f"{table}_events", stream.schema, checkpoint
    )
    target = _get_order_state_table(
        stream, table, _SESSION_SCHEMA, checkpoint, keys=["order_id"]
    )

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        incoming = event_state.write(batch, batch_id)
        with cached(
            incoming.union(event_state.lookup(incoming, ["order_id"], before=batch_id))
        ) as affected:
            ordering = Ordering.of(affected, ["order_id"], ["event_ts", "item_id"])
            target.write(_sessionize(affected, ordering), batch_id)

    return for_each_batch(stream, update_sessions, checkpoint, trigger)


def maintain_topic_matches(
    slim: DataFrame,
    enriched: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Left join slim events to enriched events on order and item, within five seconds.

    An unmatched slim event has a null ``priced_ts`` until a match arrives, however late.
    """
    join_keys = ["order_id", "item_id"]
    stream = (
        parse_slim_events(slim)
        .selectExpr(*EVENT_KEY, "true AS is_slim")
        .unionByName(
            parse_enriched_events(enriched).selectExpr(*EVENT_KEY, "false AS is_slim")
        )
    )
    event_state = _get_order_state_table(
        stream, f"{table}_events", stream.schema, checkpoint
    )
    target = _get_order_state_table(
        stream, table, _MATCH_SCHEMA, checkpoint, keys=EVENT_KEY
    )

    def update_matches(batch: DataFrame, batch_id: int) -> None:
        incoming = event_state.write(batch, batch_id)
        affected = incoming.union(
            event_state.lookup(incoming, join_keys, before=batch_id)
        )
        matches = join_within_tolerance(
            affected.filter("is_slim").select(*EVENT_KEY).distinct(),
            affected.filter("NOT is_slim")
            .selectExpr(*join_keys, "event_ts AS priced_ts")
            .distinct(),
            join_keys,
            ("event_ts", "priced_ts"),
            MATCH_TOLERANCE_SECONDS,
        )
        target.write(matches, batch_id)

    return for_each_batch(stream, update_matches, checkpoint, trigger)
