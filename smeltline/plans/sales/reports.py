"""Reports on order lines. Input rows are deduplicated unless noted otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.times import utc_date, utc_hour, week_start
from smeltline.operators.aggregates import top_k_per_group
from smeltline.operators.joins import enrich
from smeltline.operators.ordering import Ordering, previous_non_null, preceding_sum
from smeltline.plans.sales.facts import (
    ITEM_JOIN_KEYS,
    HAS_ITEM_AND_TIMESTAMP,
    get_valid_lines,
)

# 2 ** 15 registers: about 16 kB per sketch, and a standard error of 0.6%.
SKETCH_PRECISION = 15

_MICROSECONDS_PER_DAY = 86_400_000_000


def compute_order_totals(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Compute each order's timestamp, size and total, using prices from the menu lookup table."""
    return (
        enrich(orders.distinct(), menu.select("menu_item_id", "price"), ITEM_JOIN_KEYS)
        .groupBy("order_id")
        .agg(
            F.expr("min(ordered_at) AS ordered_at"),
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT item_id) AS item_count"),
            F.expr("count_if(price IS NULL) AS unpriced_lines"),
            F.expr("sum(price) AS order_total"),
        )
    )


def get_top_items_per_category(
    orders: DataFrame, menu: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most ordered items per category, with their share of its order lines."""
    item_counts = (
        orders.distinct().groupBy("item_id").agg(F.expr("count(*) AS line_count"))
    )
    items = menu.join(item_counts, F.expr("menu_item_id = item_id"))
    top_items = top_k_per_group(
        items, ["category"], [F.desc("line_count"), F.asc("menu_item_id")], k
    )
    category_totals = items.groupBy("category").agg(
        F.expr("sum(line_count) AS category_lines")
    )
    return enrich(
        top_items, category_totals, ["category"], match_nulls=True
    ).selectExpr(
        "category",
        "position",
        "menu_item_id",
        "item_name",
        "line_count",
        "line_count / category_lines AS category_share",
    )


def weekday_hour_demand(orders: DataFrame) -> DataFrame:
    """Compute line count, order count and median order size for every UTC weekday and hour.

    Includes all 168 hours of the week. Monday is weekday 1.
    """
    hour_of_week = F.weekday(utc_date("ordered_at")) * 24 + utc_hour("ordered_at")
    # The exact median only buffers one counter per distinct order size, not every order.
    demand = (
        orders.filter("ordered_at IS NOT NULL")
        .distinct()
        .groupBy(hour_of_week.alias("slot"), "order_id")
        .agg(F.expr("count(*) AS lines"))
        .groupBy("slot")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count(*) AS order_count"),
            F.expr("median(lines) AS median_lines"),
        )
    )
    all_slots = orders.sparkSession.range(0, 7 * 24, 1, 1).toDF("slot")
    return all_slots.join(demand, "slot", "left").selectExpr(
        "int(slot div 24 + 1) AS weekday",
        "int(slot % 24) AS hour_of_day",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(order_count, 0) AS order_count",
        "median_lines",
    )


def detect_price_changes(history: DataFrame) -> DataFrame:
    """Return one row per item price change, with its timestamp and the old and new prices."""
    priced_versions = history.filter(
        "menu_item_id IS NOT NULL AND price IS NOT NULL"
    ).selectExpr("menu_item_id", "valid_from AS changed_at", "price")
    prices = priced_versions.groupBy("menu_item_id", "changed_at").agg(
        F.expr("max(price) AS new_price")
    )
    return (
        Ordering.of(priced_versions, ["menu_item_id"], ["changed_at"], ties_merge=True)
        .scan(prices, {"old_price": previous_non_null("new_price")})
        .filter("old_price != new_price")
        .select("menu_item_id", "changed_at", "old_price", "new_price")
    )


def compute_price_change_impact(
    history: DataFrame, orders: DataFrame, window_days: int = 14
) -> DataFrame:
    """Count an item's order lines in the ``window_days`` before and after each price change.

    To avoid a range join, three boundary rows per change (window start, change time, window end)
    are unioned with the order lines. Each count is the difference in running totals at two of them.
    """
    window_micros = window_days * _MICROSECONDS_PER_DAY
    timeline_exprs = [
        "item_id AS menu_item_id",
        "unix_micros(ordered_at) AS at",
        "1 AS lines",
        "order_details_id",
    ]
    raw_lines = orders.filter(HAS_ITEM_AND_TIMESTAMP).selectExpr(*timeline_exprs)
    boundaries = (
        detect_price_changes(history)
        .selectExpr("*", "explode(array(-1, 0, 1)) AS side")
        .selectExpr(
            "*",
            f"unix_micros(changed_at) + side * {window_micros}L AS at",
            "0 AS lines",
        )
    )
    valid_lines = get_valid_lines(orders).selectExpr(*timeline_exprs)
    timeline = valid_lines.unionByName(boundaries, allowMissingColumns=True)
    version_starts = history.selectExpr(
        "menu_item_id", "unix_micros(valid_from) AS at", "0 AS lines"
    )
    sort_keys = ["at", "lines", "order_details_id"]
    min_ts, max_ts = (
        raw_lines.agg(agg_func("at")).scalar() for agg_func in (F.min, F.max)
    )
    changed_at = F.unix_micros("changed_at")
    is_fully_observed = (changed_at - window_micros >= min_ts) & (
        changed_at + window_micros <= max_ts
    )
    return (
        Ordering.of(
            raw_lines.unionByName(version_starts, allowMissingColumns=True),
            ["menu_item_id"],
            sort_keys,
        )
        .scan(timeline, {"so_far": preceding_sum("lines")})
        .filter("side IS NOT NULL")
        .groupBy("menu_item_id", "changed_at", "old_price", "new_price")
        .agg(
            F.expr("sum(decode(side, 0, so_far, -1, -so_far)) AS lines_before"),
            F.expr("sum(decode(side, 1, so_far, 0, -so_far)) AS lines_after"),
        )
        .withColumn("fully_observed", F.coalesce(is_fully_observed, F.lit(False)))
    )


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of order and item IDs, plus a row count, for each UTC date.

    The row count includes duplicates.
    """
    return (
        orders.filter("ordered_at IS NOT NULL")
        .groupBy(utc_date("ordered_at").alias("order_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
            F.hll_sketch_agg("item_id", SKETCH_PRECISION).alias("items"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct orders and items per day, per week and overall."""
    return (
        sketches.withColumn("week", week_start(F.col("order_date")))
        .selectExpr(
            "*",
            "stack(3, 'day', order_date, 'week', week, 'all', NULL) AS (grain, period_start)",
        )
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders"),
            F.expr("hll_sketch_estimate(hll_union_agg(items)) AS approx_items"),
        )
    )
