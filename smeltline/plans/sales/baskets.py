"""Market basket analysis. A basket is an order's set of distinct items and is never truncated."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.operators import itemsets
from smeltline.operators.aggregates import top_k_per_group
from smeltline.operators.joins import enrich, semi_join

logger = logging.getLogger(__name__)

# Co-occurrence counts outweigh the popularity prior once an item has about this many orders.
POPULARITY_WEIGHT = 10


def get_basket_items(orders: DataFrame) -> DataFrame:
    """Return the distinct ``(basket, item)`` rows from order lines with a non-null item."""
    valid_lines = orders.filter("item_id IS NOT NULL")
    return valid_lines.selectExpr("order_id AS basket", "item_id AS item").distinct()


def compute_pair_lift(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute the lift of item pairs that occur in at least ``min_orders`` baskets."""
    baskets = itemsets.Baskets.of(get_basket_items(orders))
    pairs = itemsets.find_frequent_pairs(baskets, min_orders)
    return itemsets.with_item_counts(
        pairs, baskets.frequent_items(min_orders)
    ).selectExpr(
        "item_a",
        "item_b",
        "baskets AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        f"double(baskets) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_item_sets(
    orders: DataFrame, min_orders: int = 20, support_denominator: int = 10_000
) -> DataFrame:
    """Find frequent itemsets of any size.

    Each must occur in at least ``min_orders`` baskets and have a support of at least
    ``1 / support_denominator``.
    """
    baskets = itemsets.Baskets.of(get_basket_items(orders))
    min_support_count = max(min_orders, math.ceil(baskets.count / support_denominator))
    return itemsets.find_frequent_itemsets(baskets, min_support_count).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS item_set",
        "size(items) AS set_size",
        "baskets AS order_count",
        f"baskets / {baskets.count} AS support",
    )


def recommend_items(orders: DataFrame, k: int = 5) -> DataFrame:
    """For each item, recommend the ``k`` other items most likely to be in the same order.

    The score is the co-occurrence count plus a prior based on the other item's popularity,
    so items with little history fall back to the best sellers.
    """
    baskets = itemsets.Baskets.of(get_basket_items(orders))
    item_counts = baskets.items
    best_sellers = item_counts.orderBy(F.desc("baskets"), "item").take(k + 1)
    fallbacks = item_counts.select(
        F.col("item").alias("item_a"),
        F.explode(
            F.lit([row.item for row in best_sellers]).cast("array<bigint>")
        ).alias("item_b"),
        F.lit(0).alias("shared"),
    )
    symmetric_pairs_sql = "stack(2, item_a, item_b, item_b, item_a) AS (item_a, item_b)"
    candidates = (
        itemsets.find_frequent_pairs(baskets, 2)
        .selectExpr(symmetric_pairs_sql, "baskets AS shared")
        .unionByName(_get_single_order_candidates(baskets, k))
        .unionByName(fallbacks)
        .filter("item_a != item_b")
        .groupBy("item_a", "item_b")
        .agg(F.expr("max(shared) AS shared"))
    )
    score = F.expr(f"shared + {POPULARITY_WEIGHT} * baskets_b / {baskets.count}")
    return top_k_per_group(
        itemsets.with_item_counts(candidates, item_counts),
        ["item_a"],
        [score.desc(), F.asc("item_b")],
        k,
    ).selectExpr(
        "item_a AS item_id",
        "position",
        "item_b AS suggested_item_id",
        "baskets_a AS training_orders",
    )


def _get_single_order_candidates(baskets: itemsets.Baskets, k: int) -> DataFrame:
    """Return the pairs that could reach an item's top ``k`` with a single co-occurrence.

    These rank by popularity alone, so only a basket's ``k + 1`` most popular items can qualify.
    """
    basket_items = enrich(baskets.members, baskets.items, ["item"])
    top_items = top_k_per_group(
        basket_items, ["basket"], [F.desc("baskets"), F.asc("item")], k + 1
    )
    pairs = enrich(
        baskets.members, top_items.selectExpr("basket", "item AS item_b"), ["basket"]
    )
    return pairs.selectExpr("item AS item_a", "item_b", "1 AS shared")


def compute_hit_rate(
    recommendations: DataFrame, holdout_orders: DataFrame
) -> float | None:
    """Compute the fraction of ordered pairs of known items in holdout orders that were recommended.

    The total pair count is derived from basket sizes, so only recommended pairs are looked up.
    """
    basket_items = semi_join(
        get_basket_items(holdout_orders), recommendations, {"item": "item_id"}
    )
    recommended_pairs = enrich(
        basket_items, recommendations, {"item": "item_id"}, "inner", follows_join=True
    )
    join_keys = {"basket": "basket", "suggested_item_id": "item"}
    hits = enrich(recommended_pairs, basket_items, join_keys, "left_semi")
    ((hit_rate,),) = (
        basket_items.groupBy("basket")
        .agg(F.expr("count(*) * (count(*) - 1) AS pairs"))
        .unionByName(hits.selectExpr("1 AS hit"), allowMissingColumns=True)
        .selectExpr("try_divide(count(hit), sum(pairs))")
        .collect()
    )
    logger.info("Hit rate of the suggestions on later orders: %s", hit_rate)
    return hit_rate
