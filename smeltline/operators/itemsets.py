"""Exact frequent pair and frequent itemset mining for market basket analysis."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from smeltline.operators.aggregates import top_k_per_group, union_all
from smeltline.operators.joins import enrich, semi_join
from smeltline.scratch import materialize, materialize_and_measure

# Baskets with more items than this count as large and are split into blocks of about this size.
BLOCK_SIZE = 48
MAX_DEFERRED_BASKETS = 32


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets and the precomputed counts needed for itemset mining.

    ``members`` holds the distinct ``(basket, item)`` rows. ``items`` holds each item's support
    count in ``baskets``. ``large`` holds the ``size`` of each basket with more than ``block_size``
    items.
    """

    members: DataFrame
    items: DataFrame
    large: DataFrame
    count: int
    block_size: int

    @classmethod
    def of(cls, members: DataFrame, block_size: int = BLOCK_SIZE) -> "Baskets":
        """Materialize and count ``(basket, item)`` rows, which must be distinct and non-null."""
        members = materialize(members)
        observation = Observation()
        item_counts = materialize(
            members.groupBy("item").agg(F.expr("count(*) AS baskets"))
        )
        large_baskets = materialize(
            members.groupBy("basket")
            .agg(F.expr("count(*) AS size"))
            .observe(observation, F.expr("count(*) AS baskets"))
            .filter(F.col("size") > block_size)
        )
        return cls(
            members, item_counts, large_baskets, observation.get["baskets"], block_size
        )

    def frequent_items(self, min_support: int) -> DataFrame:
        return self.items.filter(F.col("baskets") >= min_support)


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_support`` baskets.

    The ``baskets`` column holds each pair's support count.

    To avoid generating every pair in a large basket, infrequent items are pruned first. Each item
    then defers its largest baskets, up to ``min_support - 1`` of them. All items rank baskets in
    the same order, so a frequent pair still co-occurs in a basket that neither item deferred (the
    prefix filter of Chaudhuri et al., 2006). Only these candidate pairs are looked up in the
    deferred baskets to complete their counts.
    """
    pruned = enrich(
        baskets.members, baskets.frequent_items(min_support), ["item"], "left_semi"
    )
    members_with_size = enrich(pruned, baskets.large, ["basket"])
    large_basket_members = materialize(members_with_size.filter("size IS NOT NULL"))
    deferred = top_k_per_group(
        large_basket_members,
        ["item"],
        [F.desc("size"), F.asc("basket")],
        min(min_support - 1, MAX_DEFERRED_BASKETS),
    ).select("basket", "item")

    non_deferred = enrich(members_with_size, deferred, ["basket", "item"], "left_anti")
    pair_counts = _count_pairs(non_deferred, baskets.block_size)
    for side in ("a", "b"):
        by_item = deferred.groupBy("item").agg(
            F.expr(f"collect_list(basket) AS deferred_{side}")
        )
        pair_counts = enrich(pair_counts, by_item, {f"item_{side}": "item"})
    lookups = pair_counts.filter(
        f"met + greatest(array_size(deferred_a), array_size(deferred_b), 0) >= {min_support:d}"
    ).selectExpr(
        "item_a",
        "item_b",
        "met",
        "explode_outer(coalesce(array_union(deferred_a, deferred_b), deferred_a, deferred_b))"
        " AS basket",
    )
    for side in ("a", "b"):
        membership = large_basket_members.selectExpr(
            "basket", "item", f"true AS holds_{side}"
        )
        lookups = enrich(
            lookups, membership, {"basket": "basket", f"item_{side}": "item"}
        )
    return (
        lookups.groupBy("item_a", "item_b")
        .agg(F.expr("max(met) + count_if(holds_a AND holds_b) AS baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def _count_pairs(members_with_size: DataFrame, block_size: int) -> DataFrame:
    """Count item co-occurrences as ``met``, joining on block pairs to split up large baskets."""
    block_pairs = (
        members_with_size.selectExpr(
            "*", f"coalesce(ceil(size / {block_size:d}), 1) AS blocks"
        )
        .selectExpr(
            "basket",
            "item",
            "pmod(xxhash64(item), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "basket",
            "item",
            "own",
            "least(own, other) low",
            "greatest(own, other) high",
        )
    )
    left, right = (
        block_pairs.withColumnsRenamed({"item": f"item_{s}", "own": f"block_{s}"})
        for s in "ab"
    )
    return (
        left.join(right.hint("merge"), ["basket", "low", "high"])
        .filter("item_a < item_b AND (low = high OR block_a != block_b)")
        .groupBy("item_a", "item_b")
        .agg(F.expr("count(*) AS met"))
    )


def with_item_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``baskets_a`` and ``baskets_b``, the support counts of the two items in each pair."""
    for side in ("a", "b"):
        counts = items.withColumnRenamed("baskets", f"baskets_{side}")
        pairs = enrich(pairs, counts, {f"item_{side}": "item"})
    return pairs


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the itemsets that occur in at least ``min_support`` baskets.

    Each row holds a sorted ``items`` array and its support count in ``baskets``.

    Itemsets start from their least frequent item and are extended by one item per iteration. A
    candidate's ``tail`` lists the items that could still extend it in some baskets, and rows with
    the same candidate and tail are aggregated into one weighted row. Tails contain only items from
    frequent pairs, whose number depends on the support threshold rather than the data volume.
    """
    items = baskets.frequent_items(min_support)
    pairs = materialize(
        with_item_counts(find_frequent_pairs(baskets, min_support), items)
    )
    dfs = [
        items.selectExpr("array(item) AS items", "baskets"),
        pairs.selectExpr("array(item_a, item_b) AS items", "baskets"),
    ]
    candidates = _extend_candidates(_build_pair_candidates(baskets.members, pairs))
    while True:
        candidates, max_tail_size = materialize_and_measure(
            candidates, F.max(F.size("tail"))
        )
        frequent = (
            candidates.groupBy("prefix", "item")
            .agg(F.expr("sum(baskets) AS baskets"))
            .filter(F.col("baskets") >= min_support)
        )
        dfs.append(
            frequent.selectExpr(
                "sort_array(array_append(prefix, item)) items", "baskets"
            )
        )
        if not max_tail_size:
            return union_all(dfs)
        siblings = frequent.groupBy("prefix").agg(
            F.expr("collect_list(item) AS siblings")
        )
        candidates = _extend_candidates(
            enrich(candidates, siblings, ["prefix"], "inner")
            .filter("array_contains(siblings, item)")
            .withColumn("tail", F.expr("sort_array(array_intersect(tail, siblings))"))
        )


def _build_pair_candidates(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build candidates from frequent pairs. The rarer item goes first, as it has fewer partners."""
    partners = (
        pairs.selectExpr(
            "if(baskets_a <= baskets_b, item_a, item_b) AS item",
            "if(baskets_a <= baskets_b, item_b, item_a) AS partner",
        )
        .groupBy("item")
        .agg(F.expr("collect_list(partner) AS partners"))
    )
    basket_items = (
        semi_join(
            members,
            pairs.selectExpr("explode(array(item_a, item_b)) AS item"),
            ["item"],
        )
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .filter("size(items) > 2")
        .groupBy("items")
        .agg(F.expr("count(*) AS baskets"))
    )
    return _extend_candidates(
        enrich(
            basket_items.selectExpr("*", "explode(items) AS item"),
            partners,
            ["item"],
            "inner",
        ).selectExpr(
            "slice(items, 1, 0) AS prefix",
            "item",
            "sort_array(array_intersect(items, partners)) AS tail",
            "baskets",
        )
    )


def _extend_candidates(candidates: DataFrame) -> DataFrame:
    """Extend each candidate itemset (``prefix`` plus ``item``) with each item in its tail."""
    return (
        candidates.selectExpr(
            "array_append(prefix, item) AS prefix",
            "tail",
            "baskets",
            "posexplode(tail) (i, item)",
        )
        .groupBy("prefix", "item", F.expr("slice(tail, i + 2, size(tail)) AS tail"))
        .agg(F.expr("sum(baskets) AS baskets"))
    )
