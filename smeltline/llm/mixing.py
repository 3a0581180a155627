"""Resample a multi-source corpus to match target source weights.

Each source is first repeated for as many full epochs as fit in its target size. The remainder is
filled by weighted sampling without replacement (Efraimidis and Spirakis, "Weighted random sampling
with a reservoir", 2006): each document gets an exponential sampling key with its quality as the
rate, and documents are selected in ascending key order until their sizes add up to the remainder.

Only keys and sizes are shuffled, and cumulative sums over large sources are computed in slices.
This yields one cutoff key per source, so the document text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltline.llm.tasks import column, sanitize_text
from smeltline.operators.joins import broadcast_if_small, enrich
from smeltline.operators.ordering import Ordering, preceding_sum
from smeltline.scratch import materialize

MAX_EPOCHS = 3
MIN_SLICE_KEYS = 200

# Matches sequences of symbols, as opposed to words, whitespace or ordinary prose punctuation.
_SYMBOLS = r"""[#$%&*+<=>@\\^_`{|}~]+|!!+"""


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def prose_quality(text: Column | str) -> Column:
    """Score unrated text for sampling: 1 for prose, about 0.1 if a symbol follows every word."""
    symbol_count = F.regexp_count(sanitize_text(text), F.lit(_SYMBOLS))
    return 1 / (1 + 64.0 * symbol_count / (F.octet_length(sanitize_text(text)) + 1))


def assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order, nulls last."""
    source_names = (
        sources.select("source").distinct().withColumn("is_null", F.isnull("source"))
    )
    source_names = materialize(source_names)
    ordering = Ordering.of(source_names, [], ["is_null", "source"])
    indexed = ordering.scan(source_names, {"place": preceding_sum("1")}, is_stored=True)
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("place") % len(cycle)).cast("int")
    )
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    quality: Column | str,
    *,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of ``copies`` of each row to include in the mix.

    Each row is returned as a ``document`` struct to avoid column name collisions, along with its
    source's ``source_size`` and ``target``. ``weights`` maps each ``source`` to a ``weight``, which
    determines its share of ``budget`` (by default, the total size of all documents). Targets are
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources by weight. Documents are never split, so a source deviates from its target by at most
    half a document. The result is deterministic for a given ``seed``.

    A null source is treated as a regular source. Sources without a positive weight get no copies.
    Null or negative sizes count as 0. Rows with null or non-positive quality are sampled last.
    Within a source, rows with the same id (including null) and quality share a sampling key and
    are included or excluded as a single document. Empty input produces an empty plan.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        column(source_column).alias("source"),
        _exponential_key(column(id_column), column(quality), seed).alias("key"),
        F.greatest(column(size).cast("bigint"), F.lit(0)).alias("size"),
    )
    keys = materialize(
        keyed_docs.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    targets = broadcast_if_small(
        _compute_source_targets(keys, weights, budget, max_epochs)
    )
    sampling_rules = broadcast_if_small(
        enrich(targets, _compute_cutoffs(keys, targets), ["source"], match_nulls=True)
    )
    return enrich(keyed_docs, sampling_rules, ["source"], match_nulls=True).selectExpr(
        "document",
        "source_size",
        "target",
        "epochs + if(key <= cutoff, 1, 0) AS copies",
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan ``copies`` times and restore its original columns."""
    repeated = plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return repeated.select("document.*")


def _exponential_key(doc_id: Column, quality: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) + 0.5) / 2**52
    rate = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1e-100))
    return -F.log(uniform) / rate


def _compute_source_targets(
    keys: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target size and number of full ``epochs`` in the target."""
    source_sizes = keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    by_source = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        enrich(source_sizes, by_source, ["source"], match_nulls=True).withColumns(
            {
                "weight": F.expr("nvl(weight, 0)"),
                "limit": F.col("source_size") * float(max_epochs),
            }
        )
    )
    if budget is None:
        budget = sources.select(F.sum("source_size")).first()[0] or 0
    target = F.least("limit", _allocate_budget(sources, budget))
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _allocate_budget(sources: DataFrame, budget: float) -> Column:
    """Return each source's weighted share of the budget left after allocating to capped sources."""
    is_capped = F.lit(False)
    prev_capped_count = -1
    share = F.lit(0.0)
    while True:
        capped_count, capped_size, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("limit")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return share
        share = F.col("weight") * float(budget - capped_size) / uncapped_weight
        is_capped = share > F.col("limit")
        prev_capped_count = capped_count


def _compute_cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the key at which each source's cumulative size is closest to its remaining target."""
    ordering = Ordering.of(keys, ["source"], ["key"], min_slice_rows=MIN_SLICE_KEYS)
    cumulative_sizes = ordering.scan(
        keys, {"size_before": preceding_sum("size")}, is_stored=True
    )
    return (
        enrich(cumulative_sizes, targets, ["source"], match_nulls=True)
        .filter("size_before + size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("key").alias("cutoff"))
    )
