"""Near-duplicate clustering using DartMinHash signatures and LSH banding.

Each text is represented as a set of word shingles weighted by frequency. Two texts are connected
by an edge if they share a signature band and their weighted Jaccard similarity, computed from the
shingles themselves, meets the threshold. Clusters are the connected components of this graph.

Buckets are never capped or expanded into all candidate pairs:

1. Texts with identical shingles are deduplicated before banding.
2. Each bucket member is compared with the bucket's most central text. This resolves a group of
   near-duplicates with one comparison per member.
3. Buckets that still span multiple clusters are split into blocks, which are paired into tiles. A
   task compares a tile's texts by matrix multiplication and emits at most one edge per text.
   Blocks of texts already in the centre's cluster are never paired with each other.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltline.llm import darts, tasks
from smeltline.llm.characters import (
    SPACE,
    Characters,
    sizes_to_offsets,
    flag_changes,
    members,
    find_runs,
    mix64,
    hash_spans,
)
from smeltline.operators.aggregates import union_all
from smeltline.operators.graph import connected_components
from smeltline.operators.joins import broadcast_if_small, enrich
from smeltline.scratch import materialize, passing_tables

# Approximate block size limits. A block of long texts reaches the shingle limit first.
MAX_BLOCK_TEXTS = 512
MAX_BLOCK_SHINGLES = 500_000

_SKETCH_SCHEMA = (
    "struct<digest: binary, size: int, buckets: array<bigint>, shingles: array<int>>"
)
_COLUMNS_PER_BATCH = 2048

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** bands``. With
    the defaults, this is three in a million at the threshold and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(f"{self} is not possible")


def find_duplicate_clusters(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = MAX_BLOCK_TEXTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest id in its cluster.

    The full text is lowercased and split on whitespace. A text shorter than one shingle counts as
    a single shingle, so null, empty and blank texts form one cluster. Rows sharing an id are one
    document, which is clustered with the duplicates of each of its texts. Rows with a null id are
    dropped. Empty input returns no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    valid_docs = docs.select(
        tasks.column(id_column).cast("bigint").alias("id"),
        tasks.column(text_column).alias("text"),
    ).filter("id IS NOT NULL")
    sketch = tasks.map_texts("text", partial(_compute_sketches, rule), _SKETCH_SCHEMA)
    with passing_tables(spark) as checkpoint:
        sketches = checkpoint(
            valid_docs.select("id", sketch.alias("sketch")).select("id", "sketch.*")
        )
        # Deduplicate by digest, using the smallest id as the canonical id.
        texts = checkpoint(
            sketches.groupBy("digest").agg(
                F.min("id").alias("id"),
                F.min("size").alias("size"),
                F.first("buckets").alias("buckets"),
            )
        )
        canonical_ids = texts.select("digest", F.col("id").alias("first_id"))
        exact_edges = enrich(
            sketches.select("id", "digest"), canonical_ids, ["digest"]
        ).drop("digest")
        edges = exact_edges.union(
            _find_near_duplicate_edges(texts, sketches, rule, block_texts, checkpoint)
        )
        ids = sketches.select("id").distinct()
        clusters = enrich(ids, connected_components(edges), {"id": "node"})
        return materialize(
            clusters.selectExpr("id AS doc_id", "nvl(component, id) AS class_id")
        )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    If several rows share that id, one with the longest text is kept. All null-id rows are kept.
    """
    clusters = find_duplicate_clusters(
        docs, rule, id_column=id_column, text_column=text_column
    )
    canonical_ids = clusters.filter("doc_id = class_id").select(
        F.col("doc_id").alias("id")
    )
    doc_id = tasks.column(id_column).cast("bigint")
    keyed_rows = docs.select(doc_id.alias("id"), F.struct("*").alias("row"))
    # Ordering by the text itself would send it through the shuffle a second time.
    text = F.col("row")[text_column]
    window = Window.partitionBy("id").orderBy(
        F.octet_length(text).desc(), F.xxhash64(text)
    )
    deduplicated = (
        keyed_rows.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .join(canonical_ids, "id", "left_semi")
    )
    return deduplicated.select("row.*").union(docs.filter(doc_id.isNull()))


def _find_near_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    rule: SimilarityConfig,
    block_texts: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return enough edges to connect all distinct texts that share a bucket and are similar."""
    bucketed = texts.select("id", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    candidates = checkpoint(
        enrich(bucketed, broadcast_if_small(bucket_sizes), ["bucket"], "inner")
    )
    # Score centrality by bucket size: the text that others derive from is in the largest buckets.
    centrality = broadcast_if_small(
        candidates.groupBy("id").agg(F.sum("crowd").alias("centrality"))
    )
    shingles = checkpoint(
        enrich(sketches, centrality, ["id"], "left_semi")
        .dropDuplicates(["id", "digest"])
        .select("id", "shingles")
    )
    centres = (
        enrich(candidates, centrality, ["id"])
        .groupBy("bucket")
        .agg(F.expr("min_by(id, struct(-centrality, id)) AS centre"))
    )
    centre_pairs = checkpoint(
        enrich(candidates, centres, ["bucket"]).filter("id != centre")
    )
    clusters = connected_components(
        _filter_similar_to_centre(centre_pairs, shingles, rule.threshold)
    )
    blocks = _assign_blocks(
        checkpoint(_find_unresolved_buckets(centre_pairs, clusters)), block_texts
    )
    tile_edges = (
        _build_tiles(blocks, shingles)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_link_tiles, rule.threshold), "node bigint, component bigint"
        )
    )
    return clusters.union(tile_edges)


def _filter_similar_to_centre(
    centre_pairs: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    pairs = enrich(centre_pairs.select("id", "centre").distinct(), shingles, ["id"])
    pairs = enrich(pairs, shingles.toDF("centre", "central"), ["centre"])
    overlap = F.size(F.array_intersect("shingles", "central"))
    similarity = overlap / (F.size("shingles") + F.size("central") - overlap)
    return pairs.filter(similarity >= threshold).select("id", "centre")


def _find_unresolved_buckets(centre_pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    ``label`` is the member's cluster and ``pool`` is the cluster of the bucket's centre.
    """
    labelled = enrich(centre_pairs, clusters.toDF("id", "own_class"), ["id"])
    labelled = enrich(
        labelled, clusters.toDF("centre", "centre_class"), ["centre"]
    ).selectExpr(
        "bucket",
        "id",
        "size",
        "nvl(own_class, id) AS label",
        "nvl(centre_class, centre) AS pool",
    )
    bucket_status = labelled.groupBy("bucket").agg(
        F.expr("min(label) < max(label) AS is_open")
    )
    return enrich(labelled, bucket_status.filter("is_open"), ["bucket"], "left_semi")


def _assign_blocks(unresolved: DataFrame, block_texts: int) -> DataFrame:
    """Assign each text a ``block`` per group and a count of blocks to pair with (``partners``).

    The same texts tend to collide in many bands, so a pool's buckets are merged into one group if
    that needs fewer comparisons than one group per bucket. Texts outside the pool's cluster fill
    the first blocks. Costs are estimated from aggregates, so only the chosen layout is built.
    """
    bucket_members = unresolved.selectExpr(
        "id",
        "label",
        "pool",
        "bucket",
        f"greatest(size, {MAX_BLOCK_SHINGLES // block_texts}) AS load",
    )
    groupings = [
        bucket_members.drop("bucket").distinct().withColumn("group", F.col("pool")),
        bucket_members.withColumnRenamed("bucket", "group"),
    ]
    group_loads = union_all(
        texts.groupBy("pool", "group").agg(
            F.lit(by_bucket).alias("by_bucket"),
            F.expr("sum(if(label = pool, 0, load)) AS open"),
            F.expr("sum(if(label = pool, load, 0)) AS settled"),
        )
        for by_bucket, texts in enumerate(groupings)
    )
    cost_saving_sql = (
        "sum(if(by_bucket = 0, open, -open)::decimal(19) * (open + settled))"
    )
    best_grouping = group_loads.groupBy("pool").agg(
        F.expr(f"int({cost_saving_sql} > 0) AS by_bucket")
    )
    block_counts = materialize(
        enrich(
            group_loads, best_grouping, ["pool", "by_bucket"], "left_semi"
        ).selectExpr(
            "by_bucket",
            "group",
            f"ceil(open / {MAX_BLOCK_SHINGLES}) AS open_blocks",
            f"settled div {MAX_BLOCK_SHINGLES} + 1 AS settled_blocks",
        )
    )
    group_members = union_all(
        enrich(
            texts,
            block_counts.filter(F.col("by_bucket") == by_bucket),
            ["group"],
            "inner",
        )
        for by_bucket, texts in enumerate(groupings)
    )
    return group_members.distinct().selectExpr(
        "id",
        "label",
        "xxhash64(by_bucket, group) AS group",
        """if(label = pool, open_blocks + pmod(xxhash64(id), settled_blocks),
              pmod(xxhash64(id), open_blocks)) AS block""",
        "open_blocks + if(label = pool, 0, settled_blocks) AS partners",
    )


def _build_tiles(blocks: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return the ``label`` and ``shingles`` of the texts in each ``tile`` (a pair of blocks)."""
    return (
        enrich(blocks, shingles, ["id"], "inner")
        .withColumn(
            "partner",
            F.explode(F.expr("array_remove(sequence(0, partners - 1), block)")),
        )
        .selectExpr(
            "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
            "label",
            "shingles",
        )
    )


def _compute_sketches(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = _compute_sorted_shingles(texts, rule.shingle_words)
    is_first = flag_changes(hashes)
    is_first[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_first)
    weights = np.diff(run_starts, append=len(hashes))
    text_indices, _ = members(np.diff(np.searchsorted(run_starts, offsets)))

    signatures = darts.compute_signatures(
        text_indices, hashes[run_starts], weights, rule.bands * rule.band_size
    )
    band_starts = np.arange(0, signatures.size, rule.band_size)
    buckets = hash_spans(signatures.ravel(), band_starts, band_starts + rule.band_size)
    # Treating each shingle occurrence as distinct makes plain Jaccard equal to weighted Jaccard.
    _, occurrence_indices = members(weights)
    elements = mix64(hashes + occurrence_indices.view(np.uint64)).astype(np.int32)
    return tasks.to_struct_array(
        digest=pa.array(
            map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])), pa.binary()
        ),
        size=np.diff(offsets).astype(np.int32),
        buckets=tasks.to_list_array(
            buckets.view(np.int64), np.arange(len(texts) + 1) * rule.bands
        ),
        shingles=tasks.to_list_array(elements, offsets),
    )


def _compute_sorted_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, sorted within each text, and the offsets delimiting the texts."""
    characters = Characters.of([text.lower() for text in texts.to_pylist()])
    starts, ends = find_runs(characters.kinds != SPACE)
    word_offsets = np.searchsorted(starts, characters.bounds)
    shingle_counts = np.maximum(np.diff(word_offsets) - shingle_words + 1, 1)
    text_indices, positions = members(shingle_counts)
    shingle_starts = word_offsets.take(text_indices) + positions
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, word_offsets.take(text_indices + 1)
    )
    hashes = hash_spans(
        hash_spans(characters.points, starts, ends), shingle_starts, shingle_ends
    )
    offsets = sizes_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    return hashes, offsets


def _link_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            shingle_sets = (
                shingles.values.to_numpy() for shingles in batch["shingles"]
            )
            yield from zip(
                batch["tile"].to_pylist(), batch["label"].to_pylist(), shingle_sets
            )

    def iter_edges() -> Iterator[dict]:
        for _, tile_rows in itertools.groupby(iter_rows(), itemgetter(0)):
            _, labels, shingle_sets = zip(*tile_rows)
            pairs = {
                (labels[node], labels[root])
                for node, root in _find_component_roots(shingle_sets, threshold)
            }
            yield from ({"node": a, "component": b} for a, b in pairs if a != b)

    return tasks.batch_rows(
        iter_edges(), pa.schema({"node": pa.int64(), "component": pa.int64()})
    )


def _find_component_roots(
    shingle_sets: tuple[np.ndarray, ...], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield ``(index, root)`` for each non-root set in the similarity graph.

    The root is the lowest index in the set's connected component.
    """
    sizes = np.array([len(elements) for elements in shingle_sets])
    set_indices, _ = members(sizes)
    entries = np.sort(np.concatenate(shingle_sets).astype(np.int64) << 32 | set_indices)
    # An element unique to one set is in no intersection, and a set with too many of them cannot
    # meet the threshold. This prunes texts that only share boilerplate; each pass may expose more.
    is_candidate = np.ones(len(shingle_sets), bool)
    for _ in range(3):
        entries = entries[is_candidate[entries & 0xFFFFFFFF]]
        is_first = flag_changes(entries >> 32)
        entries = entries[~(is_first & np.roll(is_first, -1))]
        is_candidate = (
            np.bincount(entries & 0xFFFFFFFF, minlength=len(shingle_sets)) / sizes
            >= threshold
        )
    entries = entries[is_candidate[entries & 0xFFFFFFFF]]
    candidates = np.flatnonzero(is_candidate)
    if len(candidates) < 2:
        return

    rows = np.searchsorted(candidates, entries & 0xFFFFFFFF)
    overlaps = _count_intersections(
        rows, np.cumsum(flag_changes(entries >> 32)) - 1, len(candidates)
    )
    is_similar = (
        overlaps / (np.add.outer(sizes[candidates], sizes[candidates]) - overlaps)
        >= threshold
    )
    is_unvisited = np.ones(len(candidates), bool)
    for root in range(len(candidates)):
        frontier = [root] if is_unvisited[root] else []
        while len(frontier):
            is_unvisited[frontier] = False
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & is_unvisited)
            yield from ((node, candidates[root]) for node in candidates[frontier])


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute ``M @ M.T`` from the coordinates of a binary matrix's ones, sorted by column."""
    overlaps = np.zeros((num_sets, num_sets))
    for first_column in range(0, columns[-1] + 1, _COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [first_column, first_column + _COLUMNS_PER_BATCH])
        )
        matrix = np.zeros((num_sets, columns[batch][-1] - first_column + 1), np.float32)
        matrix[rows[batch], columns[batch] - first_column] = 1
        overlaps += matrix @ matrix.T
    return overlaps
