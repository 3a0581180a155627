"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each (block, shard) pair is a
tile, scored by matrix multiplication and reduced to the top ``k`` per query. The partial results
are merged by tree aggregation. Neither side is broadcast or collected, so both can be any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from smeltline.llm import tasks
from smeltline.llm.characters import sizes_to_offsets, flag_changes, members

# Target number of vectors per tile side, reduced when they would exceed TILE_BYTES.
TILE_ROWS = 16_384
TILE_BYTES = 32 * 1024 * 1024
MERGE_FAN_IN = 32

_SCORES_PER_BATCH = 1_000_000
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``, or null if x is not finite."""
    return F.transform(
        tasks.column(vector),
        lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    tile_rows: int = TILE_ROWS,
    fan_in: int = MERGE_FAN_IN,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1 and ties are broken by ascending id. If there are fewer than ``k`` candidates,
    all are returned. ``skip_own_id`` excludes the candidate with the same id as the query. If both
    sides hold integers, scores are exact and clamped to the 64-bit range; otherwise they are
    doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. If either side is empty, the result is empty. Other columns are not read.
    """
    if k < 1 or fan_in < 2 or tile_rows < 1:
        raise ValueError("k and tile_rows must be at least 1, and fan_in at least 2.")
    tasks.prepare_session(queries.sparkSession)
    valid_dfs = [
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    ]
    element_types = [df.schema["vector"].dataType.elementType for df in valid_dfs]
    is_integer = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    num_blocks, num_shards = (
        _choose_partition_count(df, tile_rows) for df in valid_dfs
    )

    def search_tile(
        tile_key: tuple, query_table: pa.Table, candidate_table: pa.Table
    ) -> pa.Table:
        table = _search_tile(
            query_table,
            candidate_table,
            k,
            skip_own_id,
            np.int64 if is_integer else np.float64,
        )
        return table.append_column("branch", pa.repeat(tile_key[1], len(table)))

    score_type = "bigint" if is_integer else "double"
    schema = f"query_id bigint, best array<struct<cost {score_type}, vec_id bigint>>, branch bigint"
    tiled_queries = _group_by_tile(
        valid_dfs[0], ("block", num_blocks), ("shard", num_shards)
    )
    tiled_candidates = _group_by_tile(
        valid_dfs[1], ("shard", num_shards), ("block", num_blocks)
    )
    top_matches = tiled_queries.cogroup(tiled_candidates).applyInArrow(
        search_tile, schema
    )

    # Cost is the negated score, so an ascending sort puts the entries in rank order.
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
    num_branches = num_shards
    while num_branches > 1:
        parent = F.expr(f"branch div {fan_in}").alias("branch")
        top_matches = top_matches.groupBy("query_id", parent).agg(merged.alias("best"))
        num_branches = -(-num_branches // fan_in)
    return top_matches.select("query_id", F.posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.cost AS score"
    )


def _is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        tasks.column(id_column).cast("bigint").alias("id"),
        tasks.column(vector_column).alias("vector"),
    )
    return vectors.filter(F.col("id").isNotNull() & F.forall("vector", _is_finite))


def _choose_partition_count(df: DataFrame, tile_rows: int) -> int:
    num_rows, max_dim = df.select(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        1, -(-num_rows // tile_rows), -(-8 * num_rows * (max_dim or 0) // TILE_BYTES)
    )


def _group_by_tile(
    df: DataFrame, hash_axis: tuple[str, int], replication_axis: tuple[str, int]
) -> GroupedData:
    """Group vectors by tile, hash-partitioning along one axis and replicating along the other."""
    return df.select(
        # Re-alias to avoid ambiguous columns when both sides come from the same DataFrame.
        F.col("id").alias("id"),
        F.col("vector").alias("vector"),
        F.pmod(F.xxhash64("id"), F.lit(hash_axis[1])).alias(hash_axis[0]),
        F.explode(F.expr(f"sequence(0L, {replication_axis[1] - 1}L)")).alias(
            replication_axis[0]
        ),
    ).groupBy("block", "shard")


def _to_matrix(table: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix with their vectors as rows."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), sizes.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    order = np.argsort(ids)
    if not flag_changes(ids[order]).all():
        order = np.lexsort([*matrix.T[::-1], ids])[::-1]
        order = order[flag_changes(ids[order])][::-1]
    return ids[order], matrix[order]


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    skip_own_id: bool,
    dtype: type,
) -> pa.Table:
    """Return each query's top ``k`` candidates within one tile, in rank order."""
    (query_ids, queries), (candidate_ids, candidates) = _to_matrix(
        query_table, dtype
    ), _to_matrix(candidate_table, dtype)
    # Select one extra candidate in case a self-match has to be dropped.
    num_selected = min(k + skip_own_id, len(candidate_ids))
    top_indices = np.zeros((len(query_ids), num_selected), np.int64)
    costs = np.zeros((len(query_ids), num_selected), dtype)
    for rows, scores in (
        _iter_score_batches(queries, candidates) if num_selected else ()
    ):
        top_indices[rows] = _top_k_indices(scores, num_selected)
        costs[rows] = -np.take_along_axis(scores, top_indices[rows], axis=1)
    top_ids = candidate_ids[top_indices]
    keep_mask = (top_ids != query_ids[:, None]) | (not skip_own_id)
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    entries = tasks.to_struct_array(cost=costs[keep_mask], vec_id=top_ids[keep_mask])
    top_matches = tasks.to_list_array(entries, sizes_to_offsets(keep_mask.sum(axis=1)))
    return pa.table({"query_id": query_ids, "best": top_matches})


def _iter_score_batches(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the row slice and score matrix for each batch of queries."""
    dim = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :dim]
    candidates = candidates[:, :dim]
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    # Integer arithmetic in float64 is exact as long as no sum reaches 2^53.
    score_bound = np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0)
    needs_big_integers = queries.dtype.kind == "i" and score_bound >= 2**52
    if needs_big_integers:
        left = queries.astype(object)
        right = candidates.astype(object)
    batch_size = max(1, _SCORES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        scores = left[start : start + batch_size] @ right.T
        if needs_big_integers:
            scores = np.clip(scores, -_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
        elif not np.isfinite(score_bound):
            scores[np.isnan(scores)] = -np.inf
        yield slice(start, start + batch_size), scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, highest score first.

    Ties are broken by ascending index. Only scores at or above the ``k``-th highest are sorted.
    """
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero(scores >= kth_scores)
    order = np.lexsort([-scores[rows, columns], rows])
    _, rank = members(np.bincount(rows))
    return columns[order][rank < k].reshape(-1, k)
