import random

import pytest

from smeltline.llm import queries, sql
from smeltline.llm.search import top_k
from tests.building import get_physical_plan
from tests.comparing import assert_same_rows
from tests.llm.texts import fetch_corpus_sql_rows, with_clashing_columns

INTEGER_EMBEDDING_SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(query_rows, corpus_rows, k, skip_own_id=True):
    for query_id, query in query_rows:
        candidates = [
            row for row in corpus_rows if not (skip_own_id and row[0] == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        yield from (
            (query_id, n, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_nearest_embeddings_match_sql(spark, corpus_dir):
    expected = fetch_corpus_sql_rows(sql.NEAREST_EMBEDDINGS, corpus_dir)
    assert_same_rows(queries.nearest_embeddings(spark, corpus_dir), expected)


@pytest.mark.parametrize(("element", "unit"), [("bigint", 1), ("float", 0.25)])
def test_tiled_search_with_ties_matches_reference(frame, element, unit):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-2, 2) * unit for _ in range(3)]) for n in range(90)]
    vectors = with_clashing_columns(
        frame(f"vec_id bigint, embedding array<{element}>", rows)
    )
    actual = top_k(vectors, vectors, 7, skip_own_id=unit == 1, tile_rows=10, fan_in=3)
    assert_same_rows(actual, reference_top_k(rows, rows, 7, skip_own_id=unit == 1))
    assert "Cartesian" not in get_physical_plan(
        actual
    ) and "Broadcast" not in get_physical_plan(actual)


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(frame):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1]),
        (4, []),
        (5, [9, 9]),
    ]
    edge_cases = [(5, [9, 9]), (5, [9, 8]), (None, [1, 1]), (6, None), (7, [1, None])]
    vectors = frame(INTEGER_EMBEDDING_SCHEMA, valid_rows + edge_cases)
    assert_same_rows(
        top_k(vectors, vectors, 10, tile_rows=2),
        reference_top_k(valid_rows, valid_rows, 10),
    )

    overflowing = frame(INTEGER_EMBEDDING_SCHEMA, [(1, [2**62]), (2, [-(2**62)])])
    assert_same_rows(
        top_k(overflowing, overflowing, 1), [(1, 1, 2, 1 - 2**63), (2, 1, 1, 1 - 2**63)]
    )


def test_returns_no_rows_without_queries_or_candidates(frame):
    single_row = frame(INTEGER_EMBEDDING_SCHEMA, [(1, [1])])
    empty = frame(INTEGER_EMBEDDING_SCHEMA, [])
    for inputs in [(single_row, empty), (empty, single_row), (single_row, single_row)]:
        assert_same_rows(top_k(*inputs, 3), [])
