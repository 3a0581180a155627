from collections import Counter, defaultdict

import pytest

from smeltline.llm import mixing, queries, sql
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import apply_to_texts, fetch_corpus_sql_rows, with_clashing_columns

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, capping each source at 3 epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * per_weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * per_weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_its_target(spark, corpus_dir):
    rows = queries.source_mix(spark, corpus_dir).collect()
    by_source = defaultdict(list)
    assert_same_rows(
        [row[:3] for row in rows], fetch_corpus_sql_rows(sql.SOURCE_SIZES, corpus_dir)
    )
    for row in rows:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {source: by_source[source][0].source_size for source in sources}
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    )
    assert any(targets[source] == 3 * sizes[source] for source in sources)
    for source, docs in by_source.items():
        epochs = targets[source] // sizes[source]
        assert [doc.target for doc in docs] == pytest.approx(
            [targets[source]] * len(docs)
        )
        assert {doc.copies for doc in docs} <= {epochs, min(epochs + 1, 3)}
        deviation = abs(sum(doc.taken for doc in docs) - targets[source])
        assert deviation <= max(doc.size for doc in docs) / 2


def test_quality_weighted_sample_is_the_same_with_and_without_slicing(
    spark, frame, monkeypatch
):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "'hot' AS source", "1 AS size", "1 + id % 2 * 3 AS quality"
    )

    def sample_doc_ids(df):
        plan = mixing.plan_mix(
            df, frame(WEIGHTS_SCHEMA, [("hot", 1)]), "size", "quality", budget=600
        )
        return sorted(doc_id for doc_id, *_ in collect_rows(mixing.apply_mix(plan)))

    sliced_ids = sample_doc_ids(docs)
    assert (
        len(sliced_ids) == 600
        and 0.72 < sum(doc_id % 2 for doc_id in sliced_ids) / 600 < 0.84
    )
    monkeypatch.setattr(mixing, "MIN_SLICE_KEYS", 6000)
    assert sample_doc_ids(docs.repartition(3)) == sliced_ids


def test_edge_case_rows_keep_their_columns_and_get_expected_copy_counts(frame):
    rows = [
        *[(1, None, 5, 1.0)] * 2,
        (2, None, 10, None),
        (None, "small", 2, float("nan")),
        (3, "small", None, 1.0),
        (4, "unweighted", 14, 1.0),
    ]
    docs = with_clashing_columns(
        frame("doc_id int, source string, size int, quality double", rows)
    )
    weights = frame(
        WEIGHTS_SCHEMA, [(None, 1), ("small", 9), ("absent", 5), ("unweighted", None)]
    )
    mixed = mixing.apply_mix(mixing.plan_mix(docs, weights, "size", "quality"))
    assert mixed.columns == docs.columns
    assert Counter(row[0] for row in collect_rows(mixed)) == {1: 4, 2: 1, None: 3, 3: 3}


def test_symbols_lower_prose_quality(frame):
    scores = apply_to_texts(
        frame, mixing.prose_quality, [None, "Plain, élan!", "buy$$$ now!! " * 9]
    )
    assert scores == [1, 1, pytest.approx(0.1, abs=0.02)]
