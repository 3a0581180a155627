from collections import Counter

import pytest

import corpus_pipeline
from smeltline.llm import queries
from smeltline.llm.datasets import SCHEMAS
from smeltline.scratch import materialize
from tests.llm.texts import LONG_TEXT, generate_text, with_clashing_columns


@pytest.fixture(scope="module")
def results(spark, frame):
    """Return each stage's output rows for a synthetic corpus that exercises every stage."""
    base_rows = [
        (n, generate_text(200, n), "aa", "big" if n % 5 else "a", None)
        for n in range(20)
    ]
    edge_cases = [
        (100, None, "aa", "big", None),
        (101, "", None, None, 0),
        (102, "совсем другой язык", None, "big", 18),
        (103, generate_text(200, 1) + " added", "aa", "a", 0),
        (
            104,
            f"{generate_text(50, 104)} me@example.org {generate_text(50, 105)}",
            None,
            "a",
            0,
        ),
        (None, generate_text(200, 106), "aa", None, None),
        (107, LONG_TEXT, "aa", "long", None),
        base_rows[0],
    ]
    docs = frame(SCHEMAS["documents"], base_rows + edge_cases)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_clashing_columns(docs), ""))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_but_the_last_return_document_columns(results):
    *intermediate_results, _ = results.values()
    assert {tuple(rows[0].asDict()) for rows in intermediate_results} == {
        corpus_pipeline.COLUMNS
    }


def test_language_id_drops_unknown_languages_and_labels_the_rest(results):
    assert ids(results["language_id"]) == Counter([*range(20), 0, 103, 104, None, 107])
    assert {row.lang for row in results["language_id"]} == {"aa"}


def test_near_dedup_keeps_one_document_per_cluster(results):
    assert ids(results["near_dedup"]) == Counter([*range(20), 104, None, 107])


def test_pii_stage_masks_only_personal_data(results):
    expected = {row.doc_id: row.text for row in results["near_dedup"]}
    expected[104] = expected[104].replace("me@example.org", "[EMAIL]")
    assert {row.doc_id: row.text for row in results["pii"]} == expected
    assert all(row.n_chars == len(row.text) for row in results["pii"])


def test_small_sources_are_upsampled_and_every_copy_is_tokenized(results):
    assert ids(results["source_mix"]) == Counter([*range(20), 104, None] * 3 + [107])
    assert ids(results["bpe"]) == ids(results["source_mix"])
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in results["bpe"]
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.sharded_tokens,
        queries.nearest_embeddings,
        queries.document_quality,
        queries.source_mix,
        queries.bpe_round_trip,
        queries.personal_data,
        queries.near_duplicate_classes,
        queries.document_languages,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
