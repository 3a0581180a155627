import itertools
import random
from collections import Counter

import numpy as np
import pytest

from smeltline.llm import darts, near_duplicates, queries
from smeltline.llm.characters import mix64
from smeltline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.building import get_physical_plan
from tests.comparing import assert_same_rows
from tests.llm.texts import dataset, generate_text, with_clashing_columns, words

DOCS_SCHEMA = "doc_id bigint, text string"


def reference_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each id to its cluster label using all-pairs weighted Jaccard similarity."""

    def count_shingles(text):
        tokens = (text or "").lower().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))

    clusters, shingles = {n: n for n in texts}, {
        n: count_shingles(text) for n, text in texts.items()
    }
    sizes = {n: counts.total() for n, counts in shingles.items()}
    for a, b in itertools.combinations(sorted(shingles, key=sizes.get), 2):
        overlap = (
            (shingles[a] & shingles[b]).total() if sizes[a] / sizes[b] >= 0.8 else 0
        )
        if overlap / (sizes[a] + sizes[b] - overlap) >= 0.8:
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {
                n: low if label == high else label for n, label in clusters.items()
            }
    return clusters


def replace_random_words(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(original)), num_edits))
    return [
        f"x{rng.random()}" if i in positions else word
        for i, word in enumerate(original)
    ]


def test_clusters_match_all_pairs_reference(spark, corpus_dir):
    expected = reference_clusters(
        {row["doc_id"]: row["text"] for row in dataset(corpus_dir)}
    )
    assert_same_rows(
        queries.near_duplicate_classes(spark, corpus_dir),
        [(doc_id, label, doc_id == label) for doc_id, label in expected.items()],
    )


def test_tiling_hot_buckets_preserves_clusters(frame):
    rng, original = random.Random(0), words(200)
    similar = [
        replace_random_words(original, rng.randint(0, 6), rng) for _ in range(60)
    ]
    # These share most LSH buckets with the others, but each is a near duplicate of its own variant only.
    distant = [replace_random_words(original, 8, rng) for _ in range(30)]
    texts = [
        " ".join(text)
        for text in [
            *similar,
            *distant,
            *(replace_random_words(t, 3, rng) for t in distant),
        ]
    ]
    rng.shuffle(texts)
    expected = reference_clusters(dict(enumerate(texts)))
    assert 30 < len(set(expected.values())) < 60
    config = SimilarityConfig(bands=8, band_size=1)
    actual = find_duplicate_clusters(
        frame(DOCS_SCHEMA, enumerate(texts)), config, block_texts=16
    )
    assert_same_rows(actual, expected.items())


def test_hot_bucket_texts_are_assigned_once_without_exploding_rows(spark):
    hot_buckets = spark.range(50 * 32).selectExpr(
        "id div 50 AS bucket",
        "id % 50 AS id",
        "100 AS size",
        "if(id % 50 < 45, 0, id % 50) AS label",
        "0L AS pool",
    )
    blocks = near_duplicates._assign_blocks(hot_buckets, block_texts=16)
    assert_same_rows(blocks.select("id"), [(text_id,) for text_id in range(50)])
    assert "Generate" not in get_physical_plan(blocks)


def test_keeps_one_row_per_cluster_with_all_columns(frame):
    text = generate_text(100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text.upper()} more"),
        (8, None),
        (9, ""),
        (3, "z"),
    ]
    rows += [(3, "c d"), (4, "C  D"), (None, text), (None, text)]
    docs = with_clashing_columns(frame(DOCS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, text), (8, None), (3, "c d"), (None, text), (None, text)]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    ("count", "scale"), [(1, 5), (6, 1), (300, 0.01), (300, 900), (40_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(count, scale):
    weights = np.random.default_rng(count).exponential(scale, (2, count)) * [[1], [1.5]]
    elements = np.tile(mix64(np.arange(count, dtype=np.uint64)), 2)
    batched = darts.compute_signatures(
        np.repeat([0, 1], count), elements, weights.ravel(), 2000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(batched[0] == batched[1]) == pytest.approx(similarity, abs=0.04)
    unbatched = darts.compute_signatures(
        np.zeros(count, int), elements[:count], weights[1], 2000
    )
    assert (unbatched[0] == batched[1]).all()
