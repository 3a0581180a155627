import numpy as np
import pytest

from smeltline.llm import queries
from smeltline.llm.optimise import minimise
from smeltline.llm.quality import cumulative_link_loss, train_quality_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    dataset,
    generate_text,
    with_clashing_columns,
)

DOCS = "doc_id bigint, text string"
RATINGS = "doc_id bigint, grade double"
MARKER_WORDS = {1: "awful", 2: "weak", 4: "fair", 5: "superb"}


def test_keeps_clean_held_out_documents_and_drops_most_others(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dataset(data_dir, "labels")
    is_clean = {
        row["doc_id"]: row["quality"] == 1 and row["toxic"] == 0 for row in labels
    }
    predictions = queries.document_quality(spark, data_dir).filter("held_out").collect()
    keep_rate = {
        clean: np.mean(
            [row.keep for row in predictions if is_clean.get(row.doc_id) is clean]
        )
        for clean in (True, False)
    }
    assert keep_rate[True] > 0.98 and keep_rate[False] < 0.1


def test_learns_four_ordinal_grades(frame):
    grades = [grade for _ in range(60) for grade in MARKER_WORDS]
    rows = [
        (n, f"{generate_text(20, n)} {MARKER_WORDS[grade]}")
        for n, grade in enumerate(grades)
    ]
    docs = frame(DOCS, [*rows, rows[0], (None, "no id"), (-1, None)])
    edge_cases = [(0, 1), (None, 5), (1, None), (2, float("nan")), (-1, 1), (9_999, 3)]
    ratings = frame(RATINGS, [*enumerate(grades), *edge_cases])
    model = train_quality_model(
        with_clashing_columns(docs), with_clashing_columns(ratings)
    )
    assert (
        model.grades.tolist() == list(MARKER_WORDS)
        and (np.diff(model.thresholds) > 0).all()
    )

    unseen = [
        f"{generate_text(20, 1000 + grade)} {marker}"
        for grade, marker in MARKER_WORDS.items()
    ]
    results = apply_to_texts(
        frame, lambda text: model.assess(text, 4), [*unseen, *EDGE_CASE_TEXTS]
    )
    expected_grades, tail_probs = zip(*(result.values() for result in results))
    assert expected_grades[:4] == pytest.approx(list(MARKER_WORDS), abs=0.4)
    assert tail_probs[:4] == pytest.approx([0, 0, 1, 1], abs=0.15)
    assert results[4:7] == [{"expected_grade": 1, "tail_probability": 0}] * 3
    assert all(0 <= prob <= 1 for prob in tail_probs) and results[7] == results[8]


@pytest.mark.parametrize(
    ("bounds", "grade_count"), [({"max_rows": 3}, 3), ({"max_features": 1}, 1), ({}, 6)]
)
def test_training_sample_respects_size_limits(frame, bounds, grade_count):
    docs = frame(DOCS, [(n, "word") for n in range(6)])
    ratings = frame(RATINGS, [(n, n + 1) for n in range(6)])
    assert len(train_quality_model(docs, ratings, **bounds).grades) == grade_count


def test_loss_gradients_match_finite_differences():
    gaps = np.array([-1, 0.3, -2])
    scores = np.linspace(-4, 4, 8)
    levels = np.arange(8) % 4
    loss, *gradients = cumulative_link_loss(gaps, scores, levels)
    for index, derivative in enumerate(np.concatenate(gradients)):
        perturbed = np.concatenate([gaps, scores]) + 1e-6 * (np.arange(11) == index)
        perturbed_loss, _, _ = cumulative_link_loss(
            perturbed[:3], perturbed[3:], levels
        )
        assert (perturbed_loss - loss) / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_l1_penalty_soft_thresholds_weights():
    target = np.array([3, -3, 0.5, -2])
    penalties = np.array([1.0, 1, 1, 0])
    weights = minimise(
        lambda w: (((w - target) ** 2).sum() / 2, w - target), np.ones(4), 50, penalties
    )
    assert weights == pytest.approx([2, -2, 0, -2], abs=1e-3)
