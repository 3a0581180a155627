import pytest
from pyspark.sql import functions as F

from smeltline.llm import queries
from smeltline.llm.datasets import load
from smeltline.llm.language import train_language_model
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    dataset,
    generate_text,
    with_clashing_columns,
)

DOCS_SCHEMA = "text string, lang string"
# Synthetic languages with partially overlapping alphabets.
LETTERS = {"aa": "abcdefghij", "bb": "ghijklmnop", "cc": "nopqrsßéü"}
UNDETERMINED = {"lang": "und", "score": 0, "proportions": []}


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (generate_text(500, n, letters), lang)
        for lang, letters in LETTERS.items()
        for n in range(20)
    ]
    edge_cases = [
        (None, "aa"),
        ("zzz", None),
        ("zzz", "und"),
        ("123", "no letters"),
        rows[0],
    ]
    return train_language_model(
        with_clashing_columns(frame(DOCS_SCHEMA, rows + edge_cases))
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, larger_data_dir, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in dataset(larger_data_dir)}
    predictions = collect_rows(
        queries.document_languages(spark, larger_data_dir).drop("proportions")
    )
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.99 * len(is_correct) > 0
    )

    corrupted_lang = F.when(queries.is_held_out(), "xx").otherwise(F.col("lang"))
    docs = load(spark, larger_data_dir, "documents").withColumn("lang", corrupted_lang)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)).drop("proportions"),
        predictions,
    )


@pytest.mark.parametrize(
    "shares", [{"bb": 1.0}, {"aa": 0.7, "cc": 0.3}, {"aa": 0.05, "bb": 0.35, "cc": 0.6}]
)
def test_detects_language_proportions_in_mixed_text(frame, model, shares):
    text = "\n".join(
        generate_text(int(400 * share), 99, LETTERS[lang])
        for lang, share in shares.items()
    )
    (result,) = apply_to_texts(frame, model.identify, [text])
    assert dict(result["proportions"]) == pytest.approx(shares, abs=0.02)
    assert result["score"] == pytest.approx(shares[result["lang"]], abs=0.02)
    assert shares[result["lang"]] == max(shares.values())

    (high_penalty_result,) = apply_to_texts(
        frame, lambda column: model.identify(column, penalty=1e9), [text]
    )
    assert high_penalty_result["proportions"] == [(result["lang"], 1)]


def test_edge_case_texts_get_a_language_only_if_they_contain_letters(frame, model):
    texts = [*EDGE_CASE_TEXTS, "совсем другой язык"]
    results = apply_to_texts(frame, model.identify, texts)
    for text, result in zip(texts, results):
        if any(character.isalpha() for character in text or ""):
            assert result["lang"] in LETTERS and 0 <= result["score"] <= 1
        else:
            assert result == UNDETERMINED
    assert (results[-1]["score"], results[-1]["proportions"]) == (0, [("und", 1)])


def test_ties_break_alphabetically_and_empty_model_returns_und(frame):
    tied_docs = frame(DOCS_SCHEMA, [("same words", "yy"), ("same words", "xx")])
    (result,) = apply_to_texts(
        frame, train_language_model(tied_docs).identify, ["same words"]
    )
    assert (result["lang"], result["score"]) == ("xx", pytest.approx(0.5))
    assert apply_to_texts(
        frame, train_language_model(frame(DOCS_SCHEMA, [])).identify, ["a"]
    ) == [UNDETERMINED]
    with pytest.raises(ValueError, match="more than 1 values"):
        train_language_model(tied_docs, max_languages=1)
