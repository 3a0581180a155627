"""Preprocess raw documents into a tokenized training data mix.

Each stage takes a Spark session, the previous stage's output, and the dataset directory. Its
result is materialized as Parquet in the cluster's shared storage and read back, so no stage is
recomputed and losing an executor only reruns its in-flight tasks.

Each stage selects the ``documents`` columns and drops any others. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.llm import mixing
from smeltline.llm.bpe import ByteBpe
from smeltline.llm.datasets import load
from smeltline.llm.language import train_language_model
from smeltline.llm.near_duplicates import drop_near_duplicates
from smeltline.llm.pieces import resolve_vocabulary_path
from smeltline.llm.pii import train_pii_tagger
from smeltline.llm.pii_examples import generate_examples
from smeltline.llm.queries import MULTILINGUAL_VOCABULARY, plan_weighted_mix
from smeltline.llm.tasks import sanitize_text
from smeltline.operators.partitioning import ensure_parallelism
from smeltline.scratch import materialize, passing_tables
from smeltline.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MAJORITY_THRESHOLD = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one known language, and set ``lang`` to that language.

    The model is trained on documents already labeled with ``lang``; without any labels, the result
    is empty. Rows whose text is null or has no letters are dropped. All other rows are classified
    on their full text alone, regardless of nulls or duplicates in other columns.
    """
    docs = ensure_parallelism(docs.select(*COLUMNS))
    return (
        docs.withColumn("found", train_language_model(docs).identify("text"))
        .filter(F.col("found.score") > MAJORITY_THRESHOLD)
        .withColumn("lang", F.col("found.lang"))
        .drop("found")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are kept once, null and empty texts form one group, and all null-id rows are kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs.select(*COLUMNS)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``, preserving all rows and nulls."""
    tagger = train_pii_tagger(generate_examples(spark))
    masked_df = ensure_parallelism(docs.select(*COLUMNS)).withColumn(
        "text", tagger.masked("text")
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source reaches its target share of words.

    A document appears up to three times with its original id. Null counts as a source, and null or
    empty text has zero words. Duplicate rows are sampled or dropped together.
    """
    word_count = mixing.word_count("text")
    quality = mixing.prose_quality("text")
    return mixing.apply_mix(
        plan_weighted_mix(docs.select(*COLUMNS), word_count, quality)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids``. Null or empty text yields no tokens.

    ``round_trips`` indicates whether decoding the ids reproduces the text.
    """
    tokenizer = ByteBpe.from_rank_file(
        spark, resolve_vocabulary_path(MULTILINGUAL_VOCABULARY)
    )
    encoded_df = ensure_parallelism(docs.select(*COLUMNS)).withColumn(
        "found", tokenizer.round_trip("text")
    )
    return encoded_df.withColumns(
        {
            "token_ids": F.col("found.ids"),
            "n_tokens": F.size("found.ids").cast("bigint"),
            "round_trips": F.col("found.decoded")
            == sanitize_text("text").cast("binary"),
        }
    ).drop("text", "found")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Only the final stage's files are retained."""
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = load(spark, sf_dir, "documents")
    with passing_tables(spark) as materialize_temp:
        for stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
