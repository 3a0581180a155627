"""Queries that run each corpus operator on a full dataset, with results comparable across runs.

Each query takes a Spark session and a data directory. Files, texts and token lists are
summarised by their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.llm import bpe, mixing, pii_patterns, search, warc
from smeltline.llm.datasets import load
from smeltline.llm.language import train_language_model
from smeltline.llm.near_duplicates import find_duplicate_clusters
from smeltline.llm.pieces import resolve_vocabulary_path
from smeltline.llm.pii import train_pii_tagger
from smeltline.llm.pii_examples import generate_examples
from smeltline.llm.quality import train_quality_model
from smeltline.llm.token_shards import read_token_shards, write_token_shards
from smeltline.operators.partitioning import ensure_parallelism
from smeltline.scratch import materialize, staging_folder, create_scratch_folder

SHARD_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 0
EMBEDDING_SCALE = 1024
NUM_NEIGHBOURS = 10
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC, JUNK, CLEAN = range(3)
MIN_CLEAN_PROBABILITY = 0.5


def is_held_out() -> Column:
    """Return whether a document is in the fixed 25% holdout set, used only for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives, resolving revisits to their original payloads."""
    with staging_folder(spark) as folder:
        warc.write_archives(ensure_parallelism(load(spark, data_dir, "pages")), folder)
        captures = materialize(
            warc.read_archives(spark, folder)
            .withColumn("payload_bytes", F.length("payload").cast("bigint"))
            .withColumn("payload_digest", F.sha2("payload", 256))
            .drop("payload", "file")
        )
    return warc.resolve_revisits(
        captures, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "nvl(payload_bytes, original.payload_bytes) AS payload_bytes",
        "nvl(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "problem",
    )


def sharded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark)
    tokenizer_path = resolve_vocabulary_path(SHARD_VOCABULARY)
    write_token_shards(
        load(spark, data_dir, "documents"), folder, tokenizer_path, END_ID
    )
    return read_token_shards(spark, folder).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten matches, excluding itself, for each vector with an id divisible by 100."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", EMBEDDING_SCALE).alias("embedding")
    )
    return search.top_k(vectors.filter("vec_id % 100 = 0"), vectors, NUM_NEIGHBOURS)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``toxic`` and ``quality`` flags to one ``grade``: toxic, non-toxic junk or clean."""
    grade = (
        F.when(F.expr("toxic = 1"), TOXIC)
        .when(F.expr("toxic = 0 AND quality = 0"), JUNK)
        .when(F.expr("toxic = 0 AND quality = 1"), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``keep`` flag."""
    docs = load(spark, data_dir, "documents")
    ratings = labels_to_grades(load(spark, data_dir, "labels")).filter(~is_held_out())
    model = train_quality_model(docs, ratings)
    predictions = ensure_parallelism(docs).select(
        "doc_id", model.assess("text", CLEAN).alias("found")
    )
    should_keep = (F.col("found.tail_probability") >= MIN_CLEAN_PROBABILITY).alias(
        "keep"
    )
    return predictions.select(
        "doc_id", should_keep, "found.*", is_held_out().alias("held_out")
    )


def plan_weighted_mix(
    docs: DataFrame, size: Column | str, quality: Column | str
) -> DataFrame:
    """Plan a data mix the same size as ``docs``, with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), size, quality
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to its source in the mix, including repeats."""
    doc_stats = ensure_parallelism(load(spark, data_dir, "documents")).select(
        "doc_id",
        "source",
        mixing.word_count("text").alias("size"),
        mixing.prose_quality("text").alias("quality"),
    )
    return plan_weighted_mix(materialize(doc_stats), "size", "quality").selectExpr(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        "copies * document.size AS taken",
        "document.source",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe.from_rank_file(
        spark, resolve_vocabulary_path(MULTILINGUAL_VOCABULARY)
    )
    docs = ensure_parallelism(load(spark, data_dir, "documents"))
    round_trip = tokenizer.round_trip("text", packed=True).alias("found")
    return docs.select("doc_id", round_trip).selectExpr(
        "doc_id",
        "length(found.ids) div 4 AS n_tokens",
        "sha2(found.ids, 256) AS ids_sha256",
        "sha2(found.decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its pattern matches."""

    def format_spans(spans_column: str) -> Column:
        formatted = F.transform(
            spans_column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("matches", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    tagger = train_pii_tagger(generate_examples(spark))
    return (
        ensure_parallelism(load(spark, data_dir, "documents"))
        .select("doc_id", tagger.spans("text").alias("found"))
        .withColumn("matches", F.filter("found", lambda span: span["by_pattern"]))
        .select(
            "doc_id",
            *(count_matches(kind).alias(f"n_{kind}") for kind in pii_patterns.KINDS),
            F.sha2(format_spans("matches"), 256).alias("base_sha256"),
            format_spans("found").alias("spans"),
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = find_duplicate_clusters(
        ensure_parallelism(load(spark, data_dir, "documents"))
    )
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, training on non-holdout rows."""
    docs = ensure_parallelism(load(spark, data_dir, "documents"))
    model = train_language_model(docs.filter(~is_held_out()))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.to_json("found.proportions").alias("proportions"),
    )
