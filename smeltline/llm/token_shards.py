"""Read and write a corpus as a single stream of token ids, stored in shards of compressed planes.

See ``plane_files`` for the shard format. A Parquet ``manifest`` table alongside the shards records
each shard's ``file``, ``n_tokens`` and ``start`` offset in the stream. It is written last, so a
folder without a manifest is incomplete.
"""

import itertools
import json
import os
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from smeltline.functions.names import escape_glob
from smeltline.llm import pieces, tasks
from smeltline.llm.plane_files import Layout, PlaneReader, PlaneWriter
from smeltline.operators.ordering import Ordering, preceding_sum
from smeltline.scratch import materialize
from smeltline.sources import filesystem
from smeltline.sources.file_tasks import Folder

IDS_PER_CHUNK = 65_536

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    chunk_ids: int = IDS_PER_CHUNK,
    plane_bits: int = 8,
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text, append ``end_id`` and write the token ids in document id order.

    ``tokenizer_path`` is a Hugging Face ``tokenizers`` JSON file. Special token strings in a text
    are encoded as ordinary text. ``plane_bits`` is 8 for byte planes or 1 for bit planes.
    ``shards`` defaults to the session's shuffle partition count; a single shuffle range-partitions
    the documents by id. ``folder`` must be new or empty. A retried task overwrites its own shard.
    ``docs`` is scanned an extra time to sample the range boundaries, so it should be materialized.

    A null or empty text produces only the end id, and a long text spans as many chunks as needed.
    All rows are written, including duplicates. Null ids sort first, and ties on id are broken by
    text hash. An empty table produces an empty manifest. Other columns are not read.
    """
    spark = docs.sparkSession
    tasks.prepare_session(spark)
    if end_id < 0:
        raise ValueError("The end id cannot be negative.")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    max_token_id = max(1, end_id, *Tokenizer.from_str(definition).get_vocab().values())
    layout = Layout(chunk_ids, plane_bits, max_token_id.bit_length())
    encoder = spark.sparkContext.broadcast(_Encoder(definition))
    folder = filesystem.ensure_empty_folder(spark, folder)

    prepared_docs = docs.select(
        tasks.column(id_column).cast("bigint").alias("doc_id"),
        tasks.sanitize_text(text_column).alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The extra partition keys reduce skew by spreading a heavily duplicated id or row over shards.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = prepared_docs.repartitionByRange(
        shards, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(_write_shard, folder, layout, encoder, end_id)
    shard_stats = materialize(
        sorted_docs.mapInArrow(
            write_partition, "shard int, file string, n_tokens bigint"
        )
    )
    shard_ordering = Ordering.of(shard_stats, [], ["shard"])
    manifest = shard_ordering.scan(
        shard_stats, {"start": preceding_sum("n_tokens")}, is_stored=True
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream and ``token_ids``.

    Token ids are little-endian unsigned 32-bit integers and include the end id.
    """
    tasks.prepare_session(spark)
    folder = filesystem.qualify_path(spark, folder)
    manifest = spark.read.parquet(escape_glob(f"{folder}/manifest"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in tasks.iter_rows(batches):
            yield from tasks.batch_rows(
                _read_shard(Folder(folder), shard), _DOCUMENT_SCHEMA
            )

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned_manifest.mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


class _Encoder:
    """Executor-side tokenizer wrapper, loaded lazily once per Python worker."""

    def __init__(self, definition: str):
        self._definition = definition
        self._splits_at_spaces = _splits_at_spaces(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_piece(self) -> pieces.PieceEncoder:
        return pieces.PieceEncoder(self._ids)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._splits_at_spaces:
            return self._by_piece(texts)
        return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether each word, with its leading space, can safely be tokenized independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _write_shard(
    folder: str,
    layout: Layout,
    encoder: Broadcast,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06d}.planes"
    with Folder(folder).create(filename) as stream:
        writer = PlaneWriter(stream, layout)
        for batch in itertools.chain([first_batch], batches):
            doc_ids = batch["doc_id"].to_pylist()
            for texts in tasks.iter_slices(batch["text"], pieces.SLICE_BYTES):
                encoded = encoder.value(texts)
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
                writer.append(
                    pa.array(doc_ids[: len(texts)], pa.int64()),
                    np.diff(offsets) + 1,
                    token_ids,
                )
                del doc_ids[: len(texts)]
        writer.finish()
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [filename],
            "n_tokens": [writer.n_tokens],
        }
    )


def _read_shard(folder: Folder, shard: dict) -> Iterator[dict]:
    with folder.open(shard["file"]) as file:
        reader, offset = PlaneReader(file), 0
        if reader.n_tokens != shard["n_tokens"]:
            raise ValueError(
                f"{shard['file']} is not the file that the manifest describes."
            )
        for document in tasks.iter_rows(reader.documents().to_batches(10_000)):
            token_ids = reader.read(offset, document["n_tokens"])
            start = shard["start"] + offset
            yield {
                "doc_id": document["doc_id"],
                "start": start,
                "token_ids": token_ids.tobytes(),
            }
            offset += len(token_ids)
