"""Read and write WARC archives, including segmented records."""

import gzip
import io
import itertools
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from smeltline.functions.names import escape_glob
from smeltline.llm import tasks, warc_records
from smeltline.llm.warc_records import CorruptRecordError, Record
from smeltline.operators.joins import broadcast_if_small, enrich
from smeltline.sources import filesystem
from smeltline.sources.file_tasks import Folder

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")

_CAPTURE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin_id": pa.string(),
        "number": pa.int64(),
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write each page's ``page_id``, ``url`` and ``html`` to WARC and return the page count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response and the rest as revisit records. Responses use HTTP chunked encoding and
    are split into continuation records when longer than ``segment_bytes``. ``folder`` must be new
    or empty. Each task writes one file and overwrites it on retry.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. A page without an ID is always written as a
    response. Duplicate rows are preserved on both write and read. Empty input produces no files.
    Other columns are ignored.
    """
    if min(segment_bytes, chunk_bytes) < 1:
        raise ValueError("Segments and chunks need at least one byte.")
    spark = pages.sparkSession
    tasks.prepare_session(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _Writer(
        filesystem.ensure_empty_folder(spark, folder), date, segment_bytes, chunk_bytes
    )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    duplicate_digests = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id"))
        .where("original_id < last_id")
        .drop("last_id")
    )
    enriched = enrich(payloads, broadcast_if_small(duplicate_digests), ["digest"])
    return (
        enriched.mapInArrow(writer.write, "pages bigint")
        .select(F.sum("pages"))
        .first()[0]
        or 0
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into one row per record.

    The columns are ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``
    (a record ID), ``payload`` (null for a revisit) and ``problem``. A segmented record is
    reassembled into one row, even if its segments span files or are out of order. A corrupt record
    has a null payload and an error code in ``problem``. A file that cannot be fully read produces
    one extra error row in the same form.

    Files are streamed and scanned twice so that only segments need to be shuffled.
    """
    tasks.prepare_session(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob(folder)).select("path")
    unsegmented = _map_rows(files, _read_unsegmented_captures, _CAPTURE_SCHEMA)
    segments = _map_rows(files, _read_segments, _SEGMENT_SCHEMA)
    ordered = segments.repartition("origin_id").sortWithinPartitions(
        "origin_id", "number", "file"
    )
    return unsegmented.unionByName(
        _map_rows(ordered, _reassemble_captures, _CAPTURE_SCHEMA)
    )


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to.

    The struct is null for other records and when the response is missing from ``captures``.
    ``captures`` is scanned twice, so materialize it first.
    """
    originals = (
        captures.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct(*map(tasks.column, columns))).alias("original"))
    )
    is_revisit = F.col("refers_to").isNotNull()
    records = captures.drop("original")
    revisits = enrich(records.where(is_revisit), originals, ["refers_to"])
    return revisits.unionByName(records.where(~is_revisit), allowMissingColumns=True)


@dataclass(frozen=True)
class _Writer:
    folder: str
    date: str
    segment_bytes: int
    chunk_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = tasks.iter_rows(batches)
        if (first := next(pages, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with Folder(self.folder).create(name) as stream:
            for page in itertools.chain([first], pages):
                stream.writelines(
                    itertools.starmap(warc_records.serialised, self._records(page))
                )
                count += 1
        yield pa.record_batch({"pages": [count]})

    def _records(self, page: dict) -> Iterator[tuple[dict, bytes]]:
        """Yield the header fields and content block of each WARC record for a page."""
        page_id = page["page_id"]
        original_id = page["original_id"]
        digest = page["digest"]
        url = _INVALID_FIELD_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        )
        common = {"WARC-Date": self.date, "WARC-Target-URI": url}
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _make_record_id(
                url if page_id is None else page_id, digest
            ),
            **common,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if page_id is None or original_id in (None, page_id):
            block = _HTTP_HEAD + warc_records.chunked(page["payload"], self.chunk_bytes)
            yield from self._segmented(fields, common, block)
        else:
            revisit_fields = {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(original_id, digest),
            }
            yield fields | revisit_fields, _HTTP_HEAD

    def _segmented(
        self, fields: dict, common: dict, block: bytes
    ) -> Iterator[tuple[dict, bytes]]:
        size = self.segment_bytes
        origin_id = fields["WARC-Record-ID"]
        yield fields | {"WARC-Segment-Number": 1 if len(block) > size else None}, block[
            :size
        ]
        for segment_number, start in enumerate(range(size, len(block), size), 2):
            continuation_fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(origin_id, segment_number),
                **common,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + size >= len(block) else None
                ),
            }
            yield continuation_fields, block[start : start + size]


def _make_record_id(prefix: object, suffix: object) -> str:
    """Build a deterministic record ID that is stable across tasks and retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{prefix}/{suffix}').urn}>"


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return tasks.batch_rows(transform(tasks.iter_rows(batches)), schema)

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))


def _read_records(files: Iterator[dict]) -> Iterator[tuple[str, Record]]:
    for path in map(itemgetter("path"), files):
        folder, name = path.rsplit("/", 1)
        with Folder(folder).open(name) as file:
            stream = io.BufferedReader(file, 1024 * 1024)
            for record in warc_records.parse(
                gzip.open(stream) if name.endswith(".gz") else stream
            ):
                yield path, record


def _read_unsegmented_captures(files: Iterator[dict]) -> Iterator[dict]:
    return (
        _to_capture_row(path, record)
        for path, record in _read_records(files)
        if not record.origin_id
    )


def _read_segments(files: Iterator[dict]) -> Iterator[dict]:
    for path, record in _read_records(files):
        if record.origin_id:
            number = record.number("warc-segment-number")
            yield {
                "origin_id": record.origin_id,
                "number": number,
                "file": path,
                **vars(record),
            }


def _reassemble_captures(segments: Iterator[dict]) -> Iterator[dict]:
    for _, group in itertools.groupby(segments, itemgetter("origin_id")):
        first = next(group)
        record, copies = warc_records.reassemble_segments(
            Record(dict(row["fields"]), row["block"], row["problem"])
            for row in itertools.chain([first], group)
        )
        yield from itertools.repeat(_to_capture_row(first["file"], record), copies)


def _to_capture_row(path: str, record: Record) -> dict:
    try:
        payload, error = warc_records.extract_payload(record), None
    except CorruptRecordError as exc:
        payload, error = None, str(exc)
    return {
        "file": path,
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "page_id": record.number("page-id"),
        "url": record.fields.get("warc-target-uri"),
        "refers_to": record.fields.get("warc-refers-to"),
        "payload": payload,
        "problem": error,
    }
