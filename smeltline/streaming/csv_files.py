"""Stream CSV files from a landing folder and extract their headers and records per micro-batch.

Small files are read whole, which is cheapest and keeps each header with its records. Large or
compressed files use Spark's line reader, so they need not fit in a single task's memory.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.functions import csv_text
from smeltline.functions.names import escape_glob
from smeltline.operators import csv_records
from smeltline.operators.columns import select_once
from smeltline.operators.joins import broadcast_if_small, enrich, semi_join
from smeltline.operators.partitioning import cached
from smeltline.schemas import BIGINT, BINARY, STRING, TIMESTAMP, columns
from smeltline.session import default_settings
from smeltline.sources.readers import relative_path, read_whole_files
from smeltline.streaming.runner import stream_folder

# Maximum large files per batch to read by explicit path. Above this, scan the folder and filter.
MAX_NAMED_FILES = 100_000

_BINARY_FILE_SCHEMA = columns(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
)
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
_LANDED_AT_EXPR = "_metadata.file_modification_time AS landed_at"
_RECORD_COLUMNS = ["file_path", "file_name", "landed_at", "header", "positions", "line"]


def ignore_data_locality(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to listing files without fetching block locations to the driver."""
    return default_settings(spark, {"spark.sql.sources.ignoreDataLocality": "true"})


def stream_files(
    spark: SparkSession, folder: str, max_files_per_batch: int, long_file_bytes: int
) -> DataFrame:
    """Stream each new file's relative ``file_path``, ``landed_at`` and, if small, ``content``.

    Each micro-batch takes the oldest pending files, up to ``max_files_per_batch``.
    """
    options = {"maxFilesPerTrigger": max_files_per_batch, "maxCachedFiles": 0}
    files = stream_folder(spark, folder, _BINARY_FILE_SCHEMA, "binaryFile", **options)
    return _split_by_file_size(files, folder, long_file_bytes)


def read_files(
    spark: SparkSession,
    folder: str,
    long_file_bytes: int,
    changed_since: int | None = None,
) -> DataFrame:
    """Read all files currently in ``folder``; the batch equivalent of :func:`stream_files`.

    Files last modified before ``changed_since`` (epoch milliseconds) are skipped and never opened.
    """
    files = read_whole_files(spark, folder)
    if changed_since is not None:
        files = files.filter(
            F.unix_millis("_metadata.file_modification_time") >= changed_since
        )
    return _split_by_file_size(files, folder, long_file_bytes)


def _split_by_file_size(
    files: DataFrame, folder: str, long_file_bytes: int
) -> DataFrame:
    # Filters on these metadata columns prune files, so at most one union branch opens each file.
    size = F.col("_metadata.file_size")
    name = F.col("_metadata.file_name")
    is_small = (size <= long_file_bytes) & ~name.rlike(_COMPRESSED_FILE_PATTERN)
    metadata_cols = [
        relative_path(files.sparkSession, folder).alias("file_path"),
        F.expr(_LANDED_AT_EXPR),
    ]
    small_df = files.filter(is_small).select(
        *metadata_cols, F.col("content").cast("string")
    )
    return small_df.unionByName(
        files.filter(~is_small).select(*metadata_cols), allowMissingColumns=True
    )


@dataclass(frozen=True)
class FileBatch:
    """A micro-batch from :func:`stream_files`. ``headers`` only covers files that have records."""

    paths: DataFrame
    headers: DataFrame
    short_files: DataFrame
    long_files: DataFrame | None = None
    long_lines: DataFrame | None = None

    def oldest_change(self) -> int | None:
        """Return the earliest file modification time in the batch, in epoch milliseconds."""
        return self.paths.agg(F.min(F.unix_millis("landed_at"))).first()[0]

    def with_arrivals(self, arrivals: DataFrame) -> "FileBatch":
        """Return a copy using the latest ``landed_at`` per ``file_path`` in ``arrivals``, if any.

        Timestamps are joined before files are exploded into records to avoid a record-level join.
        """
        matched_df = semi_join(
            arrivals.select("file_path", "landed_at"), self.paths, ["file_path"]
        )
        latest_df = matched_df.groupBy("file_path").agg(
            F.expr("max(landed_at) AS listed_at")
        )
        lookup_df = broadcast_if_small(latest_df)

        def apply_arrival_times(files: DataFrame) -> DataFrame:
            joined_df = enrich(files, lookup_df, ["file_path"])
            return joined_df.withColumn(
                "landed_at", F.coalesce("listed_at", "landed_at")
            )

        large_files_df = (
            None if self.long_files is None else apply_arrival_times(self.long_files)
        )
        return replace(
            self,
            short_files=apply_arrival_times(self.short_files),
            long_files=large_files_df,
        )

    def records(
        self, column_names: Sequence[str], of_all_files: bool = True
    ) -> DataFrame:
        """Return unparsed record lines with the metadata needed to map their fields to columns.

        Each row includes its file's ``file_path``, ``file_name``, ``landed_at`` and ``header``,
        plus the ``positions`` of ``column_names`` in that header. If ``of_all_files`` is false,
        files with none of those columns are skipped.
        """

        def add_file_metadata(files: DataFrame) -> DataFrame:
            metadata_cols = [
                F.expr("substring_index(file_path, '/', -1) AS file_name"),
                csv_records.header_positions(column_names).alias("positions"),
            ]
            enriched_df = select_once(files, metadata_cols, files.columns)
            return (
                enriched_df
                if of_all_files
                else enriched_df.filter("array_max(positions) >= 0")
            )

        blocks_df = csv_records.split_into_line_blocks(
            add_file_metadata(self.short_files)
        )
        small_df = csv_records.explode_lines(blocks_df).select(*_RECORD_COLUMNS)
        if self.long_files is None:
            return small_df
        metadata_df = add_file_metadata(self.long_files)
        is_record = "place != header_place"
        large_df = enrich(
            self.long_lines, metadata_df, ["uri"], "inner", condition=is_record
        )
        return small_df.union(large_df.select(*_RECORD_COLUMNS))


@contextmanager
def open_batch(batch: DataFrame, folder: str) -> Iterator[FileBatch]:
    """Extract the headers from a batch of files and yield a :class:`FileBatch`.

    Small files are read once and cached on the executors until the context exits.
    """
    files = csv_records.with_header(batch).withColumns(
        {"has_records": csv_text.has_records("content"), "is_long": F.isnull("content")}
    )
    with ExitStack() as stack:
        stack.enter_context(cached(files))
        all_paths_df = files.select("file_path", "landed_at")
        small_files_df = files.filter("header IS NOT NULL")
        headers_df = small_files_df.filter("has_records").select("header")
        large_paths_df = files.filter("is_long").select("file_path")
        path_rows = large_paths_df.orderBy("file_path").take(MAX_NAMED_FILES + 1)
        if not path_rows:
            yield FileBatch(all_paths_df, headers_df, small_files_df)
            return
        if len(path_rows) <= MAX_NAMED_FILES:
            paths = [f"{folder}/{escape_glob(row.file_path)}" for row in path_rows]
            lines = _read_lines(batch.sparkSession, paths)
            large_files_df = _extract_headers(lines, folder)
        else:
            lines = _read_lines(batch.sparkSession, [folder])
            large_files_df = semi_join(
                _extract_headers(lines, folder), large_paths_df, ["file_path"]
            )
        stack.enter_context(cached(large_files_df))
        headers_df = headers_df.union(large_files_df.select("header"))
        yield FileBatch(
            all_paths_df,
            headers_df,
            small_files_df,
            large_files_df,
            lines.drop("landed_at"),
        )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    # File splits are fixed and read in order, so each line's position (`place`) is deterministic.
    return (
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        .filter(csv_text.is_non_blank_line("value"))
        .select(
            csv_text.strip_carriage_return("value").alias("line"),
            F.expr("_metadata.file_path AS uri"),
            F.expr(_LANDED_AT_EXPR),
            F.expr(
                "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
            ),
        )
    )


def _extract_headers(lines: DataFrame, folder: str) -> DataFrame:
    """Return the ``header`` line and its position for each file that has records."""
    return (
        lines.groupBy("uri", "landed_at")
        .agg(
            F.expr("min(struct(place, line)) AS first"),
            F.expr("count(*) AS line_count"),
        )
        .filter("line_count > 1")
        .select(
            "uri",
            relative_path(lines.sparkSession, folder, "uri").alias("file_path"),
            "landed_at",
            F.expr("first.line AS header"),
            F.expr("first.place AS header_place"),
        )
    )
