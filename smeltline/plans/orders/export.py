"""Export order lines to CSV files in numbered batch folders, in full or as sampled extracts."""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.operators.columns import offset_ids, with_constants
from smeltline.operators.ranking import Slices, assign_chunks
from smeltline.operators.sampling import sample_n
from smeltline.schemas import INT, STRING, TIMESTAMP, columns
from smeltline.sources import filesystem, landing, readers
from smeltline.sources.datasets import ORDER_LINE

logger = logging.getLogger(__name__)

EXPORTED_LINE_SCHEMA = columns(
    ORDER_LINE, batch_id=INT, source_file=STRING, created_at=TIMESTAMP
)

# File layout expected by consumers of the landing folder.
FILE_COUNT = 1_000
FILES_PER_BATCH = 100
BATCH_FOLDER_FORMAT = "batch_%03d"
CHUNK_FILE_FORMAT = "order_details_%04d.csv"
EXTRACT_FILE = "order_details.csv"


@dataclass(frozen=True)
class Scenario:
    """Extract configuration: row count, id offset and optional discount code."""

    rows: int
    id_offset: int
    discount_code: str | None = None


# Extracts for testing consumers: one with the existing schema and one with a new column.
SCENARIOS = {
    "reload": Scenario(rows=20, id_offset=100_000),
    "schema_change": Scenario(rows=10, id_offset=200_000, discount_code="PROMO10"),
}


def get_scenario(name: str) -> Scenario:
    if name not in SCENARIOS:
        raise ValueError(
            f"Unknown scenario {name!r}; choose from {', '.join(SCENARIOS)}."
        )
    return SCENARIOS[name]


def get_chunk_batch_id(files_per_batch: int = FILES_PER_BATCH) -> Column:
    """Derive the 1-based batch id from the ``chunk`` column."""
    return F.expr(f"int(chunk div {files_per_batch:d} + 1)")


def get_chunk_path(files_per_batch: int = FILES_PER_BATCH) -> Column:
    """Derive the relative file path from the ``chunk`` column."""
    path_format = f"{BATCH_FOLDER_FORMAT}/{CHUNK_FILE_FORMAT}"
    return F.format_string(path_format, get_chunk_batch_id(files_per_batch), "chunk")


def export_batches(
    orders: DataFrame,
    folder: str,
    source_name: str = "order_details",
    file_count: int = FILE_COUNT,
    files_per_batch: int = FILES_PER_BATCH,
) -> int:
    """Write sorted order lines and export metadata to evenly sized CSV files; return the row count.

    A rerun overwrites the files. Any files it no longer needs are truncated to the header, so no
    stale rows remain from an earlier export.
    """
    spark = orders.sparkSession
    slices = Slices.of(orders)
    is_rerun = bool(filesystem.list_names(spark, folder))
    chunked = assign_chunks(orders, file_count, slices)
    path = get_chunk_path(files_per_batch)
    export_df = with_constants(
        chunked.withColumn("batch_id", get_chunk_batch_id(files_per_batch)),
        source_file=source_name,
        created_at=datetime.now(UTC).isoformat(" ", "microseconds"),
    )
    files_written = landing.write_csv_files(
        export_df, folder, "chunk", path, is_grouped=True
    )
    if is_rerun:
        current_paths = spark.range(files_written).toDF("chunk").select(path)
        is_chunk = F.col("file_path").rlike(_build_chunk_path_regex())
        existing_paths = readers.list_files(spark, folder).filter(is_chunk)
        header = landing.format_csv_header(export_df.drop("chunk").columns)
        landing.land_files(
            with_constants(existing_paths.subtract(current_paths), content=header),
            folder,
        )
    logger.info("Exported %d order lines in %d files", slices.rows, files_written)
    return slices.rows


def land_export(spark: SparkSession, staging_dir: str, folder: str) -> int:
    """Copy new files from a completed export to the landing folder; return the number copied.

    Landed paths are never re-ingested, so this raises ``ValueError`` if a staged file's records
    differ from those landed at the same path, as happens when the source changes. Only
    ``created_at`` may differ.
    """
    if filesystem.list_names(spark, folder):
        staged, landed = (
            _compute_file_checksums(spark, path) for path in (staging_dir, folder)
        )
        joined = staged.join(landed.toDF("file_path", "landed"), "file_path")
        if mismatch := joined.filter("content != landed").orderBy("file_path").first():
            raise ValueError(
                f"{mismatch.file_path} was landed with other records. Land this export in a new"
                f" subfolder of {folder}."
            )
    return landing.copy_new_files(spark, staging_dir, folder)


def _compute_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a checksum per exported file, ignoring each line's last field (``created_at``)."""
    checksum = "sum(CAST(xxhash64(regexp_replace(line, ',[^,]*$', '')) AS decimal(28))) AS content"
    lines = readers.read_lines(spark, folder).filter(
        F.col("file_path").rlike(_build_chunk_path_regex())
    )
    return lines.groupBy("file_path").agg(F.expr(checksum))


def _format_to_regex(name_format: str) -> str:
    return re.sub(r"%0\dd", "([0-9]+)", re.escape(name_format))


def _build_chunk_path_regex() -> str:
    return f"^{_format_to_regex(BATCH_FOLDER_FORMAT)}/{_format_to_regex(CHUNK_FILE_FORMAT)}$"


def sample_extract(
    orders: DataFrame, scenario: str = "reload", seed: int = 0
) -> DataFrame:
    """Sample order lines for a scenario, applying its id offset and optional discount code."""
    config = get_scenario(scenario)
    sampled_df = sample_n(orders, config.rows, seed + config.id_offset)
    offset_df = offset_ids(sampled_df, "order_details_id", config.id_offset)
    return with_constants(offset_df, discount_code=config.discount_code)


def land_extract(
    orders: DataFrame, folder: str, scenario: str = "reload", seed: int = 0
) -> str:
    """Write an extract into a new batch folder; return the file's relative path."""
    extract = sample_extract(orders, scenario, seed)
    path = f"{_get_next_batch_folder(orders.sparkSession, folder)}/{EXTRACT_FILE}"
    landing.write_csv_files(
        with_constants(extract, _path=path), folder, "_path", F.col("_path")
    )
    return path


def _get_next_batch_folder(spark: SparkSession, folder: str) -> str:
    names = filesystem.list_names(spark, folder)
    matches = filter(
        None,
        (re.fullmatch(_format_to_regex(BATCH_FOLDER_FORMAT), name) for name in names),
    )
    return BATCH_FOLDER_FORMAT % (
        1 + max((int(match[1]) for match in matches), default=0)
    )
