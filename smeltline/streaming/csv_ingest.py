"""Incremental CSV ingestion with schema evolution.

The checkpoint tracks processed files, and each record is parsed against the header of its source
file. New columns are assigned a type, saved to the schema and added to the table without stopping
the stream. Records are written to the table without a shuffle.
"""

import json
import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from smeltline.operators import csv_records
from smeltline.operators.columns import with_ingest_time
from smeltline.operators.joins import enrich
from smeltline.schemas import STRING, TIMESTAMP, columns
from smeltline.session import small_file_settings
from smeltline.sources import filesystem
from smeltline.streaming import csv_files, runner
from smeltline.streaming.batch_tables import BATCH, BatchTable
from smeltline.streaming.progress import ProgressLog

logger = logging.getLogger(__name__)

# Files larger than this are split across multiple tasks.
LARGE_FILE_BYTES = 8 * 1024 * 1024

LINEAGE = columns(
    _ingest_timestamp=TIMESTAMP,
    _source_file=STRING,
    _source_path=STRING,
    _source_header=STRING,
    _landed_at=TIMESTAMP,
    _damaged_record=STRING,
)
_LINEAGE_COLUMN_MAPPING = {
    "file_name": "_source_file",
    "file_path": "_source_path",
    "header": "_source_header",
    "landed_at": "_landed_at",
}


@dataclass(frozen=True)
class IngestRun:
    """A single ingestion run: its streaming query and the record count written by each batch."""

    log: ProgressLog
    records: Mapping[int, int]

    @property
    def query(self) -> StreamingQuery:
        return self.log.query

    def progress(self) -> DataFrame:
        """Return the batch id, input row count and durations of each completed batch."""
        return self.log.batches(self.records)


@dataclass(frozen=True)
class CsvIngestion:
    """Appends the CSV files under ``landing`` to the Parquet ``folder``, registered as ``table``.

    ``declared`` maps known header names to types. Any other column is inferred as the first type
    that fits its values in all files landed so far, regardless of batch boundaries, and that type
    never changes. If a field cannot be stored, the raw record is also kept in ``_damaged_record``.
    The same applies to all records of a headerless file, whose first line adds no columns.

    A file's arrival time defaults to its modification time. Copying a file resets that time, so
    ``arrivals`` can supply the actual ``landed_at`` for each ``file_path``.
    """

    spark: SparkSession
    landing: str
    folder: str
    table: str
    checkpoint: str
    declared: Mapping[str, DataType] = field(default_factory=dict)
    max_files_per_batch: int = 100_000
    long_file_bytes: int = LARGE_FILE_BYTES
    arrivals: DataFrame | None = None

    def run(
        self,
        trigger: str = runner.AVAILABLE_NOW,
        after_write: Callable[[int], None] | None = None,
    ) -> IngestRun:
        """Ingest the files not yet committed to the checkpoint.

        ``after_write`` is called with the batch id after each batch is written. If it raises, the
        batch is not committed and the next run replays it.
        """
        runner.check_trigger(trigger)
        self.register()
        first_new_id = runner.count_committed_batches(self.spark, self.checkpoint)
        if runner.has_source_log(self.spark, self.checkpoint, first_new_id):
            first_new_id += 1
        counts: dict[int, int] = {}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with csv_files.open_batch(batch_df, self.landing) as batch:
                counts[batch_id] = self._ingest(
                    batch, batch_id, is_replay=batch_id < first_new_id
                )
            logger.info(
                "%s: batch %d stored %d records", self.table, batch_id, counts[batch_id]
            )
            if after_write:
                after_write(batch_id)

        with csv_files.ignore_data_locality(self.spark):
            start = partial(
                runner.for_each_batch,
                self._files,
                process_batch,
                self.checkpoint,
                trigger,
            )
            return IngestRun(ProgressLog(self.spark, start), counts)

    def define_stream(self) -> DataFrame:
        """Define the stream before the first run. File listing is cheap until files have landed."""
        with csv_files.ignore_data_locality(self.spark):
            return self._files

    def register(self) -> None:
        """Register the table in the catalog with its current schema."""
        runner.check_target_is_new(self.spark, self.checkpoint, self.folder)
        self.stored().register()

    def stored(self) -> BatchTable:
        """Return the target table with its current schema."""
        return self._target(self.schema())

    def schema(self) -> StructType:
        """Return the latest saved schema. Each field's metadata has its source ``header`` name."""
        versions = list(
            filter(str.isdigit, filesystem.list_names(self.spark, self._schemas))
        )
        if not versions:
            return StructType()
        schema_json = filesystem.read_text(
            self.spark, f"{self._schemas}/{max(versions, key=int)}"
        )
        return StructType.fromJson(json.loads(schema_json))

    @cached_property
    def _files(self) -> DataFrame:
        """The file stream, reused across runs because defining one lists the entire folder."""
        return csv_files.stream_files(
            self.spark, self.landing, self.max_files_per_batch, self.long_file_bytes
        )

    @property
    def _schemas(self) -> str:
        return f"{self.checkpoint}/schemas"

    def _target(self, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, self.folder, columns(LINEAGE, schema), self.table)

    def _ingest(
        self, batch: csv_files.FileBatch, batch_id: int, is_replay: bool
    ) -> int:
        schema = self.schema()
        if new_names := self._unseen_names(batch, schema):
            # Ingested files have no new columns, so type inference only needs the pending files,
            # and only for columns without a declared type.
            all_declared = all(name in self.declared for name in new_names)
            with (
                nullcontext(batch)
                if all_declared
                else self._backlog(batch, batch_id, is_replay)
            ) as backlog:
                names = (
                    new_names
                    if backlog is batch
                    else self._unseen_names(backlog, schema)
                )
                schema = self._evolve_schema(schema, names, backlog)
        if self.arrivals is not None:
            batch = batch.with_arrivals(self.arrivals)
        records_df = batch.records(csv_records.get_source_names(schema))
        df = csv_records.bind_fields(
            records_df.withColumnsRenamed(_LINEAGE_COLUMN_MAPPING),
            schema,
            keep=list(_LINEAGE_COLUMN_MAPPING.values()),
            damaged="_damaged_record",
        )
        df = with_ingest_time(df, "_ingest_timestamp", datetime.now(UTC))
        observation = Observation()
        self._target(schema).write(
            df.observe(observation, F.expr("count(*) AS records")), batch_id
        )
        return observation.get["records"]

    def _unseen_names(
        self, batch: csv_files.FileBatch, schema: StructType
    ) -> list[str]:
        headers_df = batch.headers.filter(
            ~csv_records.header_is_data_row(list(self.declared))
        )
        known = csv_records.get_source_names(schema)
        return [
            name
            for name in csv_records.collect_header_names(headers_df)
            if name not in known
        ]

    @contextmanager
    def _backlog(
        self, batch: csv_files.FileBatch, batch_id: int, is_replay: bool
    ) -> Iterator[csv_files.FileBatch]:
        """Yield a superset of the pending files, reusing ``batch`` if it contains them all."""
        num_files = (
            0
            if is_replay
            else runner.count_source_log_files(self.spark, self.checkpoint, batch_id)
        )
        if 0 < num_files < self.max_files_per_batch:
            yield batch
            return
        # Pending files are never older than a new batch, but older files may land before a replay.
        since = batch.oldest_change() if num_files else None
        with small_file_settings(self.spark):
            files_df = csv_files.read_files(
                self.spark, self.landing, self.long_file_bytes, since
            )
            if (
                files_df.select("file_path")
                .join(batch.paths, "file_path", "left_anti")
                .count()
            ):
                with csv_files.open_batch(files_df, self.landing) as backlog:
                    yield backlog
            else:
                yield batch

    def _evolve_schema(
        self, schema: StructType, new_names: list[str], backlog: csv_files.FileBatch
    ) -> StructType:
        """Add the new columns to the schema and save it before writing any rows that use them."""
        if not new_names:
            return schema
        types = dict(self.declared)
        if undeclared := [name for name in new_names if name not in types]:
            records_df = backlog.records(undeclared, of_all_files=False)
            types.update(
                zip(undeclared, csv_records.infer_types(records_df, len(undeclared)))
            )
        schema = csv_records.add_header_fields(
            schema,
            {name: types[name] for name in new_names},
            reserved=[*LINEAGE.names, BATCH],
        )
        filesystem.write_new_text(
            self.spark, f"{self._schemas}/{len(schema)}", schema.json()
        )
        self._target(schema).register()
        logger.info("%s: new columns %s", self.table, new_names)
        return schema
