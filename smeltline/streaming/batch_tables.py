"""Idempotent table sinks that allow micro-batches to be replayed without duplicating rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltline.functions.names import quoted
from smeltline.operators.columns import conform_to_schema, create_empty_df
from smeltline.schemas import BIGINT, columns
from smeltline.session import default_settings
from smeltline.sources import filesystem, tables
from smeltline.streaming.runner import check_target_is_new

BATCH = "_batch"

_REWRITTEN = "_rewritten_batches"
# Twice the number of files that Spark assigns to a single scan task by default.
_OPEN_BATCHES_PER_TASK = 64


@dataclass(frozen=True)
class BatchTable:
    """An append-only table in ``folder``, partitioned by micro-batch.

    Each batch writes to its own partition and overwrites it on replay, so write cost scales with
    batch size rather than table size. If ``name`` is set, the table is kept registered in the
    catalog and new columns are added as the schema evolves.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    name: str | None = None

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        checkpoint: str | None = None,
    ) -> "BatchTable":
        """Get or create a catalog table. Reject a new ``checkpoint`` if the table has data."""
        table = cls(spark, tables.get_default_location(spark, name), schema, name)
        if checkpoint:
            check_target_is_new(spark, checkpoint, table.folder)
        table.register()
        return table

    @property
    def stored_schema(self) -> StructType:
        return columns(self.schema, **{BATCH: BIGINT})

    def register(self) -> None:
        tables.register_table(
            self.spark, self.name, self.folder, self.stored_schema, [BATCH]
        )

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition with ``rows`` and return a DataFrame that reads it."""
        batch_path = f"{self.folder}/{BATCH}={batch_id}"
        rows.selectExpr(*map(quoted, self.schema.names)).write.parquet(
            batch_path, mode="overwrite"
        )
        if self.name:
            table = tables.quote_identifier(self.name)
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BATCH}={batch_id})"
            )
        return rows.sparkSession.read.schema(self.schema).parquet(batch_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read rows with their batch ID, optionally only from batches earlier than ``before``."""
        if before == 0:
            return create_empty_df(self.spark, self.stored_schema)
        df = self.spark.read.schema(self.stored_schema).parquet(self.folder)
        return df if before is None else df.filter(F.col(BATCH) < before)

    def delete(
        self,
        condition: Column,
        rows: DataFrame | None = None,
        found: DataFrame | None = None,
    ) -> None:
        """Delete rows matching ``condition``, rewriting only the affected batch partitions.

        ``rows`` optionally supplies the output of :meth:`read` with extra columns the condition
        needs. ``found`` optionally supplies the batch IDs of all matching rows, avoiding a scan.
        Retained rows are first staged next to the table. If the job is interrupted after staging,
        :meth:`finish_deleting` or the next delete completes the operation.
        """
        self.finish_deleting()
        rows = self.read() if rows is None else rows
        found = rows.filter(condition) if found is None else found
        batch_ids = sorted(row[0] for row in found.select(BATCH).distinct().collect())
        if not batch_ids:
            return
        retained_df = rows.filter(
            F.col(BATCH).isin(batch_ids) & ~condition.eqNullSafe(True)
        )
        _overwrite_batches(
            conform_to_schema(retained_df, self.stored_schema), self._rewrites, "static"
        )
        manifest = " ".join(map(str, batch_ids))
        filesystem.write_new_text(
            self.spark, f"{self._rewrites}/{_REWRITTEN}", manifest
        )
        self.finish_deleting()

    def finish_deleting(self) -> None:
        """Commit any partition rewrites staged by :meth:`delete`."""
        spark = self.spark
        if not (
            manifest := filesystem.read_text(spark, f"{self._rewrites}/{_REWRITTEN}")
        ):
            return
        retained_df = spark.read.schema(self.stored_schema).parquet(self._rewrites)
        _overwrite_batches(retained_df, self.folder, "dynamic")
        staged_entries = set(filesystem.list_names(spark, self._rewrites))
        for batch_id in map(int, manifest.split()):
            if f"{BATCH}={batch_id}" not in staged_entries:
                self.write(create_empty_df(spark, self.schema), batch_id)
        _overwrite_batches(
            create_empty_df(spark, self.stored_schema), self._rewrites, "static"
        )
        if self.name:
            spark.catalog.refreshTable(tables.quote_identifier(self.name))

    @property
    def _rewrites(self) -> str:
        return f"{self.folder}.rewrites"


def _overwrite_batches(rows: DataFrame, folder: str, overwrite_mode: str) -> None:
    """Write one file per batch and task, using concurrent writers to avoid a sort.

    With a single writer, each task would first sort its rows by batch. Lineage columns compress
    very well in Parquet, so the rows are many times larger in memory than their input split.
    """
    writer = rows.write.option("partitionOverwriteMode", overwrite_mode)
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_BATCHES_PER_TASK)
    }
    with default_settings(rows.sparkSession, writer_settings):
        writer.parquet(folder, mode="overwrite", partitionBy=BATCH)


@dataclass(frozen=True)
class FoldedTable:
    """A table of running aggregates, overwritten by each micro-batch and stamped with its ID."""

    spark: SparkSession
    name: str

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, schema: StructType, checkpoint: str
    ) -> "FoldedTable":
        """Get or create the target table for the stream that uses ``checkpoint``."""
        tables.ensure_table(spark, name, schema)
        check_target_is_new(spark, checkpoint, tables.get_table_location(spark, name))
        return cls(spark, name)

    def fold(
        self, update_fn: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> DataFrame:
        """Apply ``update_fn`` unless this batch is already committed, and return the table."""
        current_df = tables.read_table(self.spark, self.name)
        if tables.get_table_stamp(self.spark, self.name) == batch_id:
            return current_df
        return tables.overwrite_table(update_fn(current_df), self.name, stamp=batch_id)
