"""Start and stop streaming queries: triggers, checkpoints and sinks."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from smeltline.functions.names import escape_glob
from smeltline.operators.columns import conform_to_schema
from smeltline.scratch import scratch_scope
from smeltline.session import changed_settings, small_file_settings
from smeltline.sources import filesystem, tables

AVAILABLE_NOW = "availableNow"
ONCE = "once"
PROCESSING_TIME = "processingTime"
TRIGGERS = (AVAILABLE_NOW, ONCE, PROCESSING_TIME)

TRIGGER_INTERVAL = "10 seconds"
MAX_BYTES_PER_BATCH = 256 * 1024**3
# By default Spark skips files modified more than a week before the newest file it has seen.
MAX_FILE_AGE = "36500d"
SMALL_STATE_PARTITIONS = 4


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Return a stream that reads each file under ``folder`` once, in batches of bounded size."""
    filesystem.make_folder(spark, folder)
    limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, **limit
    )
    with small_file_settings(spark):
        return reader.load(folder, file_format, schema, **options)


def check_trigger(trigger: str) -> None:
    if trigger not in TRIGGERS:
        raise ValueError(
            f"Unknown trigger {trigger!r}; choose from {', '.join(TRIGGERS)}."
        )


def check_target_is_new(spark: SparkSession, checkpoint: str, folder: str) -> None:
    """Raise if the checkpoint is new but the target folder is not empty.

    Batch ids would restart from 0, so new rows would be skipped or existing rows overwritten.
    """
    is_new_checkpoint = not filesystem.exists(spark, f"{checkpoint}/metadata")
    if is_new_checkpoint and filesystem.list_names(spark, folder):
        raise ValueError(
            f"{folder} holds data that the checkpoint {checkpoint} did not write."
        )


def write_stream(
    stream: DataFrame,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    *,
    folder: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Append a stream, exactly once, to a Parquet ``folder`` or to a new or empty ``table``.

    ``availableNow`` processes the backlog in bounded batches and ``once`` in a single batch. Both
    block until it is written. ``processingTime`` returns a running query for the caller to stop.
    """
    if (folder is None) == (table is None):
        raise ValueError("Give either a folder or a table.")
    check_trigger(trigger)
    spark = stream.sparkSession
    if table:
        tables.ensure_table(spark, table, stream.schema)
        folder = tables.get_table_location(spark, table)
        tables.register_table(spark, table, folder, stream.schema)
        stream = conform_to_schema(stream, tables.read_table(spark, table).schema)
    check_target_is_new(spark, checkpoint, folder)
    writer = stream.writeStream.format("parquet").option("path", folder)
    query = _run(spark, writer, checkpoint, trigger)
    if table:
        spark.catalog.refreshTable(tables.quote_identifier(table))
    return query


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Call ``handle(batch_df, batch_id)`` for each micro-batch, with triggers as in `write_stream`.

    The last batch is replayed after a crash, so ``handle`` must be idempotent.
    Any scratch data it writes is cleaned up when it returns.
    """
    check_trigger(trigger)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle(batch_df, batch_id)

    writer = stream.writeStream.queryName(name) if name else stream.writeStream
    return _run(
        stream.sparkSession, writer.foreachBatch(process_batch), checkpoint, trigger
    )


def write_aggregate(
    aggregate_df: DataFrame, table: str, checkpoint: str, trigger: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Overwrite ``table`` after each batch with the full result of a low-cardinality aggregate."""
    check_trigger(trigger)
    spark = aggregate_df.sparkSession
    tables.ensure_table(spark, table, aggregate_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.overwrite_table(batch_df, table)
        spark.catalog.refreshTable(tables.quote_identifier(table))

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    # Use few partitions: each state store partition writes files in every batch, whatever its size.
    state_settings = {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)}
    return _run(spark, writer, checkpoint, trigger, state_settings)


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    is_periodic = trigger == PROCESSING_TIME
    writer = writer.trigger(**{trigger: TRIGGER_INTERVAL if is_periodic else True})
    with small_file_settings(spark):
        with changed_settings(spark, settings or {}):
            query = writer.start(checkpointLocation=checkpoint)
        if not is_periodic:
            query.awaitTermination()
    return query


def stop_when_caught_up(query: StreamingQuery) -> None:
    """Process all available data and stop the query, propagating any query failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def count_committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """Count the batches committed to a checkpoint. Committed batches are never replayed."""
    batch_ids = filter(
        str.isdigit, filesystem.list_names(spark, f"{checkpoint}/commits")
    )
    return max(map(int, batch_ids), default=-1) + 1


def has_source_log(spark: SparkSession, checkpoint: str, batch_id: int) -> bool:
    """Return whether a single-source checkpoint has an uncompacted file log for this batch."""
    return filesystem.exists(spark, _get_source_log_path(checkpoint, batch_id))


def count_source_log_files(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Count the files in a batch's source log, including empty ones. Return 0 if it has no log."""
    if not has_source_log(spark, checkpoint, batch_id):
        return 0
    log_df = spark.read.text(escape_glob(_get_source_log_path(checkpoint, batch_id)))
    return log_df.filter("startswith(value, '{')").count()


def _get_source_log_path(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint}/sources/0/{batch_id}"
