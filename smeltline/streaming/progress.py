"""Progress tracking for every batch of a streaming query. Spark only retains the last 100."""

import threading
import uuid
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener, listener

# The termination event arrives shortly after a query stops, unless Spark's event queue overflows.
_TIMEOUT_SECONDS = 120
_PROGRESS_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "input_rows": pa.int64(),
        "durations_ms": pa.map_(pa.string(), pa.int64()),
    }
)


class ProgressLog(StreamingQueryListener):
    """Starts a ``query`` and records the progress of each completed batch."""

    def __init__(self, spark: SparkSession, start: Callable[[str], StreamingQuery]):
        """``start`` receives a query name and must start the query under that name."""
        self._session = spark
        self._name = f"smeltline_{uuid.uuid4().hex}"
        self._run_id: uuid.UUID | None = None
        self._batches: list[tuple[int, int, dict[str, int]]] = []
        self._has_ended = threading.Event()
        spark.streams.addListener(self)
        try:
            self.query = start(self._name)
        except BaseException:
            spark.streams.removeListener(self)
            raise

    def batches(self, input_rows: Mapping[int, int] | None = None) -> DataFrame:
        """Return ``batch_id``, ``input_rows`` and ``durations_ms`` for each completed batch.

        Spark counts source rows once per scan. Jobs that scan the source twice, or read one row
        per file, should pass their own ``input_rows`` counts keyed by batch id.
        """
        if not self.query.isActive and not self._has_ended.wait(_TIMEOUT_SECONDS):
            raise TimeoutError(
                "Spark has not delivered all progress reports of the query."
            )
        reports = [
            {
                "batch_id": batch_id,
                "input_rows": num_rows if input_rows is None else input_rows[batch_id],
                "durations_ms": list(durations.items()),
            }
            for batch_id, num_rows, durations in self._batches
        ]
        return self._session.createDataFrame(
            pa.Table.from_pylist(reports, _PROGRESS_SCHEMA)
        )

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        # Idle triggers also report progress, but do not run a batch.
        if progress.runId == self._run_id and "addBatch" in progress.durationMs:
            self._batches.append(
                (progress.batchId, progress.numInputRows, progress.durationMs)
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._session.streams.removeListener(self)
            self._has_ended.set()
