"""Helpers for building test data and inspecting query plans."""

import contextlib
import io
import json
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(days: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-01 UTC."""
    return START + timedelta(days, **offset)


def make_event(
    order_id: object, item_id: object, event_time: datetime | object, **fields: object
) -> bytes:
    """Build the JSON payload of an order event."""
    timestamp = (
        event_time.isoformat() if isinstance(event_time, datetime) else event_time
    )
    payload = {
        "order_id": order_id,
        "item_id": item_id,
        **fields,
        "event_timestamp": timestamp,
    }
    return json.dumps(payload).encode()


def write_files(folder: Path | str, files: Mapping[str, str | bytes]) -> str:
    """Write files to a folder and return its path."""
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_skew_joins(df: DataFrame) -> int:
    """Count the joins in a collected DataFrame where AQE split skewed partitions."""
    return (
        get_physical_plan(df)
        .partition("== Initial Plan ==")[0]
        .count("Join(skew=true)")
    )


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows it scanned."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stages = {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }
    tracked = filter(tracker.getStageInfo, stages)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in tracked
    )


def remove_last_commit(checkpoint: str) -> None:
    """Delete the last commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint.removeprefix("file:"), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
