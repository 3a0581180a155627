"""Replay archived data through a streaming job, for backfills and failure recovery tests."""

import itertools
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltline.scratch import staging_folder
from smeltline.streaming.runner import stream_folder

# A recovery test has four runs: one up to each cutoff, then one for the remaining data.
# The duplicate cutoff leaves the second run with no new data.
REPLAY_CUTOFFS = (
    datetime(2025, 2, 15, tzinfo=UTC),
    datetime(2025, 2, 15, tzinfo=UTC),
    datetime(2025, 3, 15, tzinfo=UTC),
)

Run = TypeVar("Run")


def split_archive(
    archive: DataFrame, arrival: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split an archive on its ``arrival`` column into ``len(cutoffs) + 1`` chunks."""
    arrival_col = F.col(arrival)

    def filter_range(start: datetime | None, end: datetime | None) -> DataFrame:
        df = archive if start is None else archive.filter(arrival_col >= F.lit(start))
        return df if end is None else df.filter(arrival_col < F.lit(end))

    return [
        filter_range(*bounds) for bounds in itertools.pairwise([None, *cutoffs, None])
    ]


def replay(
    job: Callable[..., object],
    archives: Sequence[DataFrame],
    arrival: str,
    num_runs: int = 2,
) -> None:
    """Replay archives through a streaming job in arrival order, in equal time intervals.

    After each interval is staged, ``job`` is called with one stream per archive. It processes the
    new data and stops, so each subsequent call resumes from its checkpoint.
    """
    spark = archives[0].sparkSession
    seconds = F.unix_seconds(arrival)
    ((start, end),) = (
        archives[0].agg(F.min(seconds), F.max(seconds)).fillna(0).collect()
    )
    cutoffs = [
        datetime.fromtimestamp(start + (end - start) * i // num_runs, UTC)
        for i in range(1, num_runs)
    ]
    with staging_folder(spark) as folder:
        sources = {
            f"{folder}/{index}": archive for index, archive in enumerate(archives)
        }
        streams = [
            stream_folder(spark, path, df.schema) for path, df in sources.items()
        ]
        for i in range(num_runs):
            for path, archive in sources.items():
                split_archive(archive, arrival, cutoffs)[i].write.parquet(
                    path, mode="append"
                )
            job(*streams)


def replay_archive(
    archive: DataFrame,
    arrival: str,
    write_chunk: Callable[[DataFrame], object],
    job: Callable[..., Run],
    interrupt: bool = False,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
) -> list[Run]:
    """Write an archive in chunks, run the job after each one and return the run results.

    With ``interrupt``, the job's ``after_write`` callback injects a failure into the
    second-to-last run, between writing a batch and committing it. That run is then restarted.
    """
    runs = []
    for run_number, chunk_df in enumerate(split_archive(archive, arrival, cutoffs), 1):
        write_chunk(chunk_df)
        if interrupt and run_number == len(cutoffs):
            _fail_after_first_write(job)
        runs.append(job())
    return runs


def _fail_after_first_write(job: Callable[..., object]) -> None:
    failed_batch_ids = []

    def inject_failure(batch_id: int) -> None:
        failed_batch_ids.append(batch_id)
        raise InterruptedError(
            f"recovery drill: stopped after writing batch {batch_id}"
        )

    try:
        job(after_write=inject_failure)
    except StreamingQueryException:
        if not failed_batch_ids:
            raise


def get_run_number(batch_column: str, runs: Sequence[StreamingQuery]) -> Column:
    """Map each batch id to the 1-based number of the run that committed it to the checkpoint."""
    start_ids = itertools.accumulate(map(_get_next_batch_id, runs[:-1]), max, initial=0)
    return F.expr(
        " + ".join(f"int({batch_column} >= {start_id})" for start_id in start_ids)
    )


def _get_next_batch_id(run: StreamingQuery) -> int:
    """Return the next batch id after a finished run. An idle progress report already has it."""
    progress = run.lastProgress
    return progress.batchId + ("addBatch" in progress.durationMs) if progress else 0
