from functools import partial
from pathlib import Path

import pytest

from smeltline.schemas import INT, columns
from smeltline.scratch import materialize, get_scratch_root
from smeltline.sources import tables
from smeltline.streaming import runner
from smeltline.streaming.progress import ProgressLog
from smeltline.streaming.replay import get_run_number
from tests.building import remove_last_commit
from tests.comparing import assert_same_rows

ID_SCHEMA = columns(id=INT)


@pytest.fixture
def stream(spark, frame, work):
    """Return a stream over two Parquet files, limited to one file per trigger."""
    for row_id in (1, 2):
        frame(ID_SCHEMA, [(row_id,)]).coalesce(1).write.parquet(
            work.path("inbox"), mode="append"
        )
    return runner.stream_folder(
        spark, work.path("inbox"), ID_SCHEMA, maxFilesPerTrigger=1
    )


@pytest.mark.parametrize(
    ("trigger", "batches"), [("availableNow", [(0, 1), (1, 1)]), ("once", [(0, 2)])]
)
def test_backlog_is_written_exactly_once(spark, work, stream, trigger, batches):
    table = work.table("ids")
    checkpoint = work.path("checkpoint")
    query = runner.write_stream(stream, checkpoint, trigger, table=table)
    assert not query.isActive
    assert [
        (update.batchId, update.numInputRows) for update in query.recentProgress
    ] == batches
    assert runner.count_committed_batches(spark, checkpoint) == len(batches)
    remove_last_commit(checkpoint)
    runner.write_stream(stream, checkpoint, trigger, table=table)
    assert_same_rows(spark.table(table), [(1,), (2,)])


@pytest.fixture
def short_memory(spark, frame, work, configure):
    """Limit ``recentProgress`` to two updates and add two files so the batch count exceeds it."""
    configure({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    for row_id in (3, 4):
        frame(ID_SCHEMA, [(row_id,)]).coalesce(1).write.parquet(
            work.path("inbox"), mode="append"
        )


def test_processing_time_stream_stops_when_caught_up(
    spark, work, stream, short_memory, monkeypatch
):
    monkeypatch.setattr(runner, "TRIGGER_INTERVAL", "10 milliseconds")
    folder = work.path("ids")
    query = runner.write_stream(
        stream, work.path("checkpoint"), "processingTime", folder=folder
    )
    assert query.isActive
    runner.stop_when_caught_up(query)
    assert not query.isActive
    assert_same_rows(spark.read.parquet(folder), [(1,), (2,), (3,), (4,)])


def test_all_batches_are_reported_and_assigned_to_their_run(
    spark, work, stream, short_memory
):
    start_query = partial(
        runner.for_each_batch,
        stream,
        lambda df, _: df.count(),
        work.path("at"),
        "availableNow",
    )
    busy_log = ProgressLog(spark, start_query)
    idle_log = ProgressLog(spark, start_query)
    assert_same_rows(
        busy_log.batches().drop("durations_ms"), [(i, 1) for i in range(4)]
    )
    assert_same_rows(idle_log.batches(), [])
    df = spark.range(5).select(
        get_run_number("id", [busy_log.query, idle_log.query, idle_log.query])
    )
    assert_same_rows(df, [(1,)] * 4 + [(3,)])


def test_batch_scratch_folders_are_cleaned_up(spark, work, stream):
    scratch_root = Path(get_scratch_root(spark))
    counts = []
    paths_before = set(scratch_root.iterdir())
    runner.for_each_batch(
        stream,
        lambda df, _: counts.append(materialize(df).count()),
        work.path("checkpoint"),
    )
    assert counts == [1, 1] and set(scratch_root.iterdir()) == paths_before


def test_write_aggregate_stores_complete_result(spark, work, stream):
    totals_df = stream.groupBy().sum("id").toDF("total")
    table = work.table("totals")
    runner.write_aggregate(totals_df, table, work.path("checkpoint"))
    assert_same_rows(spark.table(table), [(3,)])


def test_micro_batches_enable_aqe_for_skewed_joins(work, stream):
    aqe_settings = set()

    def capture_aqe_setting(df, batch_id):
        aqe_settings.add(df.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    runner.for_each_batch(stream, capture_aqe_setting, work.path("checkpoint"))
    assert aqe_settings == {"true"}


def test_unknown_trigger_raises_without_creating_table(spark, work, stream):
    with pytest.raises(ValueError, match="Unknown trigger"):
        runner.write_stream(
            stream, work.path("checkpoint"), "hourly", table=work.table("ids")
        )
    assert not tables.table_exists(spark, work.table("ids"))


def test_streaming_table_rejects_other_writers(frame, work, stream):
    table = work.table("ids")
    runner.write_stream(stream, work.path("checkpoint"), "once", table=table)
    with pytest.raises(ValueError, match="did not write"):
        runner.write_stream(stream, work.path("other"), table=table)
    with pytest.raises(ValueError, match="written by a stream"):
        tables.append_table(frame(ID_SCHEMA, [(3,)]), table)
