from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from smeltline.schemas import BIGINT, INT, columns
from smeltline.sources import tables
from smeltline.streaming import state_tables
from smeltline.streaming.batch_tables import BatchTable
from smeltline.streaming.state_tables import IDS_PER_RUN, StateTable
from tests.comparing import assert_same_rows

ROW_SCHEMA = columns(id=BIGINT, value=INT)


@pytest.fixture
def state(spark, work, monkeypatch):
    monkeypatch.setattr(state_tables, "SLOTS_PER_LEVEL", 2)
    return StateTable.named(spark, work.table("state"), ROW_SCHEMA, "id", ["id"])


def test_compaction_drops_old_revisions_and_is_replay_safe(spark, frame, work, state):
    keys_df = frame("id bigint", [(0,)])
    for batch in range(5):
        for _ in range(2 - batch % 2):
            assert_same_rows(
                state.lookup(keys_df, ["id"], batch), [(0, batch - 1)] * (batch > 0)
            )
            deletes = frame("id bigint", [(1,)]) if batch == 2 else None
            state.write(
                frame(ROW_SCHEMA, [(0, batch), (batch + 1, 9)]),
                batch,
                deletes,
                position=7,
            )

    expected = [(0, 4), (2, 9), (3, 9), (4, 9), (5, 9)]
    assert_same_rows(tables.read_table(spark, state.name), expected)
    compacted_df = tables.read_table(spark, f"{state.name}_slots").filter(
        "_slot = 4 AND id = 0"
    )
    assert_same_rows(compacted_df.select("value"), [(3,)])

    tables.ensure_schema(spark, f"{work.namespace}_next_session", work.path("tables"))
    reopened = StateTable.named(
        spark, f"{work.namespace}_next_session.state", ROW_SCHEMA, "id", ["id"]
    )
    assert_same_rows(tables.read_table(spark, reopened.name), expected)
    assert reopened.last_write() == (4, 7)


def test_lookup_prunes_buckets_between_requested_keys(frame, state):
    state.write(
        frame(ROW_SCHEMA, [(bucket * IDS_PER_RUN, bucket) for bucket in range(3)]), 0
    )
    pruned_files = list(
        Path(state.folder.removeprefix("file:")).glob("*/_bucket=1/*.parquet")
    )
    assert pruned_files
    for file in pruned_files:
        file.write_text("spoilt for the test, so that opening it would fail")
    keys_df = frame("id bigint", [(0,), (2 * IDS_PER_RUN,)])
    assert_same_rows(state.lookup(keys_df, ["id"], 1), [(0, 0), (2 * IDS_PER_RUN, 2)])


def test_interrupted_delete_can_be_resumed(spark, frame, work, monkeypatch):
    table = BatchTable.named(
        spark, work.table("rows"), ROW_SCHEMA, work.path("checkpoint")
    )
    for batch, rows in enumerate([[(1, 1), (2, None)], [(3, 1)], [(4, 0)]]):
        table.write(frame(ROW_SCHEMA, rows), batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", Mock(side_effect=InterruptedError))
        table.delete(F.col("value") == 1)
    table.finish_deleting()
    assert_same_rows(tables.read_table(spark, table.name), [(2, None, 0), (4, 0, 2)])


def test_delete_does_not_sort_remaining_rows(spark, frame, work, monkeypatch):
    table = BatchTable.named(spark, work.table("rows"), ROW_SCHEMA)
    for batch in range(2):
        table.write(frame(ROW_SCHEMA, [(batch, 0), (batch, 1)]), batch)
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        explain_sql = (
            f"EXPLAIN INSERT INTO {table.name} SELECT id, 0, id % 2 FROM range(4)"
        )
        plans.append(spark.sql(explain_sql).first().plan)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    table.delete(F.col("value") == 1)
    assert plans and all("WriteFiles" in plan and "Sort" not in plan for plan in plans)
    assert_same_rows(tables.read_table(spark, table.name), [(0, 0, 0), (1, 0, 1)])
