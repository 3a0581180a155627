import gzip
import os
from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from smeltline.operators.csv_records import MAX_COLUMNS
from smeltline.schemas import BIGINT
from smeltline.sources.tables import read_table
from smeltline.streaming import csv_files
from smeltline.streaming.batch_tables import BatchTable
from smeltline.streaming.csv_ingest import CsvIngestion
from tests.building import at, get_physical_plan, write_files
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def ingestion(spark, work):
    landing, folder, checkpoint = map(work.path, ["landing", "stored", "checkpoint"])
    return CsvIngestion(
        spark, landing, folder, work.table("lines"), checkpoint, {"id": BIGINT}
    )


def stored(ingestion, *column_names):
    return read_table(ingestion.spark, ingestion.table).select(*column_names)


def land_in_order(ingestion, files, start_mtime=1e9):
    for offset, name in enumerate(files):
        write_files(ingestion.landing, {name: files[name]})
        os.utime(f"{ingestion.landing}/{name}", (start_mtime + offset,) * 2)


def test_schema_evolution_adds_columns_and_preserves_existing_types(ingestion):
    for name, content in {
        "1/a.csv": "id\n1.0\n",
        "2/a.csv": "seat,id\n4,2\n",
        "3/a.csv": "id,seat\n3,window\n4,5,surplus\n",
    }.items():
        write_files(ingestion.landing, {name: content})
        replace(ingestion).run()
    assert_same_rows(
        stored(ingestion, "_source_path", "id", "seat", "_damaged_record"),
        [
            ("1/a.csv", 1, None, None),
            ("2/a.csv", 2, 4, None),
            ("3/a.csv", 3, None, "3,window"),
            ("3/a.csv", 4, 5, "4,5,surplus"),
        ],
    )


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_infers_new_column_types_from_entire_backlog(ingestion, files_per_batch):
    files = {
        "a.csv": "id,tip\n1,2\n",
        "b.csv": "id,tip\n2,2.5\n",
        "c.csv": "id,seat\n3,4\n",
    }
    for offset, name in enumerate(files):
        write_files(ingestion.landing, {name: files[name]})
        os.utime(f"{ingestion.landing}/{name}", (1e9 + offset, 1e9 + offset))
    replace(ingestion, max_files_per_batch=files_per_batch).run()
    assert (
        ingestion.schema().simpleString() == "struct<id:bigint,seat:bigint,tip:double>"
    )
    assert_same_rows(
        stored(ingestion, "id", "tip", "_damaged_record"),
        [(1, 2.0, None), (2, 2.5, None), (3, None, None)],
    )


def test_full_batches_add_declared_columns_without_listing_files(
    ingestion, monkeypatch
):
    monkeypatch.setattr(csv_files, "read_files", Mock(wraps=csv_files.read_files))
    land_in_order(
        ingestion, {"a.csv": "id\n", "b.csv": "id\n1\n", "c.csv": "seat,id\n4,2\n"}
    )
    replace(
        ingestion, declared={"id": BIGINT, "seat": BIGINT}, max_files_per_batch=1
    ).run()
    assert_same_rows(stored(ingestion, "id", "seat"), [(1, None), (2, 4)])
    assert csv_files.read_files.call_count == 0


def test_later_batch_infers_new_column_type_from_remaining_backlog(ingestion):
    files = {"a.csv": "id\n1\n", "b.csv": "id,tip\n2,2\n", "c.csv": "id,tip\n3,2.5\n"}
    land_in_order(ingestion, files)
    replace(ingestion, max_files_per_batch=1).run()
    assert_same_rows(stored(ingestion, "id", "tip"), [(1, None), (2, 2.0), (3, 2.5)])


def test_full_batch_with_empty_files_still_infers_types_from_backlog(ingestion):
    files = {"a.csv": "", "b.csv": "id,tip\n1,2\n", "c.csv": "id,tip\n2,2.5\n"}
    for offset, name in enumerate(files):
        write_files(ingestion.landing, {name: files[name]})
        os.utime(f"{ingestion.landing}/{name}", (1e9 + offset, 1e9 + offset))
    replace(ingestion, max_files_per_batch=2).run()
    assert_same_rows(stored(ingestion, "id", "tip"), [(1, 2.0), (2, 2.5)])


def test_schema_inference_on_replay_includes_new_files(ingestion, monkeypatch):
    write_files(ingestion.landing, {"a.csv": "id,tip\n1,2\n"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(csv_files, "open_batch", Mock(side_effect=InterruptedError))
        ingestion.run()
    write_files(ingestion.landing, {"b.csv": "id,tip\n2,2.5\n"})
    ingestion.run()
    assert_same_rows(stored(ingestion, "id", "tip"), [(1, 2.0), (2, 2.5)])


def test_schema_inference_does_not_reread_older_ingested_files(ingestion, monkeypatch):
    land_in_order(ingestion, {"ingested.csv": "id\n1\n"})
    ingestion.run()
    opened_paths = set()
    open_batch = csv_files.open_batch

    def open_batch_spy(batch_df, folder):
        opened_paths.update(
            path for (path,) in collect_rows(batch_df.select("file_path"))
        )
        return open_batch(batch_df, folder)

    monkeypatch.setattr(csv_files, "open_batch", open_batch_spy)
    land_in_order(
        ingestion, {"a.csv": "id,tip\n2,2\n", "b.csv": "id,tip\n3,2.5\n"}, 1.1e9
    )
    replace(ingestion, max_files_per_batch=1).run()
    assert_same_rows(stored(ingestion, "id", "tip"), [(1, None), (2, 2.0), (3, 2.5)])
    assert opened_paths == {"a.csv", "b.csv"}


def test_schema_inference_on_replay_includes_new_files_with_old_mtimes(
    ingestion, monkeypatch
):
    ingestion = replace(ingestion, max_files_per_batch=1)
    write_files(ingestion.landing, {"a.csv": "id,tip\n1,2\n"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(csv_files, "open_batch", Mock(side_effect=InterruptedError))
        ingestion.run()
    land_in_order(ingestion, {"restored.csv": "id,tip\n2,2.5\n"})
    ingestion.run()
    assert_same_rows(stored(ingestion, "id", "tip"), [(1, 2.0), (2, 2.5)])


def test_small_files_are_opened_once(ingestion, monkeypatch):
    open_batch = csv_files.open_batch

    @contextmanager
    def open_and_overwrite(batch_df, folder):
        with open_batch(batch_df, folder) as opened_batch:
            write_files(folder, {"a.csv": "id,tap\n9,odd\n"})
            yield opened_batch

    monkeypatch.setattr(csv_files, "open_batch", open_and_overwrite)
    write_files(ingestion.landing, {"a.csv": "id,tip\n1,2.5\n"})
    ingestion.run()
    assert ingestion.schema().simpleString() == "struct<id:bigint,tip:double>"
    assert_same_rows(stored(ingestion, "id", "tip"), [(1, 2.5)])


def test_headerless_files_are_marked_malformed_and_add_no_columns(ingestion):
    first_line = ",".join(map(str, range(MAX_COLUMNS + 1)))
    write_files(ingestion.landing, {"headless.csv": f"{first_line}\n7,8\n"})
    ingestion.run()
    write_files(ingestion.landing, {"sound.csv": "id,2025\n1,2\n"})
    ingestion.run()
    assert ingestion.schema().names == ["id", "2025"]
    assert_same_rows(
        stored(ingestion, "id", "_source_header", "_damaged_record"),
        [(None, first_line, "7,8"), (1, "id,2025", None)],
    )


def test_arrival_times_override_modification_times(ingestion, frame):
    write_files(ingestion.landing, {"listed.csv": "id\n1\n", "other.csv": "id\n2\n"})
    os.utime(f"{ingestion.landing}/other.csv", (at(9).timestamp(),) * 2)
    arrivals = frame(
        "file_path string, landed_at timestamp", [("listed.csv", at(microseconds=1))]
    )
    replace(ingestion, arrivals=arrivals).run()
    assert_same_rows(
        stored(ingestion, "id", "_landed_at"), [(1, at(microseconds=1)), (2, at(9))]
    )


def test_arrival_time_join_does_not_shuffle_records(
    ingestion, frame, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans, original_write = [], BatchTable.write

    def explain_and_write(table, df, batch_id):
        plans.append(get_physical_plan(df))
        return original_write(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", explain_and_write)
    write_files(ingestion.landing, {"a.csv": "id\n1\n2\n"})
    arrivals = frame(
        "file_path string, landed_at timestamp", [("a.csv", at(1)), ("a.csv", at(2))]
    )
    replace(ingestion, arrivals=arrivals).run()
    assert plans and not any("hashpartitioning" in plan for plan in plans)
    assert_same_rows(stored(ingestion, "id", "_landed_at"), [(1, at(2)), (2, at(2))])


@pytest.mark.parametrize(
    ("listed", "landed_at"), [("long.csv", at(1)), ("absent.csv", at(9))]
)
def test_large_file_uses_arrival_time_when_provided(
    ingestion, frame, listed, landed_at
):
    write_files(ingestion.landing, {"long.csv": "id\n1\n"})
    os.utime(f"{ingestion.landing}/long.csv", (at(9).timestamp(),) * 2)
    arrivals = frame("file_path string, landed_at timestamp", [(listed, at(1))])
    replace(ingestion, arrivals=arrivals, long_file_bytes=1).run()
    assert_same_rows(stored(ingestion, "id", "_landed_at"), [(1, landed_at)])


def test_reads_large_and_compressed_files_with_small_input_splits(ingestion, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = "".join(f"é{number},{number}\r\n" for number in range(500))
    files = {
        "[1] */long.csv": "\ufeff" + "\r\n" * 600 + "note,id\r\n" + records,
        "no_records.csv": "unused" + "\n" * 200,
        "packed.csv.gz": gzip.compress(b"id\n-2\n"),
        "short.csv": "id\n-1",
    }
    write_files(ingestion.landing, files)
    replace(ingestion, long_file_bytes=100).run()
    assert_same_rows(
        stored(ingestion, "_source_path", "id", "note"),
        [("[1] */long.csv", number, f"é{number}") for number in range(500)]
        + [("packed.csv.gz", -2, None), ("short.csv", -1, None)],
    )
    assert ingestion.schema().names == ["id", "note"]


def test_large_files_are_read_once_when_max_named_files_is_exceeded(
    ingestion, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_NAMED_FILES", 1)
    for ids in ([1], [2, 3]):
        write_files(ingestion.landing, {f"{n}/long.csv": f"id\n{n}\n" for n in ids})
        replace(ingestion, long_file_bytes=1).run("once")
    assert_same_rows(stored(ingestion, "id"), [(1,), (2,), (3,)])


def test_replay_of_written_but_uncommitted_batch_is_idempotent(ingestion):
    write_files(ingestion.landing, {"a.csv": "id,new\n1,x\n1,x\n"})

    def crash(batch_id):
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        ingestion.run(after_write=crash)
    write_files(ingestion.landing, {"b.csv": "id\n2\n"})
    ingestion.run()
    assert_same_rows(stored(ingestion, "id", "new"), [(1, "x"), (1, "x"), (2, None)])


def test_progress_covers_every_batch_and_is_empty_for_idle_runs(ingestion):
    assert collect_rows(ingestion.run().progress()) == []
    write_files(
        ingestion.landing, {"a.csv": "id\n1\n2\n", "b.csv": "id\n", "c.csv": "id\n3\n"}
    )
    progress = collect_rows(replace(ingestion, max_files_per_batch=1).run().progress())
    assert [batch_id for batch_id, _, _ in progress] == [0, 1, 2]
    assert sorted(row_count for _, row_count, _ in progress) == [0, 1, 2]
    assert all(dict(durations)["triggerExecution"] > 0 for _, _, durations in progress)
    assert collect_rows(ingestion.run("once").progress()) == []
    assert stored(ingestion, "id").count() == 3


def test_ingests_new_file_with_old_mtime(ingestion):
    write_files(ingestion.landing, {"new.csv": "id\n1\n"})
    ingestion.run()
    write_files(ingestion.landing, {"restored.csv": "id\n2\n"})
    os.utime(f"{ingestion.landing}/restored.csv", (1_000_000_000, 1_000_000_000))
    ingestion.run()
    assert_same_rows(stored(ingestion, "id"), [(1,), (2,)])


def test_new_checkpoint_cannot_overwrite_existing_batches(ingestion, work):
    write_files(ingestion.landing, {"a.csv": "id\n1\n"})
    ingestion.run()
    with pytest.raises(ValueError, match="did not write"):
        replace(ingestion, checkpoint=work.path("other")).run()
