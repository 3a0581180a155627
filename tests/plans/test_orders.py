from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest

from smeltline.lakehouse import Lakehouse
from smeltline.plans.orders import bronze, compaction, export, queries, silver, steps
from smeltline.plans.orders import sql as expected
from smeltline.sources import filesystem
from smeltline.sources.datasets import FILE_ARCHIVE, MENU_ITEM, ORDER_LINE, load
from smeltline.sources.readers import read_csv
from smeltline.sources.tables import read_table
from smeltline.streaming import csv_files
from smeltline.streaming.batch_tables import BatchTable
from smeltline.streaming.runner import stream_folder
from tests.building import (
    at,
    remove_last_commit,
    get_physical_plan,
    count_scanned_rows,
    write_files,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)

HEADER = "order_details_id,order_id,ordered_at,item_id\n"


@parametrize_queries(
    (queries.orders_batch_export, expected.EXPORTED_LINES, "created_at"),
    (queries.orders_file_bronze, expected.BRONZE_LINES, "_ingest_timestamp"),
    (queries.orders_export_and_ingest, expected.EXPORTED_FILE_SUMMARY),
    (queries.orders_file_restart, expected.FILES_PER_RUN),
    (queries.orders_schema_evolution, expected.SCHEMA_EVOLUTION),
    (queries.order_files_infer_types, expected.LAYOUT_TYPES),
    (queries.orders_silver_from_files, expected.SILVER_LINES),
    (queries.order_files_rollback, expected.LINES_AFTER_EXTRACT_ROLLBACK),
    (queries.stream_daily_totals_from_files, expected.DAILY_TOTALS),
    (queries.orders_bronze_compaction, expected.DATE_PARTITION_SUMMARY),
    (queries.landing_file_audit, expected.FILE_AUDIT),
    (queries.order_files_reconcile, expected.FILE_MISMATCHES),
    (steps.lines_with_chunks, expected.LINES_WITH_CHUNKS),
    (steps.export_manifest, expected.EXPORT_MANIFEST),
    (steps.weekly_files, expected.LINES_IN_WEEKLY_FILES),
    (steps.tagged_lines, expected.TAGGED_LINES),
    (steps.rekeyed_lines, expected.REKEYED_LINES),
    (steps.landed_lines_typed, expected.LANDED_LINES),
    (steps.discovered_files, expected.LINES_PER_FILE),
    (steps.inferred_columns, expected.INFERRED_COLUMNS),
)
def test_result_matches_sql(spark, data_dir, query, sql, open_columns):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, open_columns)


def test_each_run_reports_row_count_batch_count_and_duration(spark, data_dir):
    runs = queries.stream_progress_metrics(spark, data_dir)
    assert_matches_sql(
        runs, expected.RECORDS_PER_RUN, data_dir, ["batch_count", "duration_ms"]
    )
    for _, input_rows, batch_count, duration_ms in collect_rows(runs):
        assert batch_count == (input_rows > 0) == (duration_ms > 0)


def lines(count):
    return [
        (index, index // 2, at(seconds=index / 3), index % 3 or None)
        for index in range(count)
    ]


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (queries.orders_file_restart, 3),
        (queries.orders_schema_evolution, 3),
        (steps.evolved_columns, 3),
        (queries.stream_progress_metrics, 4),
    ],
)
def test_restarts_and_schema_evolution_do_not_relist_files(
    spark, frame, tmp_path, monkeypatch, query, row_count
):
    files = [
        ("1/a.csv", at(-30), "order_id\n1\n"),
        ("2/a.csv", at(), "order_id,discount_code\n2,TEN\n"),
        ("3/a.csv", at(30), "order_id,seat\n3,4\n"),
    ]
    frame(FILE_ARCHIVE, files).write.parquet(f"{tmp_path}/order_files.parquet")
    for name in ("stream_files", "read_files"):
        monkeypatch.setattr(csv_files, name, Mock(wraps=getattr(csv_files, name)))
    assert query(spark, str(tmp_path)).count() == row_count
    assert (csv_files.stream_files.call_count, csv_files.read_files.call_count) == (
        1,
        0,
    )


def test_staged_runs_define_stream_before_files_land(
    spark, frame, tmp_path, monkeypatch
):
    listings = []
    stream_files = csv_files.stream_files

    def spy_stream_files(spark, folder, *limits):
        listings.append(filesystem.list_names(spark, folder))
        return stream_files(spark, folder, *limits)

    monkeypatch.setattr(csv_files, "stream_files", spy_stream_files)
    files = [("1/a.csv", at(-30), "order_id\n1\n2\n")]
    frame(FILE_ARCHIVE, files).write.parquet(f"{tmp_path}/order_files.parquet")
    runs = queries.stream_progress_metrics(spark, str(tmp_path))
    assert_same_rows(
        runs.select("run_no", "input_rows"), [(1, 2), (2, 0), (3, 0), (4, 0)]
    )
    assert listings == [[]]


def test_smaller_export_fully_overwrites_previous_export(spark, frame, tmp_path):
    folder = write_files(tmp_path, {"batch_001/other.csv": HEADER})
    layout = {"file_count": 6, "files_per_batch": 4}
    assert export.export_batches(frame(ORDER_LINE, lines(20)), folder, **layout) == 20
    assert (tmp_path / "batch_002/order_details_0005.csv").read_text().count("\n") == 4

    assert export.export_batches(frame(ORDER_LINE, lines(2)), folder, **layout) == 2

    assert_same_rows(read_csv(spark, folder, ORDER_LINE), lines(2))
    assert (tmp_path / "batch_001/other.csv").read_text() == HEADER


def test_empty_export_writes_no_files(frame, tmp_path):
    assert export.export_batches(frame(ORDER_LINE, []), str(tmp_path)) == 0
    assert not list(tmp_path.iterdir())


def test_batch_ingestion_is_idempotent(frame, work):
    folders = work.path("staging"), work.path("landing")
    for _ in range(2):
        bronze_df = bronze.run_order_batch_job(
            frame(ORDER_LINE, lines(7)),
            *folders,
            work.namespace,
            work.path("checkpoint"),
        )
        assert_same_rows(bronze_df.select(*ORDER_LINE.names), lines(7))


def test_land_export_rejects_conflicts_with_landed_files(spark, frame, work):
    staging = work.path("staging")
    landing = work.path("landing")
    export.export_batches(frame(ORDER_LINE, lines(4)), staging, file_count=2)
    assert export.land_export(spark, staging, landing) == 2
    export.export_batches(frame(ORDER_LINE, lines(6)), staging, file_count=2)
    with pytest.raises(
        ValueError, match="order_details_0000.csv was landed with other records"
    ):
        export.land_export(spark, staging, landing)
    assert_same_rows(read_csv(spark, landing, ORDER_LINE), lines(4))


def test_extracts_sample_source_lines_with_offset_ids(spark, data_dir):
    source_counts = Counter(collect_rows(load(spark, data_dir, "order_details")))
    ingested = collect_rows(queries.orders_extract_and_ingest(spark, data_dir))
    for name, scenario in export.SCENARIOS.items():
        sampled = sorted(row[1:] for row in ingested if row[0] == name)
        assert [row[0] for row in sampled] == list(range(1, scenario.rows + 1))
        assert [row[1] for row in sampled] == sorted(row[1] for row in sampled)
        assert (
            Counter((row[1] - scenario.id_offset, *row[2:5]) for row in sampled)
            <= source_counts
        )
        assert {row[5] for row in sampled} == {scenario.discount_code}
    discounted = [row[2:] for row in ingested if row[0] == "schema_change"]
    assert_same_rows(steps.discounted_extract(spark, data_dir), discounted)


def test_random_lines_are_sampled_from_source(spark, data_dir):
    sample_counts = Counter(collect_rows(steps.random_lines(spark, data_dir)))
    assert sample_counts.total() == 100
    assert sample_counts <= Counter(
        collect_rows(load(spark, data_dir, "order_details"))
    )


def test_schema_change_extract_adds_discount_code_column(spark, frame, work):
    landing = write_files(
        work.path("landing"), {"batch_041/old.csv": "", "batch_x/old.csv": ""}
    )
    orders = frame(ORDER_LINE, lines(3))
    ingestion = bronze.create_order_ingestion(
        spark, landing, work.namespace, work.path("checkpoint")
    )

    assert export.land_extract(orders, landing) == "batch_042/order_details.csv"
    ingestion.run()
    assert "discount_code" not in read_table(spark, ingestion.table).columns

    assert (
        export.land_extract(orders, landing, "schema_change")
        == "batch_043/order_details.csv"
    )
    ingestion.run()
    codes = read_table(spark, ingestion.table).select("discount_code")
    assert_same_rows(codes, [(None,), ("PROMO10",)] * 3)


def test_unknown_scenario_raises_without_writing_files(frame, tmp_path):
    with pytest.raises(ValueError, match="Unknown scenario"):
        export.land_extract(frame(ORDER_LINE, lines(3)), str(tmp_path), "replay")
    assert not list(tmp_path.iterdir())


def test_evolved_schema_uses_columns_from_non_empty_files(spark, data_dir):
    types = {
        name: dtype
        for name, dtype, _ in collect_rows(steps.evolved_columns(spark, data_dir))
    }
    assert set(types) == {
        row[0] for row in fetch_sql_rows(expected.SCHEMA_EVOLUTION, data_dir)
    }
    assert (types["item_id"], types["ordered_at"]) == ("bigint", "timestamp")
    assert types["a.b c"] == "double"


@pytest.fixture
def deliver_with_crashes(spark, frame, work):
    """Return a runner that feeds a job original, corrected and stale files, replaying each once."""
    deliveries = [
        ("a.csv", at(1), f"{HEADER}1,1,2025-03-01 10:00:00,7\n2,1,,8\n3,1,,n/a\n"),
        ("c.csv", at(3), f"{HEADER}1,1,2025-03-02 10:00:00,8\n"),
        ("b.csv", at(2), f"{HEADER}1,1,2025-03-01 11:00:00,7\n,1,,7\n"),
    ]

    def run_with_replays(job):
        for delivery in deliveries:
            frame(FILE_ARCHIVE, [delivery]).write.parquet(
                work.path("inbox"), mode="append"
            )
            files = stream_folder(spark, work.path("inbox"), FILE_ARCHIVE)
            job(silver.parse_archive_lines(files), work.path("checkpoint"))
            remove_last_commit(work.path("checkpoint"))
            job(silver.parse_archive_lines(files), work.path("checkpoint"))

    return run_with_replays


def test_silver_keeps_latest_record_across_replays(spark, work, deliver_with_crashes):
    deliver_with_crashes(
        lambda df, checkpoint: silver.build_silver_lines(df, work.namespace, checkpoint)
    )
    silver_df = read_table(spark, work.table(silver.SILVER_TABLE))
    assert_same_rows(
        silver_df.select("order_details_id", "item_id", "file_path", "copies"),
        [(1, 8, "c.csv", 3), (2, 8, "a.csv", 1)],
    )
    quarantine_df = read_table(spark, work.table(silver.QUARANTINE_TABLE))
    assert_same_rows(
        quarantine_df.select("file_path", "reason"),
        [("a.csv", "no_item_id"), ("b.csv", "no_order_details_id")],
    )


def test_quarantine_does_not_rescan_valid_lines(spark, tmp_path):
    lakehouse = Lakehouse.in_scratch(spark)
    row_count = 1_000
    records = "".join(f"{index},1,,7\n" for index in range(row_count))
    lakehouse.ingest_orders(write_files(tmp_path, {"a.csv": HEADER + records}))
    # The incomplete records are synthetic test data.
    lakehouse.ingest_orders(
        write_files(tmp_path, {"b.csv": f"{HEADER},,,\n1,,,\n2,1,,\n2,1,,\n"})
    )

    assert (
        row_count < count_scanned_rows(spark, lakehouse.refine_orders) < 2 * row_count
    )

    quarantine_df = lakehouse.read(lakehouse.silver, silver.QUARANTINE_TABLE)
    assert_same_rows(
        quarantine_df.select("order_details_id", "reason"),
        [
            (None, "no_order_details_id"),
            (1, "no_order_id"),
            (2, "no_item_id"),
            (2, "no_item_id"),
        ],
    )


def test_lines_ingested_before_required_column_exists_are_quarantined(spark, tmp_path):
    lakehouse = Lakehouse.in_scratch(spark)
    lakehouse.ingest_orders(
        write_files(tmp_path, {"a.csv": "order_details_id,order_id\n1,1\n"})
    )
    lakehouse.ingest_orders(write_files(tmp_path, {"b.csv": f"{HEADER}2,1,,7\n"}))
    assert_same_rows(lakehouse.refine_orders().select("order_details_id"), [(2,)])
    quarantine_df = lakehouse.read(lakehouse.silver, silver.QUARANTINE_TABLE)
    assert_same_rows(
        quarantine_df.select("order_details_id", "reason"), [(1, "no_item_id")]
    )


def test_withdrawn_files_stay_excluded_after_retrying_rollback(
    spark, tmp_path, monkeypatch
):
    lakehouse = Lakehouse.in_scratch(spark)
    files = {
        "a.csv": f"{HEADER}1,1,,7\n,1,,7\n",
        "wrong.csv": f"{HEADER}1,1,,8\n2,1,,8\n3,1,,\n",
    }
    landing = write_files(tmp_path, files)
    lakehouse.ingest_orders(landing)
    assert_same_rows(
        lakehouse.refine_orders().select("item_id", "copies"), [(8, 2), (8, 1)]
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "delete", Mock(side_effect=InterruptedError))
        lakehouse.withdraw_order_files(lambda path: path == "wrong.csv")
    for _ in range(2):
        lakehouse.withdraw_order_files(lambda path: path == "wrong.csv")
    lakehouse.ingest_orders(write_files(landing, {"later.csv": f"{HEADER}4,1,,9\n"}))

    silver_df = lakehouse.refine_orders().select(
        "order_details_id", "item_id", "copies"
    )
    assert_same_rows(silver_df, [(1, 7, 1), (4, 9, 1)])
    quarantine_df = lakehouse.read(lakehouse.silver, silver.QUARANTINE_TABLE)
    assert_same_rows(quarantine_df.select("file_path"), [("a.csv",)])
    bronze_df = lakehouse.read(lakehouse.bronze, bronze.BRONZE_TABLE)
    assert_same_rows(
        bronze_df.select("_source_path"), [("a.csv",), ("a.csv",), ("later.csv",)]
    )

    remove_last_commit(lakehouse.checkpoint(bronze.BRONZE_TABLE))
    lakehouse.ingest_orders(landing)
    assert_same_rows(lakehouse.refine_orders().select("copies"), [(1,), (1,)])


def test_rollback_scans_for_withdrawn_rows_once(spark, tmp_path):
    lakehouse = Lakehouse.in_scratch(spark)
    row_count = 1_000
    records = "".join(f"{index},1,,7\n" for index in range(row_count))
    lakehouse.ingest_orders(write_files(tmp_path, {"a.csv": HEADER + records}))
    lakehouse.ingest_orders(write_files(tmp_path, {"wrong/1.csv": f"{HEADER}1,1,,8\n"}))
    lakehouse.ingest_orders(
        write_files(tmp_path, {"wrong/rejected.csv": f"{HEADER},1,,8\n"})
    )
    lakehouse.refine_orders()

    scanned = count_scanned_rows(
        spark,
        lambda: lakehouse.withdraw_order_files(lambda path: path.rlike("^wrong/")),
    )

    # One scan finds the withdrawn rows; a second finds the versions to restore.
    assert row_count < scanned < 3 * row_count
    bronze_df = lakehouse.read(lakehouse.bronze, bronze.BRONZE_TABLE)
    assert_same_rows(bronze_df.select("_source_path"), [("a.csv",)] * row_count)


def test_rollback_report_shuffles_silver_once(spark, frame, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The duplicate and incomplete records are synthetic test data.
    extract = f"{HEADER}1,1,,8\n2,1,,7\n3,1,,8\n3,1,,8\n4,1,,8\n5,,,8\n,1,,8\n6,1,,8\n"
    files = [
        ("a.csv", at(1), f"{HEADER}1,1,,7\n1,1,,7\n2,1,,7\n4,1,,\n5,1,,7\n"),
        ("b/order_details.csv", at(2), extract),
        ("c/late_order_details.csv", at(3), f"{HEADER}6,1,,9\n"),
        ("d/order_details.csv", at(3), ""),
        ("order_details.csv", at(3), f"{HEADER}7,1,,8\n"),
    ]
    frame(FILE_ARCHIVE, files).write.parquet(f"{tmp_path}/order_files.parquet")

    report = queries.order_files_rollback(spark, str(tmp_path))

    removed_values = ("removed", None, None, None, None, None, 0)
    assert sorted(map(tuple, report.collect())) == [
        (1, "restored", 1, None, 7, None, "a.csv", 2, "b/order_details.csv"),
        (2, "restored", 1, None, 7, None, "a.csv", 1, "b/order_details.csv"),
        (3, *removed_values, "b/order_details.csv"),
        (4, *removed_values, "b/order_details.csv"),
        (5, "kept", 1, None, 7, None, "a.csv", 1, None),
        (6, "kept", 1, None, 9, None, "c/late_order_details.csv", 1, None),
        (7, *removed_values, "order_details.csv"),
    ]
    # Expect one shuffle for silver and one for the withdrawn lines.
    assert (
        get_physical_plan(report).partition("== Initial Plan ==")[0].count("Exchange")
        == 2
    )


def test_date_correction_updates_daily_totals(spark, frame, work, deliver_with_crashes):
    menu = frame(MENU_ITEM, [(7, None, None, 0.1), (8, None, None, 0.7)])
    table = work.table("days")
    deliver_with_crashes(
        lambda df, checkpoint: silver.maintain_daily_totals(df, menu, table, checkpoint)
    )
    assert_same_rows(read_table(spark, table), [(at(1).date(), 1, 0.7), (None, 1, 0.7)])


def test_compaction_splits_only_large_partitions_and_keeps_all_columns(frame, work):
    records = "".join(f"{index},1,2025-03-01 10:00:00,7\n" for index in range(200))
    files = [
        ("busy.csv", at(), HEADER + records),
        ("quiet.csv", at(), "order_id,table no\n1,4\n2,\n"),
    ]
    for _ in range(2):
        df = compaction.compact_by_date(
            frame(FILE_ARCHIVE, files), work.table("dated"), 20
        )
        partitions = {
            date: stats
            for date, *stats in collect_rows(compaction.summarize_date_partitions(df))
        }
        assert partitions[None] == [2, 1, 1]
        assert partitions[at().date()][0] == 200 and partitions[at().date()][2] > 1
    assert_same_rows(df.select("file_path", "table_no").dropna(), [("quiet.csv", "4")])
    assert any("order_date=2025-03-01" in Path(file).parts for file in df.inputFiles())
