import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from smeltline.operators.history import repair_history
from smeltline.plans import setup
from smeltline.plans.menu import categories, layers, queries, steps
from smeltline.plans.menu import sql as expected
from smeltline.sources.datasets import MENU_ITEM, extract_to_landing, load
from smeltline.sources.tables import append_table, overwrite_table, read_table
from smeltline.streaming.runner import stream_folder
from tests.building import at, remove_last_commit, write_files
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    collect_rows,
)


@parametrize_queries(
    (queries.menu_bronze_snapshot, expected.LANDED_ITEMS, "_ingestion_timestamp"),
    (queries.menu_silver_history, expected.MERGED_HISTORY),
    (queries.menu_files_to_history, expected.HISTORY_FROM_FILES),
    (queries.stream_menu_history, expected.INCREMENTAL_HISTORY),
    (queries.menu_name_corrections, expected.NAME_CORRECTIONS),
    (queries.menu_pending_changes, expected.PENDING_CHANGES),
    (queries.menu_current_upsert, expected.UPSERTED_MENU),
    (queries.menu_history_backfill, expected.BACKFILLED_HISTORY),
    (queries.menu_snapshot_changes, expected.CHANGE_FEED),
    (queries.menu_history_audit, expected.HISTORY_VIOLATIONS),
    (queries.menu_history_repair, expected.REPAIRED_HISTORY),
    (queries.menu_point_in_time, expected.MENU_AT_MONTH_STARTS),
    (steps.snapshot_at_given_time, expected.SNAPSHOT_AT_MERGE_TIME),
    (steps.landed_items_with_files, expected.LANDED_ITEMS_WITH_FILES),
    (steps.menu_with_load_time, expected.MENU_WITH_LOAD_TIME),
    (steps.latest_menu_rows, expected.LATEST_ROWS),
    (steps.latest_price_ranges, expected.LATEST_PRICE_RANGES),
    (steps.unmerged_menu_rows, expected.UNMERGED_ROWS),
    (steps.history_after_closing, expected.HISTORY_AFTER_CLOSING),
    (steps.history_after_renaming, expected.HISTORY_AFTER_RENAMING),
    (steps.history_after_merging, expected.MERGED_HISTORY),
    (steps.history_in_order, expected.STORED_HISTORY),
    (steps.lookup_menu_replaced, expected.LATEST_MENU),
    (steps.lookup_menu_widened, expected.CURRENT_VERSIONS_IN_MENU_COLUMNS),
    (steps.lookup_menu_with_new_items, expected.MENU_WITH_NEW_ITEMS),
    (steps.lookup_menu_in_new_namespace, expected.LOOKUP_MENU),
    (steps.first_history, expected.INITIAL_HISTORY),
)
def test_result_matches_sql(spark, data_dir, query, sql, open_columns):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, open_columns)


def test_setup_preserves_existing_table_data(spark, frame, work):
    bronze = f"{work.namespace}_bronze"
    silver = f"{work.namespace}_silver"
    setup.create_layers(spark, bronze, silver, work.folder)
    append_table(
        frame(MENU_ITEM, [(1, "Tea", None, 2.0)]), f"{bronze}.{setup.MENU_TABLE}"
    )

    setup.create_layers(spark, bronze, silver, work.folder)

    counts_df = setup.describe_bronze_tables(spark, bronze).select(
        "table_name", "row_count"
    )
    assert_same_rows(
        counts_df, [(setup.MENU_TABLE, 1), (setup.RAW_EVENTS_TABLE, 0)] * 6
    )
    assert spark.catalog.databaseExists(silver)


def test_load_overwrites_rows_and_preserves_existing_columns(
    spark, frame, work, tmp_path
):
    table = work.table(setup.MENU_TABLE)
    overwrite_table(frame("menu_item_id bigint, note string", [(9, "old")]), table)
    landing_dir = write_files(
        tmp_path, {"site/menu.csv": "a,b,c,d\n1,Tea,Drinks,2.5\n"}
    )
    for _ in range(2):
        loaded_df = layers.load_menu_files(spark, landing_dir, table, at())
        assert_same_rows(
            loaded_df, [(1, None, "Tea", "Drinks", 2.5, "site/menu.csv", at())]
        )


def test_menu_job_is_idempotent(spark, data_dir, work):
    queries.copy_history(spark, data_dir, work)
    landing_dir = extract_to_landing(spark, data_dir, "menu_files")
    layers.run_menu_job(
        spark, landing_dir, work.namespace, work.namespace, queries.MERGE_TIME
    )
    rerun_df = layers.run_menu_job(
        spark, landing_dir, work.namespace, work.namespace, at(100)
    )
    assert_matches_sql(rerun_df, expected.HISTORY_FROM_FILES, data_dir)
    sort_keys = [(row[0] is not None, row[0], row[3]) for row in collect_rows(rerun_df)]
    assert sort_keys == sorted(sort_keys)


def test_name_corrections_and_upserts_are_idempotent(spark, data_dir, work):
    loads_df = queries.read_menu_loads(spark, data_dir)
    history_table = queries.copy_history(spark, data_dir, work)
    layers.correct_names(loads_df, history_table)
    assert layers.correct_names(loads_df, history_table).filter("renamed").isEmpty()

    table = work.table("menu_items")
    first_run_df = layers.upsert_lookup_menu(
        load(spark, data_dir, "menu_items"), loads_df, table
    )
    rerun_df = layers.upsert_lookup_menu(read_table(spark, table), loads_df, table)
    assert rerun_df.filter("action IN ('inserted', 'updated')").isEmpty()
    assert_same_rows(
        read_table(spark, table), collect_rows(first_run_df.drop("action"))
    )


def test_history_repair_is_idempotent(spark, data_dir):
    repaired_df = queries.menu_history_repair(spark, data_dir)
    assert_same_rows(
        repair_history(repaired_df, layers.MENU_DIMENSION), collect_rows(repaired_df)
    )


def test_stream_merge_is_idempotent_on_replay(spark, data_dir, work):
    loads_df = queries.read_menu_loads(spark, data_dir)
    table = queries.copy_history(spark, data_dir, work)
    loads_df.write.parquet(work.path("inbox"))
    stream = stream_folder(spark, work.path("inbox"), loads_df.schema)
    layers.merge_menu_load_stream(stream, table, work.path("checkpoint"))
    remove_last_commit(work.path("checkpoint"))
    layers.merge_menu_load_stream(stream, table, work.path("checkpoint"))
    assert_matches_sql(read_table(spark, table), expected.INCREMENTAL_HISTORY, data_dir)


def test_out_of_order_micro_batches_produce_same_history(spark, data_dir, work):
    loads_df = queries.read_menu_loads(spark, data_dir)
    table = queries.copy_history(spark, data_dir, work)
    loads_df.repartition(3).write.parquet(work.path("inbox"))
    stream = stream_folder(
        spark, work.path("inbox"), loads_df.schema, maxFilesPerTrigger=1
    )
    layers.merge_menu_load_stream(stream, table, work.path("checkpoint"))
    remove_last_commit(work.path("checkpoint"))
    redelivered_df = loads_df.filter(F.col("_ingestion_timestamp") < at(40)).coalesce(1)
    redelivered_df.write.parquet(work.path("inbox"), mode="append")
    layers.merge_menu_load_stream(stream, table, work.path("checkpoint"))
    assert_matches_sql(read_table(spark, table), expected.INCREMENTAL_HISTORY, data_dir)

    overwrite_table(read_table(spark, table), table)
    redelivered_df.write.parquet(work.path("inbox"), mode="append")
    with pytest.raises(StreamingQueryException, match="rewritten by another job"):
        layers.merge_menu_load_stream(stream, table, work.path("checkpoint"))


def test_history_is_sorted_by_item_and_valid_from(spark, data_dir):
    versions = collect_rows(steps.history_in_order(spark, data_dir))
    sort_keys = [(row[0] is not None, row[0], row[3]) for row in versions]
    assert sort_keys == sorted(sort_keys)


def test_category_predictions_meet_accuracy_threshold_and_ignore_case(
    spark, larger_data_dir
):
    menu_df = load(spark, larger_data_dir, "menu_items")
    predictions_df, accuracy = categories.predict_categories(menu_df)
    labeled = [
        (label, predicted)
        for _, label, predicted in collect_rows(predictions_df)
        if label is not None
    ]
    assert len(labeled) >= 100
    assert (
        accuracy
        == sum(label == predicted for label, predicted in labeled) / len(labeled)
        >= 0.7
    )

    uppercase_df = menu_df.withColumn(
        "item_name", F.expr("' ' || upper(item_name) || '\t'")
    )
    assert_same_rows(
        categories.predict_categories(uppercase_df.repartition(3))[0],
        collect_rows(predictions_df),
    )


def test_predict_categories_handles_zero_or_one_training_row(frame):
    non_training_rows = [
        (5, "Held out", "Grill", 1.0),
        (6, None, None, None),
        (7, "", None, float("nan")),
    ]
    untrained_df, _ = categories.predict_categories(frame(MENU_ITEM, non_training_rows))
    assert_same_rows(
        untrained_df, [(5, "Grill", None), (6, None, None), (7, None, None)]
    )
    trained_df, _ = categories.predict_categories(
        frame(MENU_ITEM, [*non_training_rows, (1, None, " x", -1.0)])
    )
    assert_same_rows(trained_df, [(5, "Grill", " x"), (6, None, " x"), (7, None, " x")])
