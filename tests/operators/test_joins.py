import pytest
from pyspark.sql import functions as F

from smeltline.operators.aggregates import arg_max, latest_per_key, with_group_totals
from smeltline.operators.joins import broadcast_if_small, enrich, anti_join
from tests.building import get_physical_plan, count_skew_joins
from tests.comparing import assert_same_rows

SCHEMA = "key int, value int"


def test_null_safe_join_is_opt_in(frame):
    left_df = frame("key int", [(1,), (2,), (None,)])
    right_df = frame("id int, value int", [(1, 10), (1, 11), (None, 12)])
    non_null_key_rows = [(1, 10), (1, 11), (2, None)]
    assert_same_rows(
        enrich(left_df, right_df, {"key": "id"}), [*non_null_key_rows, (None, None)]
    )
    assert_same_rows(
        enrich(left_df, right_df, {"key": "id"}, match_nulls=True),
        [*non_null_key_rows, (None, 12)],
    )
    assert_same_rows(anti_join(left_df, right_df, {"key": "id"}), [(2,)])


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(1_000, True), (10, False)])
def test_broadcasts_only_within_size_threshold(
    frame, configure, max_bytes, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = broadcast_if_small(frame(SCHEMA, [(1, 10)]), max_bytes)
    joined_df = enrich(frame("key int", [(1,)]), lookup_df, ["key"])
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, [(1, 10)])


def test_group_totals_use_skew_join_for_hot_key(spark, small_skew):
    df = spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = with_group_totals(df, ["key"], F.expr("count(*) AS size"))
    assert {row.size for row in joined_df.collect()} == {1, 10_000}
    assert "skew=true" in get_physical_plan(joined_df)


def test_consecutive_joins_on_hot_key_both_use_skew_join(spark, small_skew):
    df = spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_a_df, lookup_b_df = (
        spark.range(9).selectExpr("int(id) AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = enrich(
        enrich(df, lookup_a_df, ["key"]), lookup_b_df, ["key"], follows_join=True
    )
    assert sum(row.a == row.b == row.key for row in joined_df.collect()) == 10_006
    assert count_skew_joins(joined_df) == 2


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "nullif(id, 99) AS at")
    latest_df = latest_per_key(df, ["key"], ["at"])
    assert "Partial" in get_physical_plan(
        latest_df
    ) and "WindowGroupLimit" in get_physical_plan(latest_df)
    assert_same_rows(latest_df, [(0, 98), (1, 97)])


def test_arg_max_breaks_ties_by_label_and_ignores_nulls(frame):
    rows = [
        (1, "b", 5),
        (1, "a", 5),
        (1, "A", None),
        (2, "c", None),
        (3, "d", -(2**31)),
    ]
    grouped = frame("key int, label string, size int", rows).groupBy("key")
    assert_same_rows(
        grouped.agg(arg_max("label", "size")), [(1, "a"), (2, None), (3, "d")]
    )
