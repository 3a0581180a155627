import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from smeltline.operators.temporal import MAX_SHORT_HISTORY
from smeltline.plans.sales import baskets, facts, forecast, queries
from smeltline.plans.sales import sql as expected
from smeltline.scratch import materialize
from smeltline.sources.datasets import (
    MENU_ITEM,
    MENU_VERSION,
    ORDER_LINE,
    load,
    load_all,
)
from tests.building import at, count_scanned_rows, count_skew_joins
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)

FIRST_DAY = queries.HOLD_OUT_FROM.date()


@parametrize_queries(
    (queries.orders_priced_as_of, expected.PRICED_LINES),
    (queries.daily_category_revenue, expected.CATEGORY_REVENUE),
    (queries.sales_files_to_revenue, expected.REVENUE_FROM_FILES),
    (queries.order_totals, expected.ORDER_TOTALS),
    (queries.top_items_per_category, expected.TOP_ITEMS_PER_CATEGORY),
    (queries.weekday_hour_demand, expected.WEEKDAY_HOUR_DEMAND),
    (queries.price_change_impact, expected.PRICE_CHANGE_IMPACT),
    (queries.item_pair_lift, expected.PAIR_LIFT),
    (queries.frequent_item_sets, expected.FREQUENT_ITEM_SETS),
)
def test_result_matches_sql(spark, data_dir, query, sql, open_columns):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, open_columns)


def test_hot_key_triggers_skew_join_in_any_session(spark, frame, small_skew):
    orders = spark.range(0, 30_000, 1, 8).select(
        "id",
        F.expr("if(id % 3 = 0, 0, id) AS item_id"),
        F.lit(at(1)).alias("ordered_at"),
    )
    history = frame(MENU_VERSION, [(0, "Tea", 2.0, at(), None, True)])
    menu = frame(
        MENU_ITEM, [(0, "Tea", "Drinks", 2.0), (1, "No version", "Grill", 1.0)]
    )
    lines = facts.build_categorised_lines(orders, history, menu)
    line_counts = Counter((row.category, row.price) for row in lines.collect())
    assert line_counts == {
        ("Drinks", 2.0): 10_000,
        ("Grill", None): 1,
        (None, None): 19_999,
    }
    assert count_skew_joins(lines) == 1


@pytest.mark.parametrize("days", [3, 2 * MAX_SHORT_HISTORY])
def test_edge_case_pricing_is_consistent_for_short_and_long_histories(frame, days):
    # The duplicates, null keys and inverted validity interval are synthetic test data.
    versions = [
        (1, "Tea", float(day), at(day), at(day + 1), False) for day in [1, *range(days)]
    ]
    versions += [
        (None, "No id", 9.0, at(), None, True),
        (2, "Pie", 9.0, at(5), at(), False),
    ]
    versions += [(3, None, 4.0, at(), None, True)]
    menu = [(1, "Tea", "Drinks", 1.0)] * 2 + [
        (2, "Pie", "Oven", 1.0),
        (None, None, "Grill", 1.0),
    ]
    orders = [(item or 0, 1, at(1), item) for item in (1, 1, 2, 3, 4, None)] + [
        (5, 1, None, 1)
    ]
    lines = facts.build_categorised_lines(
        frame(ORDER_LINE, orders), frame(MENU_VERSION, versions), frame(MENU_ITEM, menu)
    )
    assert_same_rows(
        lines.select("item_id", "price", "category"),
        [(1, 1.0, "Drinks"), (2, None, "Oven"), (3, 4.0, None), (4, None, None)],
    )


def test_long_history_detection_does_not_scan_menu(spark, frame):
    history = materialize(frame(MENU_VERSION, [(0, "Tea", 2.0, at(), None, True)]))
    menu = materialize(
        frame(MENU_ITEM, [(item, "Tea", "Drinks", 2.0) for item in range(10)])
    )
    orders = frame(ORDER_LINE, [])
    assert (
        count_scanned_rows(
            spark, lambda: facts.build_categorised_lines(orders, history, menu)
        )
        == 1
    )


def test_approx_distinct_counts_are_within_tolerance(spark, larger_data_dir):
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(expected.EXACT_DISTINCT_ORDERS, larger_data_dir)
    }
    estimates = collect_rows(queries.approx_distinct_orders(spark, larger_data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(exact.keys())
    for grain, start, row_count, *approx_distinct in estimates:
        exact_row_count, *exact_distinct = exact[grain, start]
        assert row_count == exact_row_count
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_recommendations_outperform_popularity_baseline(spark, larger_data_dir):
    orders = load(spark, larger_data_dir, "order_details").dropna()
    train_baskets = defaultdict(set)
    test_baskets = defaultdict(set)
    for _, order, ordered_at, item in collect_rows(orders):
        (train_baskets if ordered_at < queries.HOLD_OUT_FROM else test_baskets)[
            order
        ].add(item)
    counts = Counter(item for basket in train_baskets.values() for item in basket)
    best_sellers = sorted(counts, key=lambda item: (-counts[item], item))[:6]
    known_item_baskets = [basket & counts.keys() for basket in test_baskets.values()]
    pairs = [
        pair
        for basket in known_item_baskets
        for pair in itertools.permutations(basket, 2)
    ]

    recommendations = queries.item_recommendations(spark, larger_data_dir)

    rows = collect_rows(recommendations)
    recommended_pairs = {(item, other) for item, _, other, _ in rows if item != other}
    assert len(recommended_pairs) == len(rows)
    assert_same_rows(
        [(item, rank, order_count) for item, rank, _, order_count in rows],
        [(item, rank, counts[item]) for item in counts for rank in range(1, 6)],
    )
    hits = sum(pair in recommended_pairs for pair in pairs)
    baseline_hits = sum(
        b in [item for item in best_sellers if item != a][:5] for a, b in pairs
    )
    assert hits >= 1.2 * baseline_hits
    holdout_df = orders.filter(F.col("ordered_at") >= queries.HOLD_OUT_FROM)
    assert baskets.compute_hit_rate(recommendations, holdout_df) == pytest.approx(
        hits / len(pairs)
    )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    orders = load(spark, data_dir, "order_details").dropna()
    by_order = defaultdict(set)
    for _, order, _, item in collect_rows(orders):
        by_order[order].add(item)
    counts = Counter(item for basket in by_order.values() for item in basket)
    pair_counts = Counter(
        p for basket in by_order.values() for p in itertools.permutations(basket, 2)
    )

    def get_top_recommendations(item):
        prior = baskets.POPULARITY_WEIGHT / len(by_order)
        scored = [
            (-pair_counts[item, other] - prior * counts[other], other)
            for other in counts
        ]
        return [other for _, other in sorted(scored) if other != item][:5]

    assert_same_rows(
        baskets.recommend_items(orders).drop("training_orders"),
        [
            (item, rank, other)
            for item in counts
            for rank, other in enumerate(get_top_recommendations(item), 1)
        ],
    )


def test_recommendations_are_limited_to_available_items(frame):
    orders = frame(
        "order_id bigint, item_id bigint", [(1, 7), (1, 7), (2, 7), (3, 8), (3, None)]
    )
    assert_same_rows(baskets.recommend_items(orders), [(7, 1, 8, 2), (8, 1, 7, 1)])
    assert_same_rows(baskets.recommend_items(orders.filter("item_id IS NULL")), [])


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, larger_data_dir):
    result = queries.demand_forecast(spark, larger_data_dir)
    expected_sql = expected.ACTUAL_AND_BASELINE_DEMAND
    assert_matches_sql(result, expected_sql, larger_data_dir, ["predicted_lines"])
    demand_rows = [row[2:] for row in collect_rows(result)]
    assert min(predicted for _, _, predicted in demand_rows) >= 0
    error = sum(abs(actual - predicted) for actual, _, predicted in demand_rows)
    assert error <= sum(abs(actual - baseline) for actual, baseline, _ in demand_rows)


def test_forecast_has_no_holdout_leakage(spark, data_dir):
    demand = forecast.compute_daily_demand(
        *load_all(spark, data_dir, "order_details", "menu_items")
    )
    train_df = demand.filter(F.col("order_date") < FIRST_DAY)
    assert_same_rows(
        forecast.forecast_demand(train_df, FIRST_DAY).drop("actual_lines"),
        collect_rows(forecast.forecast_demand(demand, FIRST_DAY).drop("actual_lines")),
    )


def test_first_week_of_long_history_affects_forecast(frame):
    def predict_total(initial_demand):
        rows = [
            ("Grill", at(-day).date(), initial_demand if day > 92 else 50)
            for day in range(100)
        ]
        demand = frame("category string, order_date date, lines bigint", rows)
        return sum(
            row[4]
            for row in collect_rows(forecast.forecast_demand(demand, at(1).date()))
        )

    assert predict_total(50) == pytest.approx(14 * 50, rel=0.01)
    assert predict_total(100) < 0.95 * 14 * 50


@pytest.mark.parametrize("day", [at(-400).date(), at().date()])
def test_forecast_from_a_single_day_is_finite(frame, day):
    demand = frame(
        "category string, order_date date, lines bigint", [("Grill", day, 3)]
    )
    predicted = [
        row[4] for row in collect_rows(forecast.forecast_demand(demand, FIRST_DAY))
    ]
    assert len(predicted) == 14
    assert all(0 <= lines < 10 for lines in predicted)
