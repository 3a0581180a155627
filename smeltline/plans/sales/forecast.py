"""Daily demand forecast per menu category."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.times import utc_date
from smeltline.operators.joins import enrich
from smeltline.plans.sales.facts import ITEM_JOIN_KEYS, get_valid_lines
from smeltline.scratch import materialize

BASELINE_WEEKS = 4
MIN_DAYS_FOR_TREND = 21
SHARE_HALF_LIFE_DAYS = 28
TREND_HALF_LIFE_DAYS = 365
# Smoothing prior: a category's own weekday seasonality gets 50% weight at this many lines on a weekday.
WEEKDAY_PRIOR_LINES = 2_000


def compute_daily_demand(orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Count order ``lines`` per ``category`` and UTC ``order_date``."""
    by_item_and_date = get_valid_lines(orders).groupBy(
        "item_id", utc_date("ordered_at").alias("order_date")
    )
    categories = menu.filter("category IS NOT NULL").select("menu_item_id", "category")
    return (
        enrich(by_item_and_date.count(), categories, ITEM_JOIN_KEYS, "inner")
        .groupBy("category", "order_date")
        .agg(F.expr("sum(count) AS lines"))
    )


def forecast_demand(
    demand: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast lines per category for ``horizon_days`` from ``start_date``, trained on prior days.

    Total demand is modelled as a linear trend times a weekday factor. Each category is allocated
    its recency-weighted share, adjusted for its own weekday seasonality. That adjustment is shrunk
    toward the pooled pattern so low-volume categories do not overfit. The output also includes the
    actual count and a same-weekday mean as a baseline.
    """
    indexed_demand = materialize(
        demand.withColumn("day", F.datediff("order_date", F.lit(start_date)))
    )
    in_training = "day < 0"
    daily_totals = sorted(
        indexed_demand.filter(in_training).groupBy("day").sum("lines").collect()
    )
    day_offsets, line_counts = np.array(daily_totals, dtype=float).reshape(-1, 2).T

    expected_total = F.lit(
        _forecast_total_demand(day_offsets, line_counts, horizon_days)
    )[F.col("ahead")]
    weekday_shares = [
        float(line_counts[day_offsets % 7 == d].sum() / max(line_counts.sum(), 1))
        for d in range(7)
    ]
    weighted_total = (
        float((line_counts * 2 ** (day_offsets / SHARE_HALF_LIFE_DAYS)).sum()) or 1.0
    )
    expected_lines = F.col("trained") * F.lit(weekday_shares)[F.col("ahead") % 7]
    weekday_lift = (F.col("on_weekday") + WEEKDAY_PRIOR_LINES) / (
        expected_lines + WEEKDAY_PRIOR_LINES
    )
    predicted = expected_total * F.col("recent") / weighted_total * weekday_lift

    same_weekday = "pmod(day - ahead, 7) = 0"
    in_baseline = f"day BETWEEN -{7 * BASELINE_WEEKS} AND -1 AND {same_weekday}"
    recency_weight = f"pow(2, day / {SHARE_HALF_LIFE_DAYS})"
    return (
        indexed_demand.selectExpr(
            "*", f"explode(sequence(0, {horizon_days - 1:d})) AS ahead"
        )
        .groupBy("category", "ahead")
        .agg(
            F.expr("min(day) < 0 AS has_history"),
            F.expr("sum(if(day = ahead, lines, 0)) AS actual_lines"),
            F.expr(
                f"sum(if({in_baseline}, lines, 0)) / {BASELINE_WEEKS} AS baseline_lines"
            ),
            F.expr(f"sum(if({in_training}, lines, 0)) AS trained"),
            F.expr(
                f"sum(if({in_training} AND {same_weekday}, lines, 0)) AS on_weekday"
            ),
            F.expr(f"sum(if({in_training}, lines * {recency_weight}, 0)) AS recent"),
        )
        .filter("has_history")
        .select(
            "category",
            F.date_add(F.lit(start_date), "ahead").alias("forecast_date"),
            "actual_lines",
            "baseline_lines",
            predicted.alias("predicted_lines"),
        )
    )


def _forecast_total_demand(
    day_offsets: np.ndarray, line_counts: np.ndarray, horizon_days: int
) -> list[float]:
    """Forecast total daily demand from day 0 onward, given historical daily totals."""
    if not len(day_offsets):
        return [0.0] * horizon_days
    trend = np.polynomial.Polynomial([line_counts.mean()])
    weekday = (day_offsets % 7).astype(int)
    recency_weights = np.maximum(
        2 ** ((day_offsets - day_offsets.max()) / TREND_HALF_LIFE_DAYS), 1e-12
    )
    # Fit seasonality and trend alternately, each with the other removed. Two iterations suffice.
    for _ in range(2):
        trend_totals = np.bincount(
            weekday, np.maximum(trend(day_offsets), 1e-9), minlength=7
        )
        seasonality = np.bincount(weekday, line_counts, minlength=7) / np.maximum(
            trend_totals, 1e-9
        )
        if len(day_offsets) >= MIN_DAYS_FOR_TREND:
            weights = np.sqrt(seasonality[weekday] * recency_weights)
            trend = np.polynomial.Polynomial.fit(
                day_offsets, line_counts / seasonality[weekday], 1, w=weights
            )
    forecast_offsets = np.arange(horizon_days)
    return (
        np.maximum(trend(forecast_offsets), 0) * seasonality[forecast_offsets % 7]
    ).tolist()
