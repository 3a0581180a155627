"""Queries that build the sales tables, reports and models from a dataset directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.lakehouse import Lakehouse
from smeltline.plans.menu.layers import HISTORY_TABLE
from smeltline.plans.menu.queries import MERGE_TIME, read_stored_versions
from smeltline.plans.sales import baskets, facts, forecast, reports
from smeltline.scratch import Workspace, materialize
from smeltline.sources.datasets import landed, load, load_all
from smeltline.sources.tables import overwrite_table

# Train/test cutoff: models are trained on earlier orders and evaluated on the rest.
HOLD_OUT_FROM = datetime(2025, 3, 24, tzinfo=UTC)


def orders_priced_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of order lines with their point-in-time name and price.

    Each distinct line produces exactly one row, even if menu versions overlap. Name and price are
    null if no version was valid at order time.
    """
    priced_lines = facts.build_priced_lines(
        *load_all(spark, data_dir, "order_details", "menu_versions")
    )
    return overwrite_table(
        priced_lines, Workspace.create(spark).table(facts.FACT_TABLE)
    )


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table of daily revenue per category.

    Lines are priced as of order time. ``unpriced_lines`` counts the lines excluded from revenue
    because they had no price.
    """
    inputs = load_all(spark, data_dir, "order_details", "menu_versions", "menu_items")
    revenue = facts.compute_category_revenue(facts.build_categorised_lines(*inputs))
    return overwrite_table(revenue, Workspace.create(spark).table(facts.REVENUE_TABLE))


def sales_files_to_revenue(
    spark: SparkSession, data_dir: str, merged_at: datetime = MERGE_TIME
) -> DataFrame:
    """Run the sales job end to end on the landed files and return the daily revenue table.

    Only the latest valid version of each line is used. Prices come from the stored history after
    the landed menu is merged into it, and categories come from the landed menu.
    """
    lakehouse = Lakehouse.in_scratch(spark)
    overwrite_table(
        read_stored_versions(spark, data_dir), f"{lakehouse.silver}.{HISTORY_TABLE}"
    )
    with (
        landed(spark, data_dir, "order_files") as orders_folder,
        landed(spark, data_dir, "menu_files") as menu_folder,
    ):
        return lakehouse.run_sales(
            orders_folder, menu_folder, merged_at, load(spark, data_dir, "order_files")
        )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and total value of each order.

    Totals use prices from the menu lookup table, and are null for orders with no priced lines.
    """
    return reports.compute_order_totals(
        *load_all(spark, data_dir, "order_details", "menu_items")
    )


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered items in each category.

    Ties are broken by lowest item ID. Shares are relative to the whole category, not the top ten.
    """
    return reports.get_top_items_per_category(
        *load_all(spark, data_dir, "order_details", "menu_items")
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand by weekday and hour, for shift planning.

    Includes all 168 hours of the week, even those with no orders. The median order size is exact.
    """
    return reports.weekday_hour_demand(load(spark, data_dir, "order_details"))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand in the two weeks before and after each price change.

    If ``fully_observed`` is false, the four-week window extends beyond the available order data and
    the two counts are not comparable.
    """
    return reports.compute_price_change_impact(
        *load_all(spark, data_dir, "menu_versions", "order_details")
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and items per period from stored daily HyperLogLog sketches.

    Distinct counts are not additive, but sketches are mergeable, so the weekly and overall rollups
    do not need to rescan the order lines.
    """
    sketches = reports.build_daily_sketches(load(spark, data_dir, "order_details"))
    table_name = Workspace.create(spark).table("gld_daily_order_sketches")
    return reports.estimate_distinct_counts(overwrite_table(sketches, table_name))


def item_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise lift to identify items ordered together more often than by chance.

    Returns one row per pair that co-occurs in at least five orders. A ``lift`` of 1 indicates
    independence.
    """
    return baskets.compute_pair_lift(load(spark, data_dir, "order_details"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets as candidates for set meals.

    Itemsets can be any size, but must appear in at least 20 orders and have at least 0.01% support.
    """
    return baskets.frequent_item_sets(load(spark, data_dir, "order_details"))


def item_recommendations(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return five recommendations per item and log their hit rate on the holdout set.

    Items are ranked by co-occurrence probability, using only orders before ``hold_out_from``.
    """
    orders = load(spark, data_dir, "order_details")
    is_training = F.col("ordered_at") < F.lit(hold_out_from)
    recommendations = materialize(baskets.recommend_items(orders.filter(is_training)))
    baskets.compute_hit_rate(recommendations, orders.filter(~is_training))
    return recommendations


def demand_forecast(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return forecast, baseline and actual demand per category for a two-week holdout period.

    The baseline, which the forecast should outperform, is the same-weekday mean over the four weeks
    before the holdout period.
    """
    demand = forecast.compute_daily_demand(
        *load_all(spark, data_dir, "order_details", "menu_items")
    )
    return forecast.forecast_demand(demand, hold_out_from.date())
