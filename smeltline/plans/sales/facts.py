"""The sales fact table and the gold revenue table, built with point-in-time prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.times import utc_date
from smeltline.operators.joins import enrich
from smeltline.operators.temporal import join_as_of

FACT_TABLE = "gld_order_lines"
SALES_TABLE = "gld_categorised_lines"
REVENUE_TABLE = "gld_daily_category_revenue"

ITEM_JOIN_KEYS = {"item_id": "menu_item_id"}
HAS_ITEM_AND_TIMESTAMP = "item_id IS NOT NULL AND ordered_at IS NOT NULL"


def get_valid_lines(orders: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Return the distinct order lines with a non-null item and timestamp.

    Set ``are_distinct`` if the input is already deduplicated, to avoid a full shuffle.
    """
    valid_lines = orders.filter(HAS_ITEM_AND_TIMESTAMP)
    return valid_lines if are_distinct else valid_lines.distinct()


def with_menu_version(
    df: DataFrame, history: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add a ``version`` struct: ``valid_from``, price and item name as of ``timestamp_column``."""
    versions = history.withColumnRenamed("menu_item_id", "item_id")
    return join_as_of(df, versions, "item_id", timestamp_column, ["price", "item_name"])


def build_priced_lines(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate order lines and add the item name and price as of the order time."""
    return with_menu_version(orders.distinct(), history, "ordered_at").select(
        *orders.columns, "version.item_name", "version.price", "version.valid_from"
    )


def build_categorised_lines(
    orders: DataFrame, history: DataFrame, menu: DataFrame, are_distinct: bool = False
) -> DataFrame:
    """Add the name, price and ``category`` to each distinct line with an item and a timestamp.

    Categories are joined to the versions first, so the lines are joined only once. Each menu item
    gets an unpriced sentinel version that predates all others and matches when none of them does.
    """
    categories = menu.select("menu_item_id", "category")
    sentinel_versions = categories.withColumn(
        "valid_from", F.timestamp_micros(F.lit(-(2**60)))
    )
    versions = (
        enrich(history, categories, ["menu_item_id"])
        .unionByName(sentinel_versions, allowMissingColumns=True)
        .withColumnRenamed("menu_item_id", "item_id")
    )
    version_columns = ["price", "item_name", "category"]
    valid_lines = get_valid_lines(orders, are_distinct)
    source_versions = history.withColumnRenamed("menu_item_id", "item_id")
    lines = join_as_of(
        valid_lines,
        versions,
        "item_id",
        "ordered_at",
        version_columns,
        derived_from=source_versions,
    )
    return lines.select(
        *orders.columns, "version.item_name", "version.price", "version.category"
    )


def compute_category_revenue(lines: DataFrame) -> DataFrame:
    """Compute line and order counts, revenue and rolling 7-day revenue per UTC date and category.

    ``lines`` is the output of :func:`build_categorised_lines`.
    """
    rolling_window = "PARTITION BY category ORDER BY order_date RANGE 6 PRECEDING"
    return (
        lines.groupBy(utc_date("ordered_at").alias("order_date"), "category")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("count_if(price IS NULL) AS unpriced_lines"),
            F.expr("coalesce(sum(price), 0) AS revenue"),
        )
        .selectExpr("*", f"sum(revenue) OVER ({rolling_window}) AS revenue_7d")
    )
