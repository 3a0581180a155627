"""Menu audits: merge previews, changes between loads and history integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.operators.joins import enrich, anti_join
from smeltline.operators.ordering import Ordering, next_non_null, previous_non_null
from smeltline.plans.menu.layers import (
    MENU_DIMENSION,
    get_latest_updates,
    get_updates_per_load,
)
from smeltline.scratch import materialize


def find_unmerged_updates(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest bronze rows that match no current version on item id and price."""
    current = history.filter("is_current")
    return anti_join(
        get_latest_updates(bronze),
        current,
        MENU_DIMENSION.keys + MENU_DIMENSION.tracked,
    )


def find_pending_changes(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Return the versions a merge would insert, with the reason and the number of rows to close."""
    current_counts = history.groupBy(*MENU_DIMENSION.keys).agg(
        F.expr("count_if(is_current) AS current_rows")
    )
    return enrich(
        find_unmerged_updates(bronze, history), current_counts, MENU_DIMENSION.keys
    ).selectExpr(
        "menu_item_id",
        "item_name",
        "price",
        "_ingestion_timestamp AS ingestion_timestamp",
        """CASE
            WHEN current_rows IS NULL THEN 'new'
            WHEN current_rows = 0 THEN 'returning'
            ELSE 'repriced'
        END AS reason""",
        "coalesce(current_rows, 0) AS rows_to_close",
    )


def build_change_feed(bronze: DataFrame) -> DataFrame:
    """Return the items added, changed or removed by each full load relative to the previous one."""
    loads = materialize(
        bronze.selectExpr("_ingestion_timestamp AS loaded_at").distinct()
    )
    next_loads = (
        Ordering.of(loads, [], ["loaded_at"])
        .scan(loads, {"next_loaded_at": next_non_null("loaded_at")}, is_stored=True)
        .filter("next_loaded_at IS NOT NULL")
    )
    items = get_updates_per_load(bronze).selectExpr(
        "_ingestion_timestamp AS loaded_at",
        "menu_item_id",
        "struct(item_name, category, price) AS new",
    )
    previous_items = enrich(items, next_loads, ["loaded_at"], "inner").selectExpr(
        "next_loaded_at AS loaded_at", "menu_item_id", "new AS old"
    )
    return (
        items.join(previous_items, ["loaded_at", "menu_item_id"], "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "loaded_at AS ingestion_timestamp",
            "menu_item_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
            " AS change_type",
            "old.item_name AS old_name",
            "new.item_name AS new_name",
            "old.category AS old_category",
            "new.category AS new_category",
            "old.price AS old_price",
            "new.price AS new_price",
        )
    )


def find_history_violations(history: DataFrame) -> DataFrame:
    """Return items with gaps, overlaps, null prices, a null id, or not exactly one current row."""
    versions = history.selectExpr("*", "valid_to IS NULL AS is_open")
    period_columns = ["valid_from", "is_open", "valid_to"]
    periods = versions.groupBy(*MENU_DIMENSION.keys, *period_columns).agg(
        F.expr("count(*) AS copies"),
        F.expr("count_if(is_current) AS current_rows"),
        F.expr("count_if(price IS NULL) AS null_prices"),
    )
    ordering = Ordering.of(
        versions, MENU_DIMENSION.keys, period_columns, ties_merge=True
    )
    periods = ordering.scan(
        periods, {"before": previous_non_null("struct(is_open, valid_to)")}
    )
    # Compare a period's first row with the previous period, and its duplicates with the same period.
    gap_count_sql = "count_if(before.valid_to < valid_from) + sum(if(valid_to < valid_from, copies - 1, 0))"
    overlap_count_sql = (
        "count_if(before.is_open OR before.valid_to > valid_from)"
        " + sum(if(is_open OR valid_to > valid_from, copies - 1, 0))"
    )
    return (
        periods.groupBy(*MENU_DIMENSION.keys)
        .agg(
            F.expr("sum(copies) AS version_count"),
            F.expr("sum(current_rows) AS current_rows"),
            F.expr("sum(null_prices) AS null_prices"),
            F.expr(f"{gap_count_sql} AS gap_count"),
            F.expr(f"{overlap_count_sql} AS overlap_count"),
        )
        .filter(
            "menu_item_id IS NULL OR current_rows != 1"
            " OR null_prices + gap_count + overlap_count > 0"
        )
    )
