"""Independent DuckDB SQL reference queries that define the expected sales query results."""

from smeltline.plans.menu.sql import HISTORY_FROM_FILES, LATEST_LANDED
from smeltline.plans.orders.sql import SILVER_LINES
from smeltline.plans.sql import build_version_subquery

_ORDER_LINE_CTES = """
WITH RECURSIVE lines AS (SELECT DISTINCT * FROM order_details),
timed AS (SELECT * FROM lines WHERE item_id IS NOT NULL AND ordered_at IS NOT NULL),
members AS (SELECT DISTINCT order_id, item_id FROM lines WHERE item_id IS NOT NULL)"""

_BASKET_COUNT = "(SELECT count(DISTINCT order_id) FROM members)"

PRICED_LINES = f"""{_ORDER_LINE_CTES}
SELECT * EXCLUDE (version), version.item_name, version.price, version.valid_from
FROM (SELECT *, {build_version_subquery("item_id", "ordered_at")} AS version FROM lines)
"""


def _build_category_revenue_sql(history_table: str, menu: str) -> str:
    return f"""
daily AS (
    SELECT ordered_at::DATE AS order_date, category, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count, count(*) - count(version.price) AS unpriced_lines,
        coalesce(sum(version.price), 0) AS revenue
    FROM (SELECT *, {build_version_subquery("item_id", "ordered_at", history_table)} AS version FROM timed)
    LEFT JOIN {menu} ON item_id = menu_item_id GROUP BY 1, 2
)
SELECT *, (
    SELECT sum(revenue) FROM daily other
    WHERE other.category IS NOT DISTINCT FROM daily.category
        AND daily.order_date - other.order_date BETWEEN 0 AND 6) AS revenue_7d
FROM daily
"""


CATEGORY_REVENUE = (
    f"{_ORDER_LINE_CTES}, {_build_category_revenue_sql('menu_versions', 'menu_items')}"
)

REVENUE_FROM_FILES = f"""
WITH timed AS MATERIALIZED (SELECT * FROM ({SILVER_LINES}) WHERE ordered_at IS NOT NULL),
merged AS MATERIALIZED ({HISTORY_FROM_FILES}),
{_build_category_revenue_sql("merged", f"(SELECT menu_item_id, category FROM ({LATEST_LANDED}))")}
"""

ORDER_TOTALS = f"""{_ORDER_LINE_CTES}
SELECT order_id, min(ordered_at) AS ordered_at, count(*) AS line_count,
    count(DISTINCT item_id) AS item_count, count(*) - count(price) AS unpriced_lines,
    sum(price) AS order_total
FROM lines LEFT JOIN menu_items ON item_id = menu_item_id GROUP BY 1
"""

TOP_ITEMS_PER_CATEGORY = f"""{_ORDER_LINE_CTES}
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, menu_item_id) AS position,
    menu_item_id, item_name, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM lines JOIN menu_items ON item_id = menu_item_id
GROUP BY category, menu_item_id, item_name QUALIFY position <= 10
"""

WEEKDAY_HOUR_DEMAND = f"""{_ORDER_LINE_CTES},
slots AS (SELECT slot // 24 + 1 AS weekday, slot % 24 AS hour_of_day FROM range(168) week(slot)),
sizes AS (
    SELECT isodow(ordered_at) AS weekday, hour(ordered_at) AS hour_of_day, order_id, count(*) AS n
    FROM lines GROUP BY 1, 2, 3
)
SELECT weekday, hour_of_day, coalesce(sum(n), 0)::BIGINT AS line_count, count(n) AS order_count,
    median(n) AS median_lines
FROM slots LEFT JOIN sizes USING (weekday, hour_of_day) GROUP BY 1, 2
"""

PRICE_CHANGE_IMPACT = f"""{_ORDER_LINE_CTES},
changes AS (
    SELECT menu_item_id, valid_from AS changed_at,
        lag(max(price)) OVER (PARTITION BY menu_item_id ORDER BY valid_from) AS old_price,
        max(price) AS new_price,
        valid_from - INTERVAL 336 HOURS AS since, valid_from + INTERVAL 336 HOURS AS until
    FROM menu_versions WHERE menu_item_id IS NOT NULL AND price IS NOT NULL
    GROUP BY menu_item_id, valid_from QUALIFY old_price <> new_price
)
SELECT menu_item_id, changed_at, old_price, new_price,
    count(*) FILTER (ordered_at >= since AND ordered_at < changed_at) AS lines_before,
    count(*) FILTER (ordered_at >= changed_at AND ordered_at < until) AS lines_after,
    coalesce(since >= (SELECT min(ordered_at) FROM timed)
        AND until <= (SELECT max(ordered_at) FROM timed), false) AS fully_observed
FROM changes LEFT JOIN timed ON item_id = menu_item_id GROUP BY 1, 2, 3, 4, since, until
"""

EXACT_DISTINCT_ORDERS = """
SELECT grain,
    CASE grain WHEN 'day' THEN ordered_at WHEN 'week' THEN date_trunc('week', ordered_at) END::DATE
        AS period_start,
    count(*) AS row_count, count(DISTINCT order_id) AS orders, count(DISTINCT item_id) AS items
FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM order_details)
WHERE ordered_at IS NOT NULL GROUP BY 1, 2
"""

PAIR_LIFT = f"""{_ORDER_LINE_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS orders FROM members)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders, a.orders AS orders_a,
    b.orders AS orders_b, count(*) * {_BASKET_COUNT} / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
"""

_IS_FREQUENT = f"order_count >= 20 AND order_count * 10000 >= {_BASKET_COUNT}"

FREQUENT_ITEM_SETS = f"""{_ORDER_LINE_CTES},
holders AS (
    SELECT order_id, [item_id] AS items, count(*) OVER (PARTITION BY item_id) AS order_count
    FROM members QUALIFY {_IS_FREQUENT}
    UNION ALL
    SELECT * FROM (
        SELECT order_id, list_append(items, item_id),
            count(*) OVER (PARTITION BY items, item_id) AS order_count
        FROM holders JOIN members USING (order_id) WHERE item_id > items[-1])
    WHERE {_IS_FREQUENT}
)
SELECT DISTINCT array_to_string(items, ',') AS item_set, len(items) AS set_size, order_count,
    order_count / {_BASKET_COUNT} AS support
FROM holders
"""

ACTUAL_AND_BASELINE_DEMAND = f"""{_ORDER_LINE_CTES},
dated AS (
    SELECT category, ordered_at::DATE AS order_date,
        DATE '2025-03-24' + unnest(range(14))::INT AS forecast_date
    FROM timed JOIN menu_items ON item_id = menu_item_id WHERE category IS NOT NULL
)
SELECT category, forecast_date, count(*) FILTER (order_date = forecast_date) AS actual_lines,
    count(*) FILTER (isodow(order_date) = isodow(forecast_date)
        AND DATE '2025-03-24' - order_date BETWEEN 1 AND 28) / 4 AS baseline_lines
FROM dated GROUP BY 1, 2 HAVING min(order_date) < DATE '2025-03-24'
"""
