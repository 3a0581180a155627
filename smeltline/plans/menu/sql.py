"""Independent DuckDB reference SQL that defines the expected results of the menu queries."""

from smeltline.plans.sql import build_csv_ctes, integer, number

_MERGE_TIME = "TIMESTAMPTZ '2025-04-14 12:00:00+00'"
_TIEBREAK_ORDER = "_source_file DESC, price DESC NULLS LAST, item_name DESC NULLS LAST, category DESC NULLS LAST"

_LOADS = """(
    SELECT * RENAME (source_file AS _source_file, ingestion_timestamp AS _ingestion_timestamp)
    FROM menu_snapshots)"""

STORED_HISTORY = (
    "SELECT * RENAME (processed_timestamp AS _processed_timestamp) FROM menu_versions"
)

LANDED_ITEMS = f"""
WITH {build_csv_ctes("menu_files")}
SELECT {integer("fields[1]")} AS menu_item_id, fields[2] AS item_name, fields[3] AS category,
    {number("fields[4]")} AS price, file_path AS _source_file
FROM records
"""

SNAPSHOT_AT_MERGE_TIME = (
    f"SELECT *, {_MERGE_TIME} AS _ingestion_timestamp FROM ({LANDED_ITEMS})"
)

LANDED_ITEMS_WITH_FILES = f"""
SELECT * RENAME (_source_file AS _source_path), parse_filename(_source_file) AS _source_file
FROM ({LANDED_ITEMS})
"""

LATEST_ROWS = f"""
SELECT * FROM {_LOADS} WHERE menu_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY menu_item_id ORDER BY _ingestion_timestamp DESC, {_TIEBREAK_ORDER}) = 1
"""

LATEST_LANDED = f"""
SELECT * FROM ({LANDED_ITEMS}) WHERE menu_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY menu_item_id ORDER BY {_TIEBREAK_ORDER}) = 1
"""

_ROWS_PER_LOAD = f"""
SELECT * FROM {_LOADS} WHERE menu_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY menu_item_id, _ingestion_timestamp ORDER BY {_TIEBREAK_ORDER}) = 1
"""

_NUMBERED_LOADS = """
SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS load_no
FROM (SELECT DISTINCT ingestion_timestamp AS loaded_at FROM menu_snapshots)
"""

_CURRENT_VERSION_MATCH = "h.menu_item_id = u.menu_item_id AND h.is_current"
_SAME_PRICE = "h.price IS NOT DISTINCT FROM u.price"


def _merge_history_sql(
    updates: str, history: str = STORED_HISTORY, merged_at: str = _MERGE_TIME
) -> str:
    should_close = f"(u.menu_item_id IS NOT NULL AND NOT {_SAME_PRICE})"
    return f"""
SELECT h.menu_item_id,
    if(u.menu_item_id IS NOT NULL AND {_SAME_PRICE}, u.item_name, h.item_name) AS item_name,
    h.price, h.valid_from, if({should_close}, {merged_at}, h.valid_to) AS valid_to,
    h.is_current AND NOT {should_close} AS is_current, h._processed_timestamp
FROM ({history}) h LEFT JOIN ({updates}) u ON {_CURRENT_VERSION_MATCH}
UNION ALL
SELECT menu_item_id, item_name, price, {merged_at}, NULL, true, {merged_at}
FROM ({updates}) u ANTI JOIN ({history}) h ON {_CURRENT_VERSION_MATCH} AND {_SAME_PRICE}
"""


MERGED_HISTORY = _merge_history_sql(LATEST_ROWS)
HISTORY_FROM_FILES = _merge_history_sql(LATEST_LANDED)
INITIAL_HISTORY = _merge_history_sql(LATEST_ROWS, f"{STORED_HISTORY} WHERE false")

_NEXT_LOAD = (
    "(SELECT loaded_at FROM loads WHERE load_no = (SELECT max(merged) + 1 FROM steps))"
)
_AFTER_NEXT_LOAD = _merge_history_sql(
    f"SELECT * FROM updates WHERE _ingestion_timestamp = {_NEXT_LOAD}",
    "SELECT * FROM steps",
    _NEXT_LOAD,
)

# A sentinel row with a null valid_from keeps the recursion going while the history is empty.
INCREMENTAL_HISTORY = f"""
WITH RECURSIVE loads AS ({_NUMBERED_LOADS}), updates AS ({_ROWS_PER_LOAD}),
steps AS (
    SELECT 0 AS merged, * FROM ({STORED_HISTORY} UNION ALL BY NAME SELECT false AS is_current)
    UNION ALL
    SELECT (SELECT max(merged) + 1 FROM steps), * FROM ({_AFTER_NEXT_LOAD})
    WHERE {_NEXT_LOAD} IS NOT NULL
)
SELECT * EXCLUDE (merged) FROM steps
WHERE merged = (SELECT count(*) FROM loads) AND valid_from IS NOT NULL
"""

HISTORY_AFTER_CLOSING = f"""
WITH h AS ({STORED_HISTORY}), u AS ({LATEST_ROWS})
SELECT h.* REPLACE (
    if(u.menu_item_id IS NULL, valid_to, {_MERGE_TIME}) AS valid_to,
    is_current AND u.menu_item_id IS NULL AS is_current)
FROM h LEFT JOIN u ON {_CURRENT_VERSION_MATCH} AND NOT {_SAME_PRICE}
UNION ALL
SELECT menu_item_id, item_name, price, {_MERGE_TIME}, NULL, true, {_MERGE_TIME}
FROM u ANTI JOIN h ON {_CURRENT_VERSION_MATCH}
"""

HISTORY_AFTER_RENAMING = f"""
SELECT h.* REPLACE (if(u.menu_item_id IS NULL, h.item_name, u.item_name) AS item_name),
    u.menu_item_id IS NOT NULL AND h.item_name IS DISTINCT FROM u.item_name AS renamed
FROM ({STORED_HISTORY}) h LEFT JOIN ({LATEST_ROWS}) u ON {_CURRENT_VERSION_MATCH}
"""
NAME_CORRECTIONS = (
    f"SELECT * EXCLUDE (_processed_timestamp) FROM ({HISTORY_AFTER_RENAMING})"
)

UNMERGED_ROWS = f"""
SELECT * FROM ({LATEST_ROWS}) u ANTI JOIN menu_versions h ON {_CURRENT_VERSION_MATCH} AND {_SAME_PRICE}
"""

PENDING_CHANGES = f"""
SELECT menu_item_id, item_name, price, _ingestion_timestamp AS ingestion_timestamp,
    CASE WHEN stored = 0 THEN 'new' WHEN rows_to_close = 0 THEN 'returning' ELSE 'repriced' END
        AS reason,
    rows_to_close
FROM (
    SELECT *,
        (SELECT count(*) FROM menu_versions h WHERE h.menu_item_id = u.menu_item_id) AS stored,
        (SELECT count(*) FROM menu_versions h WHERE {_CURRENT_VERSION_MATCH}) AS rows_to_close
    FROM ({UNMERGED_ROWS}) u)
"""

UPSERTED_MENU = f"""
WITH u AS ({LATEST_ROWS})
SELECT u.menu_item_id, u.item_name, u.category, u.price,
    CASE WHEN m.menu_item_id IS NULL THEN 'inserted'
        WHEN m.item_name IS DISTINCT FROM u.item_name OR m.category IS DISTINCT FROM u.category
            OR m.price IS DISTINCT FROM u.price THEN 'updated'
        ELSE 'unchanged' END AS action
FROM u LEFT JOIN menu_items m ON m.menu_item_id = u.menu_item_id
UNION ALL
SELECT *, 'kept' FROM menu_items ANTI JOIN u USING (menu_item_id)
"""


def _collapse_price_runs_sql(versions: str) -> str:
    return f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY menu_item_id ORDER BY valid_from)
        - row_number() OVER (PARTITION BY menu_item_id, price ORDER BY valid_from) AS run
    FROM ({versions})
),
runs AS (
    SELECT menu_item_id, min(valid_from) AS valid_from,
        last(item_name ORDER BY numbered.valid_from) AS item_name, price,
        last(valid_to ORDER BY numbered.valid_from) AS last_end
    FROM numbered GROUP BY menu_item_id, price, run
)
SELECT * EXCLUDE (last_end),
    coalesce(lead(valid_from) OVER (PARTITION BY menu_item_id ORDER BY valid_from), last_end)
        AS valid_to,
    valid_to IS NULL AS is_current
FROM runs
"""


BACKFILLED_HISTORY = _collapse_price_runs_sql(f"""
    SELECT *, _ingestion_timestamp AS valid_from, NULL::TIMESTAMPTZ AS valid_to
    FROM ({_ROWS_PER_LOAD})""")

REPAIRED_HISTORY = _collapse_price_runs_sql("""
    SELECT * FROM menu_versions WHERE menu_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY menu_item_id, valid_from
        ORDER BY price DESC NULLS LAST, item_name DESC NULLS LAST, valid_to DESC NULLS FIRST
    ) = 1""")

CHANGE_FEED = f"""
WITH loads AS ({_NUMBERED_LOADS}),
n AS (SELECT * FROM ({_ROWS_PER_LOAD}) JOIN loads ON loaded_at = _ingestion_timestamp),
o AS (SELECT * REPLACE (load_no + 1 AS load_no) FROM n)
SELECT loads.loaded_at AS ingestion_timestamp, menu_item_id,
    CASE WHEN o.loaded_at IS NULL THEN 'added' WHEN n.loaded_at IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    o.item_name AS old_name, n.item_name AS new_name, o.category AS old_category,
    n.category AS new_category, o.price AS old_price, n.price AS new_price
FROM n FULL JOIN o USING (load_no, menu_item_id) JOIN loads USING (load_no)
WHERE change_type <> 'changed' OR old_name IS DISTINCT FROM new_name
    OR old_category IS DISTINCT FROM new_category OR old_price IS DISTINCT FROM new_price
"""

HISTORY_VIOLATIONS = """
SELECT menu_item_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_rows,
    count(*) - count(price) AS null_prices, count(*) FILTER (ended < valid_from) AS gap_count,
    count(*) FILTER (place > 1 AND (ended IS NULL OR ended > valid_from)) AS overlap_count
FROM (
    SELECT *, lag(valid_to) OVER in_time AS ended, row_number() OVER in_time AS place
    FROM menu_versions
    WINDOW in_time AS (PARTITION BY menu_item_id ORDER BY valid_from, valid_to NULLS LAST))
GROUP BY menu_item_id
HAVING menu_item_id IS NULL OR current_rows <> 1 OR null_prices + gap_count + overlap_count > 0
"""

MENU_AT_MONTH_STARTS = """
SELECT as_of, menu_item_id, item_name, price, valid_from,
    count(*) OVER (PARTITION BY as_of, menu_item_id) AS covering_rows
FROM (SELECT make_timestamptz(2025, unnest([1, 2, 3, 4]), 1, 12, 0, 0, 'UTC') AS as_of)
JOIN menu_versions ON valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)
WHERE menu_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY as_of, menu_item_id
    ORDER BY valid_from DESC, price DESC NULLS LAST, item_name DESC NULLS LAST) = 1
"""

LOOKUP_MENU = "SELECT * FROM menu_items"
MENU_WITH_LOAD_TIME = f"SELECT *, {_MERGE_TIME} AS _ingestion_timestamp FROM menu_items"
LATEST_MENU = f"SELECT menu_item_id, item_name, category, price FROM ({LATEST_ROWS})"

MENU_WITH_NEW_ITEMS = f"""
{LOOKUP_MENU} UNION ALL SELECT * FROM ({LATEST_MENU}) ANTI JOIN menu_items USING (menu_item_id)
"""

CURRENT_VERSIONS_IN_MENU_COLUMNS = f"""
SELECT menu_item_id, item_name, NULL::VARCHAR AS category, * EXCLUDE (menu_item_id, item_name)
FROM ({STORED_HISTORY}) WHERE is_current
"""

LATEST_PRICE_RANGES = f"""
SELECT category, count(*) AS items, min(price) AS lowest_price, max(price) AS highest_price
FROM ({LATEST_ROWS}) GROUP BY category
"""
