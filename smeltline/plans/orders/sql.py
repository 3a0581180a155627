"""Independent DuckDB reference SQL defining the expected results of the order file queries."""

from smeltline.plans.sql import (
    build_csv_ctes,
    integer,
    number,
    timestamp,
    parse_whole_number,
)


def _field_sql(column_name: str) -> str:
    return f"fields[list_position(names, '{column_name}')]"


def _latest_lines_sql(condition: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY order_details_id) AS copies
    FROM lines
    WHERE order_details_id IS NOT NULL AND order_id IS NOT NULL AND item_id IS NOT NULL
        AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY order_details_id
        ORDER BY landed_at DESC, file_path DESC, order_id DESC, item_id DESC,
            ordered_at DESC NULLS LAST, discount_code DESC NULLS LAST) = 1"""


_LINES_CTE = f"""
WITH {build_csv_ctes("order_files")},
lines AS (
    SELECT {parse_whole_number(_field_sql("order_details_id"))} AS order_details_id,
        {parse_whole_number(_field_sql("order_id"))} AS order_id,
        {timestamp(_field_sql("ordered_at"))} AS ordered_at,
        {parse_whole_number(_field_sql("item_id"))} AS item_id,
        {parse_whole_number(_field_sql("batch_id"), "INT")} AS batch_id,
        {_field_sql("source_file")} AS source_file,
        {timestamp(_field_sql("created_at"))} AS created_at,
        {_field_sql("discount_code")} AS discount_code,
        file_path, landed_at
    FROM records
),
newest AS ({_latest_lines_sql("true")})"""


def run_number_sql(arrival_expr: str) -> str:
    """Return SQL mapping an arrival time to the first recovery drill run that sees the data."""
    return f"""CASE WHEN {arrival_expr} < '2025-02-15' THEN 1
        WHEN {arrival_expr} < '2025-03-15' THEN 3 ELSE 4 END"""


LANDED_LINES = (
    f"{_LINES_CTE} SELECT order_details_id, order_id, ordered_at, item_id FROM lines"
)

BRONZE_LINES = f"""{_LINES_CTE}
SELECT * EXCLUDE (file_path, landed_at), parse_filename(file_path) AS _source_file,
    file_path AS _source_path
FROM lines
"""

LINES_WITH_CHUNKS = """
SELECT *, ntile(1000) OVER (ORDER BY order_details_id, order_id, ordered_at, item_id) - 1 AS chunk,
    chunk // 100 + 1 AS batch_id
FROM order_details
"""

EXPORTED_LINES = f"""
SELECT * EXCLUDE (chunk), 'order_details' AS source_file,
    printf('batch_%03d/order_details_%04d.csv', batch_id, chunk) AS file_path
FROM ({LINES_WITH_CHUNKS})
"""

EXPORT_MANIFEST = (
    f"SELECT file_path, count(*) AS row_count FROM ({EXPORTED_LINES}) GROUP BY 1"
)

EXPORTED_FILE_SUMMARY = f"""
SELECT parse_filename(file_path) AS _source_file, batch_id, count(*) AS row_count,
    count(*) - count(item_id) AS rows_without_item, min(order_details_id) AS first_id,
    max(order_details_id) AS last_id
FROM ({EXPORTED_LINES}) GROUP BY 1, 2
"""

FILES_PER_RUN = f"""{_LINES_CTE}
SELECT file_path, {run_number_sql("landed_at")} AS run_no, count(*) AS row_count FROM records GROUP BY 1, 2
"""

RECORDS_PER_RUN = f"""
SELECT run_no, coalesce(sum(row_count), 0)::BIGINT AS input_rows
FROM range(1, 5) runs(run_no) LEFT JOIN ({FILES_PER_RUN}) USING (run_no) GROUP BY 1
"""

SCHEMA_EVOLUTION = f"""{_LINES_CTE}
SELECT column_name, min({run_number_sql("landed_at")}) AS first_run,
    count(DISTINCT file_path) AS file_count, count(*) AS rows_with_column,
    (SELECT count(*) FROM records) - count(*) AS rows_without_column
FROM (SELECT file_path, landed_at, unnest(list_distinct(names)) AS column_name FROM records)
GROUP BY 1
"""

_INFERRED_TYPE = f"""CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN count({integer("value")}) = count(value) THEN 'bigint'
        WHEN count({number("value")}) = count(value) THEN 'double'
        WHEN count({timestamp("value", " ")}) = count(value) THEN 'timestamp'
        ELSE 'string' END"""

LAYOUT_TYPES = f"""{_LINES_CTE},
layouts AS (
    SELECT header, generate_subscripts(names, 1) AS position, unnest(names) AS column_name
    FROM (SELECT DISTINCT header, names FROM headers)
)
SELECT header, position, column_name, {_INFERRED_TYPE} AS inferred_type,
    count(value) AS filled_values
FROM (SELECT layouts.*, fields[position] AS value FROM layouts LEFT JOIN records USING (header))
GROUP BY 1, 2, 3
"""

INFERRED_COLUMNS = f"""{_LINES_CTE}
SELECT column_name, {_INFERRED_TYPE} AS data_type, count(value) AS filled_values
FROM (
    SELECT column_name, fields[list_position(names, column_name)] AS value
    FROM (SELECT names, fields, unnest(list_distinct(names)) AS column_name FROM records))
GROUP BY 1
"""

SILVER_LINES = f"""{_LINES_CTE}
SELECT order_details_id, order_id, ordered_at, item_id, discount_code, file_path, copies FROM newest
"""

DAILY_TOTALS = f"""{_LINES_CTE}
SELECT ordered_at::DATE AS order_date, count(*) AS line_count, coalesce(sum(price), 0) AS list_value
FROM newest LEFT JOIN menu_items ON item_id = menu_item_id GROUP BY 1
"""

# Assumes that each date partition fits in a single file.
DATE_PARTITION_SUMMARY = f"""{_LINES_CTE}
SELECT ordered_at::DATE AS order_date, count(*) AS row_count,
    count(DISTINCT file_path) AS source_files, 1 AS data_files
FROM lines GROUP BY 1
"""

FILE_AUDIT = f"""{_LINES_CTE},
counts AS (
    SELECT file_path, count(*) AS records, count(*) FILTER (len(fields) <> len(names)) AS ragged
    FROM records GROUP BY 1
),
originals AS (
    SELECT file_path,
        first_value(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path) AS original
    FROM order_files SEMI JOIN counts USING (file_path)
)
SELECT file_path, header, coalesce(records, 0) AS record_count,
    coalesce(ragged, 0) AS ragged_records, nullif(original, file_path) AS duplicate_of
FROM headers LEFT JOIN counts USING (file_path) LEFT JOIN originals USING (file_path)
"""

_PER_LINE_ID = """order_details_id, count(*) AS copies,
        list_sort(list(DISTINCT concat(order_id, '/', item_id))) AS contents"""

FILE_MISMATCHES = f"""{_LINES_CTE},
source AS (SELECT {_PER_LINE_ID} FROM order_details GROUP BY 1),
landed AS (SELECT {_PER_LINE_ID} FROM lines WHERE order_details_id IS NOT NULL GROUP BY 1)
SELECT order_details_id,
    CASE WHEN landed.copies IS NULL THEN 'missing' WHEN source.copies IS NULL THEN 'unexpected'
        WHEN source.contents <> landed.contents THEN 'changed'
        WHEN source.copies <> landed.copies THEN 'miscounted' END AS status,
    coalesce(source.copies, 0) AS source_rows, coalesce(landed.copies, 0) AS landed_rows
FROM source FULL JOIN landed USING (order_details_id) WHERE status IS NOT NULL
"""

LINES_PER_FILE = f"""{_LINES_CTE}
SELECT file_path, len(lines) AS line_count FROM headers WHERE header IS NOT NULL
"""

REKEYED_LINES = """
SELECT * REPLACE (order_details_id + 100000 AS order_details_id) FROM order_details
"""

TAGGED_LINES = """
SELECT *, 'order_details' AS source_file, 'PROMO10' AS discount_code FROM order_details
"""

LINES_IN_WEEKLY_FILES = """
SELECT *,
    'batch=' || coalesce(date_trunc('week', ordered_at)::DATE::VARCHAR, 'unknown') AS batch_folder
FROM order_details
"""

LINES_AFTER_EXTRACT_ROLLBACK = f"""{_LINES_CTE},
remaining AS ({_latest_lines_sql("parse_filename(file_path) != 'order_details.csv'")})
SELECT order_details_id,
    CASE WHEN parse_filename(newest.file_path) != 'order_details.csv' THEN 'kept'
        WHEN remaining.copies IS NULL THEN 'removed' ELSE 'restored' END AS action,
    remaining.order_id, remaining.ordered_at, remaining.item_id, remaining.discount_code,
    remaining.file_path, coalesce(remaining.copies, 0) AS copies,
    if(action = 'kept', NULL, newest.file_path) AS withdrawn_path
FROM newest LEFT JOIN remaining USING (order_details_id)
"""
