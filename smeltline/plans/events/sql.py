"""Independent DuckDB reference SQL defining the expected results of the event queries."""

from smeltline.plans.orders.sql import run_number_sql
from smeltline.plans.sql import build_version_subquery

_SEND_TIME = "'2025-04-14T12:00:00.250000+00:00'"
_RFC_3339 = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
)


def _typed(key: str, sql_type: str, *json_types: str) -> str:
    type_matches = f"json_type(doc, '$.{key}') IN {list(json_types)}"
    return f"if({type_matches}, try_cast(doc ->> '{key}' AS {sql_type}), NULL)"


def _parsed_messages_sql(table: str) -> str:
    """Build a subquery adding ``doc`` (JSON object or null) and type-checked fields to messages."""
    return f"""(
    SELECT *, {_typed("order_id", "BIGINT", "BIGINT", "UBIGINT")} AS order_id,
        {_typed("item_id", "BIGINT", "BIGINT", "UBIGINT")} AS item_id,
        {_typed("price", "DOUBLE", "BIGINT", "UBIGINT", "DOUBLE")} AS sent_price,
        nullif({_typed("discount_code", "VARCHAR", "VARCHAR")}, '') AS discount_code,
        try_cast(nullif(regexp_extract(upper(doc ->> 'event_timestamp'), '^{_RFC_3339}$'), '')
            AS TIMESTAMPTZ) AS event_ts
    FROM (
        SELECT *, try(decode(msg_value)) AS raw_json,
            if(if(json_valid(raw_json), json_type(raw_json), NULL) = 'OBJECT', raw_json, NULL)
                AS doc
        FROM {table}))"""


def _events(table: str) -> str:
    return f"""(SELECT * FROM {_parsed_messages_sql(table)}
    WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND event_ts IS NOT NULL)"""


_SLIM_EVENTS = _events("order_messages")
_PRICED_EVENTS = _events("priced_messages")
_DISTINCT_SLIM_EVENTS = (
    f"(SELECT DISTINCT order_id, item_id, event_ts FROM {_SLIM_EVENTS})"
)

ENRICHED_LINES = f"""
SELECT order_id, item_id, item_name, if(isfinite(price), price, NULL) AS price,
    {_SEND_TIME} AS event_timestamp
FROM order_details LEFT JOIN menu_items ON item_id = menu_item_id WHERE item_id IS NOT NULL
"""

EVENTS_PER_ITEM = f"""
SELECT item_id, item_name, price, count(*) AS event_count, count(DISTINCT order_id) AS order_count
FROM ({ENRICHED_LINES}) GROUP BY 1, 2, 3
"""

KEYED_MESSAGES = f"""
SELECT order_id::VARCHAR AS msg_key, order_id, item_id, {_SEND_TIME} AS event_timestamp,
    3 AS field_count,
    json_object('order_id', order_id, 'item_id', item_id, 'event_timestamp', {_SEND_TIME})::VARCHAR
        AS payload
FROM order_details WHERE item_id IS NOT NULL
"""

SLIM_PAYLOADS = f"SELECT msg_key, payload FROM ({KEYED_MESSAGES})"

PUBLISHED_MESSAGES = f"SELECT 'orders' AS topic, * FROM ({SLIM_PAYLOADS})"

DISCOUNTED_PAYLOADS = f"""
SELECT (order_id + 200000)::VARCHAR AS msg_key,
    json_object('order_id', order_id + 200000, 'item_id', item_id,
        'event_timestamp', {_SEND_TIME}, 'discount_code', 'PROMO10')::VARCHAR AS payload
FROM order_details WHERE item_id IS NOT NULL
"""

TYPED_EVENTS = f"""
SELECT order_id, item_id, doc ->> 'item_name' AS item_name, sent_price AS price,
    doc ->> 'event_timestamp' AS event_timestamp
FROM {_parsed_messages_sql("priced_messages")}
"""

PARSED_ENRICHED_PAYLOADS = f"""
SELECT partition_no AS partition, msg_offset AS offset, doc IS NOT NULL AS is_object, order_id,
    item_id, {_typed("item_name", "VARCHAR", "VARCHAR")} AS item_name, sent_price AS price,
    {_typed("event_timestamp", "VARCHAR", "VARCHAR")} AS event_timestamp
FROM {_parsed_messages_sql("priced_messages")}
"""

RAW_EVENTS = """
SELECT decode(msg_value) AS raw_json, topic, partition_no AS partition, msg_offset AS offset,
    msg_ts AS timestamp
FROM order_messages
"""

MESSAGES_AS_TEXT = """
SELECT topic, partition_no AS partition, msg_offset AS offset, decode(msg_key) AS msg_key,
    decode(msg_value) AS payload
FROM order_messages
"""

MESSAGES_PER_RUN = f"""
SELECT {run_number_sql("msg_ts")} AS run_no, topic, partition_no, count(*) AS message_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM order_messages GROUP BY 1, 2, 3
"""

MESSAGES_PER_TRIGGER = """
SELECT unnest(['availableNow', 'once', 'processingTime']) AS trigger_type, topic, partition_no,
    count(*) AS message_count, count(*) - count(msg_value) AS null_values,
    max(msg_offset) AS last_offset
FROM order_messages GROUP BY topic, partition_no
"""

SILVER_EVENTS = f"""
SELECT order_id, item_id, event_ts, discount_code, partition_no, msg_offset, msg_ts,
    count(*) OVER (PARTITION BY order_id, item_id, event_ts) AS copies
FROM {_SLIM_EVENTS}
QUALIFY row_number() OVER (
    PARTITION BY order_id, item_id, event_ts ORDER BY msg_ts, topic, partition_no, msg_offset) = 1
"""

REJECTED_MESSAGES = f"""
SELECT topic, partition_no, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN doc IS NULL THEN 'not_object' WHEN order_id IS NULL THEN 'bad_order_id'
        WHEN item_id IS NULL THEN 'bad_item_id' WHEN event_ts IS NULL THEN 'bad_timestamp'
    END AS reason,
    raw_json
FROM {_parsed_messages_sql("order_messages")} WHERE reason IS NOT NULL
"""

REFINED_MESSAGES = f"""
SELECT 'silver' AS destination, topic, partition_no, msg_offset, msg_ts, order_id, item_id,
    event_ts, discount_code, count(*) OVER (PARTITION BY order_id, item_id, event_ts) AS copies
FROM {_SLIM_EVENTS}
QUALIFY row_number() OVER (
    PARTITION BY order_id, item_id, event_ts ORDER BY msg_ts, topic, partition_no, msg_offset) = 1
UNION ALL BY NAME
SELECT 'quarantine' AS destination, rejected.*, msg_ts, 1 AS copies
FROM ({REJECTED_MESSAGES}) rejected JOIN order_messages USING (topic, partition_no, msg_offset)
"""


def _repaired_id_sql(key: str) -> str:
    as_double = _typed(key, "DOUBLE", "DOUBLE")
    digits = f"regexp_extract({_typed(key, 'VARCHAR', 'VARCHAR')}, '^[0-9]+$')"
    safe_integer = f"if({as_double} = floor({as_double}) AND abs({as_double}) < 2 ** 53, {as_double}, NULL)"
    return f"coalesce({key}, try_cast({digits} AS BIGINT), try_cast({safe_integer} AS BIGINT))"


RECOVERY_OUTCOMES = f"""
WITH mended AS (
    SELECT topic, partition_no, msg_offset, msg_ts, reason,
        {_typed("event_timestamp", "BIGINT", "BIGINT", "UBIGINT")} AS seconds,
        {_repaired_id_sql("order_id")} AS o, {_repaired_id_sql("item_id")} AS i,
        coalesce(event_ts, to_timestamp(if(seconds BETWEEN 0 AND 9999999999, seconds, NULL))) AS t
    FROM {_parsed_messages_sql("order_messages")}
    JOIN ({REJECTED_MESSAGES}) USING (topic, partition_no, msg_offset)
),
judged AS (
    SELECT mended.*, CASE
        WHEN o IS NULL OR i IS NULL OR t IS NULL THEN 'rejected'
        WHEN order_id IS NOT NULL OR row_number() OVER (
            PARTITION BY o, i, t ORDER BY msg_ts, topic, partition_no, msg_offset) > 1
            THEN 'duplicate'
        ELSE 'recovered' END AS outcome
    FROM mended LEFT JOIN {_DISTINCT_SLIM_EVENTS} ON o = order_id AND i = item_id AND t = event_ts
)
SELECT topic, partition_no, msg_offset, reason, outcome,
    if(outcome = 'rejected', NULL, o) AS order_id, if(outcome = 'rejected', NULL, i) AS item_id,
    if(outcome = 'rejected', NULL, t) AS event_ts
FROM judged
"""

NUMBERED_SALES = """
SELECT order_id, item_id, row_number() OVER (PARTITION BY order_id, item_id) AS event_no,
    1::BIGINT AS copies
FROM order_details WHERE item_id IS NOT NULL
"""

SCHEMA_DRIFT = f"""
SELECT topic, field.key AS field_name,
    CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(field.type)
    END AS json_type,
    count(*) AS message_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM {_parsed_messages_sql("order_messages")}, LATERAL json_each(doc) field GROUP BY 1, 2, 3
"""

OFFSET_GAPS = """
SELECT topic, partition_no, count(*) AS message_count, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (
    SELECT *, coalesce(msg_offset - 1
        - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset), 0) AS gap
    FROM order_messages)
GROUP BY 1, 2
"""

SORTED_DELAYS = f"""
SELECT topic, partition_no, list_sort(list(epoch_us(msg_ts) - epoch_us(event_ts))) AS delays
FROM {_SLIM_EVENTS} GROUP BY 1, 2
"""

EVENT_MISMATCHES = f"""
WITH lines AS (
    SELECT order_id, item_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_details)
    WHERE item_id IS NOT NULL GROUP BY 1, 2
),
events AS (SELECT order_id, item_id, count(*) AS n FROM {_DISTINCT_SLIM_EVENTS} GROUP BY 1, 2),
items AS (
    SELECT order_id, coalesce(lines.n, 0) AS lines, coalesce(events.n, 0) AS events
    FROM lines FULL JOIN events USING (order_id, item_id)
)
SELECT order_id, sum(lines)::BIGINT AS line_count, sum(events)::BIGINT AS event_count,
    sum(lines - least(lines, events))::BIGINT AS missing_events,
    sum(events - least(lines, events))::BIGINT AS surplus_events
FROM items GROUP BY 1 HAVING event_count > 0
"""

PRICE_MISMATCHES = f"""
SELECT topic, partition_no, msg_offset, item_id, event_ts, sent_price, version.price AS menu_price,
    CASE WHEN version IS NULL THEN 'no_version'
        WHEN sent_price IS NULL OR menu_price IS NULL THEN 'no_price'
        WHEN abs(sent_price - menu_price) > 0.005 THEN 'mismatch' END AS status
FROM (SELECT *, {build_version_subquery("item_id", "event_ts")} AS version FROM {_PRICED_EVENTS})
WHERE status IS NOT NULL
"""

DISCOUNT_USAGE = f"""
SELECT week_start, discount_code, count(*) AS event_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0) AS list_value,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS week_share
FROM (
    SELECT DISTINCT order_id, item_id, event_ts, discount_code,
        date_trunc('week', event_ts)::DATE AS week_start
    FROM {_SLIM_EVENTS})
LEFT JOIN menu_items ON item_id = menu_item_id GROUP BY 1, 2
"""

DEDUPLICATED_EVENTS = f"""
SELECT DISTINCT order_id, item_id, event_ts, sent_price AS price FROM {_PRICED_EVENTS}
"""

EVENTS_WITH_MENU_DETAILS = f"""
SELECT topic, partition_no, msg_offset, order_id, item_id, event_ts, item_name, category, price,
    menu_item_id IS NOT NULL AS on_menu
FROM {_SLIM_EVENTS} LEFT JOIN menu_items ON item_id = menu_item_id
"""

HOURLY_REVENUE = f"""
SELECT date_trunc('hour', event_ts) AS window_start, count(*) FILTER (NOT late) AS event_count,
    coalesce(sum(sent_price) FILTER (NOT late), 0) AS revenue, count(*) FILTER (late) AS late_events
FROM (SELECT *, msg_ts > event_ts + INTERVAL 2 HOURS AS late FROM {_PRICED_EVENTS}) GROUP BY 1
"""

ORDER_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_ts > INTERVAL 30 MINUTES
        + lag(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts) AS after_pause
    FROM {_DISTINCT_SLIM_EVENTS}
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY order_id ORDER BY event_ts) AS n
    FROM marked
)
SELECT order_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count, count(DISTINCT item_id) AS item_count
FROM numbered GROUP BY order_id, n
"""

TOPIC_MATCHES = f"""
SELECT s.*, p.event_ts AS priced_ts
FROM {_DISTINCT_SLIM_EVENTS} s LEFT JOIN (SELECT DISTINCT order_id, item_id, event_ts FROM {_PRICED_EVENTS}) p
    ON s.order_id = p.order_id AND s.item_id = p.item_id
    AND abs(epoch_us(s.event_ts) - epoch_us(p.event_ts)) <= 5000000
"""

ITEM_TOTALS = f"""
SELECT item_id, count(*) AS event_count, count(discount_code) AS discounted_events,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    last(order_id ORDER BY event_ts, order_id) AS last_order_id
FROM {_SLIM_EVENTS} GROUP BY 1
"""

LINES_WITH_MENU_DETAILS = """
SELECT order_details.*, item_name, price
FROM order_details LEFT JOIN menu_items ON item_id = menu_item_id
"""

ORDER_TIMES_AS_TEXT = """
SELECT order_details_id, strftime(ordered_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_timestamp
FROM order_details
"""
