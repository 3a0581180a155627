"""DuckDB SQL fragments shared by each domain's ``sql`` module. They assume a UTC session."""


def build_csv_ctes(archive_table: str) -> str:
    """Build ``headers`` and ``records`` CTEs that parse archived CSVs. Empty fields become null."""
    return rf"""
file_lines AS (
    SELECT file_path, landed_at, list_transform(
        list_filter(
            string_split(regexp_replace(content, '^\x{{FEFF}}', ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x00-\x20]')),
        lambda line: rtrim(line, chr(13))) AS lines
    FROM {archive_table}
),
headers AS (
    SELECT *, lines[1] AS header, {_fields("lines[1]")} AS names FROM file_lines
),
records AS (
    SELECT *, list_transform({_fields("line")}, lambda field: nullif(field, '')) AS fields
    FROM (SELECT file_path, landed_at, header, names, unnest(lines[2:]) AS line FROM headers)
)"""


def _fields(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda raw: if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw))"""


def integer(expr: str, type_name: str = "BIGINT") -> str:
    """Build SQL that casts an optionally signed digit string to an integer, or null if invalid."""
    return (
        f"try_cast(nullif(regexp_extract({expr}, '^[+-]?[0-9]+$'), '') AS {type_name})"
    )


def parse_whole_number(expr: str, type_name: str = "BIGINT") -> str:
    """Like :func:`integer`, but also accept a zero fractional part, so 109.0 parses as 109."""
    return integer(rf"regexp_replace({expr}, '\.0*$', '')", type_name)


def number(expr: str) -> str:
    """Build SQL that casts a numeric string to a double, or null if invalid."""
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"try_cast(nullif(regexp_extract({expr}, '{pattern}'), '') AS DOUBLE)"


def timestamp(expr: str, separators: str = " T") -> str:
    """Build SQL that casts a datetime string to a timestamp, or null if invalid.

    Fractional seconds and the time zone offset are optional.
    """
    time_pattern = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    pattern = rf"^\d{{4}}-\d\d-\d\d[{separators}]{time_pattern}(Z|[+-]\d\d(:?\d\d)?)?$"
    return f"try_cast(nullif(regexp_extract({expr}, '{pattern}'), '') AS TIMESTAMPTZ)"


def build_version_subquery(
    item_id_expr: str, as_of_expr: str, history_table: str = "menu_versions"
) -> str:
    """Build a point-in-time lookup subquery that returns an item's menu version as a struct."""
    return f"""(
        SELECT {{valid_from: v.valid_from, price: v.price, item_name: v.item_name}}
        FROM {history_table} v
        WHERE v.menu_item_id = {item_id_expr}
            AND v.valid_from <= {as_of_expr} AND (v.valid_to IS NULL OR {as_of_expr} < v.valid_to)
        ORDER BY v.valid_from DESC, v.price DESC NULLS LAST, v.item_name DESC NULLS LAST
        LIMIT 1)"""
