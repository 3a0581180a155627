"""Strict number and timestamp parsing, and type inference for string columns.

Spark's casts accept surrounding whitespace, ``NaN``, ``12d`` or a bare year. These parsers return
null unless a value matches the expected format for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampType

from smeltline.functions.names import quoted

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"\d\d\d\d-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_RFC_3339 = rf"{_DATE}[Tt]{_TIME}(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)"

# One bit per inferable type, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _cast_to_timestamp(text: str, text_with_zone: str) -> str:
    """Build a timestamp cast. UTC sessions skip the time zone lookup, which dominates the cost."""
    is_utc_session = "current_timezone() IN ('UTC', 'Etc/UTC')"
    return f"try_cast(if({is_utc_session}, replace({text}, '+00:00'), {text_with_zone}) AS timestamp)"


def _parse_timestamp(text: str, separators: str) -> str:
    naive_pattern = f"{_DATE}[{separators}]{_TIME}"
    text_with_zone = f"if({_matches(text, naive_pattern)}, concat({text}, 'Z'), {text})"
    return f"if({_matches(text, f'{naive_pattern}{_ZONE}?')}, {_cast_to_timestamp(text, text_with_zone)}, NULL)"


def parse_text(
    column: str, data_type: DataType, zero_fractions: bool = False
) -> Column:
    """Parse a string column as ``data_type``, or return null if invalid. Naive timestamps are UTC.

    With ``zero_fractions``, ``109.0`` parses as the integer 109, because exporters write ids as
    floats when a column has missing values. The conversion does not lose precision.
    """
    text = quoted(column)
    type_name = data_type.simpleString()
    if isinstance(data_type, TimestampType):
        return F.expr(_parse_timestamp(text, " T"))
    if isinstance(data_type, IntegralType):
        pattern = _INTEGER + r"(?:\.0*+)?" if zero_fractions else _INTEGER
        text = f"if({_matches(text, pattern)}, substring_index({text}, '.', 1), NULL)"
    elif isinstance(data_type, FractionalType):
        text = f"if({_matches(text, _DECIMAL)}, {text}, NULL)"
    return F.expr(f"try_cast({text} AS {type_name})")


def parse_rfc3339(column: str) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats or invalid dates and times."""
    text = quoted(column)
    # The cast rejects lowercase t or z, and offsets beyond 18 hours, which are subtracted manually.
    return F.expr(f"""CASE WHEN {_matches(text, _RFC_3339)} THEN coalesce(
        {_cast_to_timestamp(text, text)},
        try_cast(translate({text}, 'tz', 'TZ') AS timestamp),
        try_cast(regexp_replace(translate({text}, 't', 'T'), '[+-]..:..$', 'Z') AS timestamp)
            - try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE))
    END""")


def inferred_type(column: str) -> Column:
    """Build an aggregate expression that infers a string column's type.

    The result is the first of bigint, double, timestamp and string that fits all non-empty values.
    """
    text = quoted(column)
    type_mask = f"""bit_and(CASE
        WHEN {text} IS NULL OR {text} = '' THEN NULL
        WHEN {_matches(text, _INTEGER)} AND try_cast({text} AS bigint) IS NOT NULL
            THEN {_TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
        WHEN {_matches(text, _DECIMAL)} THEN {_TYPE_BITS["double"]}
        WHEN {_parse_timestamp(text, " ")} IS NOT NULL THEN {_TYPE_BITS["timestamp"]}
        ELSE 0
    END)"""
    when_clauses = " ".join(
        f"WHEN ({type_mask} & {bit}) != 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'string' END")
