"""Parse and format CSV text with one record per line and RFC 4180 quoting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltline.functions.names import quoted

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_WHITESPACE = r"[\x00-\x20]"
_NON_WHITESPACE = r"[^\x00-\x20]"
_COMMA_AND_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'

WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def is_non_blank_line(column: str) -> Column:
    """Check whether a line contains any non-whitespace character."""
    return F.col(quoted(column)).rlike(_NON_WHITESPACE)


def strip_carriage_return(column: str) -> Column:
    """Strip the trailing CR left when CRLF-terminated text is split on LF."""
    line = quoted(column)
    return F.expr(
        rf"if(endswith({line}, '\r'), trim(TRAILING '\r' FROM {line}), {line})"
    )


def _strip_byte_order_mark(column: str) -> str:
    text = quoted(column)
    return f"if(startswith({text}, '{_BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def split_non_blank_lines(column: str) -> Column:
    """Split a file's contents on LF, dropping blank lines and any leading byte order mark."""
    content = _strip_byte_order_mark(column)
    # Fast path: the first byte identifies nearly every non-blank line without decoding it.
    is_non_blank = f"line >= '!' OR line RLIKE r'{_NON_WHITESPACE}'"
    return F.expr(rf"filter(split({content}, '\n'), line -> {is_non_blank})")


def extract_header(column: str) -> Column:
    """Return the first line from :func:`split_non_blank_lines` without its line ending, or null."""
    line_pattern = rf"(?md)^[\x00-\x09\x0b-\x20]*+{_NON_WHITESPACE}.*"
    first_line = f"regexp_substr({_strip_byte_order_mark(column)}, r'{line_pattern}')"
    return F.expr(rf"trim(TRAILING '\r' FROM {first_line})")


def has_records(column: str) -> Column:
    """Check whether a file's contents have a second non-blank line, without scanning the rest."""
    two_lines_pattern = rf"\A{_WHITESPACE}*+[^\n]*+\n{_WHITESPACE}*+{_NON_WHITESPACE}"
    return F.expr(f"{_strip_byte_order_mark(column)} RLIKE r'{two_lines_pattern}'")


def split_fields(column: str) -> Column:
    """Split a CSV record with any number of fields into an array of unquoted values."""
    line = quoted(column)
    # A line never contains LF, so LF can safely replace the commas that delimit fields.
    lf_delimited = (
        rf"regexp_replace(concat(',', {line}), r'{_COMMA_AND_FIELD}', '\n$1$2')"
    )
    return F.expr(rf"""CASE
        WHEN contains({line}, '"') THEN split(replace(substr({lf_delimited}, 2), '""', '"'), '\n')
        ELSE split({line}, ',')
    END""")


def format_record(fields: Sequence[Column | str]) -> Column:
    """Serialize fields as a CSV record, preserving whitespace and microsecond precision."""
    return F.to_csv(F.struct(*fields), WRITE_OPTIONS)
