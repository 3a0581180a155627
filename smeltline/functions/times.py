"""Date and time functions that use UTC regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltline.functions.names import quoted

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def as_of_or_now(as_of: datetime | None = None) -> Column:
    """Return ``as_of`` as a literal, defaulting to the query or micro-batch start time."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)


def time_bucket(column: str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.expr(f"floor(unix_seconds({quoted(column)}) / {bucket_seconds})")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(column, 86_400).cast("int"))


def utc_hour(column: str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket(column, 3_600), F.lit(24)).cast("int")


def utc_hour_start(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(column, 3_600) * 3_600)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def format_iso_utc(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, such as ``2025-04-14T12:00:00.250000+00:00``."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    formatted = F.to_csv(
        F.struct(timestamp), {"timestampFormat": ISO_FORMAT, "timeZone": "UTC"}
    )
    return F.when(timestamp.isNotNull(), formatted)
