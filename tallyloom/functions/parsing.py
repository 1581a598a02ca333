"""Parse strings into typed values. Malformed input returns null and never fails a job.

Spark's casts also accept strings such as '2026' or '12:30' as timestamps, so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.functions.times import to_utc_ntz

# Regex components of an ISO 8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset."""
    with_seconds = F.when(
        text.rlike(
            rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
        ),
        text,
    )
    no_seconds_pattern = (
        rf"^({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN})({_UTC_OFFSET_PATTERN})\z"
    )
    normalised = with_seconds.when(
        text.rlike(no_seconds_pattern),
        F.regexp_replace(text, no_seconds_pattern, "$1:00$2"),
    )
    return normalised.try_cast("timestamp")


def parse_clock(text: Column) -> Column:
    """Parse an ISO 8601 timestamp into a UTC TIMESTAMP_NTZ. Values without an offset are assumed to be UTC."""
    without_offset = F.when(
        text.rlike(
            rf"^{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?)?\z"
        ),
        text,
    )
    return F.coalesce(
        to_utc_ntz(parse_instant(text)), without_offset.try_cast("timestamp_ntz")
    )


def parse_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text).try_cast("date")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`. Excess decimal places are rounded half away from zero."""
    match data_type:
        case StringType():
            return text
        case TimestampType():
            return parse_instant(text)
        case TimestampNTZType():
            return parse_clock(text)
        case DateType():
            return parse_date(text)
        case _:
            return text.try_cast(data_type.simpleString())
