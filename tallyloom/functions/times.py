"""UTC date and timestamp arithmetic.

`instant` denotes a TIMESTAMP and `clock` a TIMESTAMP_NTZ in UTC. Spark's casts between the two depend on the
session time zone, as do `date_trunc` and `timestampdiff`, so these functions use epoch offsets instead.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Start hour of the daily run, in UTC.
RUN_HOUR = 6

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Epoch millisecond bounds for the years 1 to 9999.
_VALID_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def micros_to_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def clock_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC TIMESTAMP_NTZ, returning null outside the years 1 to 9999."""
    return F.when(
        millis.between(*_VALID_EPOCH_MILLIS_RANGE),
        micros_to_ntz(millis * MICROS_PER_MILLI),
    )


def ntz_to_micros(clock: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch microseconds."""
    return F.call_function(
        "div", clock - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return micros_to_ntz(F.unix_micros(instant))


def to_utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a TIMESTAMP."""
    return to_utc_ntz(instant).cast("date")


def make_utc_timestamp(date_col: Column, hour: int) -> Column:
    """Build a TIMESTAMP from a UTC date and hour."""
    return F.timestamp_micros(
        (F.unix_date(date_col).cast("long") * 24 + hour) * MICROS_PER_HOUR
    )


def floor_to_units(micros: Column, unit_micros: int) -> Column:
    """Divide a duration in microseconds by `unit_micros`, rounding towards negative infinity."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(unit_micros)), F.lit(unit_micros)
    )


def units_between(start_col: str, end_col: str, unit_micros: int) -> Column:
    """Return the time between two TIMESTAMP_NTZ columns, floored to whole units of `unit_micros` microseconds."""
    return floor_to_units(
        ntz_to_micros(F.col(end_col)) - ntz_to_micros(F.col(start_col)), unit_micros
    )


def hour_start(clock: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return micros_to_ntz(
        floor_to_units(ntz_to_micros(clock), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def get_run_start_time(run_date: date) -> datetime:
    """Return the UTC start time of the daily run for `run_date`."""
    return datetime.combine(run_date, time(RUN_HOUR), UTC)


def first_visible_run_date(instant: Column | str, min_date: date) -> Column:
    """Return the date of the first daily run that starts at or after `instant`, no earlier than `min_date`."""
    previous_run_date = micros_to_ntz(
        F.unix_micros(instant) - (RUN_HOUR * MICROS_PER_HOUR + 1)
    ).cast("date")
    return F.greatest(F.date_add(previous_run_date, 1), F.lit(min_date))
