"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    pmod,
    regexp_extract,
    rint,
    timestamp_micros,
    trunc,
    unix_seconds,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# An ISO date with an optional time of day (captured) and an optional UTC offset (ignored).
_ISO_TIME = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?\z"
)
_ISO_PADDING = "0000-00-00T00:00:00"

# The supported timestamp range (years 1 to 9999), in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def epoch_hour(instant: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(instant) / 3_600)


def epoch_day(instant: Column | str) -> Column:
    """Convert a timestamp to days since the Unix epoch, rounded down."""
    return floor(unix_seconds(instant) / 86_400).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(instant))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(epoch_hour(instant), 24).cast("int")


def clock_time(text: Column) -> Column:
    """Parse an ISO date or datetime as UTC, ignoring any offset. Returns null if invalid."""
    naive_datetime = regexp_extract(text, _ISO_TIME, 1)
    return concat(overlay(lit(_ISO_PADDING), naive_datetime, 1), lit("Z")).try_cast(
        "timestamp"
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert possibly fractional epoch milliseconds to a timestamp. Returns null if out of range."""
    whole_millis = floor(millis)
    micros = whole_millis * 1000 + rint((millis - whole_millis) * 1000).cast("bigint")
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp_micros(micros))
