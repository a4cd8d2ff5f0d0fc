"""Wall-clock time helpers, independent of the session time zone and daylight saving time."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
EPOCH = datetime(1970, 1, 1)


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Parse characters 1-10 as `yyyy-MM-dd` and 12-19 as `HH:mm:ss`, returning null if invalid.

    Separators, fractional seconds and offsets vary in the feeds and are not meaningful. Spark's
    cast validates the digits and the calendar date, but also accepts year 0 and padded or
    shortened formats. These are rejected by checking the year and the positions of the first
    dash, last colon and last digit, which is much cheaper than a regular expression.
    """
    date_bytes = F.substring(text, 1, 10).cast("binary")
    time_bytes = F.substring(text, 12, 8).cast("binary")
    is_well_formed = (
        (date_bytes >= F.lit(b"0001"))
        & (F.substring(date_bytes, 5, 1) == F.lit(b"-"))
        & (F.substring(time_bytes, 6, 1) == F.lit(b":"))
        & F.substring(time_bytes, 8, 1).between(F.lit(b"0"), F.lit(b"9"))
    )
    separator = F.when(is_well_formed, F.lit(b" "))
    return (
        F.concat(date_bytes, separator, time_bytes)
        .cast("string")
        .try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_day(value: date) -> Column:
    """Build a date literal. Unlike `lit`, this supports years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load times are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from `start` to `end`. Unlike intervals, these sum without overflow."""
    return (end - start).cast("bigint")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return timestamp + F.expr("INTERVAL 1 SECOND") * seconds


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal(EPOCH), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return add_seconds(
        timestamp_ntz_literal(EPOCH),
        F.floor(epoch_seconds(timestamp) / HOUR_S) * HOUR_S,
    )
