"""Parse the string timestamps of viewing sessions into typed time columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.functions.measures import nan_to_null
from viewlake.functions.times import seconds_between, parse_timestamp_ntz
from viewlake.operators.columns import computed_once
from viewlake.periods import Period

TIME_COLUMNS = ("start_ts", "end_ts", "duration_s", "start_date")


def with_times(sessions: DataFrame) -> DataFrame:
    """Add the `TIME_COLUMNS`. Invalid timestamps yield nulls, and durations may be negative."""
    parsed = sessions.withColumns(
        {
            "start_ts": parse_timestamp_ntz("start_at"),
            "end_ts": parse_timestamp_ntz("end_at"),
        }
    )
    return parsed.withColumns(
        {
            "duration_s": seconds_between(F.col("start_ts"), F.col("end_ts")),
            "start_date": F.col("start_ts").cast("date"),
        }
    )


def parse_sessions(sessions: DataFrame, *columns: str) -> DataFrame:
    """Select raw and time columns, nulling NaN sizes and parsing each timestamp at most once."""
    cleaned = sessions.withColumn("size_mb", nan_to_null("size_mb"))
    time_cols = [name for name in columns if name in TIME_COLUMNS]
    if not time_cols:
        return cleaned.select(*columns)
    return computed_once(with_times(cleaned).select(*columns), time_cols)


def may_start_in(period: Period) -> Column:
    """Build a pushdown predicate on the raw `start_at` that keeps every session starting in `period`.

    Valid dates sort lexicographically, so the scan can skip files and row groups before parsing.
    """
    last_day = period.last_day
    upper_bound = f"{last_day.year:04d}-{last_day.month:02d}-{last_day.day + 1:02d}"
    return (F.col("start_at") >= period.first_day.isoformat()) & (
        F.col("start_at") < upper_bound
    )
