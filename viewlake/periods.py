"""Wall-clock time ranges used as report parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlake.functions.times import calendar_day, timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A timezone-naive interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts: {self.start} to {self.end}"
            )

    @classmethod
    def month(cls, day: date) -> Period:
        """Return the calendar month that contains `day`."""
        start = datetime(day.year, day.month, 1)
        return cls(start, (start + timedelta(days=31)).replace(day=1))

    @classmethod
    def days(cls, first_day: date, last_day: date) -> Period:
        """Return the period covering the full days from `first_day` through `last_day`."""
        return cls(
            datetime.combine(first_day, time.min), datetime.combine(last_day, time.max)
        )

    @classmethod
    def before(cls, end: datetime) -> Period:
        """Return the period covering all time before `end`."""
        return cls(datetime.min, end)

    @property
    def first_day(self) -> date:
        """The first date in the period."""
        return self.start.date()

    @property
    def last_day(self) -> date:
        """The last date in the period (inclusive)."""
        return (self.end - timedelta(microseconds=1)).date()

    @property
    def length(self) -> timedelta:
        """The duration of the period."""
        return self.end - self.start

    def last_days(self, num_days: int) -> Period:
        """Return the trailing `num_days` days up to `end`, which may begin before `start`."""
        return Period(self.end - timedelta(days=num_days), self.end)

    def holds_day(self, date_col: str) -> Column:
        """Build a predicate that checks whether the day in `date_col` overlaps the period."""
        return F.col(date_col).between(
            calendar_day(self.first_day), calendar_day(self.last_day)
        )

    def holds(self, timestamp_col: str) -> Column:
        """Build a predicate that checks whether `timestamp_col` falls within the period."""
        return (F.col(timestamp_col) >= timestamp_ntz_literal(self.start)) & (
            F.col(timestamp_col) < timestamp_ntz_literal(self.end)
        )
