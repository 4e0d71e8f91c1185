"""Half-open wall-clock time ranges, used by every job to select parent rows."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add

from lakeward.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    to_instant,
    wall_time_literal,
)

ARCHIVE_AGE_DAYS = 30
RETENTION_DAYS = 90


def midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def age_cutoff(as_of: date, age_days: int) -> datetime:
    """Return the midnight cutoff before which rows are more than ``age_days`` old on ``as_of``."""
    if age_days < 0:
        raise ValueError(
            "an age can't be negative; it would reach rows that are still being written"
        )
    return midnight(as_of) - age_days * DAY


def due_date(create_time: Column, age_days: int) -> Column:
    """Return the ``as_of`` date for which :meth:`TimeRange.aged_day` contains ``create_time``."""
    return date_add(create_time.cast("date"), age_days + 1)


@dataclass(frozen=True)
class TimeRange:
    """A wall-clock time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("a range needs both a start and an end")
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "a range is given in wall time; pass the zone to the job instead"
            )
        if self.end <= self.start:
            raise ValueError(
                f"the range ends at {self.end}, which is not after its start {self.start}"
            )

    @classmethod
    def of_dates(cls, first_day: date, last_day: date) -> TimeRange:
        """Return the range of full days from ``first_day`` through ``last_day``, inclusive."""
        return cls(midnight(first_day), midnight(last_day) + DAY)

    @classmethod
    def aged_day(cls, as_of: date, age_days: int, days: int = 1) -> TimeRange:
        """Return the range of ``days`` days ending ``age_days`` before the start of ``as_of``."""
        end = age_cutoff(as_of, age_days)
        return cls(end - days * DAY, end)

    @classmethod
    def given_or_aged(
        cls, start: datetime | None, end: datetime | None, as_of: date, age_days: int
    ) -> TimeRange:
        """Return the given range, defaulting to :meth:`aged_day`. Raise ``ValueError`` if only one bound is set."""
        return (
            cls.aged_day(as_of, age_days)
            if start is None and end is None
            else cls(start, end)
        )

    @classmethod
    def older_than(cls, as_of: date, age_days: int) -> TimeRange:
        """Return the range covering all time up to the end of :meth:`aged_day`."""
        return cls(datetime.min, age_cutoff(as_of, age_days))

    @classmethod
    def closed_days(cls, date_str: str) -> TimeRange:
        """Parse ``YYYY-MM-DD`` into a range from that date through exactly 23:59:59 of the next day, inclusive."""
        if not re.fullmatch(r"\d{4}-\d\d-\d\d", date_str, re.ASCII):
            raise ValueError(f"{date_str!r} is not a date of the form YYYY-MM-DD")
        start = midnight(date.fromisoformat(date_str))
        return cls(start, start + 2 * DAY - SECOND + MICROSECOND)

    @property
    def duration(self) -> timedelta:
        return self.end - self.start

    def holds(self, column: str = "create_time") -> Column:
        """Return a predicate for wall-clock timestamps within the range. Nulls never match."""
        return (col(column) >= wall_time_literal(self.start)) & (
            col(column) < wall_time_literal(self.end)
        )

    def holds_instant(self, zone: str, column: str = "create_time") -> Column:
        """Return a predicate for instants within the range, interpreted in ``zone``. Only the bounds are converted."""
        start, end = (
            to_instant(wall_time_literal(bound), zone)
            for bound in (self.start, self.end)
        )
        return (col(column) >= start) & (col(column) < end)

    def touches_day(self, column: str) -> Column:
        """Return a predicate for dates that overlap the range."""
        return col(column).between(self.start.date(), (self.end - MICROSECOND).date())
