"""Date and time helpers.

Timestamps are timezone-naive UTC, so results never depend on the session time zone or system clock.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the local time zone offset."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def from_epoch_ms(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timezone-naive UTC timestamp."""
    return F.timestamp_add("MILLISECOND", epoch_ms, timestamp_literal(EPOCH))


def to_epoch_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to whole UTC days since 1970-01-01; earlier dates are negative."""
    return F.floor(epoch_ms / DAY_MS).cast("int")


def day_of(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(to_epoch_day(epoch_ms))


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a timezone-naive UTC datetime to epoch milliseconds."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


@dataclass(frozen=True)
class TrailingWindow:
    """A window of ``days`` days ending at ``as_of`` (timezone-naive UTC), with inclusive bounds."""

    as_of: datetime
    days: int = 30

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a UTC time without a zone")
        if self.days < 0:
            raise ValueError("days must not be negative")

    @property
    def start(self) -> datetime:
        """The inclusive start of the window."""
        return self.as_of - timedelta(days=self.days)

    @property
    def dates(self) -> list[date]:
        """The ``days + 1`` calendar dates that overlap the window, in ascending order."""
        return [
            self.start.date() + timedelta(days=offset)
            for offset in range(self.days + 1)
        ]

    def contains(self, timestamp: Column) -> Column:
        """Check whether ``timestamp`` falls within the window, comparing at full precision."""
        start = timestamp_literal(self.start)
        end = timestamp_literal(self.as_of)
        return timestamp.cast("timestamp_ntz").between(start, end)
