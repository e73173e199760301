"""Constants and types describing the observations and their source, shared by all jobs."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import date, timedelta

# Sentinel sent by a gauge with no measurement. It is valid and is stored like any other value.
MISSING_VALUE = 99999

# Minimum and maximum values expected from a working gauge.
PLAUSIBLE_RANGE = (0, 400)

# API pagination: maximum records per page, with 1-based offsets.
PAGE_SIZE = 1000
FIRST_OFFSET = 1

# HTTP status codes: the lowest error code, and the transient errors that can be retried.
FIRST_ERROR_STATUS = 400
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

# Maintenance defaults: target file size for compaction and number of versions to retain.
TARGET_FILE_BYTES = 128 * 1024 * 1024
RETAINED_VERSIONS = 3

# State table key for the per-station metrics job.
METRICS_JOB = "station_missing"


@dataclass(frozen=True)
class DayWindow:
    """A range of whole UTC days from ``start`` to ``end``, inclusive.

    Datetimes are rejected because loads overwrite whole days, so a window covering part of a day
    would delete the rest of that day's data.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if type(self.start) is not date or type(self.end) is not date:
            raise TypeError("a window is made of whole days")
        if self.end < self.start:
            raise ValueError(
                f"window ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    def days(self) -> list[date]:
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def chunks(self, chunk_days: int) -> list[DayWindow]:
        """Split into consecutive windows of ``chunk_days`` days; the last may be shorter."""
        if chunk_days < 1:
            raise ValueError("a chunk holds at least one day")
        return [
            DayWindow(
                chunk_start, min(chunk_start + timedelta(chunk_days - 1), self.end)
            )
            for chunk_start in self.days()[::chunk_days]
        ]


DEFAULT_WINDOW = DayWindow(date(2010, 5, 1), date(2010, 5, 31))


def current_time_ms() -> int:
    """Return the current time in epoch milliseconds, for passing to jobs as an argument."""
    return time.time_ns() // 1_000_000
