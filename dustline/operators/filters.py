"""Time range filters. Bounds are resolved to constant timestamps to allow predicate pushdown."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import accumulate, chain, pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame

from dustline.functions.time_text import (
    DATE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    SPREADSHEET_TIMESTAMP_PATTERN,
)
from dustline.functions.times import DURATION_UNITS, MICROSECOND, to_micros
from dustline.schema import DEFAULT_SITE, Site

DEFAULT_LOOKBACK = "1d"

# Lookback format in saved requests: a number of hours or 24-hour days. The unit defaults to days.
LOOKBACK_PATTERN = r"([0-9]{1,4})([hd]?)"


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range: ``start <= ts < end``."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, start: str | datetime, end: str | datetime) -> "TimeRange":
        """Create a half-open range. Timestamps without an offset are treated as UTC."""
        span = cls(to_instant(start), to_instant(end))
        if span.start >= span.end:
            raise ValueError(f"the range must ascend, but runs from {start} to {end}")
        return span

    @classmethod
    def looking_back(
        cls,
        lookback: str | timedelta = DEFAULT_LOOKBACK,
        now: str | datetime | None = None,
    ) -> "TimeRange":
        """Create the range ``now - lookback < ts <= now``."""
        end = (datetime.now(UTC) if now is None else to_instant(now)) + MICROSECOND
        return cls(end - to_lookback(lookback), end)

    @classmethod
    def of_local_dates(
        cls, start_date: str | date, end_date: str | date, site: Site = DEFAULT_SITE
    ) -> "TimeRange":
        """Create the inclusive range from the start of ``start_date`` to the *start* of ``end_date``.

        Both bounds are local midnights. Reports use this range, so they exclude almost all of their end date.
        """
        start, end = (
            datetime.combine(to_date(day), time(), ZoneInfo(site.zone)).astimezone(UTC)
            for day in (start_date, end_date)
        )
        return cls(start, end + MICROSECOND)


def to_instant(value: str | datetime) -> datetime:
    """Convert a parameter to a UTC datetime, using the same parsing rules as timestamps in files."""
    text = value.strip(" ") if isinstance(value, str) else ""
    if re.fullmatch(ISO_TIMESTAMP_PATTERN, text):
        value = datetime.fromisoformat(text)
    elif re.fullmatch(SPREADSHEET_TIMESTAMP_PATTERN, text):
        value = datetime.strptime(text, "%m/%d/%Y %H:%M")
    elif not isinstance(value, datetime):
        raise ValueError(f"{value!r} is not a time such as 2024-10-07T00:00:00Z")
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def to_date(value: str | date) -> date:
    """Convert a parameter to a date."""
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"{value!r} is not a date written YYYY-MM-DD")
    return date.fromisoformat(value)


def to_lookback(value: str | timedelta) -> timedelta:
    """Convert a parameter such as ``30m``, ``2h``, ``2w`` or ``3`` (days) to a duration."""
    if isinstance(value, timedelta):
        return value
    match = (
        re.fullmatch(rf"([0-9]{{1,5}})({'|'.join(DURATION_UNITS)})?", value)
        if isinstance(value, str)
        else None
    )
    if not match:
        raise ValueError(f"{value!r} is not a look-back such as 30m, 2h, 1d, 2w or 3")
    return int(match[1]) * DURATION_UNITS[match[2] or "d"]


def filter_points(
    df: DataFrame, span: TimeRange | None = None, condition: str | Column | None = None
) -> DataFrame:
    """Filter rows by an optional time range and an optional condition."""
    if span is not None:
        start = to_micros(span.start)
        end = to_micros(span.end)
        df = df.filter(
            f"ts >= timestamp_micros({start}) AND ts < timestamp_micros({end})"
        )
    return df if condition is None else df.filter(condition)


def filter_time_range(
    df: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Return the rows with ``start <= ts < end``."""
    return filter_points(df, TimeRange.between(start, end))


def filter_lookback(
    df: DataFrame,
    lookback: str | timedelta = DEFAULT_LOOKBACK,
    now: str | datetime | None = None,
) -> DataFrame:
    """Return the rows in the lookback window ending at ``now``."""
    return filter_points(df, TimeRange.looking_back(lookback, now))


def filter_local_dates(
    df: DataFrame,
    start_date: str | date,
    end_date: str | date,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return the rows from 00:00 local time on ``start_date`` to 00:00 on ``end_date``, inclusive."""
    return filter_points(df, TimeRange.of_local_dates(start_date, end_date, site))


def compute_covering_ranges(
    intervals: Iterable[tuple[int, int]],
    padding: timedelta = timedelta(0),
    max_ranges: int = 32,
) -> list[tuple[int, int]]:
    """Pad the intervals and merge them into at most ``max_ranges`` closed ranges in microseconds.

    Only the widest gaps between intervals are excluded.
    """
    intervals = sorted(
        (first - to_micros(padding), last + to_micros(padding))
        for first, last in intervals
    )
    intervals = list(
        accumulate(intervals, lambda prev, curr: (curr[0], max(prev[1], curr[1])))
    )
    gaps = [
        (last, first) for (_, last), (first, _) in pairwise(intervals) if first > last
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    endpoints = (
        [intervals[0][0], *chain(*widest_gaps), intervals[-1][1]] if intervals else []
    )
    return list(zip(endpoints[::2], endpoints[1::2]))


def filter_ranges(df: DataFrame, ranges: Iterable[tuple[int, int]]) -> DataFrame:
    """Return the rows in any of the closed ranges from ``compute_covering_ranges``."""
    predicates = (
        f"ts >= timestamp_micros({first}) AND ts <= timestamp_micros({last})"
        for first, last in ranges
    )
    return df.filter(" OR ".join(predicates) or "false")


def select_pm25_values(readings: DataFrame) -> DataFrame:
    """Select ``device``, ``ts`` and ``pm_2_5`` from readings with a non-null PM2.5 value."""
    return readings.filter("pm_2_5 IS NOT NULL").selectExpr("device", "ts", "pm_2_5")
