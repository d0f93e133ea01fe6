"""Time bucketing and local date and time conversions.

Spark's built-in ``to_date``, ``hour`` and day intervals depend on the session time zone. These
functions use epoch arithmetic instead, so results are the same in every environment.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dustline.functions.sql import exprs, literal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
LONGEST_DAY = timedelta(hours=25)
DURATION_UNITS = {
    "ms": MILLISECOND,
    "s": timedelta(seconds=1),
    "m": MINUTE,
    "h": HOUR,
    "d": DAY,
    "w": 7 * DAY,
}


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def bucket_index(ts: str, width: timedelta) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of ``width`` from the epoch."""
    width_micros = to_micros(width)
    return expr(
        f"(unix_micros({ts}) - pmod(unix_micros({ts}), {width_micros})) DIV {width_micros}"
    )


def bucket_start(ts: str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bucket."""
    return expr(
        f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(width)}))"
    )


def elapsed(start: str, end: str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, including the fractional part."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {to_micros(unit)}")


def gap_exceeds(start: str, end: str, threshold: timedelta) -> Column:
    """Return true if ``end`` is strictly more than ``threshold`` after ``start``."""
    return expr(f"unix_micros({end}) - unix_micros({start}) > {to_micros(threshold)}")


def time_range_aggregates() -> list[Column]:
    """Build aggregates for the earliest and latest ``ts``, aliased ``first_micros`` and ``last_micros``."""
    return exprs(
        "unix_micros(min(ts)) AS first_micros", "unix_micros(max(ts)) AS last_micros"
    )


def _local_timestamp_sql(ts: str, zone: str) -> str:
    return f"from_utc_timestamp({ts}, {literal(zone)})"


def utc_date(ts: str) -> Column:
    """Return the timestamp's date in UTC."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))")


def local_date(ts: str, zone: str) -> Column:
    """Return the timestamp's date in ``zone``."""
    return utc_date(_local_timestamp_sql(ts, zone))


def local_hour(ts: str, zone: str) -> Column:
    """Return the timestamp's hour of day in ``zone``, from 0 to 23."""
    return expr(
        f"int(pmod(unix_seconds({_local_timestamp_sql(ts, zone)}), 86400) DIV 3600)"
    )


def local_time(ts: str, zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    local_micros = f"unix_micros({_local_timestamp_sql(ts, zone)})"
    return expr(
        f"timestampadd(MICROSECOND, {local_micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def start_of_day(date: str, zone: str) -> Column:
    """Return the timestamp at which the date starts in ``zone``."""
    wall_clock = f"timestamp_seconds(unix_date({date}) * 86400L)"
    return expr(f"to_utc_timestamp({wall_clock}, {literal(zone)})")
