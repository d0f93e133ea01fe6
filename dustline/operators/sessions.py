"""Sessionization: find periods of continuous reporting by progressively merging intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence, timestamp_micros

from dustline.functions.sql import exprs
from dustline.functions.times import (
    DAY,
    HOUR,
    bucket_index,
    bucket_start,
    gap_exceeds,
    to_micros,
)


def sessionize_by_day(points: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Group points into sessions per device and UTC ``day``, splitting on gaps longer than ``max_gap``.

    Points in the same ``max_gap``-wide bucket always share a session, so they are pre-aggregated before
    the shuffle. The window processes one row per bucket, however often the device reports.
    """
    intervals = points.groupBy(
        "device", bucket_start("ts", DAY).alias("day"), bucket_index("ts", max_gap)
    ).agg(*exprs("min(ts) AS first_ts", "max(ts) AS last_ts", "count(*) AS points"))
    return merge_sessions(intervals, ["device", "day"], max_gap)


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart. A key's intervals must not overlap."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY first_ts)"
    return (
        intervals.withColumn(
            "opens", gap_exceeds(f"lag(last_ts) {window}", "first_ts", max_gap)
        )
        .selectExpr("*", f"count_if(opens) {window} AS session_no")
        .groupBy(*keys, "session_no")
        .agg(
            *exprs(
                "min(first_ts) AS first_ts",
                "max(last_ts) AS last_ts",
                "sum(points) AS points",
            )
        )
        .drop("session_no")
    )


def by_day(intervals: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
    """Explode each interval into one row per UTC ``day`` that it overlaps when padded by ``margin``."""
    first_day = bucket_index(
        f"timestamp_micros(unix_micros(first_ts) - {to_micros(margin)})", DAY
    )
    last_day = bucket_index(
        f"timestamp_micros(unix_micros(last_ts) + {to_micros(margin)})", DAY
    )
    exploded = intervals.withColumn("day", explode(sequence(first_day, last_day)))
    return exploded.withColumn("day", timestamp_micros(col("day") * to_micros(DAY)))


def filter_nearby_intervals(
    intervals: DataFrame, other_intervals: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Keep intervals that overlap or are within ``max_gap`` of any of the same device's ``other_intervals``."""
    is_before = gap_exceeds("own.last_ts", "other.first_ts", max_gap)
    is_after = gap_exceeds("other.last_ts", "own.first_ts", max_gap)
    is_near = (
        expr("own.device = other.device AND own.day = other.day")
        & ~is_before
        & ~is_after
    )
    matches = (
        by_day(intervals)
        .alias("own")
        .join(by_day(other_intervals, max_gap).alias("other"), is_near, "left_semi")
    )
    return matches.drop("day").distinct()
