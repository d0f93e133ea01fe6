"""Data completeness and timeliness metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dustline.functions.devices import has_device_id
from dustline.functions.sql import any_not_null, exprs
from dustline.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    bucket_start,
    elapsed,
    gap_exceeds,
    local_date,
    to_micros,
    start_of_day,
    utc_date,
)
from dustline.operators.dedup import find_new_rows
from dustline.operators.ranks import with_streak_id
from dustline.operators.series import Series, AggregateSpec
from dustline.schema import DEFAULT_SITE, FIELDS, Site

# 2^14 registers give a standard error of 0.8 %.
_HLL_PRECISION = 14


def find_reporting_gaps(
    readings: DataFrame, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive readings of each device."""
    timestamps = readings.selectExpr("device", "ts")
    return (
        Series.over_time(timestamps)
        .with_neighbors(gap_start=("ts", -1))
        .filter(gap_exceeds("gap_start", "ts", gap_threshold))
        .selectExpr("device", "gap_start", "ts AS gap_end")
        .withColumn("gap_minutes", elapsed("gap_start", "gap_end", MINUTE))
    )


def compute_daily_completeness(
    readings: DataFrame, site: Site = DEFAULT_SITE, min_coverage: float = 0.75
) -> DataFrame:
    """Count the hours with a PM2.5 value on every local date from each device's first reading to its last."""
    # A bitmask with one bit per hour since midnight counts distinct hours without a second shuffle.
    daily_counts = (
        readings.withColumn("day", local_date("ts", site.zone))
        .withColumn("opens", start_of_day("day", site.zone))
        .withColumn("hour", elapsed("opens", "ts", HOUR))
        .groupBy("device", "day")
        .agg(
            *exprs(
                "count(*) AS readings",
                "bit_count(bit_or(IF(pm_2_5 IS NULL, 0, shiftleft(1L, int(hour))))) AS hours",
            )
        )
    )
    next_day = "lead(day) OVER (PARTITION BY device ORDER BY day)"
    return (
        daily_counts.selectExpr(
            "*", f"coalesce(date_sub({next_day}, 1), day) AS silent_until"
        )
        .selectExpr(
            "*", "explode(sequence(unix_date(day), unix_date(silent_until))) AS day_no"
        )
        .selectExpr("*", "date_from_unix_date(day_no) AS local_date")
        .withColumns(
            {
                "opens": start_of_day("local_date", site.zone),
                "closes": start_of_day("date_add(local_date, 1)", site.zone),
            }
        )
        .withColumn("hours_in_day", elapsed("opens", "closes", HOUR).cast("int"))
        .selectExpr(
            "device",
            "local_date",
            "IF(local_date = day, readings, 0) AS readings",
            "hours_in_day",
            "IF(local_date = day, hours, 0) AS hours_covered",
            f"hours_covered >= {min_coverage} * hours_in_day AS is_complete",
        )
    )


def plan_backfill(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Return half-open ranges of whole UTC dates in which a node has points missing from the stored readings."""
    expected_keys = points.filter(has_device_id() & any_not_null(FIELDS)).select(
        "device", bucket_start("ts", MILLISECOND).alias("ts")
    )
    missing_by_day = (
        find_new_rows(expected_keys.distinct(), readings)
        .groupBy("device", utc_date("ts").alias("day"))
        .agg(expr("count(*) AS missing"))
    )
    ranges = with_streak_id(missing_by_day, ["device"], "day").groupBy(
        "device", "streak"
    )
    return ranges.agg(
        start_of_day("min(day)", "UTC").alias("range_start"),
        start_of_day("date_add(max(day), 1)", "UTC").alias("range_end"),
        expr("sum(missing) AS missing_rows"),
    ).drop("streak")


def profile_late_arrivals(points: DataFrame) -> DataFrame:
    """Count redeliveries, points too late for a routine fetch, and out-of-order points per device."""
    deliveries = points.selectExpr(
        "point_id", "struct(device) AS sender", "ts", "received_at"
    )
    deduped = deliveries.groupBy(*deliveries.columns).agg(
        expr("count(*) AS deliveries")
    )
    # Break timestamp ties by arrival time, so a point is out of order only if one with a later timestamp arrived first.
    series = Series.over_time(
        deduped, ["sender"], ["ts", "received_at"], as_dense_as=deliveries
    )
    return (
        series.with_totals(
            onward={"earliest_arrival": AggregateSpec("min", "received_at")}
        )
        .selectExpr(
            "*", "sender.device", "unix_micros(received_at) - unix_micros(ts) AS delay"
        )
        .groupBy("device")
        .agg(
            *exprs(
                "count(*) AS points",
                "sum(deliveries - 1) AS redelivered",
                f"count_if(delay >= {to_micros(2 * HOUR)}) AS late_2h",
                f"count_if(delay >= {to_micros(DAY)}) AS late_1d",
                "max(delay) / 1000000 AS max_delay_seconds",
                "count_if(earliest_arrival < received_at) AS out_of_order",
            )
        )
    )


def estimate_active_devices(points: DataFrame) -> DataFrame:
    """Count rows per UTC date and estimate distinct points, daily active devices and trailing 7-day active devices."""
    # Hash the IDs first because the HLL sketch ignores empty strings.
    device_hash = "IF(device IS NULL, NULL, xxhash64(device))"
    daily_stats = points.groupBy(utc_date("ts").alias("day")).agg(
        *exprs(
            "count(*) AS row_count",
            f"hll_sketch_estimate(hll_sketch_agg(point_id, {_HLL_PRECISION})) AS distinct_points",
            f"hll_sketch_agg({device_hash}, {_HLL_PRECISION}) AS devices",
        )
    )
    return (
        daily_stats.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("date_add(day, age) AS utc_date"))
        .agg(
            *exprs(
                "max(row_count) FILTER (WHERE age = 0) AS row_count",
                "max(distinct_points) FILTER (WHERE age = 0) AS distinct_points",
                "max(hll_sketch_estimate(devices)) FILTER (WHERE age = 0) AS devices_day",
                "hll_sketch_estimate(hll_union_agg(devices)) AS devices_week",
            )
        )
        .filter("row_count IS NOT NULL")
    )
