"""Downsampling and rollups of long time series for charting and retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustline.functions.sql import exprs
from dustline.functions.times import HOUR, bucket_index, bucket_start, to_micros
from dustline.operators.filters import select_pm25_values, to_instant
from dustline.schema import METRICS, ROLLUP_STATS_TYPE


def downsample_for_chart(
    readings: DataFrame, bucket_width: timedelta = 6 * HOUR
) -> DataFrame:
    """Keep the first, last, minimum and maximum PM2.5 reading per device and bucket (M4 downsampling).

    A line through these covers the same pixels as the full series if a bucket is one pixel wide.
    """
    selectors = {
        "first": "min_by(reading, ts)",
        "last": "max_by(reading, ts)",
        "min": "min_by(reading, struct(pm_2_5, ts))",
        "max": "min_by(reading, struct(-pm_2_5, ts))",
    }
    return (
        select_pm25_values(readings)
        .selectExpr("*", "struct(ts, pm_2_5) AS reading")
        .groupBy(bucket_index("ts", bucket_width), "device")
        .agg(*exprs(*(f"{expr} AS at_{name}" for name, expr in selectors.items())))
        .selectExpr(
            "*",
            f"inline(array_distinct(array({', '.join(f'at_{name}' for name in selectors)})))",
        )
        .selectExpr(
            "device",
            "ts",
            "pm_2_5",
            *(f"ts = at_{name}.ts AS is_{name}" for name in selectors),
        )
    )


def roll_up_old_readings(readings: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Replace stored readings before ``cutoff`` with hourly means, leaving the rest unchanged.

    Hourly rows have the origin ``hourly`` and keep their counts in ``pooled``, so they can be rolled up again.
    """
    cutoff_micros = to_micros(to_instant(cutoff))
    if cutoff_micros % to_micros(HOUR):
        raise ValueError(f"the cutoff must be on a full UTC hour, not {cutoff}")
    # Pass a single value through unchanged to avoid floating-point drift and keep the rollup idempotent.
    mean_exprs = (
        f"IF(count({m}) = 1, max({m}), try_divide(sum({m} * {m}_count), sum({m}_count))) AS {m}"
        for m in METRICS
    )
    count_exprs = ", ".join(f"sum({name}_count)" for name in METRICS)
    stats_expr = f"CAST(struct(sum(readings), {count_exprs}, max(pm_2_5_max)) AS {ROLLUP_STATS_TYPE}) AS pooled"
    is_before_cutoff = F.expr(f"ts < timestamp_micros({cutoff_micros})")
    hourly_rollups = (
        with_rollup_stats(readings.filter(is_before_cutoff))
        .groupBy("device", bucket_start("ts", HOUR).alias("ts"))
        .agg(*exprs(*mean_exprs, stats_expr, "'hourly' AS origin"))
    )
    return readings.filter(~is_before_cutoff).unionByName(
        hourly_rollups, allowMissingColumns=True
    )


def with_rollup_stats(readings: DataFrame) -> DataFrame:
    """Add each stored row's ``grain``, plus the counts and maximum PM2.5 of its underlying raw readings."""
    return readings.selectExpr(
        "*",
        "IF(pooled IS NULL, 'raw', 'hour') AS grain",
        "coalesce(pooled.readings, 1) AS readings",
        *(
            f"coalesce(pooled.{name}_count, int(isnotnull({name}))) AS {name}_count"
            for name in METRICS
        ),
        "coalesce(pooled.pm_2_5_max, pm_2_5) AS pm_2_5_max",
    )
