"""PM2.5 trend analysis: exponential smoothing, level shift detection and clearance rates."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, pandas_udf

from dustline.functions.air import MODERATE_LIMIT
from dustline.functions.devices import is_indoor
from dustline.functions.sql import exprs
from dustline.functions.times import DAY, HOUR, bucket_index, gap_exceeds, to_micros
from dustline.operators.buckets import compute_daily_pm25
from dustline.operators.filters import select_pm25_values
from dustline.operators.ranks import compute_exact_percentiles
from dustline.operators.series import Series
from dustline.schema import DEFAULT_SITE, Site

# With a one-hour half-life, a weight underflows to zero in double precision after this many days.
_DECAY_HORIZON_DAYS = 45
_TIE_TOLERANCE = 1e-12


def smooth_pm25(readings: DataFrame) -> DataFrame:
    """Apply exponential smoothing with a one-hour half-life to each irregular PM2.5 series.

    The recurrence unrolls to a sum in which each value is weighted by its smoothing factor and
    then halves every hour. Terms are scaled to the end of their UTC day, which avoids overflow
    in the powers of two and reduces the computation to a cumulative sum within each day.
    """
    hour_micros = to_micros(HOUR)
    day_micros = to_micros(DAY)
    scaled = select_pm25_values(readings).selectExpr(
        "*",
        f"pow(2, (pmod(unix_micros(ts), {day_micros}) - {day_micros}) / {hour_micros}) AS scale",
    )
    decay_factor = f"coalesce(pow(0.5, (unix_micros(ts) - unix_micros(previous_ts)) / {hour_micros}), 0)"
    term = expr(f"(1 - {decay_factor}) * pm_2_5 * scale")
    summed = Series.over_time(scaled).with_step_sum(
        "total", term, ["ts"], _cumulative_sum_with_decay
    )
    return summed.selectExpr("device", "ts", "pm_2_5", "total / scale AS pm_smooth")


def _cumulative_sum_with_decay(edges: DataFrame) -> DataFrame:
    day_window = "PARTITION BY device, day ORDER BY ts"
    lookback_window = f"PARTITION BY device ORDER BY day RANGE BETWEEN {_DECAY_HORIZON_DAYS} PRECEDING AND 1 PRECEDING"
    add_decayed_total = (
        "(total, other) -> total + other.today * pow(0.5, 24 * (day - other.day))"
    )
    return (
        edges.withColumn("day", bucket_index("ts", DAY))
        .selectExpr(
            "*",
            f"sum(amount) OVER ({day_window} ROWS UNBOUNDED PRECEDING) AS today",
            f"lead(1) OVER ({day_window}) IS NULL AS ends_day",
        )
        .selectExpr(
            "*",
            f"collect_list(IF(ends_day, (day, today), NULL)) OVER ({lookback_window}) AS earlier",
        )
        .selectExpr(
            "*", f"aggregate(earlier, 0D, {add_decayed_total}) + today AS carried"
        )
    )


def detect_level_shifts(
    readings: DataFrame,
    site: Site = DEFAULT_SITE,
    min_shift: float = 10,
    min_days: int = 3,
) -> DataFrame:
    """Split each room's daily PM2.5 into periods with distinct levels using binary segmentation.

    Only daily means are collected, so task memory per device is bounded by the number of days.
    """

    @pandas_udf("array<array<int>>")
    def find_segments(levels: pd.Series) -> pd.Series:
        return levels.map(
            lambda values: list(_split_at_change_points(values, min_shift, min_days))
        )

    return (
        compute_daily_pm25(readings.where(is_indoor(site)), site)
        .groupBy("device")
        .agg(expr("sort_array(collect_list((local_date, pm_2_5))) AS days"))
        .withColumn("period", explode(find_segments("days.pm_2_5")))
        .selectExpr(
            "device", "slice(days, period[0] + 1, period[1] - period[0]) AS days"
        )
        .selectExpr(
            "device",
            "days[0].local_date AS first_date",
            "element_at(days, -1).local_date AS last_date",
            "bigint(size(days)) AS day_count",
            "aggregate(days.pm_2_5, 0D, (total, level) -> total + level) / size(days) AS pm_level",
        )
    )


def _split_at_change_points(
    levels: np.ndarray, min_shift: float, min_days: int
) -> Iterator[list[int]]:
    """Yield half-open index ranges, splitting where the mean shifts by at least ``min_shift``."""
    pending = [(0, len(levels))]
    while pending:
        start, stop = pending.pop()
        size = stop - start
        if size >= 2 * min_days:
            left_sizes = np.arange(min_days, size - min_days + 1)
            prefix_sums = np.cumsum(levels[start:stop])
            suffix_sums = np.cumsum(levels[start:stop][::-1])
            shifts = np.abs(
                prefix_sums[left_sizes - 1] / left_sizes
                - suffix_sums[size - left_sizes - 1] / (size - left_sizes)
            )
            # A higher gain means the split removes more squared error.
            gains = shifts * np.sqrt(left_sizes * (size - left_sizes))
            best_index = int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE)))
            if shifts[best_index] >= min_shift:
                change_point = start + int(left_sizes[best_index])
                pending += [(change_point, stop), (start, change_point)]
                continue
        yield [start, stop]


def estimate_clearance_rates(
    readings: DataFrame,
    site: Site = DEFAULT_SITE,
    min_peak: float = MODERATE_LIMIT,
    min_readings: int = 4,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Estimate each room's median exponential PM2.5 decay rate after a peak."""
    positive_readings = select_pm25_values(readings.where(is_indoor(site))).where(
        "pm_2_5 > 0"
    )
    starts_new_run = expr("pm_2_5 >= previous_pm_2_5") | gap_exceeds(
        "previous_ts", "ts", max_gap
    )
    decays = (
        Series.over_time(positive_readings)
        .with_run_number("run_no", starts_new_run, ["pm_2_5"])
        .groupBy("device", "run_no")
        .agg(
            *exprs(
                f"count(*) >= {min_readings} AND max(pm_2_5) > {min_peak} AS counts",
                f"-regr_slope(ln(pm_2_5), unix_micros(ts)) * {to_micros(HOUR)} AS rate",
            )
        )
        .where("counts")
    )
    return compute_exact_percentiles(
        decays, ["device"], "rate", {"rate_per_hour": 0.5}
    ).selectExpr(
        "device",
        "size AS decays",
        "rate_per_hour",
        "try_divide(60 * ln(2), rate_per_hour) AS half_life_minutes",
    )
