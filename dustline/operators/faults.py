"""Sensor fault detection: validation rules, stuck values and spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dustline.functions.sql import pushdown_barrier, exprs, literal
from dustline.functions.times import HOUR, elapsed, gap_exceeds
from dustline.operators.filters import select_pm25_values
from dustline.operators.series import Series
from dustline.schema import DUST_COUNTS, DUST_MASSES, FIELDS

# Each predicate is true when its rule is violated. A comparison with null is not a violation.
POINT_VALIDATION_RULES = {
    "no_device": "device IS NULL OR device = ''",
    "no_values": f"coalesce({', '.join(FIELDS)}) IS NULL",
    "negative_dust": f"least({', '.join(DUST_COUNTS + DUST_MASSES)}) < 0",
    "humidity_range": "rh < 0 OR rh > 100",
    "temperature_range": "temp_c < -40 OR temp_c > 85",
    "size_order": "pm_1_0 > pm_2_5 OR pm_2_5 > pm_10",
}


def with_rule_violations(points: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the ``POINT_VALIDATION_RULES`` that each point violates."""
    checks = ", ".join(
        f"IF({predicate}, array({literal(name)}), array())"
        for name, predicate in POINT_VALIDATION_RULES.items()
    )
    return points.select("*", pushdown_barrier(broken_rules=expr(f"concat({checks})")))


def detect_stuck_sensor_runs(
    readings: DataFrame, min_duration: timedelta = 4 * HOUR, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find runs of identical PM2.5 values lasting at least ``min_duration``, with no gap over ``max_gap``."""
    starts_new_run = expr("pm_2_5 != previous_pm_2_5") | gap_exceeds(
        "previous_ts", "ts", max_gap
    )
    return (
        Series.over_time(select_pm25_values(readings))
        .with_run_number("run_no", starts_new_run, ["pm_2_5"])
        .groupBy("device", "run_no")
        .agg(
            *exprs(
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
                "min(pm_2_5) AS pm_2_5",
                "count(*) AS readings",
            )
        )
        .filter(elapsed("first_ts", "last_ts", min_duration) >= 1)
        .drop("run_no")
    )


def pm25_spikes(
    readings: DataFrame,
    half_window: int = 3,
    min_deviation: float = 10,
    mad_multiplier: float = 6,
) -> DataFrame:
    """Detect PM2.5 spikes with a Hampel filter.

    The window covers each reading and ``half_window`` neighbors on each side. A spike differs from
    ``local_median`` by more than ``min_deviation`` and by more than ``mad_multiplier`` times
    ``local_spread``, the median absolute deviation (MAD).
    """
    offsets = [offset for offset in range(-half_window, half_window + 1) if offset]
    neighbors = {f"near_{i}": ("pm_2_5", offset) for i, offset in enumerate(offsets)}
    window_cols = ["pm_2_5", *neighbors]
    deviations = ", ".join(f"abs({name} - local_median)" for name in window_cols)
    return (
        Series.over_time(select_pm25_values(readings))
        .with_neighbors(**neighbors)
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in neighbors))
        .selectExpr(
            "*",
            f"sort_array(array({', '.join(window_cols)}))[{half_window}] AS local_median",
        )
        .filter(f"abs(pm_2_5 - local_median) > {min_deviation}")
        .selectExpr(
            "*", f"sort_array(array({deviations}))[{half_window}] AS local_spread"
        )
        .filter(f"abs(pm_2_5 - local_median) > {mad_multiplier} * local_spread")
        .drop(*neighbors)
    )
