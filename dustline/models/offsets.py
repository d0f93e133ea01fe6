"""Each room's PM2.5 offset from the fleet, controlling for the hours in which it was measured.

This is a two-way fixed effects model: hourly mean = hour effect + device offset. Given the hour
effects, an offset is the device's mean residual, so the least-squares problem reduces to the hour
effects alone. It has one unknown per calendar hour regardless of fleet size, and is solved by
conjugate gradients with one Spark pass per iteration.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pandas_udf

from dustline.functions.devices import is_indoor
from dustline.functions.sql import exprs
from dustline.functions.times import HOUR, bucket_index
from dustline.operators.buckets import compute_hourly_pm25
from dustline.schema import DEFAULT_SITE, Site
from dustline.session import checkpoint_dataframe

# Exact arithmetic needs at most one iteration per unknown; allow more for rounding error.
_STEPS_PER_UNKNOWN = 20


def fit_device_offsets(
    readings: DataFrame, site: Site = DEFAULT_SITE, tolerance: float = 0.005
) -> DataFrame:
    """Fit each indoor device's ``pm_offset``, centered to a mean of 0.

    No device's mean residual exceeds ``tolerance``. Raises ``ArithmeticError`` if rounding prevents convergence.
    """
    devices = checkpoint_dataframe(
        compute_hourly_pm25(readings.where(is_indoor(site)))
        .withColumn("hour", bucket_index("ts", HOUR))
        .groupBy("device")
        .agg(
            *exprs("collect_list((hour, pm_2_5)) AS series", "avg(pm_2_5) AS raw_mean")
        )
    )
    hourly_stats = (
        devices.selectExpr("raw_mean", "inline(series)")
        .groupBy("hour")
        .agg(*exprs("count(*) AS devices", "sum(pm_2_5 - raw_mean) AS excess"))
        .toArrow()
        .sort_by("hour")
    )
    hours, device_counts, excess = (
        column.to_numpy() for column in hourly_stats.columns
    )
    hour_effects = _conjugate_gradients(
        lambda x: _excess_per_hour(devices, hours, x), excess, device_counts, tolerance
    )

    @pandas_udf("double")
    def mean_hour_effect_udf(hour_arrays: pd.Series) -> pd.Series:
        return hour_arrays.map(
            lambda device_hours: hour_effects[
                np.searchsorted(hours, device_hours)
            ].mean()
        )

    offsets = checkpoint_dataframe(
        devices.select(
            *exprs("device", "bigint(size(series)) AS hour_count", "raw_mean"),
            (col("raw_mean") - mean_hour_effect_udf("series.hour")).alias("pm_offset"),
        )
    )
    mean_offset = offsets.selectExpr("avg(pm_offset)").scalar()
    return offsets.withColumn("pm_offset", col("pm_offset") - mean_offset)


def _excess_per_hour(
    devices: DataFrame, hours: np.ndarray, hour_effects: np.ndarray
) -> np.ndarray:
    """For each hour, sum over its devices the hour effect minus the device's mean hour effect."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(hours))
        for batch in batches:
            hour_indices = np.searchsorted(hours, batch["hours"].flatten().to_numpy())
            counts = batch["hours"].value_lengths().to_numpy()
            device_indices = np.repeat(np.arange(len(counts)), counts)
            device_means = (
                np.bincount(device_indices, hour_effects[hour_indices]) / counts
            )
            totals += np.bincount(
                hour_indices,
                hour_effects[hour_indices] - device_means[device_indices],
                len(hours),
            )
        yield pa.record_batch({"hour": hours, "excess": totals})

    partials = devices.selectExpr("series.hour AS hours").mapInArrow(
        compute_partial_sums, "hour bigint, excess double"
    )
    totals = partials.groupBy("hour").agg(expr("sum(excess) AS excess")).toArrow()
    return totals.sort_by("hour")["excess"].to_numpy()


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    scale: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, preconditioned by ``scale``, until every scaled residual is within ``tolerance``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / scale
    for _ in range(_STEPS_PER_UNKNOWN * len(rhs) + 1):
        if not np.any(np.abs(residual) > tolerance * scale):
            return solution
        product = matvec(direction)
        residual_sq_norm = residual @ (residual / scale)
        step = residual_sq_norm / (direction @ product)
        if not np.isfinite(step):
            break
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / scale
            + direction * (residual @ (residual / scale)) / residual_sq_norm
        )
    raise ArithmeticError(f"the device offsets cannot be fitted to within {tolerance}")
