"""Attribute readings to the place where they were taken, across device moves and hardware swaps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from dustline.functions.sql import exprs
from dustline.functions.times import MILLISECOND, bucket_start
from dustline.operators.reports import with_heat_index, with_pm25_category
from dustline.operators.series import Series, AggregateSpec


def with_place(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``place``: the device's latest display name as of each reading, or null if there is none.

    Point timestamps are truncated to the millisecond to match the readings derived from them.
    Points and readings are then unioned, and the display name is forward-filled in timestamp order.
    """
    named_points = points.filter("device IS NOT NULL AND display_name IS NOT NULL")
    name_history = named_points.groupBy(
        "device", bucket_start("ts", MILLISECOND).alias("ts")
    ).agg(expr("max(struct(ts, point_id, display_name)) AS sighting"))
    timeline = readings.unionByName(name_history, allowMissingColumns=True).withColumn(
        "is_reading", isnull("sighting")
    )
    density_proxy = readings.select("device", "ts").union(
        named_points.select("device", "ts")
    )
    series = Series.over_time(
        timeline, order=["ts", "is_reading"], as_dense_as=density_proxy
    )
    filled = series.with_totals(
        before={"latest": AggregateSpec("max", "sighting")}
    ).filter("is_reading")
    return filled.select(*readings.columns, col("latest.display_name").alias("place"))


def summarize_by_place(readings: DataFrame) -> DataFrame:
    """Compute device and reading counts, time range and air statistics per place, weighting readings equally."""
    aggregates = exprs(
        "count(DISTINCT device) AS devices",
        "count(*) AS readings",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "avg(pm_2_5) AS pm_2_5_mean",
        "max(pm_2_5) AS pm_2_5_max",
        *(f"avg({name}) AS {name}_mean" for name in ("temp_f", "rh", "heat_index")),
    )
    return with_pm25_category(
        with_heat_index(readings).groupBy("place").agg(*aggregates), "pm_2_5_mean"
    ).drop("color")
