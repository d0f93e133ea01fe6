"""Aggregations by series and time bucket."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from dustline.functions.sql import any_not_null, exprs, mean_aggregates, quoted
from dustline.functions.times import HOUR, MILLISECOND, bucket_start, local_date
from dustline.operators.filters import select_pm25_values
from dustline.operators.joins import disable_broadcast
from dustline.operators.ranks import compute_exact_percentiles
from dustline.schema import DEFAULT_SITE, FIELDS, Site


def aggregate_by_bucket(
    points: DataFrame,
    aggregates: Mapping[str, str | Column],
    interval: timedelta | None = MILLISECOND,
    tags: Sequence[str] = ("device",),
) -> DataFrame:
    """Compute named aggregates per tag set and time bucket, or per tag set only if ``interval`` is None.

    ``ts`` is the start of the bucket. Rows whose aggregates are all null are dropped.
    """
    bucket_columns = (
        [] if interval is None else [bucket_start("ts", interval).alias("ts")]
    )
    agg_columns = (
        (
            F.expr(f"{expr} AS {quoted(alias)}")
            if isinstance(expr, str)
            else expr.alias(alias)
        )
        for alias, expr in aggregates.items()
    )
    return (
        points.groupBy(*map(quoted, tags), *bucket_columns)
        .agg(*agg_columns)
        .filter(any_not_null(aggregates))
    )


def average_by_bucket(
    points: DataFrame,
    fields: Sequence[str] = FIELDS,
    interval: timedelta | None = MILLISECOND,
    tags: Sequence[str] = ("device",),
) -> DataFrame:
    """Average each field per tag set and time bucket, keeping the field names."""
    return aggregate_by_bucket(
        points, {name: f"avg({quoted(name)})" for name in fields}, interval, tags
    )


def compute_field_means(
    points: DataFrame, fields: Sequence[str] = FIELDS, tags: Sequence[str] = ("device",)
) -> DataFrame:
    """Compute the point count and field means per tag set, dropping tag sets whose fields are all null."""
    aggregated = points.groupBy(*tags).agg(
        F.expr("count(*) AS points"), *mean_aggregates(fields)
    )
    return aggregated.filter(any_not_null(fields))


def compute_hourly_pm25(readings: DataFrame) -> DataFrame:
    """Compute mean ``pm_2_5`` per device and UTC hour with data; ``ts`` is the start of the hour."""
    hour = bucket_start("ts", HOUR).alias("ts")
    return (
        select_pm25_values(readings)
        .groupBy("device", hour)
        .agg(*mean_aggregates(["pm_2_5"]))
    )


def compute_daily_pm25(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute mean ``pm_2_5`` and ``value_count`` per device and ``local_date`` with data."""
    day = local_date("ts", site.zone).alias("local_date")
    per_day = select_pm25_values(readings).groupBy("device", day)
    return per_day.agg(*mean_aggregates(["pm_2_5"]), F.expr("count(*) AS value_count"))


def compute_pm25_statistics(points: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Compute the count, mean, min, max, median, standard deviation, first and last PM2.5 per device and bucket.

    The median is computed over value ranges because Spark's built-in median holds a whole bucket in one task.
    """
    bucket = struct("device", bucket_start("ts", interval).alias("ts"))
    values = points.filter("pm_2_5 IS NOT NULL").withColumn("bucket", bucket)
    sort_key = "struct(ts, point_id, pm_2_5)"
    statistics = values.groupBy("bucket").agg(
        *exprs(
            "count(*) AS value_count",
            "avg(pm_2_5) AS pm_mean",
            "min(pm_2_5) AS pm_min",
            "max(pm_2_5) AS pm_max",
            "stddev_samp(pm_2_5) AS pm_stddev",
            f"min({sort_key}).pm_2_5 AS pm_first",
            f"max({sort_key}).pm_2_5 AS pm_last",
        )
    )
    medians = compute_exact_percentiles(
        values, ["bucket"], "pm_2_5", {"pm_median": 0.5}
    )
    stat_names = ("mean", "min", "max", "median", "stddev", "first", "last")
    joined = statistics.join(disable_broadcast(medians), "bucket")
    return joined.select(
        "bucket.*", "value_count", *(f"pm_{name}" for name in stat_names)
    )
