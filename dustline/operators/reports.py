"""Per-device reports: summaries, daily means, profiles and indoor/outdoor comparisons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, when

from dustline.functions.air import (
    celsius_to_fahrenheit,
    heat_index,
    pm25_category,
    pm25_color,
    pm25_label,
)
from dustline.functions.devices import is_indoor, is_outdoor
from dustline.functions.numbers import finite_or_null
from dustline.functions.sql import exprs, literal, mean_aggregates, quoted
from dustline.functions.times import local_date, local_hour
from dustline.operators.filters import filter_local_dates
from dustline.operators.ranks import with_global_row_number
from dustline.schema import DEFAULT_SITE, METRIC_NAMES, Site

# Maps user-facing metric names to column names.
METRIC_COLUMNS = {
    **{name: column for column, name in METRIC_NAMES.items()},
    "heat_index": "heat_index",
}
REPORT_METRICS = ("pm.2.5", "tempF", "rh", "aqi", "heat_index")
REPORT_COLUMNS = tuple(METRIC_COLUMNS[name] for name in REPORT_METRICS)

_UNITS = {
    "pm_2_5_mean": " µg/m³",
    "pm_2_5_max": " µg/m³",
    "pm_2_5_min": " µg/m³",
    "temp_f_mean": " °F",
    "rh_mean": " %",
    "aqi_mean": "",
    "heat_index_mean": " °F",
}
_STATISTICS = (
    "pm_2_5_mean",
    "pm_2_5_max",
    "pm_2_5_min",
    "peak_hour",
    "temp_f_mean",
    "rh_mean",
    "aqi_mean",
    "heat_index_mean",
)
SUMMARY_COLUMNS = ("readings", *_STATISTICS, "category", "color")


def with_fahrenheit(points: DataFrame) -> DataFrame:
    """Replace ``temp_c`` with ``temp_f``."""
    return points.withColumn("temp_f", celsius_to_fahrenheit("temp_c")).drop("temp_c")


def with_heat_index(readings: DataFrame) -> DataFrame:
    """Add each reading's ``heat_index``. It is nonlinear, so it must be computed before averaging."""
    raw = readings.withColumn("heat_index", heat_index())
    return raw.withColumn("heat_index", finite_or_null("heat_index"))


def with_pm25_category(df: DataFrame, column: str) -> DataFrame:
    """Add the ``category`` and ``color`` of a PM2.5 column."""
    return df.withColumns(
        {"category": pm25_category(column), "color": pm25_color(column)}
    )


def resolve_metric_column(readings: DataFrame, metric: str) -> str:
    """Return the column for ``metric``, which is a user-facing metric name or any double column's name."""
    double_columns = {
        name: name for name, dtype in readings.dtypes if dtype == "double"
    }
    choices = {**double_columns, **METRIC_COLUMNS}
    if metric not in choices:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(choices)}")
    return choices[metric]


def list_devices(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """List indoor devices with their row number in sorted order, reading count and time range."""
    per_device = readings.filter(is_indoor(site)).groupBy("device")
    per_device = per_device.agg(
        *exprs("count(*) AS readings", "min(ts) AS first_ts", "max(ts) AS last_ts")
    )
    return with_global_row_number(per_device, "list_no", ["device"]).selectExpr(
        "device", "list_no", "readings", "first_ts", "last_ts"
    )


def compute_hourly_totals(
    readings: DataFrame,
    keys: Sequence[str],
    site: Site = DEFAULT_SITE,
    columns: Sequence[str] = REPORT_COLUMNS,
) -> DataFrame:
    """Pre-aggregate sums and counts per key and ``local_hour``, so they can be rolled up to coarser means."""
    hour = local_hour("ts", site.zone).alias("local_hour")
    return (
        with_heat_index(readings)
        .groupBy(*keys, hour)
        .agg(
            *exprs(
                "count(*) AS readings",
                "max(pm_2_5) AS pm_2_5_max",
                "min(pm_2_5) AS pm_2_5_min",
                *(
                    f"{fn}({name}) AS {name}_{fn}"
                    for name in columns
                    for fn in ("sum", "count")
                ),
            )
        )
    )


def merge_hourly_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from ``compute_hourly_totals`` into one row per key and hour."""
    additive_columns = [
        name for name in totals.columns if name.endswith(("_sum", "_count"))
    ]
    return totals.groupBy(*keys, "local_hour").agg(
        *exprs(
            "max(pm_2_5_max) AS pm_2_5_max",
            "min(pm_2_5_min) AS pm_2_5_min",
            *(f"sum({name}) AS {name}" for name in ["readings", *additive_columns]),
        )
    )


def summarize_hourly_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``SUMMARY_COLUMNS`` per key from totals with one row per key and hour."""
    mean_exprs = (
        f"try_divide(sum({c}_sum), sum({c}_count)) AS {c}_mean" for c in REPORT_COLUMNS
    )
    statistics = totals.groupBy(*keys).agg(
        *exprs(
            "sum(readings) AS readings",
            "max(pm_2_5_max) AS pm_2_5_max",
            "min(pm_2_5_min) AS pm_2_5_min",
            *mean_exprs,
        ),
        _peak_hour_expr("try_divide(pm_2_5_sum, pm_2_5_count)"),
    )
    return with_pm25_category(statistics, "pm_2_5_mean").selectExpr(
        *keys, *SUMMARY_COLUMNS
    )


def compute_summary_stats(
    readings: DataFrame, site: Site = DEFAULT_SITE, keys: Sequence[str] = ("device",)
) -> DataFrame:
    """Compute PM2.5 statistics, peak hour and category, plus the other metrics' means, in one scan."""
    return summarize_hourly_totals(compute_hourly_totals(readings, keys, site), keys)


def summary_report(
    readings: DataFrame,
    start_date: str | date,
    end_date: str | date,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Run ``compute_summary_stats`` for each indoor device with readings between the two dates."""
    selected = filter_local_dates(
        readings.filter(is_indoor(site)), start_date, end_date, site
    )
    return compute_summary_stats(selected, site)


def format_summary(summary: DataFrame) -> DataFrame:
    """Format a summary for display, with units and the category label as ``status``."""
    format_exprs = {
        name: f"IF({name} IS NULL, NULL, format_string('%.2f', {name}) || {literal(unit)})"
        for name, unit in _UNITS.items()
    }
    format_exprs["peak_hour"] = "string(peak_hour) || ':00'"
    keys = [name for name in summary.columns if name not in SUMMARY_COLUMNS]
    return summary.withColumn("status", pm25_label("pm_2_5_mean")).selectExpr(
        *keys,
        "status",
        "color",
        *(f"{format_exprs[name]} AS {name}" for name in _STATISTICS),
    )


def compute_daily_averages(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute the reading count and report metric means per device and local date."""
    day = local_date("ts", site.zone).alias("local_date")
    per_day = with_heat_index(readings).groupBy("device", day)
    return per_day.agg(expr("count(*) AS readings"), *mean_aggregates(REPORT_COLUMNS))


def compute_hourly_profile(
    readings: DataFrame,
    metrics: Sequence[str] = REPORT_METRICS,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Compute the reading count and metric means per device and hour of day, across all days."""
    columns = [resolve_metric_column(readings, metric) for metric in metrics]
    hour = local_hour("ts", site.zone).alias("local_hour")
    per_hour = with_heat_index(readings).groupBy("device", hour)
    return per_hour.agg(expr("count(*) AS readings"), *mean_aggregates(columns))


def peak_hour(
    readings: DataFrame, metric: str = "pm.2.5", site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each device's hour of day with the highest metric mean, and that mean as ``peak_mean``."""
    mean_col = quoted(resolve_metric_column(readings, metric))
    per_device = compute_hourly_profile(readings, [metric], site).groupBy("device")
    return per_device.agg(
        _peak_hour_expr(mean_col), expr(f"max({mean_col}) AS peak_mean")
    )


def compute_weekly_profile(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute means per indoor device, ISO weekday (Monday is 1) and hour of day."""
    weekday = (F.weekday(local_date("ts", site.zone)) + 1).alias("iso_weekday")
    return (
        readings.filter(is_indoor(site))
        .groupBy("device", weekday, local_hour("ts", site.zone).alias("local_hour"))
        .agg(expr("count(*) AS readings"), *mean_aggregates(["pm_2_5", "temp_f", "rh"]))
    )


def select_metric_series(readings: DataFrame, metric: str) -> DataFrame:
    """Select one metric's time series as ``metric_value``."""
    metric_col = quoted(resolve_metric_column(readings, metric))
    return with_heat_index(readings).selectExpr(
        "device", "ts", f"{metric_col} AS metric_value"
    )


def build_indoor_outdoor_series(
    readings: DataFrame, metric: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return a metric's indoor and outdoor time series, labeled by ``side``, without aligning timestamps."""
    series = select_metric_series(
        readings.filter(is_indoor(site) | is_outdoor(site)), metric
    )
    return series.select(
        when(is_outdoor(site), "outdoor").otherwise("indoor").alias("side"), "*"
    )


def indoor_outdoor_hourly(
    readings: DataFrame,
    metrics: Sequence[str] = REPORT_METRICS,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Compare each indoor device's hour-of-day means with the outdoor sensor's, per ``metric``.

    An hour is included if either side has a reading in it.
    """
    means_array = f"array({', '.join(quoted(resolve_metric_column(readings, name)) for name in metrics)})"
    indoor = (
        compute_hourly_profile(readings.filter(is_indoor(site)), metrics, site)
        .groupBy("device")
        .agg(
            expr(
                f"map_from_entries(collect_list((local_hour, {means_array}))) AS hours"
            )
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS local_hour")
        .selectExpr("device", "local_hour", "hours[local_hour] AS indoor")
    )
    outdoor = compute_hourly_profile(readings.filter(is_outdoor(site)), metrics, site)
    # Safe to broadcast: a single device's profile has at most 24 rows.
    outdoor = broadcast(outdoor.selectExpr("local_hour", f"{means_array} AS outdoor"))
    metric_literals = ", ".join(map(literal, metrics))
    return (
        indoor.join(outdoor, "local_hour", "left")
        .filter("indoor IS NOT NULL OR outdoor IS NOT NULL")
        .selectExpr("*", f"posexplode(array({metric_literals})) AS (place, metric)")
        .selectExpr(
            "device",
            "metric",
            "local_hour",
            "indoor[place] AS indoor_mean",
            "outdoor[place] AS outdoor_mean",
        )
    )


def _peak_hour_expr(mean_expr: str) -> Column:
    """Build an aggregate for the hour with the highest non-null mean, choosing the earliest on ties."""
    sort_key = f"IF({mean_expr} IS NULL, NULL, struct({mean_expr}, -local_hour))"
    return expr(f"max_by(local_hour, {sort_key}) AS peak_hour")
