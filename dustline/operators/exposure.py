"""Duration and severity of indoor exposure to particulate matter and heat."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dustline.functions.air import MODERATE_LIMIT, pm25_category, pm25_aqi
from dustline.functions.devices import is_indoor
from dustline.functions.sql import exprs
from dustline.functions.times import (
    DAY,
    HOUR,
    bucket_index,
    gap_exceeds,
    local_date,
    to_micros,
    start_of_day,
)
from dustline.operators.buckets import compute_daily_pm25, compute_hourly_pm25
from dustline.operators.filters import select_pm25_values
from dustline.operators.ranks import with_streak_id
from dustline.operators.reports import with_heat_index
from dustline.operators.series import Series, AggregateSpec
from dustline.schema import DEFAULT_SITE, Site


def count_category_days(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the day count, share of days and longest streak per indoor device and PM2.5 category."""
    daily = compute_daily_pm25(readings.filter(is_indoor(site)), site)
    # All downstream steps are keyed by device, so they can share a single shuffle.
    daily = daily.withColumn("category", pm25_category("pm_2_5")).repartition("device")
    return (
        with_streak_id(daily, ["device", "category"], "local_date")
        .groupBy("device", "category", "streak")
        .agg(expr("count(*) AS length"))
        .groupBy("device", "category")
        .agg(*exprs("sum(length) AS day_count", "max(length) AS longest_streak"))
        .selectExpr(
            "device",
            "category",
            "day_count",
            "day_count / sum(day_count) OVER (PARTITION BY device) AS day_share",
            "longest_streak",
        )
    )


def compute_nowcast_aqi(readings: DataFrame) -> DataFrame:
    """Compute an hourly PM2.5 air quality index that is comparable across sensor types.

    The NowCast is a weighted mean of the last twelve hours, with weights that decay faster the more
    PM2.5 varies. It requires data for at least one of the two preceding hours. The window runs over
    one pre-aggregated row per hour.
    """
    window = "OVER (PARTITION BY device ORDER BY hour RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"

    def weighted_sum(value_sql: str) -> str:
        return f"aggregate(recent, 0D, (total, each) -> total + pow(weight, hour - each.hour) * {value_sql})"

    return (
        compute_hourly_pm25(readings)
        .withColumns(
            {"pm_2_5": expr("greatest(pm_2_5, 0)"), "hour": bucket_index("ts", HOUR)}
        )
        .selectExpr("*", f"collect_list((hour, pm_2_5)) {window} AS recent")
        .selectExpr(
            "*",
            "try_divide(array_min(recent.pm_2_5), array_max(recent.pm_2_5)) AS steadiness",
        )
        .selectExpr("*", "greatest(coalesce(steadiness, 1), 0.5) AS weight")
        .selectExpr(
            "device",
            "ts",
            "pm_2_5",
            "size(recent) AS hour_count",
            f"""IF(exists(recent, each -> hour - each.hour IN (1, 2)),
                   {weighted_sum("each.pm_2_5")} / {weighted_sum("1")}, NULL) AS pm_nowcast""",
        )
        .withColumn("pm_aqi", pm25_aqi("pm_nowcast"))
    )


def rolling_24h_pm25(readings: DataFrame) -> DataFrame:
    """Compute the PM2.5 count and mean over the 24 hours up to and including each reading.

    The window is the current day so far plus the previous day after the same time of day. Each
    value is duplicated one day later, so two running sums can replace a sliding frame that Spark
    would recompute for every row. Nothing is subtracted, so an extreme outlier causes no
    floating-point error once it leaves the window.
    """
    events = (
        readings.selectExpr(
            "device", "ts", "pm_2_5", "explode(array(true, false)) AS is_reading"
        )
        .filter("is_reading OR pm_2_5 IS NOT NULL")
        .withColumn(
            "ts",
            expr(
                f"timestamp_micros(unix_micros(ts) + IF(is_reading, 0, {to_micros(DAY)}))"
            ),
        )
        .withColumn("day", bucket_index("ts", DAY))
    )
    current = "IF(is_reading, pm_2_5, NULL)"
    shifted = "IF(is_reading, NULL, pm_2_5)"
    running_totals = Series.over_time(
        events, ["device", "day"], ["ts", "is_reading"]
    ).with_totals(
        before={
            "today": AggregateSpec("sum", current),
            "today_count": AggregateSpec("sum", f"int(isnotnull({current}))"),
        },
        onward={
            "echoes": AggregateSpec("sum", shifted),
            "echo_count": AggregateSpec("sum", "int(NOT is_reading)"),
        },
    )
    return running_totals.filter("is_reading").selectExpr(
        "device",
        "ts",
        "echo_count + today_count + int(isnotnull(pm_2_5)) AS value_count",
        "try_divide(echoes + today + coalesce(pm_2_5, 0), value_count) AS pm_2_5_24h",
    )


def find_pm25_episodes(
    readings: DataFrame,
    site: Site = DEFAULT_SITE,
    threshold: float = MODERATE_LIMIT,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Find runs of indoor PM2.5 values above ``threshold``, split at gaps longer than ``max_gap``."""
    crosses_threshold = expr(
        f"(pm_2_5 > {threshold}) != (previous_pm_2_5 > {threshold})"
    )
    return (
        Series.over_time(select_pm25_values(readings.filter(is_indoor(site))))
        .with_run_number(
            "run_no",
            crosses_threshold | gap_exceeds("previous_ts", "ts", max_gap),
            ["pm_2_5"],
        )
        .filter(f"pm_2_5 > {threshold}")
        .groupBy("device", "run_no")
        .agg(
            *exprs(
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
                "count(*) AS readings",
                "avg(pm_2_5) AS pm_mean",
                "max(pm_2_5) AS pm_peak",
                "min(struct(-pm_2_5, ts)).ts AS peak_ts",
            )
        )
        .drop("run_no")
    )


def compute_time_weighted_exposure(
    readings: DataFrame,
    site: Site = DEFAULT_SITE,
    threshold: float = MODERATE_LIMIT,
    max_hold: timedelta = HOUR,
) -> DataFrame:
    """Compute daily time-weighted indoor PM2.5.

    Each value is carried forward until the next reading, for at most ``max_hold``.
    """
    expires_at = f"timestamp_micros(unix_micros(ts) + {to_micros(max_hold)})"
    intervals = (
        Series.over_time(select_pm25_values(readings.filter(is_indoor(site))))
        .with_neighbors(next_ts=("ts", 1))
        .selectExpr("*", f"least(next_ts, {expires_at}) AS ends")
        .withColumns(
            {
                "from_day": local_date("ts", site.zone),
                "to_day": local_date("ends", site.zone),
            }
        )
        .selectExpr("*", "explode(sequence(0, datediff(to_day, from_day))) AS days_on")
        .selectExpr("*", "date_add(from_day, days_on) AS local_date")
        .withColumns(
            {
                "opens": start_of_day("local_date", site.zone),
                "closes": start_of_day("date_add(local_date, 1)", site.zone),
            }
        )
        .selectExpr(
            "*",
            "unix_micros(least(ends, closes)) - unix_micros(greatest(ts, opens)) AS held",
        )
    )
    return (
        intervals.groupBy("device", "local_date")
        .agg(
            *exprs(
                f"sum(held) / {to_micros(HOUR)} AS hours_covered",
                "try_divide(sum(held * pm_2_5), sum(held)) AS pm_2_5_weighted",
                f"sum(IF(pm_2_5 > {threshold}, held, 0)) / {to_micros(HOUR)} AS hours_above",
            )
        )
        .filter("hours_covered > 0")
    )


def find_heat_spells(
    readings: DataFrame,
    site: Site = DEFAULT_SITE,
    threshold: float = 90,
    min_share: float = 0.25,
) -> DataFrame:
    """Find consecutive days on which at least ``min_share`` of a room's heat index values reach ``threshold``."""
    hot_days = (
        with_heat_index(readings.filter(is_indoor(site)))
        .groupBy("device", local_date("ts", site.zone).alias("day"))
        .agg(
            *exprs(
                "count(heat_index) AS value_count",
                f"count_if(heat_index >= {threshold}) AS hot_count",
                "sum(heat_index) AS total",
                "max(heat_index) AS highest",
            )
        )
        .filter(f"value_count > 0 AND hot_count >= {min_share} * value_count")
    )
    streaks = with_streak_id(hot_days, ["device"], "day").groupBy("device", "streak")
    return streaks.agg(
        *exprs(
            "min(day) AS first_date",
            "max(day) AS last_date",
            "count(*) AS day_count",
            "sum(total) / sum(value_count) AS heat_index_mean",
            "max(highest) AS heat_index_max",
        )
    ).drop("streak")
