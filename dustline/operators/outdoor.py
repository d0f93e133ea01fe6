"""Comparisons between indoor readings and the outdoor sensor."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dustline.functions.devices import is_indoor, is_outdoor
from dustline.functions.numbers import ratio
from dustline.functions.sql import exprs
from dustline.functions.times import DAY, HOUR, bucket_index, local_date, to_micros
from dustline.operators.buckets import compute_hourly_pm25
from dustline.operators.joins import prepare_lookup, disable_broadcast
from dustline.operators.series import Series, AggregateSpec
from dustline.schema import DEFAULT_SITE, Site

MIN_PAIRS = 12


def join_outdoor_asof(
    readings: DataFrame, site: Site = DEFAULT_SITE, max_age: timedelta = HOUR
) -> DataFrame:
    """As-of join each indoor reading to the latest outdoor reading with non-null PM2.5 within ``max_age``.

    Distinct indoor timestamps are unioned with the outdoor readings, which are then forward-filled.
    This avoids a many-to-many join, however dense either side is. The result is joined back to the
    indoor readings on timestamp, using a join that can split skewed timestamps shared by many devices.
    """
    day_micros = to_micros(DAY)
    max_age_micros = to_micros(max_age)
    bucketed = readings.withColumn("day", bucket_index("ts", DAY))
    indoor = bucketed.filter(is_indoor(site)).select("device", "ts", "pm_2_5", "temp_f")
    indoor_timestamps = bucketed.filter(is_indoor(site)).select("day", "ts").distinct()
    # Replicate each outdoor reading to the start of every later day that begins within max_age.
    outdoor = (
        bucketed.filter(is_outdoor(site) & expr("pm_2_5 IS NOT NULL"))
        .selectExpr(
            "struct(ts, pm_2_5, temp_f) AS outdoor",
            f"explode(sequence(day, day + (pmod(unix_micros(ts), {day_micros}) + {max_age_micros}) DIV {day_micros})) AS day",
        )
        .selectExpr(
            "*", f"greatest(outdoor.ts, timestamp_micros(day * {day_micros})) AS ts"
        )
    )
    timeline = indoor_timestamps.unionByName(
        outdoor, allowMissingColumns=True
    ).selectExpr("*", "outdoor IS NULL AS is_indoor")
    latest_outdoor = (
        Series.over_time(timeline, ["day"], ["ts", "is_indoor"], as_dense_as=bucketed)
        .with_totals(before={"latest": AggregateSpec("max", "outdoor")})
        .filter(
            f"is_indoor AND unix_micros(ts) - unix_micros(latest.ts) <= {max_age_micros}"
        )
        .selectExpr(
            "ts",
            *(
                f"latest.{name} AS outdoor_{name}"
                for name in ("ts", "pm_2_5", "temp_f")
            ),
        )
    )
    return indoor.join(disable_broadcast(latest_outdoor), "ts", "left").select(
        *indoor.columns, *latest_outdoor.columns[1:]
    )


def compare_indoor_outdoor_daily(
    readings: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compare each indoor device's daily mean PM2.5 and temperature with the outdoor means."""

    def compute_daily_means(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(
            "device", local_date("ts", site.zone).alias("local_date")
        ).agg(
            *exprs(f"avg(pm_2_5) AS {prefix}_pm_2_5", f"avg(temp_f) AS {prefix}_temp_f")
        )

    indoor = compute_daily_means(readings.filter(is_indoor(site)), "indoor")
    outdoor = compute_daily_means(readings.filter(is_outdoor(site)), "outdoor").drop(
        "device"
    )
    return indoor.join(prepare_lookup(outdoor), "local_date", "left").select(
        "device",
        "local_date",
        "indoor_pm_2_5",
        "outdoor_pm_2_5",
        ratio("indoor_pm_2_5", "outdoor_pm_2_5").alias("pm_ratio"),
        "indoor_temp_f",
        "outdoor_temp_f",
    )


def compute_hourly_outdoor_pm25(
    readings: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute the mean ``outdoor_pm_2_5`` for each UTC hour ``ts`` that has outdoor values."""
    hourly = compute_hourly_pm25(readings.filter(is_outdoor(site)))
    return hourly.selectExpr("ts", "pm_2_5 AS outdoor_pm_2_5")


def compute_indoor_outdoor_ratio(
    readings: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute indoor PM2.5, outdoor PM2.5 and their ratio per indoor device and UTC hour."""
    indoor = compute_hourly_pm25(readings.filter(is_indoor(site)))
    return (
        indoor.join(
            prepare_lookup(compute_hourly_outdoor_pm25(readings, site)), "ts", "left"
        )
        .selectExpr("device", "ts", "pm_2_5 AS indoor_pm_2_5", "outdoor_pm_2_5")
        .withColumn("pm_ratio", ratio("indoor_pm_2_5", "outdoor_pm_2_5"))
    )


def compute_outdoor_lag_correlation(
    readings: DataFrame, site: Site = DEFAULT_SITE, lags: Sequence[int] = range(7)
) -> DataFrame:
    """Correlate each indoor device's hourly PM2.5 with outdoor PM2.5 at each lag, given in hours."""
    # Correlations that differ only by floating-point noise count as tied.
    rank_expr = "row_number() OVER (PARTITION BY device ORDER BY rint(correlation * 1e12) DESC, lag_hours)"
    return _compute_lagged_moments(readings, site, lags).selectExpr(
        "device",
        "lag_hours",
        "pairs",
        "correlation",
        f"correlation IS NOT NULL AND {rank_expr} = 1 AS is_best",
    )


def fit_infiltration(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Fit a least-squares regression of hourly indoor PM2.5 on outdoor PM2.5 for each device.

    The slope is the fraction of outdoor PM2.5 that infiltrates, and the intercept is the indoor baseline.
    """
    return _compute_lagged_moments(readings, site, [0]).selectExpr(
        "device",
        "pairs",
        "try_divide(covariance, outdoor_variance) AS infiltration",
        "indoor_mean - infiltration * outdoor_mean AS indoor_base",
        "correlation * correlation AS r_squared",
    )


def _compute_lagged_moments(
    readings: DataFrame, site: Site, lags: Sequence[int]
) -> DataFrame:
    """Compute moments of indoor and lagged outdoor hourly means. Variance is null for a constant series."""

    def variance_expr(column: str) -> str:
        return f"IF(min({column}) < max({column}), var_pop({column}), NULL)"

    lagged_outdoor = (
        compute_hourly_outdoor_pm25(readings, site)
        .selectExpr("*", f"explode(array({', '.join(map(str, lags))})) AS lag_hours")
        .withColumn(
            "ts",
            expr(f"timestamp_micros(unix_micros(ts) + lag_hours * {to_micros(HOUR)})"),
        )
    )
    return (
        compute_hourly_pm25(readings.filter(is_indoor(site)))
        .join(prepare_lookup(lagged_outdoor), "ts")
        .groupBy("device", "lag_hours")
        .agg(
            *exprs(
                "count(*) AS pairs",
                "avg(pm_2_5) AS indoor_mean",
                "avg(outdoor_pm_2_5) AS outdoor_mean",
                f"{variance_expr('pm_2_5')} AS indoor_variance",
                f"{variance_expr('outdoor_pm_2_5')} AS outdoor_variance",
                "covar_pop(pm_2_5, outdoor_pm_2_5) AS covariance",
            )
        )
        .filter(f"pairs >= {MIN_PAIRS}")
        .selectExpr(
            "*",
            "try_divide(covariance, sqrt(indoor_variance * outdoor_variance)) AS correlation",
        )
    )
