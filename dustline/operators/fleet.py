"""Fleet-wide aggregations across all indoor devices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from dustline.functions.air import MODERATE_LIMIT, pm25_category
from dustline.functions.devices import is_indoor
from dustline.functions.sql import exprs
from dustline.functions.times import local_date
from dustline.operators.buckets import compute_daily_pm25, compute_hourly_pm25
from dustline.operators.filters import select_pm25_values
from dustline.operators.outdoor import compute_hourly_outdoor_pm25
from dustline.operators.ranks import compute_exact_percentiles
from dustline.schema import DEFAULT_SITE, Site

# The rank error of percentile_approx is at most 1 / accuracy, or 0.05% of a group.
_PERCENTILE_ACCURACY = 2000


def compute_monthly_rollup(readings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Compute statistics per device and local month, with subtotals for each and a fleet total."""
    metrics = ("pm_2_5", "temp_f", "rh")
    month = trunc(local_date("ts", site.zone), "month").alias("local_month")
    # Pre-aggregate to monthly totals because the cube expands each input row into four.
    monthly = (
        readings.filter(is_indoor(site))
        .groupBy("device", month)
        .agg(
            *exprs(
                "count(*) AS readings",
                "max(pm_2_5) AS pm_2_5_max",
                *(
                    f"{agg}({name}) AS {name}_{agg}"
                    for name in metrics
                    for agg in ("sum", "count")
                ),
            )
        )
    )
    mean_exprs = {
        m: f"try_divide(sum({m}_sum), sum({m}_count)) AS {m}_mean" for m in metrics
    }
    totals = monthly.cube("device", "local_month").agg(
        *exprs(
            "array('device_month', 'device', 'month', 'fleet')[grouping_id()] AS grain",
            "sum(readings) AS readings",
            "count(DISTINCT device) AS devices",
            mean_exprs["pm_2_5"],
            "max(pm_2_5_max) AS pm_2_5_max",
            mean_exprs["temp_f"],
            mean_exprs["rh"],
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def rank_worst_devices_per_day(
    readings: DataFrame, site: Site = DEFAULT_SITE, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` indoor devices with the highest mean PM2.5 on each local date."""
    rank_expr = "row_number() OVER (PARTITION BY local_date ORDER BY pm_2_5 DESC, device) AS rank_no"
    return (
        compute_daily_pm25(readings.filter(is_indoor(site)), site)
        .selectExpr(
            "local_date", rank_expr, "device", "pm_2_5 AS pm_2_5_mean", "value_count"
        )
        .filter(f"rank_no <= {top_n}")
        .withColumn("category", pm25_category("pm_2_5_mean"))
    )


def fleet_hourly_bands(
    readings: DataFrame, site: Site = DEFAULT_SITE, threshold: float = MODERATE_LIMIT
) -> DataFrame:
    """Compute exact percentiles of per-room mean PM2.5 for each UTC hour, joined with outdoor PM2.5."""
    percentiles = compute_exact_percentiles(
        compute_hourly_pm25(readings.filter(is_indoor(site))),
        ["ts"],
        "pm_2_5",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        also=exprs(f"sum(IF(pm_2_5 > {threshold}, weight, 0)) AS devices_above"),
    )
    return percentiles.join(
        compute_hourly_outdoor_pm25(readings, site), "ts", "left"
    ).selectExpr(
        "ts", "size AS devices", "devices_above", "p10", "p50", "p90", "outdoor_pm_2_5"
    )


def estimate_pm25_percentiles(
    readings: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Estimate PM2.5 p50, p95 and p98 per indoor device, plus a fleet-wide row with a null ``device``."""
    percentiles_expr = f"percentile_approx(pm_2_5, array(0.5, 0.95, 0.98), {_PERCENTILE_ACCURACY}) AS levels"
    return (
        select_pm25_values(readings.filter(is_indoor(site)))
        .rollup("device")
        .agg(*exprs("count(*) AS value_count", percentiles_expr))
        .selectExpr(
            "device",
            "value_count",
            "levels[0] AS p50",
            "levels[1] AS p95",
            "levels[2] AS p98",
        )
    )
