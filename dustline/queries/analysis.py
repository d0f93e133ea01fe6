"""Analyses of the stored series: exposure, trends, and the influence of outdoor air."""

from pyspark.sql import DataFrame, SparkSession

from dustline.operators import compression, exposure, outdoor, thinning, trends
from dustline.operators.reports import with_heat_index
from dustline.queries.study import Study


def heat_index_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heat index for every reading."""
    readings = with_heat_index(Study(spark, data_dir).readings())
    return readings.select("device", "ts", "temp_f", "rh", "heat_index")


def category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day count and longest streak per room and PM2.5 category."""
    return exposure.count_category_days(Study(spark, data_dir).readings())


def nowcast_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly NowCast AQI consistently across nodes, room monitors and the outdoor sensor."""
    return exposure.compute_nowcast_aqi(Study(spark, data_dir).readings())


def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 mean at every reading."""
    return exposure.rolling_24h_pm25(Study(spark, data_dir).readings())


def pm25_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a room's PM2.5 stayed above the Moderate limit."""
    return exposure.find_pm25_episodes(Study(spark, data_dir).readings())


def time_weighted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily PM2.5, so that devices with irregular sampling can be compared."""
    return exposure.compute_time_weighted_exposure(Study(spark, data_dir).readings())


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a room's heat index stayed high."""
    return exposure.find_heat_spells(Study(spark, data_dir).readings())


def outdoor_asof_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each indoor reading to the most recent outdoor conditions with an as-of join."""
    return outdoor.join_outdoor_asof(Study(spark, data_dir).readings())


def indoor_outdoor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's daily indoor-to-outdoor PM2.5 ratio and mean indoor and outdoor temperatures."""
    return outdoor.compare_indoor_outdoor_daily(Study(spark, data_dir).readings())


def outdoor_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each room's PM2.5 with outdoor PM2.5 at hourly lags."""
    return outdoor.compute_outdoor_lag_correlation(Study(spark, data_dir).readings())


def fit_infiltration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's outdoor PM2.5 infiltration factor and the contribution of indoor sources."""
    return outdoor.fit_infiltration(Study(spark, data_dir).readings())


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each PM2.5 series for plotting, preserving peaks, troughs and endpoints."""
    return thinning.downsample_for_chart(Study(spark, data_dir).readings())


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each PM2.5 series into constant segments with a maximum error of 2 micrograms per cubic meter."""
    return compression.compress_series(Study(spark, data_dir).readings())


def smooth_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a one-hour half-life to each PM2.5 series."""
    return trends.smooth_pm25(Study(spark, data_dir).readings())


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each room's PM2.5 at level shifts, which indicate relocation, new sources or drift."""
    return trends.detect_level_shifts(Study(spark, data_dir).readings())


def fit_clearance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each room's PM2.5 clearance rate after a peak, as a measure of its ventilation."""
    return trends.estimate_clearance_rates(Study(spark, data_dir).readings())
