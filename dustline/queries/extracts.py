"""Queries that extract data from the raw points and saved query responses."""

from pyspark.sql import DataFrame, SparkSession

from dustline.functions.air import celsius_to_fahrenheit
from dustline.functions.times import DAY, MINUTE
from dustline.operators.buckets import compute_field_means, compute_pm25_statistics
from dustline.operators.extract import Extract, extract_series
from dustline.operators.filters import TimeRange
from dustline.plans import extract
from dustline.queries.study import Study

END_OF_STUDY = "2024-11-11T00:00:00Z"
FORTNIGHT = ("2024-10-07T00:00:00Z", "2024-10-21T23:59:59Z")


def extract_range_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all 16 fields of every node for October 7-21."""
    study = Study(spark, data_dir)
    return extract.extract_range(
        spark, study.points_path, study.output("range"), *FORTNIGHT
    )


def extract_lookback_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last day of the study using the routine one-day lookback."""
    study = Study(spark, data_dir)
    output_path = study.output("lookback")
    return extract.extract_lookback(
        spark, study.points_path, output_path, "1d", END_OF_STUDY
    )


def run_extract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run all saved extract requests and return a manifest row for each."""
    study = Study(spark, data_dir)
    requests_path = study.path("extract_requests")
    output_path = study.output("requests")
    return extract.run_extract_requests(
        spark, study.points_path, requests_path, output_path
    )


def extract_history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all points as one flat CSV per UTC date and return the export manifest."""
    study = Study(spark, data_dir)
    return extract.extract_history_by_day(
        spark, study.points_path, study.output("history")
    )


def responses_to_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved JSON responses to one CSV row per device and timestamp."""
    study = Study(spark, data_dir)
    return extract.responses_to_flat_csv(
        spark, study.path("query_responses"), study.output("flat")
    )


def extract_by_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last 36 days of climate and battery readings, grouped by display name instead of device."""
    spec = Extract(
        TimeRange.looking_back("36d", END_OF_STUDY),
        select=["temp_c", "rh", "t_dew_c", "v_bat"],
        tags=["display_name"],
    )
    return extract_series(Study(spark, data_dir).points(), spec)


def extract_filtered_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one year of the bench node's PM2.5 with a calibration factor applied."""
    spec = Extract(
        TimeRange.between("2024-01-01T04:00:00Z", "2025-01-01T04:00:00Z"),
        select=[("pm_2_5_scaled", "avg(pm_2_5) * 2.5")],
        condition="device = 'node-000000'",
    )
    return extract_series(Study(spark, data_dir).points(), spec)


def extract_custom_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export forward-filled weekly aggregates per node and display name, excluding low-battery points."""
    study = Study(spark, data_dir)
    spec = Extract(
        TimeRange.between("2024-03-01T00:00:00Z", END_OF_STUDY),
        select=[
            "pm_2_5",
            ("pm_peak", "max(pm_2_5)"),
            ("temp_f", celsius_to_fahrenheit("avg(temp_c)")),
        ],
        condition="v_bat >= 3.4",
        tags=["device", "display_name"],
        every=7 * DAY,
        fill="previous",
    )
    return extract.extract_to_csv(
        spark, study.points_path, study.output("weekly"), spec
    )


def bucket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly PM2.5 summary statistics for each node."""
    return compute_pm25_statistics(Study(spark, data_dir).points())


def device_field_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of every field over each node's full history."""
    return compute_field_means(Study(spark, data_dir).points())


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each node to 15-minute intervals, leaving gaps null."""
    return _resample_quarter_hourly(spark, data_dir, "null")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each node to 15-minute intervals, filling gaps with zero."""
    return _resample_quarter_hourly(spark, data_dir, 0)


def fill_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each node to 15-minute intervals, forward-filling gaps."""
    return _resample_quarter_hourly(spark, data_dir, "previous")


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each node to 15-minute intervals, filling gaps by linear interpolation."""
    return _resample_quarter_hourly(spark, data_dir, "linear")


def _resample_quarter_hourly(
    spark: SparkSession, data_dir: str, fill: str | float
) -> DataFrame:
    time_range = TimeRange.between(*FORTNIGHT)
    spec = Extract(time_range, ["pm_2_5", "temp_c", "rh"], every=15 * MINUTE, fill=fill)
    return extract_series(Study(spark, data_dir).points(), spec)
