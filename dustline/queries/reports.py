"""Entry points for the dashboard tables and other recurring fleet reports."""

from pyspark.sql import DataFrame, SparkSession

from dustline.operators import fleet, reports, requests
from dustline.operators.exports import ROOM
from dustline.plans import ingest, report
from dustline.plans.report import Selection
from dustline.queries.study import Study
from dustline.sources.store import read_store, with_numeric_extras
from dustline.sources.tables import read_report_requests

REPORT_PERIOD = Selection("2024-03-06", "2024-11-08")
WHOLE_STUDY = Selection("2024-03-01", "2024-11-12")


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 statistics, category, peak hour and other metric means for each indoor device."""
    return report.summary_report(
        spark, Study(spark, data_dir).readings_path, REPORT_PERIOD
    )


def summary_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary report formatted for display."""
    return reports.format_summary(summary_report(spark, data_dir))


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of the five report metrics for each indoor device."""
    return report.run_daily_report(
        spark, Study(spark, data_dir).readings_path, REPORT_PERIOD
    )


def indoor_outdoor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat index time series for each indoor device and the outdoor sensor."""
    store_path = Study(spark, data_dir).readings_path
    return report.run_series_report(spark, store_path, REPORT_PERIOD, "heat_index")


def indoor_outdoor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each indoor device's hour-of-day profile with the outdoor profile for each report metric."""
    return report.run_hourly_report(
        spark, Study(spark, data_dir).readings_path, REPORT_PERIOD
    )


def room_co2_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2 by hour of day for each room monitor. Only room exports have this column."""
    study = Study(spark, data_dir)
    store_path = study.output("store")
    ingest.ingest_room_exports(spark, study.export_path(ROOM), store_path)
    return reports.compute_hourly_profile(
        with_numeric_extras(read_store(spark, store_path), co2="co2"), ["co2"]
    )


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the report metrics by hour of day over each device's full history."""
    return reports.compute_hourly_profile(Study(spark, data_dir).readings())


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of day with the highest mean PM2.5 over each device's full history."""
    return reports.peak_hour(Study(spark, data_dir).readings())


def list_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted catalog of indoor devices, with the time range of each device's readings."""
    return reports.list_devices(Study(spark, data_dir).readings())


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all report requests and compute results for the summary requests."""
    study = Study(spark, data_dir)
    requests_df = read_report_requests(spark, study.path("report_requests"))
    return requests.answer_report_requests(requests_df, study.readings())


def answer_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indoor and outdoor profiles for all single-metric requests."""
    study = Study(spark, data_dir)
    requests_df = read_report_requests(spark, study.path("report_requests"))
    return requests.answer_metric_requests(requests_df, study.readings())


def points_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: extract all raw points, merge the export into the store, and summarize."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    output_dir = study.output("end-to-end")
    return report.points_to_report(
        spark, study.points_path, store_path, output_dir, WHOLE_STUDY
    )


def report_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize air quality by place, attributing each reading to its node's location at the time."""
    study = Study(spark, data_dir)
    return report.run_place_report(
        spark, study.readings_path, study.points_path, study.output("placed-readings")
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric means by weekday and hour for each indoor device."""
    return reports.compute_weekly_profile(Study(spark, data_dir).readings())


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rollup per indoor device, with subtotals and a fleet total."""
    return fleet.compute_monthly_rollup(Study(spark, data_dir).readings())


def worst_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five indoor devices with the highest mean PM2.5 on each day."""
    return fleet.rank_worst_devices_per_day(Study(spark, data_dir).readings())


def fleet_hourly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly PM2.5 percentiles across rooms to distinguish citywide events from local ones."""
    return fleet.fleet_hourly_bands(Study(spark, data_dir).readings())


def approx_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of PM2.5, per room and for the fleet."""
    return fleet.estimate_pm25_percentiles(Study(spark, data_dir).readings())
