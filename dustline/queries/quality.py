"""Data quality checks for the input files, the point feed and the sensors."""

from pyspark.sql import DataFrame, SparkSession

from dustline.operators import audits, coverage, faults, hardware
from dustline.operators.exports import NODE, OUTDOOR, ROOM
from dustline.plans import audit, upkeep
from dustline.queries.study import Study
from dustline.sources.folders import read_responses


def quarantine_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records rejected by consolidation to a quarantine table and return the rejection reasons."""
    study = Study(spark, data_dir)
    return audit.write_rejected_records(
        spark, study.export_folders(), study.output("rejected")
    ).drop("line")


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's status and record counts by outcome."""
    return audit.audit_files(spark, Study(spark, data_dir).export_folders())


def profile_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift by listing every export column with its numeric and non-numeric value counts."""
    return audits.profile_columns(Study(spark, data_dir).export_files())


def audit_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag failed, truncated and empty saved responses, and report the coverage of the rest."""
    responses = read_responses(spark, Study(spark, data_dir).path("query_responses"))
    return audits.audit_responses(responses)


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw points into clean and quarantine tables and return the rule violations."""
    study = Study(spark, data_dir)
    clean_path = study.output("clean-points")
    quarantine_path = study.output("rejected-points")
    return upkeep.validate_points(spark, study.points_path, clean_path, quarantine_path)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node export values that differ from stored ones; an insert-only merge ignores these corrections."""
    study = Study(spark, data_dir)
    return audit.merge_conflicts(spark, study.export_path(NODE), study.readings_path)


def rebuild_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a rebuild would delete, insert or update for each outdoor and room device."""
    study = Study(spark, data_dir)
    return audit.rebuild_impact(
        spark, study.export_folders(OUTDOOR, ROOM), study.readings_path
    )


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges to backfill for each node."""
    study = Study(spark, data_dir)
    return coverage.plan_backfill(study.points(), study.readings())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each node's late-arriving points that the routine extract would miss."""
    return coverage.profile_late_arrivals(Study(spark, data_dir).points())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour between a device's consecutive readings."""
    return coverage.find_reporting_gaps(Study(spark, data_dir).readings())


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each device and day has enough hourly coverage for a reliable daily PM2.5 mean."""
    return coverage.compute_daily_completeness(Study(spark, data_dir).readings())


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active nodes for each day and its trailing week."""
    return coverage.estimate_active_devices(Study(spark, data_dir).points())


def boot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each node's points at restarts and compute the battery drain per session."""
    return hardware.build_boot_sessions(Study(spark, data_dir).points())


def display_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each node's display name (location) history with validity intervals."""
    return hardware.build_display_name_history(Study(spark, data_dir).points())


def link_devices_and_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of nodes that share display names through moves and hardware swaps."""
    return hardware.group_linked_devices(Study(spark, data_dir).points())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of four hours or more in which a device reported a constant PM2.5 value."""
    return faults.detect_stuck_sensor_runs(Study(spark, data_dir).readings())


def pm25_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect individual PM2.5 readings that are outliers relative to neighboring readings."""
    return faults.pm25_spikes(Study(spark, data_dir).readings())
