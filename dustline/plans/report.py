"""Reports on the store, for all indoor devices or a selected subset."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dustline.functions.devices import has_device_id, is_indoor
from dustline.operators import reports
from dustline.operators.extract import Extract
from dustline.operators.filters import TimeRange, filter_points
from dustline.operators.places import summarize_by_place, with_place
from dustline.plans.extract import extract_to_csv
from dustline.plans.ingest import ingest_node_exports
from dustline.schema import DEFAULT_SITE, METRICS, Site
from dustline.sources.partitioned import write_table
from dustline.sources.store import (
    read_extra_column_names,
    read_readings,
    read_store,
    with_numeric_extras,
)
from dustline.sources.tables import read_points


@dataclass(frozen=True)
class Selection:
    """The devices and local dates a report covers. ``start_date`` is inclusive and ``end_date`` exclusive.

    ``devices`` defaults to all. An unknown device or an empty range gives no rows.
    """

    start_date: str | date
    end_date: str | date
    devices: Sequence[str] | None = None
    site: Site = DEFAULT_SITE

    def __post_init__(self) -> None:
        if isinstance(self.devices, str):
            raise ValueError("devices takes a list of ids")
        self.span()

    def span(self) -> TimeRange:
        return TimeRange.of_local_dates(self.start_date, self.end_date, self.site)

    def indoor(self, spark: SparkSession, store_path: str) -> DataFrame:
        """Return the selected indoor readings."""
        return filter_points(
            read_store(spark, store_path, self.devices),
            self.span(),
            is_indoor(self.site),
        )

    def with_outdoor(self, spark: SparkSession, store_path: str) -> DataFrame:
        """Return the selected readings plus outdoor readings for the same time range."""
        devices = (
            None if self.devices is None else [*self.devices, self.site.outdoor_device]
        )
        return filter_points(read_store(spark, store_path, devices), self.span())


def summary_report(
    spark: SparkSession, store_path: str, selection: Selection
) -> DataFrame:
    """Return one row per indoor device with PM2.5 statistics, category, peak hour and other metric means."""
    return reports.compute_summary_stats(
        selection.indoor(spark, store_path), selection.site
    )


def run_daily_report(
    spark: SparkSession, store_path: str, selection: Selection
) -> DataFrame:
    """Average the five report metrics per indoor device and local date."""
    return reports.compute_daily_averages(
        selection.indoor(spark, store_path), selection.site
    )


def run_series_report(
    spark: SparkSession, store_path: str, selection: Selection, metric: str
) -> DataFrame:
    """Return indoor and outdoor time series for one metric, which may be any ingested column."""
    readings = _read_with_extra_metrics(spark, store_path, selection, [metric])
    return reports.build_indoor_outdoor_series(readings, metric, selection.site)


def run_hourly_report(
    spark: SparkSession,
    store_path: str,
    selection: Selection,
    metrics: Sequence[str] = reports.REPORT_METRICS,
) -> DataFrame:
    """Return indoor and outdoor hour-of-day profiles. A metric may be any ingested column."""
    readings = _read_with_extra_metrics(spark, store_path, selection, metrics)
    return reports.indoor_outdoor_hourly(readings, metrics, selection.site)


def run_place_report(
    spark: SparkSession,
    store_path: str,
    table: str,
    output: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write indoor readings enriched with their place from a points table, and summarize each place."""
    enriched_readings = with_place(
        read_readings(spark, store_path).filter(is_indoor(site)),
        read_points(spark, table),
    )
    return summarize_by_place(write_table(enriched_readings, output))


def points_to_report(
    spark: SparkSession, table: str, store_path: str, output: str, selection: Selection
) -> DataFrame:
    """Extract all points to ``export/``, merge the export into the store, and write ``summary/``.

    Each stage is idempotent, so an interrupted run can be safely restarted.
    """
    export_path = f"{output}/export"
    extract_to_csv(spark, table, export_path, Extract(condition=has_device_id()))
    ingest_node_exports(spark, export_path, store_path)
    return write_table(
        summary_report(spark, store_path, selection), f"{output}/summary"
    )


def _read_with_extra_metrics(
    spark: SparkSession, store_path: str, selection: Selection, metrics: Sequence[str]
) -> DataFrame:
    """Return the selected readings, adding a column for each requested metric stored in extras, such as ``co2``."""
    readings = selection.with_outdoor(spark, store_path)
    requested_extras = set(metrics) - {*METRICS, *reports.METRIC_COLUMNS}
    available_extras = requested_extras and requested_extras & read_extra_column_names(
        spark, store_path
    )
    return (
        with_numeric_extras(readings, **{name: name for name in available_extras})
        if available_extras
        else readings
    )
