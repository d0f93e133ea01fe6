"""Jobs that export raw points or saved server responses to flat CSV."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from dustline.functions.devices import has_device_id
from dustline.functions.sql import is_in, literal
from dustline.functions.times import DAY, utc_date
from dustline.operators.buckets import average_by_bucket
from dustline.operators.dedup import FETCH_ORDER, dedup_first
from dustline.operators.exports import parse_instants
from dustline.operators.extract import (
    Extract,
    describe_exports,
    extract_for_requests,
    extract_series,
    resolve_extract_requests,
)
from dustline.operators.filters import DEFAULT_LOOKBACK, TimeRange, filter_time_range
from dustline.operators.responses import (
    failed_responses,
    flatten_responses,
    other_columns,
)
from dustline.schema import FIELDS, METRIC_NAMES
from dustline.session import bounded_tasks, checkpoint_dataframe
from dustline.sources.flat_csv import read_flat_csv, write_flat_csv
from dustline.sources.folders import read_responses
from dustline.sources.partitioned import write_table
from dustline.sources.tables import (
    read_extract_requests,
    read_measurement,
    read_output,
    read_points,
)

log = logging.getLogger(__name__)

# Export readers skip directories whose names start with an underscore.
FAILED_RESPONSES = "_about/failed"
MANIFEST = "_about/manifest"

_MANIFEST_SCHEMA = (
    "export_date date, points bigint, row_count bigint, devices bigint, "
    "first_ts timestamp, last_ts timestamp, pm_2_5_mean double"
)


def extract_to_csv(
    spark: SparkSession, table: str, output: str, extract: Extract
) -> DataFrame:
    """Write an extract of any points table as flat CSV, and return the exported rows."""
    points = read_measurement(spark, table)
    rows = extract_series(points, extract)
    with bounded_tasks(points):
        write_flat_csv(rows, output)
    return read_flat_csv(spark, output, rows.schema)


def extract_range(
    spark: SparkSession,
    table: str,
    output: str,
    start: str | datetime,
    end: str | datetime,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Export every node's readings with ``start <= ts < end``."""
    return extract_to_csv(
        spark, table, output, Extract(TimeRange.between(start, end), fields)
    )


def extract_lookback(
    spark: SparkSession,
    table: str,
    output: str,
    lookback: str | timedelta = DEFAULT_LOOKBACK,
    now: str | datetime | None = None,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Export every node's readings within the lookback window."""
    time_range = TimeRange.looking_back(lookback, now)
    return extract_to_csv(spark, table, output, Extract(time_range, fields))


def run_extract_requests(
    spark: SparkSession, table: str, requests: str, output: str
) -> DataFrame:
    """Write one export per saved request to ``extract_id=<id>/``, and return the manifest.

    A request's status is ``invalid``, ``empty`` or ``ok``; only ``ok`` requests produce an export.
    """
    resolved_requests = resolve_extract_requests(read_extract_requests(spark, requests))
    rows = extract_for_requests(read_points(spark, table), resolved_requests)
    export_stats = _write_exports(rows, output, "extract_id")
    return resolved_requests.join(export_stats, "extract_id", "left").selectExpr(
        "extract_id",
        "CASE WHEN NOT is_valid THEN 'invalid' WHEN row_count > 0 THEN 'ok' ELSE 'empty' END AS status",
        "IF(is_valid, coalesce(row_count, 0), NULL) AS row_count",
        "IF(is_valid, coalesce(devices, 0), NULL) AS devices",
        "first_ts",
        "last_ts",
        "pm_2_5_mean",
    )


def extract_history_by_day(
    spark: SparkSession, table: str, output: str, dates_per_step: int = 92
) -> DataFrame:
    """Write one export per UTC date to ``export_date=<date>/``, and return the manifest.

    After each batch, its dates and point counts are appended to the manifest. A rerun skips
    those entries and processes only unfinished dates and dates that gained points.
    """
    points = read_points(spark, table).withColumn("export_date", utc_date("ts"))
    manifest_path = f"{output}/{MANIFEST}"
    point_counts = checkpoint_dataframe(
        points.groupBy("export_date").agg(expr("count(*) AS points"))
    )

    manifest = read_output(spark, manifest_path, _MANIFEST_SCHEMA)
    pending_dates = sorted(
        day
        for day, _ in point_counts.join(
            manifest, point_counts.columns, "left_anti"
        ).collect()
    )
    for start in range(0, len(pending_dates), dates_per_step):
        dates = pending_dates[start : start + dates_per_step]
        rows = average_by_bucket(
            _filter_by_dates(points, dates), tags=("export_date", "device")
        )
        export_stats = _write_exports(
            rows, output, "export_date", keep_others=True
        ).filter(_is_export_date_in(dates))
        entries = point_counts.filter(_is_export_date_in(dates)).join(
            export_stats, "export_date", "left"
        )
        write_table(entries, manifest_path, "append")
        log.info("exported %d dates, up to %s", len(dates), dates[-1])
    manifest = read_output(spark, manifest_path, _MANIFEST_SCHEMA)
    return (
        manifest.join(point_counts, point_counts.columns, "left_semi")
        .filter("row_count > 0")
        .drop("points")
    )


def responses_to_flat_csv(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Flatten a folder of saved responses into one export, and return its rows with source metadata.

    The export contains the union of all response columns, with rows in fetch order.
    Malformed and failed responses are quarantined in the export's ``_about/failed`` table.
    """
    responses = read_responses(spark, folder)
    _write_responses(
        responses,
        flatten_responses(responses.orderBy("landed_at", "file_name")),
        output,
    )
    return flatten_responses(responses).drop("landed_at", "extras", "in_celsius")


def readings_to_flat_csv(spark: SparkSession, folder: str, output: str) -> None:
    """Like ``responses_to_flat_csv``, but deduplicate by device and timestamp, keeping the first row fetched."""
    responses = read_responses(spark, folder)
    readings = parse_instants(
        flatten_responses(responses).filter(has_device_id())
    ).filter("ts IS NOT NULL")
    _write_responses(
        responses, checkpoint_dataframe(dedup_first(readings, FETCH_ORDER)), output
    )


def _write_responses(responses: DataFrame, rows: DataFrame, output: str) -> None:
    extra_columns = other_columns(responses)
    columns = ["device", "time_text", *FIELDS, "extras"]
    # A file's Celsius column overrides its Fahrenheit column, so Fahrenheit-only series go in files without temp_c.
    is_fahrenheit_only = expr(
        f"NOT in_celsius AND extras[{literal(METRIC_NAMES['temp_f'])}] IS NOT NULL"
    )
    if (
        METRIC_NAMES["temp_f"] in extra_columns
        and not rows.filter(is_fahrenheit_only).isEmpty()
    ):
        write_flat_csv(
            rows.filter(~is_fahrenheit_only).select(*columns),
            output,
            extras=extra_columns,
        )
        write_flat_csv(
            rows.filter(is_fahrenheit_only).select(*columns).drop("temp_c"),
            output,
            extras=extra_columns,
            mode="append",
        )
    else:
        write_flat_csv(rows.select(*columns), output, extras=extra_columns)
    if failed_count := write_table(
        failed_responses(responses), f"{output}/{FAILED_RESPONSES}"
    ).count():
        log.warning(
            "%d answers are malformed or errors; see %s/%s",
            failed_count,
            output,
            FAILED_RESPONSES,
        )


def _write_exports(
    rows: DataFrame, output: str, partition_column: str, keep_others: bool = False
) -> DataFrame:
    """Write one export per value of ``partition_column``, and return statistics for the written files."""
    write_flat_csv(rows, output, partition_column, keep_others)
    return describe_exports(
        read_flat_csv(rows.sparkSession, output, rows.schema), partition_column
    )


def _is_export_date_in(dates: Sequence[date]) -> Column:
    return is_in("export_date", [day.isoformat() for day in dates])


def _filter_by_dates(points: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter points to the given sorted dates, applying a time range filter first to enable data skipping."""
    points_in_range = filter_time_range(
        points, f"{dates[0]} 00:00", f"{dates[-1] + DAY} 00:00"
    )
    return points_in_range.filter(_is_export_date_in(dates))
