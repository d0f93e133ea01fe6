"""Audit reports on how consolidation handles each file, column and record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from dustline.functions.devices import has_device_id
from dustline.functions.numbers import any_mismatch, parse_number
from dustline.functions.sql import pushdown_barrier, exprs, is_in, literal
from dustline.functions.time_text import parse_instant
from dustline.operators.csv_text import has_column, filter_selected_records
from dustline.operators.dedup import FILE_ORDER, dedup_first
from dustline.operators.exports import (
    NODE,
    NODE_DEVICE_COLUMN,
    unpivot_exports,
    normalize_exports,
    get_time_column,
    union_sources,
    filter_valid_records,
)
from dustline.operators.joins import materialize_lookup, disable_broadcast
from dustline.operators.responses import flatten_responses
from dustline.schema import DEFAULT_SITE, METRICS, Site
from dustline.session import checkpoint_dataframe

VALIDATION_ERRORS = ("bad_time", "ambiguous_time", "no_device")

_LANES = 1024
_FILE_KEY = ["source", "file_name"]
_SOURCE_KEY = ["source", "device", "ts"]


def get_retained_records(records: DataFrame) -> DataFrame:
    """Return the normalized record that consolidation retains for each source, device and timestamp."""
    return dedup_first(filter_valid_records(records), key=_SOURCE_KEY)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid and duplicate records with their ``line`` and rejection ``reason``.

    Each duplicate also references the record that was retained instead.
    """
    # Salt the join key with ``lane`` to avoid skew from heavily duplicated records and null keys.
    salted = records.selectExpr(
        "*", f"pmod(xxhash64(file_name, record_no), {_LANES}) AS lane"
    )
    duplicate_keys = (
        salted.filter("problem IS NULL")
        .groupBy(*_SOURCE_KEY)
        .agg(
            *exprs(
                "min(struct(file_name, record_no)) AS winner",
                "count(*) AS copies",
                "collect_set(lane) AS lanes",
            )
        )
        .filter("copies > 1")
        .selectExpr(*_SOURCE_KEY, "winner", "explode(lanes) AS lane")
    )
    return (
        salted.join(duplicate_keys, [*_SOURCE_KEY, "lane"], "left")
        .filter("problem IS NOT NULL OR struct(file_name, record_no) != winner")
        .selectExpr(
            *_FILE_KEY,
            "record_no",
            "coalesce(problem, 'duplicate') AS reason",
            "winner.file_name AS kept_file",
            "winner.record_no AS kept_record_no",
            "line",
        )
    )


def get_file_statuses(
    files: Mapping[str, DataFrame], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return each file's record count and status: ``ok``, or the reason the whole file is unusable."""
    chunks = union_sources(
        {
            source: df.withColumn("status", _file_status(source, site))
            for source, df in files.items()
        }
    )
    return chunks.groupBy(*_FILE_KEY).agg(
        *exprs("max(status) AS status", "max(record_count) AS records")
    )


def deduplicate_and_audit_files(
    files: Mapping[str, DataFrame],
    site: Site = DEFAULT_SITE,
    order: Sequence[str] = FILE_ORDER,
    keys_only: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the first valid record by ``order`` per source, device and timestamp, and the statuses of skipped files.

    Both are computed eagerly in one pass. A skipped file is not parsed; one blank placeholder record carries its status.
    Records from the sources in ``keys_only`` have null metrics and extras; use ``get_full_records`` to fetch them.
    """

    def mark_skipped_files(source: str, df: DataFrame) -> DataFrame:
        skipped = expr(
            "IF(status = 'ok', NULL, struct(status, record_count AS records))"
        )
        with_status = df.withColumn("status", _file_status(source, site)).withColumn(
            "skipped", skipped
        )
        return with_status.withColumn(
            "lines", expr("IF(skipped IS NULL, lines, array(''))")
        )

    records = normalize_exports(
        {source: mark_skipped_files(source, df) for source, df in files.items()}, site
    )
    candidates = filter_valid_records(
        records.withColumn("problem", expr("IF(skipped IS NULL, problem, NULL)"))
    )
    if keys_only:
        needs_full_record = ~is_in("source", keys_only)
        candidates = candidates.withColumns(
            {name: when(needs_full_record, col(name)) for name in (*METRICS, "extras")}
        )
    deduped = checkpoint_dataframe(
        dedup_first(
            candidates,
            order,
            key=[*_SOURCE_KEY, "IF(skipped IS NULL, NULL, file_name)"],
        )
    )
    return deduped.filter("skipped IS NULL").drop("skipped"), deduped.filter(
        "skipped IS NOT NULL"
    ).select(*_FILE_KEY, "skipped.*")


def get_full_records(
    record_keys: DataFrame, source: str, files: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the valid records matching ``record_keys`` on ``file_name`` and ``record_no``. File names must be unique."""
    return filter_valid_records(
        normalize_exports({source: filter_selected_records(files, record_keys)}, site)
    )


def audit_files(statuses: DataFrame, records: DataFrame) -> DataFrame:
    """Extend the output of ``get_file_statuses`` with counts by outcome, which sum to each file's record count."""
    error_counts = records.groupBy(*_FILE_KEY).agg(
        *exprs(
            *(
                f"count_if(problem = {literal(name)}) AS {name}"
                for name in VALIDATION_ERRORS
            )
        )
    )
    retained_stats = get_retained_records(records).groupBy(*_FILE_KEY)
    retained_stats = retained_stats.agg(
        *exprs(
            "count(*) AS kept",
            "count(DISTINCT device) AS devices",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
        )
    )
    return (
        statuses.join(error_counts, _FILE_KEY, "left")
        .join(retained_stats, _FILE_KEY, "left")
        .fillna(0, [*VALIDATION_ERRORS, "kept", "devices"])
        .selectExpr(
            *statuses.columns,
            *VALIDATION_ERRORS,
            f"records - kept - {' - '.join(VALIDATION_ERRORS)} AS duplicates",
            "kept",
            "devices",
            "first_ts",
            "last_ts",
        )
    )


def profile_columns(files: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column seen in each export source, reporting file coverage and value statistics."""
    column_key = ["source", "column_name"]
    header_stats = (
        union_sources(files)
        .selectExpr(
            *_FILE_KEY, "landed_at", "explode(array_compact(header)) AS column_name"
        )
        .groupBy(*column_key)
        .agg(
            *exprs(
                "count(DISTINCT file_name) AS files",
                "min(landed_at) AS first_landed",
                "max(landed_at) AS last_landed",
            )
        )
    )
    value_stats = (
        unpivot_exports(files)
        .withColumn("number", parse_number("cell"))
        .groupBy(*column_key)
        .agg(
            *exprs(
                "count(*) - count(cell) AS empty_cells",
                "count(number) AS number_cells",
                "count(cell) - count(number) AS other_cells",
                "min(number) AS min_number",
                "max(number) AS max_number",
            )
        )
    )
    count_columns = ["empty_cells", "number_cells", "other_cells"]
    return header_stats.join(value_stats, column_key, "left").fillna(0, count_columns)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report each saved response's status and how many of its rows have a device and a valid timestamp."""
    rows = flatten_responses(responses).select(
        "file_name",
        "device",
        pushdown_barrier(ts=when(has_device_id(), parse_instant("time_text"))),
    )
    coverage = rows.groupBy("file_name").agg(
        *exprs(
            "count(*) AS row_count",
            "count(ts) AS usable_rows",
            "count(DISTINCT IF(ts IS NULL, NULL, device)) AS devices",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
        )
    )
    files = responses.selectExpr("file_name", "status", "message")
    return files.join(coverage, "file_name", "left").fillna(
        0, ["row_count", "usable_rows", "devices"]
    )


def merge_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per matching device, timestamp and ``metric`` whose incoming and stored values differ."""
    stack_args = ", ".join(
        f"{literal(metric)}, stored_{metric}, {metric}" for metric in METRICS
    )
    return (
        incoming.join(
            disable_broadcast(_prefix_stored_metrics(stored)), ["device", "ts"]
        )
        .selectExpr(
            "device",
            "ts",
            f"stack({len(METRICS)}, {stack_args}) AS (metric, stored_value, incoming_value)",
        )
        .filter(any_mismatch(("stored_value", "incoming_value")))
    )


def rebuild_impact(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows that would be lost, added or changed by rebuilding a device from each source.

    ``incoming`` is the output of ``get_retained_records``.
    """
    after = checkpoint_dataframe(
        incoming.selectExpr(*_SOURCE_KEY, *METRICS, "1 AS comes_in")
    )
    rebuilt_devices = materialize_lookup(
        after.selectExpr("source", "device").distinct()
    )
    before = (
        _prefix_stored_metrics(stored)
        .join(rebuilt_devices, "device")
        .selectExpr("*", "1 AS was_stored")
    )
    compared = before.join(after, _SOURCE_KEY, "full").withColumns(
        {
            "differs": any_mismatch(
                *((f"stored_{metric}", metric) for metric in METRICS)
            ),
            "lost_ts": expr("IF(comes_in IS NULL, ts, NULL)"),
        }
    )
    return compared.groupBy("source", "device").agg(
        *exprs(
            "count(was_stored) AS stored_rows",
            "count(comes_in) AS incoming_rows",
            "count(lost_ts) AS lost_rows",
            "count_if(was_stored IS NULL) AS added_rows",
            "count_if(was_stored = comes_in AND differs) AS changed_rows",
            "min(lost_ts) AS first_lost",
            "max(lost_ts) AS last_lost",
        )
    )


def _file_status(source: str, site: Site) -> Column:
    identifies_devices = has_column(NODE_DEVICE_COLUMN) if source == NODE else lit(True)
    return (
        when(expr("NOT is_csv"), "ignored")
        .when(expr("lines IS NULL"), "unreadable")
        .when(expr("record_count = 0"), "empty")
        .when(~has_column(get_time_column(source, site)), "no_time_column")
        .when(~identifies_devices, "no_device_column")
        .otherwise("ok")
    )


def _prefix_stored_metrics(stored: DataFrame) -> DataFrame:
    return stored.selectExpr(
        "device", "ts", *(f"{name} AS stored_{name}" for name in METRICS)
    )
