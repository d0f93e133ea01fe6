"""Store maintenance jobs: validation, derived tables, rollups, compaction and exports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from dustline.functions.times import LONGEST_DAY, local_date, to_micros
from dustline.operators.audits import get_retained_records
from dustline.operators.exports import NODE, normalize_exports
from dustline.operators.faults import with_rule_violations
from dustline.operators.filters import to_instant
from dustline.operators.reports import REPORT_COLUMNS, compute_daily_averages
from dustline.operators.thinning import roll_up_old_readings
from dustline.paths import Location
from dustline.schema import DEFAULT_SITE, READING_KEY, Site
from dustline.session import bounded_tasks, checkpoint_dataframe
from dustline.sources.device_csv import write_device_archive, write_device_csv
from dustline.sources.folders import read_export_folders
from dustline.sources.logged import LoggedTable, Version
from dustline.sources.partitioned import Layout, write_table
from dustline.sources.store import (
    to_store_schema,
    open_store,
    read_store,
    read_rollup_cutoff,
    estimate_shard_count,
    write_store,
)
from dustline.sources.tables import read_points, create_small_table

DAILY_SCHEMA = (
    "device string, local_date date, readings bigint, "
    + "".join(f"{name} double, " for name in REPORT_COLUMNS)
    + "refreshed boolean"
)
_DEVICE_DAY_KEY = ["device", "local_date"]


def validate_points(
    spark: SparkSession, table: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write each distinct point to the clean or quarantine table, and return the rule violations."""
    points = read_points(spark, table)
    validated = with_rule_violations(points)
    with bounded_tasks(points):
        write_table(
            validated.filter("size(broken_rules) = 0").drop("broken_rules").distinct(),
            clean_path,
        )
        quarantined = write_table(
            validated.filter("size(broken_rules) > 0").distinct(), quarantine_path
        )
    return quarantined.selectExpr(
        "point_id", "explode(broken_rules) AS rule_name", "device", "ts"
    )


def open_daily_table(spark: SparkSession, path: str) -> LoggedTable:
    """Open the daily averages table, partitioned by month."""
    layout = Layout(
        "local_month", "date", trunc("local_date", "month"), _DEVICE_DAY_KEY
    )
    return LoggedTable(
        spark,
        path,
        DAILY_SCHEMA,
        layout,
        Version.latest(spark, path) or Version.first(spark, path),
    )


def build_daily_averages(
    spark: SparkSession, store_path: str, daily_path: str, site: Site = DEFAULT_SITE
) -> None:
    """Rebuild the daily averages table for all devices."""
    daily_averages = compute_daily_averages(
        read_store(spark, store_path), site
    ).selectExpr("*", "false AS refreshed")
    open_daily_table(spark, daily_path).rewrite(daily_averages)


def refresh_daily_averages(
    spark: SparkSession,
    node_folder: str,
    store_path: str,
    daily_path: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Merge node exports into the store, upsert stale daily averages, and return the daily table.

    A day covered by the exports is stale if the table counts fewer readings for it than the store does.
    This is independent of when the readings were added, so a rerun recovers from a failure after the merge.
    """
    store = open_store(spark, store_path)
    daily_table = open_daily_table(spark, daily_path)
    records = normalize_exports(read_export_folders(spark, {NODE: node_folder}))
    incoming = checkpoint_dataframe(
        to_store_schema(get_retained_records(records), origin=NODE)
    )
    store.insert_missing(incoming, READING_KEY)

    affected_days = incoming.select(
        "device", local_date("ts", site.zone).alias("local_date")
    ).distinct()
    updates = (
        compute_daily_averages(store.read_rivals(incoming, LONGEST_DAY), site)
        .join(affected_days, _DEVICE_DAY_KEY, "left_semi")
        .join(
            daily_table.read_around(affected_days),
            [*_DEVICE_DAY_KEY, "readings"],
            "left_anti",
        )
    )
    daily_table.upsert(
        checkpoint_dataframe(updates.selectExpr("*", "true AS refreshed")),
        _DEVICE_DAY_KEY,
    )
    return daily_table.read()


def roll_up_store(
    spark: SparkSession, source_path: str, target_path: str, cutoff: str | datetime
) -> DataFrame:
    """Copy a store to ``target_path`` with old readings rolled up to hourly means, and return the new store.

    The source is unchanged; switch to the target after verifying it. Reports count an hourly mean as
    one reading. Late-arriving records for a rolled-up hour are set aside and not counted.
    """
    if (
        Location(spark, source_path).qualified()
        == Location(spark, target_path).qualified()
    ):
        raise ValueError(
            "the thinned store must be written beside its source, not over it"
        )
    rolled_up = roll_up_old_readings(read_store(spark, source_path), cutoff)
    cutoffs = to_micros(to_instant(cutoff)), read_rollup_cutoff(spark, source_path)
    return write_store(
        rolled_up,
        target_path,
        estimate_shard_count(spark, source_path),
        max(micros for micros in cutoffs if micros is not None),
    )


def compact_store(
    spark: SparkSession, store_path: str, shards: int | None = None
) -> DataFrame:
    """Remove superseded rows and merge small files; return the ``files`` and ``stored_rows`` before and after.

    Each of the ``shards`` becomes one file, unless it is too large for one task. Readers see the same rows.
    """
    if not Version.latest(spark, store_path):
        raise ValueError(f"there is no store at {store_path}")
    store = open_store(spark, store_path)
    footprint_before = store.footprint()
    store.compact(shards)
    stages = [("before", *footprint_before), ("after", *store.footprint())]
    return create_small_table(
        spark, stages, "stage string, files bigint, stored_rows bigint"
    )


def export_device_files(
    spark: SparkSession,
    store_path: str,
    output: str,
    devices: Sequence[str] | None = None,
    site: Site = DEFAULT_SITE,
    all_columns: bool = False,
) -> None:
    """Export stored readings for all or selected devices as CSV with local timestamps.

    The files contain the five metrics or, with ``all_columns``, everything needed to restore the store.
    """
    write = write_device_archive if all_columns else write_device_csv
    write(read_store(spark, store_path, devices), output, site)
