"""Queries that read the export folders and ingest them into a working copy of the store."""

from pyspark.sql import DataFrame, SparkSession

from dustline.functions.sql import literal
from dustline.functions.times import local_time
from dustline.operators import exports
from dustline.operators.exports import NODE, OUTDOOR, ROOM
from dustline.operators.thinning import with_rollup_stats
from dustline.plans import audit, ingest, upkeep
from dustline.queries.study import Study
from dustline.schema import DEFAULT_SITE, METRICS, READING_COLUMNS
from dustline.sources.device_csv import read_device_csv
from dustline.sources.partitioned import write_table
from dustline.sources.store import (
    IMPORTED_ORIGIN,
    read_readings,
    read_store,
    unpivot_readings,
    with_numeric_extras,
)

ROLL_UP_CUTOFF = "2024-10-01T00:00:00Z"


def scan_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all export files to one row per non-null cell, regardless of each file's header."""
    return exports.unpivot_exports(Study(spark, data_dir).export_files()).filter(
        "cell IS NOT NULL"
    )


def parse_export_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time string of each node and outdoor record into a timestamp and its local time."""
    records = Study(spark, data_dir).export_records(NODE, OUTDOOR)
    local_ts = local_time("ts", DEFAULT_SITE.zone).alias("local_ts")
    return records.select(
        "source", "file_name", "record_no", "time_text", "ts", local_ts
    )


def localize_room_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room record's device, timestamp and DST resolution outcome."""
    records = Study(spark, data_dir).export_records(ROOM)
    return records.select("file_name", "record_no", "device", "outcome", "ts")


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all usable records to one table and return it with the common extra columns."""
    study = Study(spark, data_dir)
    records = audit.write_usable_records(
        spark, study.export_folders(), study.output("records")
    )
    extra_columns = {
        "tvoc": "TVOC",
        "t_dew_c": "tDewC",
        "v_bat": "vBat",
        "co2": "co2",
        "pressure": "pressure",
    }
    return with_numeric_extras(records, **extra_columns).selectExpr(
        "source",
        "file_name",
        "record_no",
        *READING_COLUMNS,
        *extra_columns,
        "extras['note'] AS note",
    )


def ingest_node_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the node exports into the store and return all readings."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    report = ingest.ingest_node_exports(spark, study.export_path(NODE), store_path)
    write_table(report.skipped_files, study.output("skipped-files"))
    return read_readings(spark, store_path)


def ingest_outdoor_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the outdoor sensor's readings from its exports and return them."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    ingest.ingest_outdoor_exports(spark, study.export_path(OUTDOOR), store_path)
    return read_store(spark, store_path, [DEFAULT_SITE.outdoor_device]).select(
        *READING_COLUMNS
    )


def ingest_room_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the room monitors' readings from their exports and return all readings in the store."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    ingest.ingest_room_exports(spark, study.export_path(ROOM), store_path)
    return read_readings(spark, store_path)


def consolidate_all_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the node, outdoor and room exports and return all readings with their origin."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    report = ingest.consolidate(
        spark, store_path, *map(study.export_path, (NODE, OUTDOOR, ROOM))
    )
    report.save(study.output("ingest-report"))
    return read_store(spark, store_path).select(*READING_COLUMNS, "origin")


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the node exports as corrections and return all readings, labeled kept, replaced or inserted."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    ingest.upsert_corrections(spark, study.export_path(NODE), store_path)
    outcome_expr = f"""CASE origin
        WHEN {literal(IMPORTED_ORIGIN)} THEN 'kept'
        WHEN {literal(ingest.CORRECTION)} THEN 'replaced'
        ELSE 'inserted' END AS outcome"""
    return read_store(spark, store_path).selectExpr(*READING_COLUMNS, outcome_expr)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and rebuild the room monitors' data, then compact the store and return its readings."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    ingest.upsert_corrections(spark, study.export_path(NODE), store_path)
    ingest.ingest_room_exports(spark, study.export_path(ROOM), store_path)
    write_table(upkeep.compact_store(spark, store_path), study.output("compaction"))
    return read_readings(spark, store_path)


def load_legacy_device_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-device CSV files of retired devices into one table."""
    study = Study(spark, data_dir)
    legacy_records = ingest.load_legacy_files(
        spark, study.path("legacy_device_files"), study.output("legacy")
    )
    return legacy_records.select("device", "record_no", "ts", *METRICS)


def migrate_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy per-device CSV files into the store and return all readings with their origin."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    ingest.migrate_legacy_files(spark, study.path("legacy_device_files"), store_path)
    return read_store(spark, store_path).select(*READING_COLUMNS, "origin")


def export_device_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to per-device CSV files and read the written records back."""
    study = Study(spark, data_dir)
    output_path = study.output("device-files")
    upkeep.export_device_files(spark, study.readings_path, output_path)
    return read_device_csv(spark, output_path).drop("ts")


def archive_and_restore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all exports, round-trip the store through a per-device CSV archive, and return it unpivoted."""
    study = Study(spark, data_dir)
    store_path, archive_path, restored_path = map(
        study.output, ("store", "archive", "restored")
    )
    ingest.consolidate(
        spark, store_path, *map(study.export_path, (NODE, OUTDOOR, ROOM))
    )
    upkeep.export_device_files(spark, store_path, archive_path, all_columns=True)
    ingest.migrate_legacy_files(spark, archive_path, restored_path)
    return unpivot_readings(read_store(spark, restored_path))


def responses_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved query responses via flat CSV and return one row per inserted numeric value."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    ingest.ingest_responses(
        spark, study.path("query_responses"), study.output("flat"), store_path
    )
    inserted_readings = read_store(spark, store_path).filter(
        f"origin = {literal(NODE)}"
    )
    return unpivot_readings(inserted_readings, text_columns=()).drop("cell_text")


def refresh_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily averages table from the store, then incrementally refresh it for a node ingest."""
    study = Study(spark, data_dir)
    store_path = study.working_store()
    daily_path = study.output("daily")
    upkeep.build_daily_averages(spark, store_path, daily_path)
    return upkeep.refresh_daily_averages(
        spark, study.export_path(NODE), store_path, daily_path
    )


def roll_up_old_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store with the spring and summer campaigns downsampled to hourly means."""
    study = Study(spark, data_dir)
    downsampled = upkeep.roll_up_store(
        spark, study.readings_path, study.output("thinned"), ROLL_UP_CUTOFF
    )
    return with_rollup_stats(downsampled).select(
        "device", "ts", "grain", "readings", "pm_2_5_count", *METRICS, "pm_2_5_max"
    )
