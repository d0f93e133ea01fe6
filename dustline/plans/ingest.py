"""Jobs that ingest folders of CSV exports into the store.

Node exports are partial, so they are merged with existing data. Outdoor and room exports are
snapshots of a device's history, so they replace its stored rows.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dustline.functions.devices import is_outdoor
from dustline.functions.sql import exprs, literal
from dustline.operators.audits import get_full_records, deduplicate_and_audit_files
from dustline.operators.dedup import NEWEST_FIRST, dedup_first
from dustline.operators.exports import NODE, OUTDOOR, ROOM
from dustline.operators.joins import disable_broadcast
from dustline.plans.extract import readings_to_flat_csv
from dustline.schema import DEFAULT_SITE, READING_KEY, Site
from dustline.session import cached, checkpoint_dataframe
from dustline.sources.device_csv import read_legacy_files
from dustline.sources.folders import is_packed, read_export_folders
from dustline.sources.logged import Version
from dustline.sources.partitioned import write_table
from dustline.sources.store import (
    Store,
    to_store_schema,
    open_store,
    estimate_shard_count,
    write_store,
)

log = logging.getLogger(__name__)

CORRECTION = "correction"
LEGACY = "legacy"


@dataclass(frozen=True)
class IngestReport:
    """Summary of the files skipped and devices written by an ingest run."""

    skipped_files: DataFrame
    devices_written: DataFrame

    def save(self, folder: str) -> "IngestReport":
        """Write both tables under ``folder``, and return a report backed by the saved tables."""
        log.info("writing the ingest report to %s", folder)
        return IngestReport(
            write_table(self.skipped_files, f"{folder}/skipped_files"),
            write_table(self.devices_written, f"{folder}/devices_written"),
        )


def consolidate(
    spark: SparkSession,
    store_path: str,
    node_folder: str | None = None,
    outdoor_folder: str | None = None,
    room_folder: str | None = None,
    site: Site = DEFAULT_SITE,
) -> IngestReport:
    """Ingest the given node, outdoor and room folders in that order, creating the store if needed.

    Each folder is deduplicated by device and timestamp, keeping the first record by file name and position.
    """
    optional_folders = {NODE: node_folder, OUTDOOR: outdoor_folder, ROOM: room_folder}
    folders = {source: folder for source, folder in optional_folders.items() if folder}
    files = read_export_folders(spark, folders)
    store = open_store(
        spark, store_path, estimate_shard_count(spark, *folders.values())
    )
    start_version = store.version

    def fetch_node_records(selected_keys: DataFrame) -> DataFrame:
        return to_store_schema(
            get_full_records(selected_keys, NODE, files[NODE], site), origin=NODE
        )

    # Node records are wide, so deduplicate only their keys and fetch full records for new readings.
    # This requires unique file names, which a directory guarantees but a packed folder does not.
    keys_only = [NODE] if node_folder and not is_packed(node_folder) else []
    deduplicated, skipped_files = deduplicate_and_audit_files(
        files, site, keys_only=keys_only
    )
    rows = to_store_schema(deduplicated.withColumnRenamed("source", "origin"))
    is_node = expr(f"origin = {literal(NODE)}")
    if node_folder:
        store.insert_missing(
            rows.filter(is_node), READING_KEY, fetch_node_records if keys_only else None
        )
    if outdoor_folder and room_folder:
        rows = _drop_conflicting_outdoor_rows(rows, site)
    if outdoor_folder or room_folder:
        store.upsert(rows.filter(~is_node), ["device"])
    return IngestReport(skipped_files, _summarize_writes_since(store, start_version))


def ingest_node_exports(
    spark: SparkSession, folder: str, store_path: str
) -> IngestReport:
    """Insert readings missing from the store. Writes are append-only, and existing rows take precedence."""
    return consolidate(spark, store_path, node_folder=folder)


def ingest_outdoor_exports(
    spark: SparkSession, folder: str, store_path: str, site: Site = DEFAULT_SITE
) -> IngestReport:
    """Replace the history of the site's outdoor device, if the folder has any valid records."""
    return consolidate(spark, store_path, outdoor_folder=folder, site=site)


def ingest_room_exports(
    spark: SparkSession, folder: str, store_path: str, site: Site = DEFAULT_SITE
) -> IngestReport:
    """Replace the history of each room monitor that has valid records in the folder."""
    return consolidate(spark, store_path, room_folder=folder, site=site)


def ingest_responses(
    spark: SparkSession, folder: str, export: str, store_path: str
) -> IngestReport:
    """Write saved server responses to ``export`` as flat CSV with all columns, and merge it into the store.

    Existing rows take precedence, followed by the earliest fetch. Failed responses are listed in the export.
    """
    readings_to_flat_csv(spark, folder, export)
    return ingest_node_exports(spark, export, store_path)


def upsert_corrections(
    spark: SparkSession, folder: str, store_path: str
) -> IngestReport:
    """Upsert node exports as corrections: the latest download replaces the entire stored row.

    Updated rows get the origin ``correction``; inserted rows get ``node``.
    """
    files = read_export_folders(spark, {NODE: folder})
    store = open_store(spark, store_path, estimate_shard_count(spark, folder))
    start_version = store.version

    latest_records, skipped_files = deduplicate_and_audit_files(
        files, order=NEWEST_FIRST
    )
    existing_keys = store.read_rivals(latest_records).selectExpr(
        *READING_KEY, f"{literal(CORRECTION)} AS origin"
    )
    labeled = latest_records.join(
        disable_broadcast(existing_keys), list(READING_KEY), "left"
    ).fillna(NODE, ["origin"])
    store.upsert(checkpoint_dataframe(to_store_schema(labeled)), READING_KEY)
    return IngestReport(skipped_files, _summarize_writes_since(store, start_version))


def load_legacy_files(
    spark: SparkSession, folder: str, output: str, devices: Sequence[str] | None = None
) -> DataFrame:
    """Write a folder of ``<device>.csv`` files as one table that reports can read, and return it.

    The table uses the store layout but is not deduplicated.
    """
    rows = to_store_schema(read_legacy_files(spark, folder, devices), origin=LEGACY)
    return write_store(rows, output, estimate_shard_count(spark, folder))


def migrate_legacy_files(spark: SparkSession, folder: str, store_path: str) -> None:
    """Merge ``<device>.csv`` files or per-device exports into the store.

    Existing rows take precedence, followed by the first input record for each key.
    """
    store = open_store(spark, store_path, estimate_shard_count(spark, folder))
    rows = to_store_schema(dedup_first(read_legacy_files(spark, folder)), origin=LEGACY)
    # An empty store has no existing keys to look up, so the rows are read once and need no caching.
    with nullcontext() if store.is_new() else cached(rows):
        store.insert_missing(rows, READING_KEY)


def _drop_conflicting_outdoor_rows(rows: DataFrame, site: Site) -> DataFrame:
    """Drop outdoor export rows if a room monitor has the outdoor device id, since room exports apply last."""
    if rows.filter(is_outdoor(site) & expr(f"origin = {literal(ROOM)}")).isEmpty():
        return rows
    return rows.filter(f"origin != {literal(OUTDOOR)}")


def _summarize_writes_since(store: Store, before: Version) -> DataFrame:
    return (
        store.read_since(before)
        .groupBy("device", "origin")
        .agg(
            *exprs("count(*) AS readings", "min(ts) AS first_ts", "max(ts) AS last_ts")
        )
    )
