"""Extract, consolidate and report on air-quality sensor readings."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dustline.functions.times import DURATION_UNITS
from dustline.operators.exports import NODE, OUTDOOR, ROOM
from dustline.operators.extract import FILL_MODES, Extract
from dustline.operators.filters import DEFAULT_LOOKBACK, TimeRange
from dustline.operators.reports import format_summary, list_devices
from dustline.plans import audit, extract, ingest, report, upkeep
from dustline.queries import (
    analysis,
    consolidation,
    extracts,
    learning,
    quality,
    reports,
)
from dustline.queries import live as live_runs
from dustline.schema import DEFAULT_SITE, FIELDS, Site
from dustline.session import CHECKPOINT_DIR_SETTING, build_session
from dustline.sources.partitioned import write_table
from dustline.sources.store import import_readings, read_store
from dustline.sources.tables import stream_points, stream_readings
from dustline.streaming import live
from dustline.streaming import ingest as watch

STANDARD_QUERIES = {
    name: query
    for module in (
        extracts,
        consolidation,
        reports,
        quality,
        analysis,
        learning,
        live_runs,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_LIVE_TABLES = {
    "readings": live.keep_readings,
    "hourly-means": live.keep_hourly_means,
    "status": live.keep_device_status,
    "alerts": live.keep_pm25_alerts,
    "sessions": live.keep_reporting_sessions,
    "daily-report": live.keep_daily_report,
}
_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show any resulting DataFrame, or write it if ``--save`` is given."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("dustline").setLevel(logging.INFO)
    spark_conf = {CHECKPOINT_DIR_SETTING: options.scratch} if options.scratch else {}
    try:
        options.site = Site(options.zone, options.outdoor_device)
        result = options.command(spark or build_session(settings=spark_conf), options)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    if result is not None and options.save:
        write_table(result, options.save)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export means, or other aggregates, per series and time bucket as flat CSV."""
    if options.range:
        time_range = TimeRange.between(*options.range)
    else:
        time_range = (
            None
            if options.all_time
            else TimeRange.looking_back(options.lookback, options.now)
        )
    select = [
        tuple(item.split("=", 1)) if "=" in item else item for item in options.select
    ]
    spec = Extract(
        time_range, select, options.where, options.tags, options.every, options.fill
    )
    extract.extract_to_csv(spark, options.points, options.output, spec)


def _extract_requests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the extract requests saved in a table."""
    return extract.run_extract_requests(
        spark, options.points, options.requests, options.output
    )


def _extract_history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export all points by UTC date, skipping dates that are already exported."""
    return extract.extract_history_by_day(spark, options.points, options.output)


def _flatten(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a folder of saved JSON responses to flat CSV."""
    extract.responses_to_flat_csv(spark, options.folder, options.output)


def _import_responses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of saved JSON responses into the store via a flat CSV export."""
    return _report_outcome(
        ingest.ingest_responses(spark, options.folder, options.export, options.store)
    )


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest export folders into the store."""
    folders = (options.node, options.outdoor, options.room)
    return _report_outcome(
        ingest.consolidate(spark, options.store, *folders, options.site)
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Audit every file and record in the export folders."""
    if options.quarantine:
        audit.write_rejected_records(
            spark, _get_export_folders(options), options.quarantine, options.site
        )
    return audit.audit_files(spark, _get_export_folders(options), options.site)


def _rebuild_impact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Preview the data loss from rebuilding devices from their exports (dry run)."""
    return audit.rebuild_impact(
        spark, _get_export_folders(options), options.store, options.site
    )


def _correct(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert node exports into the store as corrections."""
    return _report_outcome(
        ingest.upsert_corrections(spark, options.folder, options.store)
    )


def _import_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a Parquet table of readings into the store."""
    import_readings(spark, options.table, options.store)


def _import_devices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a folder of <device>.csv files, or the output of export-devices, into the store."""
    ingest.migrate_legacy_files(spark, options.folder, options.store)


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the store by removing superseded rows and merging small files."""
    return upkeep.compact_store(spark, options.store, options.shards)


def _roll_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the store, downsampling readings before a cutoff to hourly means."""
    upkeep.roll_up_store(spark, options.store, options.output, options.cutoff)


def _export_devices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the store as CSV per device."""
    upkeep.export_device_files(
        spark,
        options.store,
        options.output,
        options.devices,
        options.site,
        options.all_columns,
    )


def _devices(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the indoor devices."""
    return list_devices(read_store(spark, options.store), options.site).orderBy(
        "list_no"
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report on readings between 00:00 on the start date and 00:00 on the end date."""
    selection = report.Selection(
        options.start_date, options.end_date, options.devices, options.site
    )
    if options.view == "daily":
        return report.run_daily_report(spark, options.store, selection)
    if options.view == "series":
        return report.run_series_report(spark, options.store, selection, options.metric)
    if options.view == "hourly":
        return report.run_hourly_report(
            spark, options.store, selection, [options.metric]
        )
    summary = report.summary_report(spark, options.store, selection)
    return format_summary(summary) if options.view == "text" else summary


def _watch_responses(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge JSON responses into the store as they arrive."""
    paths = (options.folder, options.store, options.state)
    watch.ingest_responses(spark, *paths, options.every).awaitTermination()


def _watch_rooms(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild room monitor data in the store as new exports arrive."""
    paths = (options.folder, options.store, options.state)
    watch.ingest_room_exports(
        spark, *paths, options.every, site=options.site
    ).awaitTermination()


def _watch_points(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a live table by streaming points from a folder of Parquet files."""
    job = _LIVE_TABLES[options.table]
    if job is live.keep_daily_report:
        job = partial(job, site=options.site)
    job(
        stream_points(spark, options.points),
        options.output,
        options.state,
        options.every,
    ).awaitTermination()


def _watch_indoor_outdoor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update hourly indoor and outdoor PM2.5 by streaming from the points and outdoor readings folders."""
    streams = stream_points(spark, options.points), stream_readings(
        spark, options.outdoor
    )
    live.keep_indoor_outdoor(
        *streams, options.output, options.state, options.every, options.site
    ).awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the standard queries on a study's data folder."""
    if options.name not in STANDARD_QUERIES:
        raise ValueError(
            f"unknown run {options.name!r}; choose one of {', '.join(STANDARD_QUERIES)}"
        )
    return STANDARD_QUERIES[options.name](spark, options.data_dir)


def _get_export_folders(options: argparse.Namespace) -> dict[str, str]:
    return {
        source: folder
        for source in (NODE, OUTDOOR, ROOM)
        if (folder := getattr(options, source, None))
    }


def _report_outcome(ingest_report: ingest.IngestReport) -> DataFrame:
    if not ingest_report.skipped_files.isEmpty():
        print("Skipped files:")
        ingest_report.skipped_files.show(_MAX_DISPLAY_ROWS, truncate=False)
    return ingest_report.devices_written


def _bucket_width(text: str) -> timedelta | None:
    if text == "all":
        return None
    match = re.fullmatch(rf"([0-9]+)({'|'.join(DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither a width such as 15m nor 'all'"
        )
    return int(match[1]) * DURATION_UNITS[match[2]]


def _fill_mode(text: str) -> str | float:
    try:
        return float(text)
    except ValueError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--zone", default=DEFAULT_SITE.zone, help="zone of local days and room clocks"
    )
    common.add_argument(
        "--outdoor-device", default=DEFAULT_SITE.outdoor_device, metavar="ID"
    )
    common.add_argument(
        "--scratch",
        metavar="FOLDER",
        help=f"sets {CHECKPOINT_DIR_SETTING}, which most jobs need",
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the resulting table as Parquet"
    )
    parser = argparse.ArgumentParser(prog="dustline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    extract_parser = add_command("extract", _extract, "points", "output")
    time_group = extract_parser.add_mutually_exclusive_group()
    time_group.add_argument(
        "--lookback",
        default=DEFAULT_LOOKBACK,
        help="such as 30m, 2h, 36d or 2w; default %(default)s",
    )
    time_group.add_argument(
        "--range",
        nargs=2,
        metavar=("START", "END"),
        help="half-open; UTC without an offset",
    )
    time_group.add_argument(
        "--all-time", action="store_true", help="no range beside any that --where sets"
    )
    extract_parser.add_argument("--now", help="the instant to look back from")
    extract_parser.add_argument(
        "--select", nargs="+", default=FIELDS, metavar="FIELD|LABEL=SQL"
    )
    extract_parser.add_argument("--where", metavar="SQL", help="a condition on points")
    extract_parser.add_argument(
        "--tags", nargs="*", default=["device"], help="columns that tell series apart"
    )
    extract_parser.add_argument(
        "--every", type=_bucket_width, default="1ms", help="bucket width, or 'all'"
    )
    extract_parser.add_argument(
        "--fill",
        type=_fill_mode,
        default="none",
        help=f"a number or {list(FILL_MODES)}",
    )
    add_command("extract-requests", _extract_requests, "points", "requests", "output")
    add_command("extract-history", _extract_history, "points", "output")
    add_command("flatten", _flatten, "folder", "output")

    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument(
        "--quarantine", metavar="PATH", help="also write the rejected records there"
    )
    for command_parser, sources in (
        (audit_parser, (NODE, OUTDOOR, ROOM)),
        (add_command("rebuild-impact", _rebuild_impact, "store"), (OUTDOOR, ROOM)),
        (add_command("consolidate", _consolidate, "store"), (NODE, OUTDOOR, ROOM)),
    ):
        for source in sources:
            command_parser.add_argument(
                f"--{source}", metavar="FOLDER", help=f"folder of {source} exports"
            )
    add_command("correct", _correct, "folder", "store")
    add_command("import-responses", _import_responses, "folder", "export", "store")
    add_command("import-table", _import_table, "table", "store")
    add_command("import-devices", _import_devices, "folder", "store")
    add_command("compact", _compact, "store").add_argument(
        "--shards", type=int, help="by default, what suits its size"
    )
    add_command("roll-up", _roll_up, "store", "output", "cutoff")
    export_parser = add_command("export-devices", _export_devices, "store", "output")
    export_parser.add_argument("--devices", nargs="+")
    export_parser.add_argument(
        "--all-columns", action="store_true", help="not just the five metrics"
    )

    add_command("devices", _devices, "store")
    report_parser = add_command("report", _report, "store", "start_date", "end_date")
    views = ["summary", "text", "daily", "series", "hourly"]
    report_parser.add_argument("--view", choices=views, default=views[0])
    report_parser.add_argument(
        "--metric", default="pm.2.5", help="for the series and hourly views"
    )
    report_parser.add_argument("--devices", nargs="+")

    watch_points_parser = add_command(
        "watch-points", _watch_points, "points", "output", "state"
    )
    watch_points_parser.add_argument(
        "--table", choices=_LIVE_TABLES, default="readings"
    )
    for watch_parser in (
        watch_points_parser,
        add_command(
            "watch-indoor-outdoor",
            _watch_indoor_outdoor,
            "points",
            "outdoor",
            "output",
            "state",
        ),
        add_command("watch-responses", _watch_responses, "folder", "store", "state"),
        add_command("watch-rooms", _watch_rooms, "folder", "store", "state"),
    ):
        watch_parser.add_argument(
            "--every", help="such as '10 minutes'; by default, catch up and end"
        )

    add_command("run", _run, "name", "data_dir")
    return parser
