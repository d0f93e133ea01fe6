"""Test ingestion from files on disk into a store, and store maintenance."""

from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest

from dustline import Site
from dustline.functions.sql import is_in
from dustline.operators import joins
from dustline.operators.dedup import merge_keep_existing
from dustline.operators.thinning import with_rollup_stats
from dustline.plans import ingest, upkeep
from dustline.schema import POINT_SCHEMA, READING_COLUMNS, READING_SCHEMA
from dustline.session import overridden
from dustline.sources.logged import Version
from dustline.sources.store import (
    import_readings,
    load_device,
    read_readings,
    read_store,
)
from tests.awkward_study import NODE_FILES, OUTDOOR_FILES, ROOM_FILES
from tests.support import (
    assert_rows_equal,
    parse_ts,
    list_data_files,
    create_df,
    collect_sorted_rows,
    write_files,
    write_parquet,
)

NOON = parse_ts("2024-10-07T12:00")
STORED_READINGS = [
    ("d1", NOON, 1.0),
    ("room", NOON, 2.0),
    ("88439", NOON, 3.0),
    ("88439-b7", NOON, 4.0),
]
NODE_EXPORT = {
    "a.csv": "device,time,pm.2.5,TVOC,\nd1,2024-10-07T12:00Z,9,5,\nd1,2023-10-07T12:00Z,8,6,\n"
}
ALL_FORMAT_EXPORTS = {
    **NODE_EXPORT,
    "roof.csv": "time_stamp,pm2.5_alt\n2024-01-01T00:00Z,6\n",
    "room.csv": "timestamp(America/New_York),pm25\n2024-10-07 08:00,5\n",
}


@contextmanager
def stopping_after(monkeypatch, commits):
    """Allow ``commits`` version commits, then fail the next and expect the block to raise ``InterruptedError``."""
    original_record = Version.record
    allowed_commits = iter(range(commits))

    def record_or_fail(*args):
        if next(allowed_commits, None) is None:
            raise InterruptedError
        return original_record(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Version, "record", record_or_fail)
        yield


@pytest.fixture
def store(spark, tmp_path):
    """Create a single-shard store so that every change targets a shard shared with other devices."""
    path = str(tmp_path / "store")
    import_readings(
        spark,
        write_parquet(tmp_path / "stored.parquet", READING_SCHEMA, STORED_READINGS),
        path,
        shards=1,
    )
    return path


def read_pm25_levels(spark, store):
    return read_store(spark, store).select("device", "ts", "pm_2_5")


def test_node_ingest_is_idempotent_and_append_only(spark, tmp_path, store):
    folder = write_files(
        tmp_path / "in",
        {**NODE_EXPORT, "b.csv": "time\n2024-01-01 00:00\n", "c.txt": "x"},
    )
    files_before = list_data_files(store)

    report = ingest.ingest_node_exports(spark, folder, store).save(
        str(tmp_path / "report")
    )
    assert_rows_equal(
        report.devices_written.select("device", "origin", "readings"),
        [("d1", "node", 1)],
    )
    skipped = report.skipped_files.select("file_name", "status")
    assert_rows_equal(skipped, [("b.csv", "no_device_column"), ("c.txt", "ignored")])
    assert ingest.ingest_node_exports(spark, folder, store).devices_written.isEmpty()

    history = [
        (row.pm_2_5, row.extras, row.record_no)
        for row in load_device(spark, store, "d1").collect()
    ]
    assert history == [(8.0, {"TVOC": "6"}, 2), (1.0, None, None)]
    assert files_before < list_data_files(store)


def test_outdoor_exports_replace_exactly_one_device(spark, tmp_path, store):
    folder = write_files(
        tmp_path / "in", {"a.csv": "time_stamp,pm2.5_alt\n2024-01-01T00:00-05:00,6\n"}
    )
    ingest.ingest_outdoor_exports(spark, folder, store)
    ingest.ingest_outdoor_exports(spark, folder, store, Site(outdoor_device="d1"))
    rebuilt = [
        (device, parse_ts("2024-01-01T05:00"), 6.0) for device in ("88439", "d1")
    ]
    assert_rows_equal(
        read_pm25_levels(spark, store),
        [*rebuilt, STORED_READINGS[1], STORED_READINGS[3]],
    )


def consolidate_all(spark, folder, store):
    ingest.consolidate(spark, store, folder, folder, folder)


def parse_written_rows(files, *columns):
    """Read the given columns from Parquet files with PyArrow, bypassing dustline's readers."""
    return [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read(columns).to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (ingest.ingest_outdoor_exports, {"88439"}),
        (ingest.ingest_room_exports, {"room"}),
        (ingest.upsert_corrections, {"d1"}),
        (consolidate_all, {"d1", "room", "88439"}),
    ],
)
def test_update_does_not_rewrite_other_devices_in_shard(
    spark, tmp_path, store, job, changed
):
    files_before = list_data_files(store)
    job(spark, write_files(tmp_path / "in", ALL_FORMAT_EXPORTS), store)
    assert files_before < list_data_files(store)
    assert {
        device
        for (device,) in parse_written_rows(
            list_data_files(store) - files_before, "device"
        )
    } == changed
    unchanged = read_pm25_levels(spark, store).filter(~is_in("device", changed))
    assert_rows_equal(
        unchanged, [row for row in STORED_READINGS if row[0] not in changed]
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_compaction_deduplicates_and_reshards(
    spark, tmp_path, store, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    folder = write_files(tmp_path / "in", ALL_FORMAT_EXPORTS)
    ingest.upsert_corrections(spark, folder, store)
    ingest.ingest_room_exports(spark, folder, store)
    expected = [
        ("d1", NOON, 9.0),
        ("d1", parse_ts("2023-10-07T12:00"), 8.0),
        ("room", NOON, 5.0),
        *STORED_READINGS[2:],
    ]
    assert_rows_equal(read_pm25_levels(spark, store), expected)

    report = upkeep.compact_store(spark, store, shards=3)
    assert_rows_equal(
        report, [("before", 3, 7), ("after", len(list_data_files(store)), 5)]
    )
    assert sorted(
        parse_written_rows(list_data_files(store), "device", "ts", "pm_2_5")
    ) == sorted(expected)
    assert (
        len({file.parent for file in list_data_files(store)})
        == len(list_data_files(store))
        > 1
    )
    assert [row.extras for row in load_device(spark, store, "d1").collect()] == [
        {"TVOC": "6"},
        {"TVOC": "5"},
    ]
    compacted_files = list_data_files(store)
    upkeep.compact_store(spark, store, shards=3)
    assert list_data_files(store) == compacted_files


@pytest.mark.parametrize("commits", [0, 1])
def test_interrupted_compaction_loses_no_data(spark, store, monkeypatch, commits):
    with stopping_after(monkeypatch, commits):
        upkeep.compact_store(spark, store, shards=5)
    assert_rows_equal(read_pm25_levels(spark, store), STORED_READINGS)
    assert_rows_equal(load_device(spark, store, "room").select("pm_2_5"), [(2.0,)])
    upkeep.compact_store(spark, store, shards=5)
    assert sorted(
        parse_written_rows(list_data_files(f"{store}/data"), "device", "ts", "pm_2_5")
    ) == sorted(STORED_READINGS)


def test_exports_without_valid_records_preserve_existing_rows(spark, tmp_path, store):
    folder = write_files(
        tmp_path / "in",
        {"room.csv": "timestamp(America/New_York),time_stamp\njunk,junk\n"},
    )
    files_before = list_data_files(store)
    ingest.consolidate(spark, store, outdoor_folder=folder, room_folder=folder)
    assert list_data_files(store) == files_before


def test_room_timestamps_use_site_time_zone(spark, tmp_path, store):
    folder = write_files(
        tmp_path / "in",
        {"room (2).csv": "timestamp(Europe/Paris),pm25\n2024-07-01 12:00,5\n"},
    )
    ingest.ingest_room_exports(spark, folder, store, Site(zone="Europe/Paris"))
    assert_rows_equal(
        read_pm25_levels(spark, store),
        [
            ("room", parse_ts("2024-07-01T10:00"), 5.0),
            STORED_READINGS[0],
            *STORED_READINGS[2:],
        ],
    )


def test_last_ingested_source_wins_on_device_id_conflict(spark, tmp_path, store):
    files = {
        "88439.csv": "timestamp(America/New_York),pm25\n2024-07-01 12:00,5\n",
        "roof.csv": "time_stamp,pm2.5_alt\n2024-07-02 12:00,6\n",
        "nodes.csv": "device,time,pm.2.5\n88439,2024-07-03 12:00,7\n",
    }
    folder = write_files(tmp_path / "in", files)
    ingest.consolidate(spark, store, folder, folder, folder)
    assert_rows_equal(
        read_store(spark, store, ["88439"]).select("origin", "pm_2_5"), [("room", 5.0)]
    )


def test_resumed_consolidation_matches_uninterrupted_run(spark, tmp_path, monkeypatch):
    files_by_source = {"node": NODE_FILES, "outdoor": OUTDOOR_FILES, "room": ROOM_FILES}
    folders = [
        write_files(tmp_path / source, files)
        for source, files in files_by_source.items()
    ]
    baseline_store = str(tmp_path / "unbroken")
    interrupted_store = str(tmp_path / "stopped")
    ingest.consolidate(spark, baseline_store, *folders)

    with stopping_after(monkeypatch, commits=2):
        ingest.consolidate(spark, interrupted_store, *folders)
    assert_rows_equal(
        read_store(spark, interrupted_store).select("origin").distinct(), [("node",)]
    )
    ingest.consolidate(spark, interrupted_store, *folders)
    assert (
        collect_sorted_rows(read_readings(spark, interrupted_store))
        == collect_sorted_rows(read_readings(spark, baseline_store))
        != []
    )


def test_corrections_upsert_entire_row_from_latest_file(spark, tmp_path, store):
    write_files(
        tmp_path / "in",
        {"z.csv": "device,time,pm.2.5\nd1,2024-10-07 12:00,5\n"},
        parse_ts("2024-11-01T00:00"),
    )
    latest_export = {"a.csv": "device,time,rh\nd1,2024-10-07 12:00,40\n"}
    folder = write_files(tmp_path / "in", latest_export, parse_ts("2024-11-02T00:00"))
    for _ in range(2):
        ingest.upsert_corrections(spark, folder, store)
        assert_rows_equal(
            read_pm25_levels(spark, store), [("d1", NOON, None), *STORED_READINGS[1:]]
        )


def test_corrections_report_skipped_files_without_rescanning(spark, tmp_path, store):
    folder = write_files(
        tmp_path / "in", {**NODE_EXPORT, "untimed.csv": "device,rh\nd1,40\n"}
    )
    report = ingest.upsert_corrections(spark, folder, store)
    assert_rows_equal(
        report.skipped_files.select("file_name", "records"), [("untimed.csv", 1)]
    )
    assert report.skipped_files.inputFiles() == []


def test_merge_keeps_existing_rows_and_first_record_per_new_key(spark):
    incoming = [
        ("d1", NOON, 9.0, "a", 1),
        ("new", NOON, 7.0, "b", 1),
        ("new", NOON, None, "a", 2),
    ]
    merged = merge_keep_existing(
        create_df(spark, READING_SCHEMA, STORED_READINGS),
        create_df(
            spark,
            "device string, ts timestamp, pm_2_5 double, file_name string, record_no int",
            incoming,
        ),
    )
    assert_rows_equal(
        merged.select("device", "ts", "pm_2_5"), [*STORED_READINGS, ("new", NOON, None)]
    )


def test_loaded_legacy_files_can_be_read_by_device(spark, tmp_path):
    files = {
        f"{device}.csv": "time,pm.2.5\n2024-10-07 08:00-04:00,1\n"
        for device in ("007", "7", "8")
    }
    ingest.load_legacy_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "table")
    )
    loaded = read_store(spark, str(tmp_path / "table"), ["007", "unknown"]).select(
        *READING_COLUMNS[:3]
    )
    assert_rows_equal(loaded, [("007", NOON, 1.0)])


@pytest.mark.parametrize("already_merged", [False, True])
def test_daily_average_refresh_is_incremental_and_idempotent(
    spark, tmp_path, store, already_merged
):
    folder = write_files(tmp_path / "in", NODE_EXPORT)
    daily_path = str(tmp_path / "daily")
    upkeep.build_daily_averages(spark, store, daily_path)
    files_before = list_data_files(daily_path)
    if already_merged:
        ingest.ingest_node_exports(spark, folder, store)
    unchanged = [
        (device, date(2024, 10, 7), 1, level, False)
        for device, _, level in STORED_READINGS
    ]
    for _ in range(2):
        averages = upkeep.refresh_daily_averages(spark, folder, store, daily_path)
        averages = averages.select(
            "device", "local_date", "readings", "pm_2_5", "refreshed"
        )
        assert_rows_equal(
            averages, [*unchanged, ("d1", date(2023, 10, 7), 1, 8.0, True)]
        )
    assert files_before < list_data_files(daily_path)


def test_daily_average_refresh_writes_only_affected_device_days(spark, tmp_path, store):
    folder = write_files(
        tmp_path / "in", {"a.csv": "device,time,pm.2.5\nd1,2024-10-07 13:00,3\n"}
    )
    daily_path = str(tmp_path / "daily")
    upkeep.build_daily_averages(spark, store, daily_path)
    files_before = list_data_files(daily_path)
    averages = upkeep.refresh_daily_averages(spark, folder, store, daily_path)
    assert_rows_equal(
        averages.filter("device = 'd1'").select("readings", "pm_2_5"), [(2, 2.0)]
    )
    assert files_before < list_data_files(daily_path) and averages.count() == len(
        STORED_READINGS
    )
    assert set(
        parse_written_rows(
            list_data_files(daily_path) - files_before, "device", "local_date"
        )
    ) == {("d1", date(2024, 10, 7))}


def test_rollup_is_idempotent_and_can_advance_cutoff(spark, tmp_path, awkward):
    def roll_up(source, name, cutoff):
        return with_rollup_stats(
            upkeep.roll_up_store(spark, source, str(tmp_path / name), cutoff)
        ).drop("pooled")

    readings_path = f"{awkward}/stored_readings.parquet"
    rollup_path = str(tmp_path / "once")
    assert collect_sorted_rows(
        roll_up(readings_path, "once", "2024-07-01 00:00")
    ) == collect_sorted_rows(roll_up(rollup_path, "twice", "2024-07-01 00:00"))
    assert_rows_equal(
        roll_up(rollup_path, "further", "2024-11-01 00:00"),
        roll_up(readings_path, "direct", "2024-11-01 00:00"),
    )
    with pytest.raises(ValueError, match="full UTC hour"):
        roll_up(readings_path, "uneven", "2024-07-01 00:30")
    with pytest.raises(ValueError, match="beside its source"):
        roll_up(rollup_path, "once", "2024-07-01 00:00")


def test_rolled_up_store_ingests_exports_without_double_counting(
    spark, tmp_path, store
):
    rollup_path = str(tmp_path / "thinned")
    second_rollup_path = str(tmp_path / "again")
    folder = write_files(
        tmp_path / "in", {"a.csv": "device,time,pm.2.5\nd1,2024-10-07 12:30,5\n"}
    )
    ingest.ingest_node_exports(spark, folder, store)
    upkeep.roll_up_store(spark, store, rollup_path, "2024-11-01 00:00")

    write_files(
        tmp_path / "in", {"b.csv": "device,time,pm.2.5\nd1,2024-10-07 13:10,7\n"}
    )
    ingest.consolidate(
        spark, rollup_path, folder, write_files(tmp_path / "outdoor", OUTDOOR_FILES)
    )
    ingest.upsert_corrections(spark, folder, rollup_path)
    hourly_stats = with_rollup_stats(
        upkeep.roll_up_store(spark, rollup_path, second_rollup_path, "2024-11-01 00:00")
    ).filter("device = 'd1'")
    expected = [(NOON, 2, 3.0, 5.0), (parse_ts("2024-10-07T13:00"), 1, 7.0, 7.0)]
    assert_rows_equal(
        hourly_stats.select("ts", "readings", "pm_2_5", "pm_2_5_max"), expected
    )
    assert parse_written_rows(
        list_data_files(f"{rollup_path}/_set_aside"), "device", "pm_2_5"
    ) == [("d1", 5.0)]


def test_validation_routes_each_point_to_clean_or_quarantine(spark, tmp_path):
    valid_point = {"point_id": 1, "device": "a", "rh": 100.0, "pm_1_0": 9.0}
    invalid_point = {"point_id": 2, "device": "", "rh": 100.5}
    points_path = write_parquet(
        tmp_path / "points.parquet", POINT_SCHEMA, [valid_point, invalid_point] * 2
    )
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    violations = upkeep.validate_points(spark, points_path, clean_path, quarantine_path)
    assert_rows_equal(
        violations.select("point_id", "rule_name"),
        [(2, "no_device"), (2, "humidity_range")],
    )
    assert [
        collect_sorted_rows(spark.read.parquet(path).select("point_id"))
        for path in (clean_path, quarantine_path)
    ] == [
        [(1,)],
        [(2,)],
    ]


def test_validation_uses_multiple_tasks_despite_coarse_partition_settings(
    spark, tmp_path
):
    # Use synthetic display names that compress poorly.
    name_expr = " || ".join(f"sha2(id || '-{part}', 512)" for part in range(8))
    points = spark.range(40_000).selectExpr(
        "id AS point_id", "'a' AS device", f"{name_expr} AS display_name", "50D AS rh"
    )
    points_path, clean_path, quarantine_path = (
        str(tmp_path / name) for name in ("points", "clean", "quarantine")
    )
    points.union(points.filter("point_id < 100")).write.parquet(points_path)
    coarse_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }
    with overridden(spark, coarse_conf):
        assert upkeep.validate_points(
            spark, points_path, clean_path, quarantine_path
        ).isEmpty()
        assert {key: spark.conf.get(key) for key in coarse_conf} == coarse_conf
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in list_data_files(clean_path)
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) <= 20_000
