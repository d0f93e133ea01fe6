"""Tests that store writes and compaction avoid unnecessary scans and shuffles."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from dustline.functions.times import MINUTE
from dustline.operators import joins
from dustline.plans import ingest
from dustline.schema import METRICS, READING_KEY
from dustline.session import overridden
from dustline.sources import partitioned
from dustline.sources.store import (
    to_store_schema,
    read_extra_column_names,
    open_store,
    read_store,
    write_store,
)
from tests.support import (
    assert_rows_equal,
    parse_ts,
    list_data_files,
    stages_run,
    write_files,
)

NOON = parse_ts("2024-10-07T12:00")
EDGE_CASE_ROWS = [
    ("a", NOON, {"co2": "400", "note": None}),
    ("a", NOON, {"note": "x", "co2": "400"}),
    (None, None, {"a,`b`": ""}),
    ("", NOON, {}),
    ("b", NOON, None),
]


def create_store_df(spark, rows):
    df = spark.createDataFrame(
        rows, "device string, ts timestamp, extras map<string, string>"
    )
    return to_store_schema(
        df.selectExpr("*", *(f"1D AS {name}" for name in METRICS)), origin="node"
    )


def test_extra_columns_are_recorded_without_rescanning_files(spark, tmp_path):
    path = str(tmp_path / "store")
    with stages_run(spark) as stages:
        write_store(create_store_df(spark, EDGE_CASE_ROWS), path, shards=2)
        open_store(spark, path).append(
            create_store_df(spark, [("c", NOON, {"CO2": "1"})])
        )
    assert stages and sum(stage.inputRecords() for stage in stages) == 0
    assert read_extra_column_names(spark, path) == {"co2", "CO2", "note", "a,`b`"}
    assert read_store(spark, path).count() == len(EDGE_CASE_ROWS) + 1


def test_extra_columns_are_recorded_only_for_inserted_rows(spark, tmp_path):
    path = str(tmp_path / "store")
    write_store(create_store_df(spark, []), path, shards=2)
    store = open_store(spark, path)
    for rows in ([], [("a", NOON, None)], [("a", NOON, {"late": "1"})]):
        store.insert_missing(create_store_df(spark, rows), READING_KEY)
        assert read_extra_column_names(spark, path) == set()
    store.insert_missing(
        create_store_df(spark, [("a", NOON, {"late": "1"}), ("b", NOON, {"new": "1"})]),
        READING_KEY,
    )
    assert read_extra_column_names(spark, path) == {"new"}


def test_reads_extra_column_names_from_plain_parquet(spark, tmp_path):
    path = str(tmp_path / "table")
    create_store_df(spark, EDGE_CASE_ROWS).write.parquet(path)
    assert read_extra_column_names(spark, path) == {"co2", "note", "a,`b`"}


def test_legacy_migration_caches_input_only_if_store_has_rows(
    spark, tmp_path, monkeypatch
):
    cached_dfs = []
    original_cached = ingest.cached
    path = str(tmp_path / "store")
    monkeypatch.setattr(
        ingest, "cached", lambda df: cached_dfs.append(df) or original_cached(df)
    )
    files = {
        "a.csv": "time,rh\n2024-10-07 12:00,1\n2024-10-07 12:00,2\n,3\n",
        "empty.csv": "",
    }
    folder = write_files(tmp_path / "in", files)
    for expected_cache_calls in (0, 1):
        ingest.migrate_legacy_files(spark, folder, path)
        assert len(cached_dfs) == expected_cache_calls
        assert_rows_equal(
            read_store(spark, path).select("device", "ts", "rh"), [("a", NOON, 1.0)]
        )


def make_rows_with_note(note, devices, minute_offsets):
    return [
        (device, NOON - offset * MINUTE, {"note": note})
        for offset in minute_offsets
        for device in devices
    ]


def count_notes(store):
    return Counter(map(tuple, store.read().select("device", "extras.note").collect()))


def test_compaction_shuffles_rows_twice_only_if_non_broadcast_keys_may_replace_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    store = open_store(spark, str(tmp_path / "store"), shards=2)
    store.append(
        create_store_df(spark, make_rows_with_note("old", ["node", "room"], range(100)))
    )
    store.upsert(
        create_store_df(spark, make_rows_with_note("corrected", ["node"], range(40))),
        READING_KEY,
    )
    store.upsert(
        create_store_df(spark, make_rows_with_note("rebuilt", ["room"], range(70))),
        ["device"],
    )
    with stages_run(spark) as stages:
        store.compact(shards=3)
    candidate_row_count = 100
    replaced_key_count = 40
    output_row_count = 170
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        == candidate_row_count + replaced_key_count + output_row_count
    )
    assert count_notes(store) == {
        ("node", "old"): 60,
        ("node", "corrected"): 40,
        ("room", "rebuilt"): 70,
    }
    assert read_extra_column_names(spark, store.path) == {"note"}


def test_compaction_copies_one_sorted_file_per_task(spark, tmp_path):
    store = open_store(spark, str(tmp_path / "store"), shards=1)
    store.append(
        create_store_df(
            spark, make_rows_with_note("old", list(map(str, range(300))), range(3))
        )
    )
    with stages_run(spark) as stages:
        store.compact(shards=40)
    files = list_data_files(store.path)
    assert stages[-1].numTasks() == len(files) == len({file.parent for file in files})
    assert stages[-1].shuffleReadRecords() == 0
    for file in files:
        keys = [
            (row["device"], row["ts"])
            for row in pq.ParquetFile(file).read(READING_KEY).to_pylist()
        ]
        assert keys == sorted(keys)


def test_compaction_splits_large_shards_independently(spark, tmp_path, monkeypatch):
    store = open_store(spark, str(tmp_path / "store"), shards=7)
    store.append(
        create_store_df(
            spark, make_rows_with_note("old", list(map(str, range(300))), [0])
        )
    )
    monkeypatch.setattr(partitioned, "_small_write_settings", lambda rows: {})
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with overridden(spark, small_partition_conf), stages_run(spark) as stages:
        store.compact(shards=2)
    first_write_stage = next(stage for stage in stages if stage.outputRecords())
    assert 2 < len(list_data_files(store.path)) <= first_write_stage.numTasks()


@pytest.mark.parametrize(
    "max_broadcast", [0, 3, 100], ids=["both long", "one long", "both short"]
)
def test_interleaved_writes_preserve_null_keys_and_duplicate_rows(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    store = open_store(spark, str(tmp_path / "store"), shards=2)
    store.append(
        create_store_df(
            spark,
            [
                *make_rows_with_note("old", ["a", "a", "b", "", None], [0, 1]),
                ("a", None, None),
            ],
        )
    )
    store.upsert(
        create_store_df(
            spark,
            [*make_rows_with_note("first", ["a", "b", None], [0]), ("a", None, {})],
        ),
        READING_KEY,
    )
    store.upsert(
        create_store_df(spark, make_rows_with_note("rebuilt", ["b", None], [0, 2])),
        ["device"],
    )
    store.upsert(
        create_store_df(spark, make_rows_with_note("second", ["b", "c"], [2])),
        READING_KEY,
    )
    store.replace(spark.sql("SELECT 'c' AS device"), create_store_df(spark, []))
    expected = {
        **dict.fromkeys(
            [("a", "old"), ("a", None), ("", "old"), (None, "old"), (None, "rebuilt")],
            2,
        ),
        **dict.fromkeys(
            [("a", "first"), (None, "first"), ("b", "rebuilt"), ("b", "second")], 1
        ),
    }
    assert count_notes(store) == expected
    store.compact(shards=3)
    assert count_notes(store) == expected


def test_compaction_leaves_no_data_files_when_all_rows_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    store = open_store(spark, str(tmp_path / "store"), shards=2)
    store.append(create_store_df(spark, make_rows_with_note("old", ["a"], [0])))
    store.replace(spark.sql("SELECT 'a' AS device"), create_store_df(spark, []))
    store.compact()
    assert store.read().isEmpty() and not list_data_files(store.path)
