"""Tests for partitioned table updates, including recovery from interrupted writes."""

import shutil
from pathlib import Path

import pytest

from dustline.functions.times import DAY
from dustline.sources.flat_csv import write_flat_csv
from dustline.sources.partitioned import Layout, PartitionedTable, write_table
from tests.support import (
    assert_rows_equal,
    parse_ts,
    list_data_files,
    create_df,
    write_parquet,
)

SCHEMA = "device string, ts timestamp, value bigint"
KEY = ["device", "ts"]
MONDAY = parse_ts("2024-10-07T12:00")
TUESDAY = parse_ts("2024-10-08T12:00")
START = [("a", MONDAY, 1), ("b", MONDAY, 2), ("a", TUESDAY, 3)]


def reopen_table(spark, path):
    return PartitionedTable(spark, str(path), SCHEMA, Layout.by_day())


@pytest.fixture
def table(spark, tmp_path):
    table = reopen_table(spark, tmp_path / "table")
    assert table.read().collect() == []
    table.append(create_df(spark, SCHEMA, START))
    return table


def test_insert_missing_preserves_existing_rows_and_files(spark, table):
    original_files = list_data_files(table.path)
    for _ in range(2):
        table.insert_missing(
            create_df(spark, SCHEMA, [("a", MONDAY, 9), ("c", MONDAY, 4)]), KEY
        )
    assert_rows_equal(table.read(), [*START, ("c", MONDAY, 4)])
    assert (
        original_files < list_data_files(table.path)
        and len(list_data_files(table.path)) == len(original_files) + 1
    )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = list_data_files(f"{table.path}/utc_date=2024-10-08")
    table.upsert(create_df(spark, SCHEMA, [("a", MONDAY, None)]), KEY)
    assert_rows_equal(
        spark.read.parquet(table.path).drop("utc_date"),
        [("a", MONDAY, None), *START[1:]],
    )
    assert unaffected_files < list_data_files(table.path)
    assert not list(Path(table.path).glob("_staged-*"))


def test_replace_with_no_rows_clears_partition(spark, table):
    table.replace(
        create_df(spark, "ts timestamp", [(TUESDAY,)]), create_df(spark, SCHEMA, [])
    )
    assert_rows_equal(table.read(), START[:2])


def test_compaction_rewrites_only_partitions_with_too_many_small_files(spark, table):
    new_rows = [("c", MONDAY, 4), ("d", MONDAY, 5)]
    for row in new_rows:
        table.append(create_df(spark, SCHEMA, [row]))
    unaffected_files = list_data_files(f"{table.path}/utc_date=2024-10-08")
    table.compact(max_small_files=2)
    assert_rows_equal(table.read(), START + new_rows)
    assert (
        unaffected_files < list_data_files(table.path)
        and len(list_data_files(table.path)) == 2
    )


def test_conflict_lookup_skips_time_range_between_old_and_recent_rows(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, Layout.by_device(shards=1))
    rows = [("a", MONDAY + days * DAY, days) for days in range(50)]
    table.append(create_df(spark, SCHEMA, rows))
    assert_rows_equal(
        table.read_rivals(create_df(spark, SCHEMA, rows[::49])), rows[::49]
    )
    assert_rows_equal(table.read_rivals(create_df(spark, SCHEMA, rows)), rows)


def test_writers_refuse_to_overwrite_unrelated_data(spark, tmp_path, table):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt", table.path):
        for write in (write_table, write_flat_csv):
            with pytest.raises(ValueError, match="other data"):
                write(create_df(spark, SCHEMA, START), str(path))
    assert_rows_equal(table.read(), START)


def test_interrupted_partition_overwrite_loses_no_data(spark, table, monkeypatch):
    def fail_mid_write(layout, rows, path, mode, keep_others):
        shutil.rmtree(f"{path}/utc_date=2024-10-07")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Layout, "write", fail_mid_write)
        table.upsert(create_df(spark, SCHEMA, [("a", MONDAY, 7)]), KEY)
    assert_rows_equal(
        reopen_table(spark, table.path).read(), [("a", MONDAY, 7), *START[1:]]
    )

    reopen_table(spark, table.path).upsert(
        create_df(spark, SCHEMA, [("a", MONDAY, 8)]), KEY
    )
    assert_rows_equal(
        reopen_table(spark, table.path).read(), [("a", MONDAY, 8), *START[1:]]
    )


def test_task_output_from_aborted_write_is_not_committed(spark, table):
    row = ("c", MONDAY, 4)
    orphan_file = "_temporary/0/task_202410071200000000_0001_m_000000/utc_date=2024-10-07/part-0.parquet"
    write_parquet(Path(table.path, orphan_file), SCHEMA, [row])
    table.insert_missing(create_df(spark, SCHEMA, [row]), KEY)
    assert_rows_equal(table.read(), [*START, row])
