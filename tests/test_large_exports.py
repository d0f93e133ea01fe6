"""Test that a directory of exports is merged without shuffling the raw CSV text."""

import random
import re
from datetime import timedelta

import pytest

from dustline.operators import csv_text, joins
from dustline.operators.csv_text import parse_csv_records
from dustline.plans import ingest
from dustline.sources.folders import read_csv_files
from dustline.sources.store import read_store
from tests.support import assert_rows_equal, parse_ts, create_df, write_files

START = parse_ts("2024-10-07T12:00")


def get_shuffle_write_bytes(spark):
    """Return the session's cumulative shuffle write bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(True)
    return sum(
        executors.apply(index).totalShuffleWrite() for index in range(executors.size())
    )


def test_ingest_shuffles_full_rows_only_for_new_readings(spark, tmp_path):
    # Use synthetic notes that compress poorly.
    rng = random.Random(1)
    store = str(tmp_path / "store")
    readings = [
        (START + timedelta(seconds=step), float(step), rng.randbytes(500).hex())
        for step in range(2_000)
    ]

    def to_csv(rows):
        return "device,time,pm.2.5,note\n" + "".join(
            f"d,{ts.isoformat()},{pm},{note}\n" for ts, pm, note in rows
        )

    ingest.ingest_node_exports(
        spark,
        write_files(tmp_path / "first", {"a.csv": to_csv(readings[:1_900])}),
        store,
    )
    files = {
        "a.csv": to_csv(readings),
        "b.csv": to_csv([(readings[-1][0], -1.0, "a later copy")]),
    }
    bytes_before = get_shuffle_write_bytes(spark)
    ingest.ingest_node_exports(spark, write_files(tmp_path / "second", files), store)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < len(files["a.csv"]) / 4
    assert_rows_equal(
        read_store(spark, store).select("ts", "pm_2_5", "extras.note"), readings
    )


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_filter_preserves_record_numbers_across_chunk_and_bitmap_boundaries(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(csv_text, "_MAX_BROADCAST_BITMAPS", limit)
    files = {
        "long.csv": "n\n\n" + "\n".join(map(str, range(1, 70_001))),
        "short.csv": "n\n1\n2",
        "bare.csv": "n",
    }
    record_numbers = [1, 8, 9, 9_998, 9_999, 32_768, 32_769, 65_536, 65_537, 70_000]
    record_keys = [
        *(("long.csv", number) for number in record_numbers),
        ("short.csv", 2),
    ]
    selected = create_df(spark, "file_name string, record_no int", record_keys)
    filtered = csv_text.filter_selected_records(
        read_csv_files(spark, write_files(tmp_path, files)), selected
    )
    records = (
        parse_csv_records(filtered, {"n": "n"})
        .filter("line != ''")
        .select("file_name", "record_no", "n")
    )
    assert_rows_equal(
        records, [(name, number, str(number)) for name, number in record_keys]
    )


@pytest.mark.parametrize("limit", [0, 100], ids=["shuffled", "broadcast"])
def test_empty_files_are_listed_without_rescanning_text(
    spark, tmp_path, monkeypatch, capsys, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    contents = {
        "a.csv": "n\n1\n1\n",
        "blank.csv": "\n\n",
        "empty.csv": "",
        "_hidden.csv": "",
        "notes.txt": "n\n1",
    }
    files = read_csv_files(spark, write_files(tmp_path, contents))
    expected = [
        (name, name != "notes.txt", 2 if name == "a.csv" else 0) for name in contents
    ]
    assert_rows_equal(files.select("file_name", "is_csv", "record_count"), expected)
    files.explain()
    assert len(re.findall(r"Scan ExistingRDD\[.*\btext#", capsys.readouterr().out)) == 1


@pytest.mark.parametrize("subfolders", [None, "device=", "old é"])
def test_file_name_is_path_relative_to_input_folder(spark, tmp_path, subfolders):
    top_level_paths = ["a.csv", "a b+%2F%3Aé#.csv", "device=1.csv"]
    nested_paths = [
        "device=a%3A +/a.csv",
        "device=7/a.csv",
        "old é1/a.csv",
        "other/a.csv",
    ]
    contents = dict.fromkeys(
        [*top_level_paths, *nested_paths, "device=7/device=7/a.csv"], "n\n1\n"
    )
    files = read_csv_files(
        spark, write_files(tmp_path / "in %41+" / "device=7", contents), subfolders
    )
    expected = top_level_paths + [
        name for name in nested_paths if subfolders and name.startswith(subfolders)
    ]
    assert_rows_equal(
        files.select("file_name", "record_count"), [(name, 1) for name in expected]
    )
