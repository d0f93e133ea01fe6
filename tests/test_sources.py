"""Tests for directory readers and write/read round trips of each output format."""

import json
from datetime import timedelta
from functools import partial

import pytest

from dustline.operators.audits import get_file_statuses, profile_columns
from dustline.operators.exports import unpivot_exports
from dustline.paths import Location
from dustline.schema import READING_COLUMNS, READING_SCHEMA
from dustline.session import overridden
from dustline.sources import device_csv, folders
from dustline.sources.device_csv import (
    read_device_csv,
    read_legacy_files,
    write_device_csv,
)
from dustline.sources.flat_csv import read_flat_csv, write_flat_csv
from dustline.sources.folders import (
    FILE_SCHEMA,
    read_csv_files,
    read_files,
    read_responses,
)
from tests.awkward_study import LEGACY_FILES, NODE_FILES, EDGE_CASE_IDS
from tests.support import (
    assert_rows_equal,
    parse_ts,
    list_data_files,
    create_df,
    write_files,
    write_parquet,
)


def test_read_files_returns_top_level_files_with_exact_names(spark, tmp_path):
    files = {
        "a b+%20é#[1].csv": "x",
        "empty.csv": "",
        "zone=3.txt": "y",
        "_a.json": "",
        ".b.csv": "é",
        "c:d.csv": "z",
    }
    ignored_files = {
        "sub/z.csv": "no",
        "k=v/z.csv": "no",
        "sub/empty too.csv": "",
        "_SUCCESS": "",
        ".half.csv.tmp": "",
    }
    folder = write_files(tmp_path / "in [box] {1}", {**files, **ignored_files})
    assert_rows_equal(
        read_files(spark, folder + "/").select("file_name", "content"), files.items()
    )


def test_unreadable_file_is_reported(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Location, "files", lambda *_: [("_gone.csv", 9, 0)])
    folder = write_files(tmp_path, {"a.csv": "time,device\n1,2"})
    statuses_df = get_file_statuses({"node": read_csv_files(spark, folder)}).drop(
        "source"
    )
    assert_rows_equal(statuses_df, [("_gone.csv", "unreadable", 0), ("a.csv", "ok", 1)])
    assert (
        read_responses(spark, folder).filter("status = 'unreadable'").first().file_name
        == "_gone.csv"
    )


def test_column_names_come_from_each_file_header(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": 'x,y,x,\n1,"2,""3""",4,5,6\n', "b.csv": "\ny,x\r\n\r\n7\r\n,8"},
    )
    assert_rows_equal(
        unpivot_exports({"node": read_csv_files(spark, folder)}).drop("source"),
        [
            ("a.csv", 1, "x", "1"),
            ("a.csv", 1, "y", '2,"3"'),
            ("b.csv", 1, "x", None),
            ("b.csv", 1, "y", "7"),
            ("b.csv", 2, "x", "8"),
            ("b.csv", 2, "y", None),
        ],
    )


@pytest.mark.parametrize("block_bytes", [10_000, 50], ids=["whole", "split"])
def test_csv_directory_matches_packed_parquet_input(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(
        folders,
        "read_awkward_lines",
        partial(folders.read_awkward_lines, block_bytes=block_bytes),
    )
    prefixes = ("", "\N{BYTE ORDER MARK}", "\r\n" * 40)
    suffixes = ("", "\r", "\r\n", "\n\r", "\r\r\n\n\n")
    texts = (
        f"{prefix}x,y\r\n{'1,é\n' * 30}5,6{suffix}"
        for prefix in prefixes
        for suffix in suffixes
    )
    files = {
        **NODE_FILES,
        **{f"{index}.csv": text for index, text in enumerate(texts)},
        "bare.csv": "x,y\r",
    }
    files |= {
        f"{name_prefix}{name}": text
        for name, text in files.items()
        if name.endswith(".csv")
        for name_prefix in ("_", "a:")
    }
    parquet_path = write_parquet(
        tmp_path / "in.parquet",
        FILE_SCHEMA,
        [(name, None, text) for name, text in files.items()],
    )
    parquet_sources = {"node": read_csv_files(spark, parquet_path)}
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        directory_sources = {
            "node": read_csv_files(spark, write_files(tmp_path / "in", files))
        }
    assert_rows_equal(
        unpivot_exports(directory_sources), unpivot_exports(parquet_sources)
    )
    assert_rows_equal(
        get_file_statuses(directory_sources), get_file_statuses(parquet_sources)
    )
    timestamp_columns = ["first_landed", "last_landed"]
    assert_rows_equal(
        profile_columns(directory_sources).drop(*timestamp_columns),
        profile_columns(parquet_sources).drop(*timestamp_columns),
    )


def test_invalid_utf8_is_read_with_replacement_characters(spark, tmp_path):
    # Synthetic file with the wrong encoding.
    (tmp_path / "latin.csv").write_bytes("temp(°F),rh\n1,2\n".encode("latin-1"))
    cells_df = unpivot_exports({"room": read_csv_files(spark, str(tmp_path))}).select(
        "column_name", "cell"
    )
    assert_rows_equal(
        cells_df, [("temp(\N{REPLACEMENT CHARACTER}F)", "1"), ("rh", "2")]
    )


def test_responses_with_wrong_field_types_are_malformed(spark, tmp_path):
    def make_response(**overrides):
        series = {
            "tags": {"devID": "a"},
            "columns": ["time", "rh"],
            "values": [["2024-10-07 12:00", 1]],
            **overrides,
        }
        return json.dumps({"results": [{"series": [series]}]})

    # Synthetic malformed responses.
    malformed_bodies = [
        *(make_response(tags={"devID": value}) for value in ({"x": 1}, 7, True)),
        *(
            make_response(values=[None, ["2024-10-07 12:00", cell]])
            for cell in ({"x": 1}, [1], False)
        ),
        *(
            make_response(name=1),
            make_response(columns=["time", 5]),
            make_response(values=[1]),
            make_response(tags=[]),
        ),
        *(
            '{"error":false}',
            '{"results":[{},{"error":{}}]}',
            '{"results":[{"statement_id":"0"}]}',
            "null",
        ),
        *(
            make_response() + suffix
            for suffix in ('],"x":[1', ',{"error":"0"}]}', ",{}")
        ),
    ]
    valid_bodies = [
        make_response(
            tags={"devID": '{"x":1}', "other": None}, name=None, partial=True
        ),
        make_response(
            values=[["true", "[1]", "{", None, 1e300]], columns=["time", None]
        ),
        '{"error":null,' + make_response()[1:],
    ]
    bodies = {
        f"{index}.json": body
        for index, body in enumerate([*malformed_bodies, *valid_bodies])
    }
    statuses_df = read_responses(spark, write_files(tmp_path, bodies)).select(
        "file_name", "status"
    )
    assert_rows_equal(
        statuses_df,
        [
            (name, "ok" if body in valid_bodies else "malformed")
            for name, body in bodies.items()
        ],
    )


def test_flat_csv_writes_field_names_utc_timestamps_and_nulls_as_none(
    strained, tmp_path
):
    rows = [
        ("007", parse_ts("2024-10-07T00:06:00.123"), None, 21.5),
        (None, parse_ts("2024-10-07T00:00"), 8.0, None),
    ]
    df = create_df(
        strained, "device string, ts timestamp, pm_2_5 double, temp_c double", rows
    )
    write_flat_csv(df.coalesce(1), str(tmp_path))
    assert [file.read_text() for file in list_data_files(tmp_path)] == [
        "device,time,pm.2.5,tempC\n"
        "None,2024-10-07T00:00:00.000Z,8.0,None\n"
        "007,2024-10-07T00:06:00.123Z,None,21.5\n"
    ]


def test_flat_csv_round_trips_edge_case_ids_and_values(strained, tmp_path):
    ids = [
        *EDGE_CASE_IDS,
        None,
        "\\None",
        "\\",
        '"',
        '""',
        "#1",
        "two\nlines",
        "two\r\nlines",
        "\t",
        'e"x"',
        "\x01",
    ]
    rows = [
        (device, parse_ts("1969-12-31T23:59:59.999"), 10.0**-index / 3)
        for index, device in enumerate(ids)
    ]
    df = create_df(strained, "device string, ts timestamp, rh double", rows)
    write_flat_csv(df, str(tmp_path))
    assert_rows_equal(read_flat_csv(strained, str(tmp_path), df.schema), rows)


def test_device_csv_disambiguates_repeated_dst_hour(spark, tmp_path):
    rows = [
        ("007", parse_ts("2024-11-03T06:10"), 2.0),
        ("007", parse_ts("2024-11-03T05:30:00.25"), 1.0, None, 70.0),
    ]
    write_device_csv(create_df(spark, READING_SCHEMA, rows), str(tmp_path))
    assert [file.read_text() for file in list_data_files(tmp_path / "device=007")] == [
        "time,pm.2.5,pm.10,tempF,rh,aqi\n"
        "2024-11-03 01:30:00.250000-04:00,1.0,,70.0,,\n"
        "2024-11-03 01:10:00-05:00,2.0,,,,\n"
    ]


def test_device_csv_numbers_records_consecutively_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(device_csv, "ROWS_PER_FILE", 7)
    expected = [
        (
            "big",
            record_no,
            parse_ts("2024-11-03T00:00") + timedelta(minutes=5 * record_no),
        )
        for record_no in range(1, 151)
    ]
    readings_df = create_df(
        spark, READING_SCHEMA, [(device, ts) for device, _, ts in reversed(expected)]
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_device_csv(readings_df, str(tmp_path))
    assert len(list_data_files(tmp_path)) > 20
    assert_rows_equal(
        read_device_csv(spark, str(tmp_path)).select("device", "record_no", "ts"),
        expected,
    )


def test_device_csv_overwrites_only_written_device_partitions(spark, tmp_path):
    initial_rows = [
        (device, parse_ts("2024-01-01T00:00"), 1.0, None, None, None, None)
        for device in EDGE_CASE_IDS
    ]
    replacement_rows = [
        (EDGE_CASE_IDS[0], parse_ts("2024-02-01T00:00"), 2.0, None, None, None, None)
    ]
    for rows in (initial_rows, replacement_rows):
        write_device_csv(create_df(spark, READING_SCHEMA, rows), str(tmp_path))
    assert_rows_equal(
        read_device_csv(spark, str(tmp_path)).select(*READING_COLUMNS),
        replacement_rows + initial_rows[1:],
    )


def test_legacy_files_can_be_loaded_by_device(spark, tmp_path):
    filtered_df = read_legacy_files(
        spark, write_files(tmp_path, LEGACY_FILES), ["007", "empty", "missing"]
    )
    assert_rows_equal(
        filtered_df.select("device", "record_no", "pm_2_5"),
        [("007", record_no, float(record_no)) for record_no in (1, 3, 4)],
    )
