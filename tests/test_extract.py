from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from dustline.functions.times import DAY, HOUR, MICROSECOND, MILLISECOND, MINUTE
from dustline.operators.extract import Extract, extract_series
from dustline.operators.filters import TimeRange, filter_lookback, filter_time_range
from dustline.operators.series import SLICE_ROWS_SETTING
from dustline.plans import extract
from dustline.schema import POINT_SCHEMA
from dustline.session import overridden
from dustline.sources.tables import EXTRACT_REQUEST_SCHEMA
from tests.awkward_study import RESPONSES
from tests.support import (
    assert_rows_equal,
    parse_ts,
    list_data_files,
    create_df,
    collect_sorted_rows,
    write_files,
    write_parquet,
)

START = parse_ts("2024-10-07T00:00")


def make_point(offset, level=1.0, device="a"):
    return {
        "point_id": 0,
        "device": device,
        "ts": START + offset,
        "received_at": START,
        "pm_2_5": level,
    }


@pytest.fixture
def three_days(tmp_path):
    write_parquet(
        tmp_path / "points/first.parquet",
        POINT_SCHEMA,
        [make_point(day * DAY) for day in range(3)],
    )
    return str(tmp_path / "points")


@pytest.mark.parametrize("slice_rows", ["1000", "2"], ids=["short", "paged"])
@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        ("none", [10, 40]),
        ("null", [None, 10, None, None, 40, None]),
        (-1.5, [-1.5, 10, -1.5, -1.5, 40, -1.5]),
        ("previous", [None, 10, 10, 10, 40, 40]),
        ("linear", [None, 10, 20, 30, 40, None]),
    ],
)
def test_fill_modes(spark, slice_rows, fill, expected):
    excluded = [
        make_point(-MINUTE, 99.0),
        make_point(6 * DAY, 99.0),
        make_point(HOUR, None, "valueless"),
    ]
    points = create_df(
        spark,
        POINT_SCHEMA,
        [
            make_point(DAY, 5.0),
            make_point(DAY + HOUR, 15.0),
            make_point(4 * DAY, 40.0),
            *excluded,
        ],
    )
    spec = Extract(TimeRange(START, START + 6 * DAY), ["pm.2.5"], every=DAY, fill=fill)
    with overridden(spark, {SLICE_ROWS_SETTING: slice_rows}):
        assert [
            level for _, _, level in collect_sorted_rows(extract_series(points, spec))
        ] == expected


def test_linear_fill_covers_entire_millisecond_grid(spark):
    points = create_df(
        spark,
        POINT_SCHEMA,
        [make_point(0 * HOUR, 0.0), make_point(HOUR - MILLISECOND, 2.0)],
    )
    grid = extract_series(
        points,
        Extract(TimeRange(START, START + HOUR), ["pm_2_5"], tags=[], fill="linear"),
    )
    assert_rows_equal(grid.agg(F.count("*"), avg("pm_2_5")), [(3_600_000, 1.0)])


def test_time_range_excludes_end_and_lookback_excludes_start(spark):
    points = create_df(
        spark,
        POINT_SCHEMA,
        [make_point(0 * DAY), make_point(DAY), make_point(DAY + MICROSECOND)],
    ).select("ts")
    assert_rows_equal(
        filter_time_range(points, "2024-10-06T20:00-04:00", "10/8/2024 0:00"),
        [(START,)],
    )
    for lookback in ("1d", "1", "24h", "1440m", "86400s", DAY):
        assert_rows_equal(
            filter_lookback(points, lookback, START + DAY), [(START + DAY,)]
        )
    assert (
        datetime.now(UTC)
        < TimeRange.looking_back().start + DAY
        <= datetime.now(UTC) + MICROSECOND
    )


def test_extract_groups_arbitrary_table_by_tags_only(spark, tmp_path):
    rows = [("m1", START, 2.0), ("m1", START + DAY, float("nan")), ("m2", START, 4.0)]
    table_path = write_parquet(
        tmp_path / "power.parquet", "meter.id string, ts timestamp, used double", rows
    )
    spec = Extract(
        None, [("kWh", avg("used") * 2.5)], col("used") < 3, ["meter.id"], every=None
    )
    assert_rows_equal(
        extract.extract_to_csv(spark, table_path, str(tmp_path / "out"), spec),
        [("m1", 5.0)],
    )


@pytest.mark.parametrize(
    "settings",
    [
        lambda: Extract(TimeRange.between("yesterday", "2024-10-08 00:00")),
        lambda: Extract(TimeRange.between("2024-10-08 00:00", "2024-10-08 00:00")),
        lambda: Extract(TimeRange.looking_back("2y")),
        lambda: Extract(TimeRange.looking_back("-1d")),
        lambda: Extract(TimeRange.looking_back(), fill="nearest"),
        lambda: Extract(fill="linear"),
        lambda: Extract(every=MICROSECOND),
        lambda: Extract(select=["ozone"]),
        lambda: Extract(select=[("peak", "max(ozone)")]),
        lambda: Extract(select=["rh", ("rh", "max(rh)")]),
        lambda: Extract(select=[("device", "max(rh)")]),
        lambda: Extract(tags=["floor"]),
    ],
)
def test_invalid_settings_raise_value_error(spark, settings):
    with pytest.raises(ValueError):
        extract_series(create_df(spark, POINT_SCHEMA, []), settings())


def test_rerun_overwrites_export(spark, tmp_path, three_days):
    output_dir = str(tmp_path / "out")
    assert (
        extract.extract_range(
            spark, three_days, output_dir, START, START + 3 * DAY
        ).count()
        == 3
    )
    latest = extract.extract_lookback(
        spark, three_days, output_dir, "2h", START + HOUR, ["pm_2_5"]
    )
    assert_rows_equal(latest, [("a", START, 1.0)])


def test_only_requests_with_rows_are_exported(spark, tmp_path, three_days):
    request_rows = [
        (1, START + DAY, "2d"),
        (2, START + DAY, "2w"),
        (3, START - DAY, "1"),
        (4, START + DAY, "1h"),
    ]
    requests_path = write_parquet(
        tmp_path / "requests.parquet", EXTRACT_REQUEST_SCHEMA, request_rows
    )
    manifest = extract.run_extract_requests(
        spark, three_days, requests_path, str(tmp_path / "out")
    )
    expected = [(1, "ok", 2), (2, "invalid", None), (3, "empty", 0), (4, "ok", 1)]
    assert_rows_equal(manifest.select("extract_id", "status", "row_count"), expected)
    assert {file.parent.name for file in list_data_files(tmp_path / "out")} == {
        "extract_id=1",
        "extract_id=4",
    }


def test_history_export_resumes_and_rewrites_only_changed_partitions(
    spark, tmp_path, three_days, monkeypatch
):
    output_dir = tmp_path / "out"

    def run_export():
        manifest = extract.extract_history_by_day(
            spark, three_days, str(output_dir), dates_per_step=2
        )
        return collect_sorted_rows(manifest.select("export_date", "row_count"))

    allowed_writes = iter([extract.write_table])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(extract, "write_table", lambda *args: next(allowed_writes)(*args))
        run_export()
    committed_files = list_data_files(output_dir / "export_date=2024-10-07")
    uncommitted_files = list_data_files(output_dir / "export_date=2024-10-09")

    assert run_export() == [(date(2024, 10, day), 1) for day in (7, 8, 9)]
    write_parquet(
        tmp_path / "points/late.parquet", POINT_SCHEMA, [make_point(DAY + HOUR)]
    )
    assert [count for _, count in run_export()] == [1, 2, 1]
    assert committed_files and committed_files < list_data_files(output_dir)
    assert uncommitted_files and not uncommitted_files & list_data_files(output_dir)


def test_failed_responses_are_quarantined(spark, tmp_path):
    files = {name: RESPONSES[name] for name in ("b.json", "cut.json", "failed.json")}
    output_dir = tmp_path / "out"
    extract.responses_to_flat_csv(
        spark, write_files(tmp_path / "in", files), str(output_dir)
    )
    lines = [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert lines[0].startswith("device,time,aqi,TVOC,dust.0.3,")
    assert sum(line.startswith("7,2022-05-05T00:00:00Z,None,") for line in lines) == 2
    failed = spark.read.parquet(str(output_dir / extract.FAILED_RESPONSES)).select(
        "file_name", "message"
    )
    assert_rows_equal(failed, [("cut.json", None), ("failed.json", "too many buckets")])
