import re
from datetime import date

import pytest

from dustline import Site
from dustline.operators import reports
from dustline.operators.places import with_place
from dustline.operators.requests import answer_metric_requests, answer_report_requests
from dustline.plans import ingest, report
from dustline.plans.report import Selection
from dustline.queries.reports import summary_report_text
from dustline.queries.reports_sql import POINTS_TO_REPORT, SUMMARY_REPORT
from dustline.schema import POINT_SCHEMA, READING_SCHEMA
from dustline.sources.store import import_readings
from dustline.sources.tables import REPORT_REQUEST_SCHEMA
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_ts,
    create_df,
    get_generated_data_dir,
    run_sql,
    write_files,
)

DEVICE_FILES = {
    "hall.csv": (
        "time,pm.2.5,tempF,rh,aqi,co2\n"
        "2024-10-06 23:59:59-04:00,500,70,50,10,400\n"
        "2024-10-07 00:00:00-04:00,10,70,50,20,500\n"
        "2024-10-07 23:00:00-04:00,20,70,50,30,600\n"
        "2024-10-08 00:00:00-04:00,30,70,50,40,ERR\n"
        "2024-10-08 00:00:01-04:00,500,70,50,50,800\n"
    ),
    "attic.csv": "time,aqi\n2024-10-07 07:00:00-04:00,12345.678\n",
    "88439.csv": "time,pm.2.5\n2024-10-07 05:00:00-04:00,6\n",
}
HALL_SELECTION = Selection("2024-10-07", "2024-10-08", ["hall", "unknown"])


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("reports")
    ingest.migrate_legacy_files(
        spark, write_files(tmp_dir / "files", DEVICE_FILES), str(tmp_dir / "store")
    )
    return str(tmp_dir / "store")


def test_report_range_includes_both_midnights_and_peak_ties_use_earliest_hour(
    spark, store
):
    expected = (
        "hall",
        3,
        20.0,
        30.0,
        10.0,
        0,
        70.0,
        50.0,
        30.0,
        69.05,
        "Moderate",
        "yellow",
    )
    assert_rows_equal(report.summary_report(spark, store, HALL_SELECTION), [expected])
    daily_df = report.run_daily_report(spark, store, HALL_SELECTION).select(
        "local_date", "pm_2_5"
    )
    assert_rows_equal(daily_df, [(date(2024, 10, 7), 15.0), (date(2024, 10, 8), 30.0)])


def test_format_summary_preserves_nulls(spark, store):
    formatted_df = reports.format_summary(
        report.summary_report(spark, store, Selection("2024-10-07", "2024-10-08"))
    )
    pm25_fields = [
        "🟡 Moderate (12.1–35.4 µg/m³)",
        "yellow",
        "20.00 µg/m³",
        "30.00 µg/m³",
        "10.00 µg/m³",
        "0:00",
    ]
    hall_row = ("hall", *pm25_fields, "70.00 °F", "50.00 %", "30.00", "69.05 °F")
    assert_rows_equal(
        formatted_df, [hall_row, ("attic", *[None] * 8, "12345.68", None)]
    )


def test_summary_text_rounds_to_two_decimal_places(spark):
    data_dir = get_generated_data_dir("sf0.01")
    expected_by_device = {
        row["device"]: row for row in run_sql(data_dir, SUMMARY_REPORT).to_pylist()
    }
    formatted_rows = summary_report_text(spark, data_dir).collect()
    assert len(formatted_rows) == len(expected_by_device)
    for formatted_row in formatted_rows:
        for column, expected in expected_by_device[formatted_row.device].items():
            if isinstance(expected, float):
                match = re.fullmatch(
                    r"(-?[0-9]+\.[0-9]{2})( \S+)?", formatted_row[column]
                )
                assert abs(float(match[1]) - expected) <= 0.005 + 1e-9


def test_hourly_report_includes_indoor_only_and_outdoor_only_hours(spark, store):
    hourly_df = report.run_hourly_report(spark, store, HALL_SELECTION, ["pm.2.5"]).drop(
        "device", "metric"
    )
    assert_rows_equal(hourly_df, [(0, 20.0, None), (5, None, 6.0), (23, 20.0, None)])


def test_series_report_accepts_any_export_column_as_metric(spark, store):
    series = report.run_series_report(spark, store, HALL_SELECTION, "co2").select(
        "side", "metric_value"
    )
    assert_rows_equal(
        series,
        [("indoor", 500.0), ("indoor", 600.0), ("indoor", None), ("outdoor", None)],
    )
    with pytest.raises(ValueError, match="unknown metric"):
        report.run_series_report(spark, store, HALL_SELECTION, "ozone")


def test_stored_metric_over_empty_range_returns_no_rows(spark, store):
    assert report.run_series_report(
        spark, store, Selection("2020-08-01", "2020-09-01"), "co2"
    ).isEmpty()


@pytest.mark.parametrize("devices", [["unknown"], ["88439"], []])
def test_selection_without_indoor_devices_returns_no_rows(spark, store, devices):
    assert report.summary_report(
        spark, store, Selection("2024-10-07", "2024-10-08", devices)
    ).isEmpty()


def test_reversed_date_range_returns_no_rows(spark, store):
    assert report.summary_report(
        spark, store, Selection("2024-10-08", "2024-10-07")
    ).isEmpty()


@pytest.mark.parametrize(
    "day", [None, "", "2024-02-30", "20241007", "2024-10-07 00:00"]
)
def test_selection_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        Selection(day, "2024-10-08")


def test_summary_report_uses_custom_site_config(spark):
    rows = [
        ("88439", parse_ts("2024-10-06T15:00"), 1.0),
        ("roof's", parse_ts("2024-10-06T15:00"), 2.0),
    ]
    site = Site("Asia/Tokyo", "roof'")
    summary = reports.summary_report(
        create_df(spark, READING_SCHEMA, rows), "2024-10-07", "2024-10-07", site
    )
    assert_rows_equal(summary.select("device", "peak_hour"), [("88439", 0)])
    with pytest.raises(ValueError, match="time zone"):
        Site("Mars/Olympus")


def test_points_to_report_is_idempotent(spark, tmp_path, awkward):
    store = str(tmp_path / "store")
    selection = Selection("2024-03-01", "2024-11-12")
    import_readings(spark, f"{awkward}/stored_readings.parquet", store)
    for _ in range(2):
        report.points_to_report(
            spark, f"{awkward}/sensor_points.parquet", store, str(tmp_path), selection
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "summary")), awkward, POINTS_TO_REPORT
    )


REQUESTED_READINGS = [
    ("hall", parse_ts("2024-10-07T03:59:59"), 500.0),
    ("hall", parse_ts("2024-10-07T04:00"), 10.0),
    ("hall", parse_ts("2024-10-07T13:30"), 50.0),
    ("hall", parse_ts("2024-10-08T04:00"), 30.0),
    ("hall", parse_ts("2024-10-08T04:00:01"), 500.0),
    ("88439", parse_ts("2024-10-07T13:00"), 4.0),
    ("88439", parse_ts("2024-10-07T14:00"), 6.0),
]


def create_request_inputs(spark, *selections):
    rows = [
        (request_id, parse_ts("2024-11-01T00:00"), *selection)
        for request_id, selection in enumerate(selections)
    ]
    return create_df(spark, REPORT_REQUEST_SCHEMA, rows), create_df(
        spark, READING_SCHEMA, REQUESTED_READINGS
    )


def test_report_requests_return_expected_statuses_and_aggregates(spark):
    inputs = create_request_inputs(
        spark,
        ("hall", "2024-10-07", "2024-10-08", "summary"),
        ("hall", "2024-10-08", "2024-10-08", "rh"),
        ("hall", "2024-10-07", "2024-10-08", "ozone"),
        ("hall", "2024-10-08", "2024-10-07", "summary"),
        ("hall", "2024-02-30", "2024-10-08", "summary"),
        ("", "2024-10-07", "2024-10-08", "summary"),
    )
    responses = answer_report_requests(*inputs).select(
        "request_id", "status", "readings", "pm_2_5_mean", "peak_hour"
    )
    errors = enumerate(["bad_metric", "no_data", "bad_date", "incomplete"], start=2)
    expected = [
        (0, "ok", 3, 30.0, 9),
        (1, "ok", 1, None, None),
        *((*error, None, None, None) for error in errors),
    ]
    assert_rows_equal(responses, expected)


def test_metric_requests_return_expected_hourly_means(spark):
    inputs = create_request_inputs(
        spark,
        *(
            (device, "2024-10-07", "2024-10-08", "pm.2.5")
            for device in ("hall", "unknown")
        ),
    )
    assert_rows_equal(
        answer_metric_requests(*inputs),
        [(0, 0, 20.0, None), (0, 9, 50.0, 4.0), (0, 10, None, 6.0)],
    )


def test_with_place_uses_asof_match_at_millisecond_precision(spark):
    placements = [
        (1, "12:00:00.000900", "hall"),
        (3, "14:00", "attic"),
        (2, "14:00", "cellar"),
        (4, "15:00", None),
    ]
    points = create_df(
        spark,
        POINT_SCHEMA,
        [
            (point_id, parse_ts(f"2024-10-07T{time}"), None, "a", name)
            for point_id, time, name in placements
        ],
    )
    places = {
        "2024-10-07T11:59": None,
        "2024-10-07T12:00": "hall",
        "2024-10-07T14:00": "attic",
        "2025-01-01": "attic",
    }
    readings = create_df(
        spark,
        READING_SCHEMA,
        [(device, parse_ts(time)) for device in "ab" for time in places],
    )
    expected = [
        (device, parse_ts(time), places[time] if device == "a" else None)
        for device in "ab"
        for time in places
    ]
    assert_rows_equal(
        with_place(readings, points).select("device", "ts", "place"), expected
    )
