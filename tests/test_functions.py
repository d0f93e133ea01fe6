from datetime import UTC, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bround

from dustline.functions.air import (
    celsius_to_fahrenheit,
    heat_index,
    pm25_category,
    pm25_color,
    pm25_label,
)
from dustline.functions.devices import device_from_file_name
from dustline.functions.numbers import parse_number
from dustline.functions.sql import literal
from dustline.functions.time_text import (
    format_local_time,
    localize,
    parse_instant,
    parse_wall_clock,
)
from dustline.functions.times import DAY, bucket_start, local_date, local_hour
from dustline.operators.filters import to_instant
from dustline.session import overridden
from tests.support import assert_rows_equal, parse_ts, create_df

ZONES = ["America/New_York", "Europe/London", "Asia/Kathmandu"]
INSTANTS = st.datetimes(
    datetime(1960, 1, 1), datetime(2035, 1, 1), timezones=st.just(UTC)
)


def assert_column_values(spark, input_type, column, expected):
    """Assert that the ``column`` expression maps each input ``x`` to its expected value."""
    inputs = create_df(spark, f"x {input_type}", [(value,) for value in expected])
    assert_rows_equal(inputs.select("x", column), expected.items())


def test_heat_index_branches(spark):
    cases = [
        (70, 50, 69.05),
        (79.9, 90, 81.82),
        (80, 39.9, 79.5753),
        (80, 40, 79.929373),
        (90, 60, 99.677718),
        (85, 85, 99.114032),
        (85, 90, 101.780804),
        (88, 90, 113.247265),
        (100, 10, 100.17),
        (100, 40, 109.255562),
        (None, 30, None),
        (90, None, None),
    ]
    readings = create_df(spark, "temp_f double, rh double", cases)
    assert_rows_equal(readings.select("*", bround(heat_index(), 6)), cases)


def test_celsius_to_fahrenheit(spark):
    assert_column_values(
        spark,
        "double",
        celsius_to_fahrenheit("x"),
        {-40.0: -40.0, 20.0: 68.0, None: None},
    )


def test_pm25_category_upper_bounds_are_inclusive(spark):
    colors = ["green", "yellow", "orange", "red", "purple", "maroon"]
    upper_bounds = [12.0, 35.4, 55.4, 150.4, 250.4]
    expected = {-1.0: "green", None: None, **dict(zip(upper_bounds, colors))}
    expected.update(
        {bound + 0.01: color for bound, color in zip(upper_bounds, colors[1:])}
    )
    assert_column_values(spark, "double", pm25_color("x"), expected)
    assert_column_values(
        spark,
        "double",
        pm25_category("x"),
        {40.0: "Unhealthy for Sensitive Groups", None: None},
    )
    assert_column_values(
        spark,
        "double",
        pm25_label("x"),
        {0.0: "🟢 Good (0–12 µg/m³)", 999.0: "🔵 Hazardous (250.5+ µg/m³)"},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    invalid = [
        "None",
        "NaN",
        "inf",
        "Infinity",
        "<1",
        "1d",
        "0x1p3",
        "1.2.3",
        "1e999",
        "1 2",
        "\t1",
        "٣",
        ".",
        "",
    ]
    expected = {
        " 593 ": 593.0,
        "-.5": -0.5,
        "+3.700000e+01": 37.0,
        "007": 7.0,
        **dict.fromkeys(invalid),
    }
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_column_values(spark, "string", parse_number("x"), expected)


def test_timestamp_parsing_accepts_only_iso_and_us_formats(strained):
    valid = {
        "2024-10-07T00:06Z": parse_ts("2024-10-07T00:06"),
        " 2024-10-07 00:06:01.9999999 ": parse_ts("2024-10-07T00:06:01.999999"),
        "2024-11-03T01:30-05:00": parse_ts("2024-11-03T06:30"),
        "2/29/2024 7:05": parse_ts("2024-02-29T07:05"),
    }
    invalid = [
        "12:30",
        "2024",
        "2024-10-07",
        "1730000000",
        "2023-02-29 00:00",
        "2024-10-07 00:00:60",
        "now",
        "",
    ]
    assert_column_values(
        strained, "string", parse_instant("x"), {**valid, **dict.fromkeys(invalid)}
    )
    assert {text: to_instant(text) for text in valid} == valid
    for text in invalid:
        with pytest.raises(ValueError):
            to_instant(text)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(INSTANTS, min_size=30, unique=True), st.integers(-14 * 60, 14 * 60))
def test_parse_instant_round_trips_any_utc_offset(spark, instants, offset_minutes):
    zone = timezone(timedelta(minutes=offset_minutes))
    assert_column_values(
        spark,
        "string",
        parse_instant("x"),
        {ts.astimezone(zone).isoformat(): ts for ts in instants},
    )


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(INSTANTS, min_size=30, unique=True),
    st.sampled_from(ZONES),
    st.sampled_from(ZONES),
)
def test_local_time_functions_ignore_session_time_zone(
    spark, instants, zone, session_zone
):
    local_times = [ts.astimezone(ZoneInfo(zone)) for ts in instants]
    expected = [
        (ts.astimezone(UTC), ts.date(), ts.hour, ts.isoformat(" "))
        for ts in local_times
    ]
    with overridden(spark, {"spark.sql.session.timeZone": session_zone}):
        columns = [fn("x", zone) for fn in (local_date, local_hour, format_local_time)]
        assert_rows_equal(
            create_df(spark, "x timestamp", expected).select("x", *columns), expected
        )


@pytest.mark.parametrize(
    ("zone", "expected"),
    [
        (
            "America/New_York",
            [
                ("2024-03-10 01:59:59", "ok", parse_ts("2024-03-10T06:59:59")),
                ("2024-03-10 02:30:00", "shifted", parse_ts("2024-03-10T07:00")),
                ("2024-03-10 03:00:00", "ok", parse_ts("2024-03-10T07:00")),
                ("2024-11-03 00:59:59", "ok", parse_ts("2024-11-03T04:59:59")),
                ("2024-11-03 01:30:00", "ambiguous", None),
                ("2024-11-03 02:00:00", "ok", parse_ts("2024-11-03T07:00")),
                ("2024-11-03 02:00:00Z", "invalid", None),
            ],
        ),
        (
            "Europe/Berlin",
            [
                ("2024-03-31 02:59", "shifted", parse_ts("2024-03-31T01:00")),
                ("2024-10-27 02:00", "ambiguous", None),
            ],
        ),
    ],
)
def test_localize_handles_dst_transitions(strained, zone, expected):
    local_times = create_df(strained, "x string", expected).withColumn(
        "clock", parse_wall_clock("x")
    )
    assert_rows_equal(
        local_times.withColumn("placed", localize("clock", zone)).select(
            "x", "placed.*"
        ),
        expected,
    )


def test_weekly_buckets_are_epoch_aligned_before_and_after_1970(spark):
    expected = {
        parse_ts("2024-03-01T00:00"): parse_ts("2024-02-29T00:00"),
        parse_ts("1969-12-31T23:59"): parse_ts("1969-12-25T00:00"),
    }
    assert_column_values(spark, "timestamp", bucket_start("x", 7 * DAY), expected)


def test_device_from_file_name_strips_duplicate_download_suffixes(spark):
    expected = {
        "room.csv": "room",
        "room (1) (22).csv": "room",
        "a+b.v2(12).csv": "a+b.v2",
        "lab(east).csv": "lab(east)",
        "\N{NO-BREAK SPACE}x.csv (1).csv": "x.csv",
    }
    assert_column_values(spark, "string", device_from_file_name("x"), expected)


@pytest.mark.parametrize("text", ["it's", "\\'", "${spark.app.name}", "100%_\n"])
def test_sql_literal_preserves_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
