"""Test operators with no SQL equivalent against Python reference implementations and error bounds."""

import random
import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

import pytest

from dustline.functions.times import DAY, HOUR, to_micros
from dustline.operators import (
    compression,
    coverage,
    exposure,
    fleet,
    outdoor,
    thinning,
    trends,
)
from dustline.operators.series import find_skewed_days, with_time_slices
from dustline.queries.shared_sql import (
    DAILY_PM25_CTE,
    IS_INDOOR,
    UTC_DATE,
    PM25_VALUES_CTE,
)
from dustline.schema import READING_SCHEMA
from dustline.sources.store import read_readings
from dustline.sources.tables import read_points
from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    get_generated_data_dir,
    collect_sorted_rows,
    run_sql,
)

NOON = parse_ts("2024-10-07T16:00")


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request):
    if request.param == "generated":
        return get_generated_data_dir("sf0.01")
    request.getfixturevalue("strained")
    return request.getfixturevalue("awkward")


@pytest.fixture
def readings(spark, data_dir):
    return read_readings(spark, f"{data_dir}/stored_readings.parquet")


def by_device(table):
    return {
        device: [row[1:] for row in rows]
        for device, rows in groupby(collect_sorted_rows(table), lambda row: row[0])
    }


@pytest.fixture
def series(data_dir):
    return by_device(run_sql(data_dir, f"WITH {PM25_VALUES_CTE} SELECT * FROM pm"))


def reference_ewma(device, values):
    ewma = previous_ts = None
    for ts, value in values:
        decay = 0 if previous_ts is None else 0.5 ** ((ts - previous_ts) / HOUR)
        ewma = decay * (ewma or 0) + (1 - decay) * value
        previous_ts = ts
        yield device, ts, value, ewma


def test_smoothing_matches_reference_ewma(readings, series):
    expected = [
        row
        for device, values in series.items()
        for row in reference_ewma(device, values)
    ]
    assert_rows_equal(trends.smooth_pm25(readings), expected)


def test_extreme_outlier_affects_smoothing_for_weeks(spark):
    values = [
        (NOON, 1e200),
        *((NOON + days * DAY, 1.0) for days in (1, 10, 20, 27, 60)),
    ]
    readings = create_df(spark, READING_SCHEMA, [("a", *value) for value in values])
    assert_rows_equal(trends.smooth_pm25(readings), reference_ewma("a", values))


def test_rolling_mean_excludes_extreme_outlier_after_exactly_one_day(spark):
    rows = [
        ("a", NOON, 1e200),
        ("a", NOON + HOUR, 1.0),
        ("a", NOON + DAY, 2.0),
        ("a", NOON + 3 * DAY, None),
    ]
    means = exposure.rolling_24h_pm25(create_df(spark, READING_SCHEMA, rows))
    assert [row[2:] for row in collect_sorted_rows(means)] == [
        (1, 1e200),
        (2, 5e199),
        (2, 1.5),
        (0, None),
    ]


def test_outdoor_asof_join_supports_multi_day_max_age(spark):
    rows = [
        ("88439", NOON, 7.0),
        *(("a", NOON + days * DAY) for days in (-1, 0, 2, 3, 4)),
    ]
    joined = outdoor.join_outdoor_asof(
        create_df(spark, READING_SCHEMA, rows), max_age=3 * DAY
    )
    assert [row[5] for row in collect_sorted_rows(joined)] == [
        None,
        7.0,
        7.0,
        7.0,
        None,
    ]


def test_downsampling_flags_first_last_min_and_max(readings, series):
    expected = []
    for device, values in series.items():
        for _, bucket in groupby(
            values, lambda value: to_micros(value[0]) // to_micros(6 * HOUR)
        ):
            bucket = list(bucket)
            samples = [
                bucket[0],
                bucket[-1],
                *(agg_fn(bucket, key=lambda v: v[1]) for agg_fn in (min, max)),
            ]
            expected += [
                (device, *value, *(value == sample for sample in samples))
                for value in set(samples)
            ]
    assert_rows_equal(thinning.downsample_for_chart(readings), expected)


def test_compression_covers_each_series_within_error_and_segment_bounds(
    readings, series
):
    compressed = by_device(compression.compress_series(readings))
    assert compressed.keys() == series.keys()
    for device, values in series.items():
        remaining = values
        for first_ts, last_ts, size, level in compressed[device]:
            segment, remaining = remaining[:size], remaining[size:]
            assert (segment[0][0], segment[size - 1][0]) == (first_ts, last_ts)
            assert all(abs(value - level) <= 2 for _, value in segment)
        assert not remaining

        min_segments, segment_values = 1, set()
        for _, value in values:
            segment_values.add(value)
            if max(segment_values) - min(segment_values) > 4:
                min_segments = min_segments + 1
                segment_values = {value}
        assert len(compressed[device]) <= min_segments + len(
            {ts.date() for ts, _ in values}
        )


def test_parallel_segmentation_of_skewed_day_matches_sequential(strained):
    rng = random.Random(8)
    start = parse_ts("2024-10-07T01:00")
    stable = [10 + rng.random() for _ in range(150)]
    drifting = [9 + step / 20 for step in range(250)]
    levels = [
        *stable,
        *(rng.uniform(5, 12) for _ in range(200)),
        *drifting,
        1e308,
        -1e308,
        *stable,
    ]
    rows = [
        ("busy", start + step * HOUR / 60, level) for step, level in enumerate(levels)
    ]
    segments = [[rows[0]]]
    for row in rows[1:]:
        candidate = [level for *_, level in (*segments[-1], row)]
        segments[-1:] = (
            [[*segments[-1], row]]
            if max(candidate) - min(candidate) <= 4
            else [segments[-1], [row]]
        )

    readings = create_df(strained, READING_SCHEMA, rows)
    slices = with_time_slices(
        readings,
        ["device"],
        "ts",
        find_skewed_days(readings, ["device"], "ts"),
        "slice",
    )
    assert slices.select("slice").distinct().count() > 20
    actual = compression.compress_series(readings).drop("pm_level")
    assert_rows_equal(
        actual,
        [("busy", segment[0][1], segment[-1][1], len(segment)) for segment in segments],
    )


def reference_binary_segmentation(days):
    """Run binary segmentation on daily levels using exact arithmetic."""
    levels = [Fraction(level) for _, level in days]

    def sum_squared_error(split):
        return sum(
            statistics.pvariance(segment) * len(segment)
            for segment in (levels[:split], levels[split:])
        )

    split = min(range(3, len(days) - 2), key=sum_squared_error, default=None)
    if (
        split
        and abs(statistics.mean(levels[:split]) - statistics.mean(levels[split:])) >= 10
    ):
        return reference_binary_segmentation(
            days[:split]
        ) + reference_binary_segmentation(days[split:])
    return [(days[0][0], days[-1][0], len(days), float(statistics.mean(levels)))]


def test_level_shifts_match_exhaustive_search(readings, data_dir):
    daily = by_device(
        run_sql(
            data_dir,
            f"WITH {DAILY_PM25_CTE} SELECT device, local_date, level FROM daily",
        )
    )
    expected = [
        (device, *period)
        for device, days in daily.items()
        for period in reference_binary_segmentation(days)
    ]
    assert_rows_equal(trends.detect_level_shifts(readings), expected)


def test_level_shifts_use_earliest_tied_split_and_inclusive_threshold(spark):
    histories = {"tied": [0, 0, 0, 20, 40, 40, 40], "ten": [1, 1, 1, 11, 11, 11]}
    rows = [
        (device, NOON + day * DAY, level)
        for device, levels in histories.items()
        for day, level in enumerate(levels)
    ]
    shifts = trends.detect_level_shifts(create_df(spark, READING_SCHEMA, rows)).select(
        "device", "day_count", "pm_level"
    )
    assert_rows_equal(
        shifts, [("tied", 3, 0.0), ("tied", 4, 35.0), ("ten", 3, 1.0), ("ten", 3, 11.0)]
    )


def test_percentiles_are_within_rank_error_bound(readings, data_dir):
    groups = by_device(
        run_sql(
            data_dir,
            f"WITH {PM25_VALUES_CTE} SELECT device, pm_2_5 FROM pm WHERE {IS_INDOOR}",
        )
    )
    groups[None] = [value for values in groups.values() for value in values]
    actual = collect_sorted_rows(
        fleet.estimate_pm25_percentiles(readings.repartition(7))
    )
    assert len(actual) == len(groups)
    for device, count, *estimates in actual:
        values = [value for (value,) in groups[device]]
        assert count == len(values) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.5, 0.95, 0.98), estimates):
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    points = collect_sorted_rows(
        run_sql(data_dir, f"SELECT {UTC_DATE}, point_id, device FROM sensor_points")
    )
    actual = collect_sorted_rows(
        coverage.estimate_active_devices(
            read_points(spark, f"{data_dir}/sensor_points.parquet")
        )
    )
    assert [row[0] for row in actual] == sorted({day for day, _, _ in points})
    for day, row_count, *estimates in actual:
        day_points = [point for point in points if point[0] == day]
        week_points = [
            point for point in points if timedelta(0) <= day - point[0] < 7 * DAY
        ]
        exact_sets = [
            {point[1] for point in day_points},
            *({point[2] for point in window} for window in (day_points, week_points)),
        ]
        assert row_count == len(day_points)
        for estimate, exact_set in zip(estimates, exact_sets):
            assert estimate == pytest.approx(len(exact_set - {None}), rel=0.05)


def test_time_weighted_exposure_matches_manual_calculation(spark):
    # Midnight in New York is 04:00 UTC. The 40.0 reading is carried forward for a full hour, half on each date.
    levels = {"03:15": 10.0, "03:30": 40.0, "03:45": None, "09:00": 10.0}
    readings = create_df(
        spark,
        READING_SCHEMA,
        [
            ("a", parse_ts(f"2024-10-08T{time}"), level)
            for time, level in levels.items()
        ],
    )
    expected = [
        ("a", parse_ts("2024-10-07").date(), 0.75, 30.0, 0.5),
        ("a", parse_ts("2024-10-08").date(), 1.5, 20.0, 0.5),
    ]
    assert_rows_equal(exposure.compute_time_weighted_exposure(readings), expected)


def test_nowcast_matches_manual_calculation(spark):
    levels = {0: 12.0, 1: 12.0, 3: 45.0, 14: -1.0}
    readings = create_df(
        spark,
        READING_SCHEMA,
        [
            ("a", parse_ts("2024-10-07") + hour * HOUR, pm)
            for hour, pm in levels.items()
        ],
    )
    # In hour 3, the weights are 1, 1/4 and 1/8: (45 + 3 + 1.5) / 1.375 = 36, or 0.6 into a breakpoint interval of width 20.
    expected = [
        (12.0, 1, None, None),
        (12.0, 2, 12.0, 50.0),
        (45.0, 3, 36.0, 101.5),
        (0.0, 2, None, None),
    ]
    assert_rows_equal(
        exposure.compute_nowcast_aqi(readings).drop("device", "ts"), expected
    )
