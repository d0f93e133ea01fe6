"""Validate sliced window operations against plain Python reference implementations."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dustline.operators.components import connected_components
from dustline.operators.ranks import compute_exact_percentiles, with_global_row_number
from dustline.operators.series import SLICE_ROWS_SETTING, Series, AggregateSpec
from dustline.session import overridden
from tests.support import assert_rows_equal, parse_ts, create_df

SCHEMA = "device string, ts timestamp, value bigint"


@pytest.fixture(scope="module")
def histories():
    """Return time series for three devices: one sparse, one with a single reading and one with dense bursts."""
    rng = random.Random(1)

    def generate_history(device, intervals_ms, length):
        gaps = (
            timedelta(milliseconds=rng.choice(intervals_ms)) for _ in range(length - 1)
        )
        return [
            (device, ts, rng.randint(0, 2))
            for ts in accumulate(gaps, initial=parse_ts("1969-12-30T23:00"))
        ]

    day_ms = 86_400_000
    return [
        generate_history("sparse", [day_ms // 3, day_ms, 5 * day_ms], 60),
        generate_history("lone", [], 1),
        generate_history("bursty", [1] * 80 + [900_000] * 9 + [day_ms], 700),
    ]


@pytest.fixture(params=["2000000", "5"], ids=["days", "finer"])
def series(spark, histories, request):
    with overridden(spark, {SLICE_ROWS_SETTING: request.param}):
        return Series.over_time(
            create_df(spark, SCHEMA, [row for rows in histories for row in rows])
        )


def test_lag_and_lead_cross_slice_boundaries(series, histories):
    def get_value(rows, index):
        return rows[index][2] if 0 <= index < len(rows) else None

    expected = [
        (*row, get_value(rows, index - 3), get_value(rows, index + 1))
        for rows in histories
        for index, row in enumerate(rows)
    ]
    assert_rows_equal(
        series.with_neighbors(back=("value", -3), ahead=("value", 1)), expected
    )


def test_running_and_overall_aggregates_cross_slice_boundaries(series, histories):
    expected = [
        (*row, sum(previous_row[2] for previous_row in rows[:index]), rows[-1][1])
        for rows in histories
        for index, row in enumerate(rows)
    ]
    assert_rows_equal(
        series.with_totals(
            {"sum": AggregateSpec("sum", "value")}, {"end": AggregateSpec("max", "ts")}
        ),
        expected,
    )


def test_run_numbers_continue_across_slices(series, histories):
    expected = [
        (*row, run_no)
        for rows in histories
        for run_no, (_, run) in enumerate(
            groupby(rows, key=lambda row: row[2]), start=1
        )
        for row in run
    ]
    assert_rows_equal(
        series.with_run_number("run_no", expr("value != previous_value"), ["value"]),
        expected,
    )


def test_dense_burst_is_split_into_bounded_slices(spark):
    burst = spark.range(200_000).selectExpr(
        "'hot' AS device", "timestamp_micros(id * 50) AS ts"
    )
    with overridden(spark, {SLICE_ROWS_SETTING: "5000"}):
        slice_sizes = Series.over_time(burst).rows.groupBy("_slice").count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 7_500


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    ids = [f"{i * 7919 % 1000}" for i in range(1000)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_global_row_number(
            create_df(spark, "device string", zip(ids)), "no", ["device"]
        )
    assert_rows_equal(
        numbered,
        [
            (device, row_number)
            for row_number, device in enumerate(sorted(ids), start=1)
        ],
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "ties": [1.0] * 50 + [2.0] * 50,
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 4) for _ in range(501)],
    }
    df = create_df(
        spark,
        "name string, x double",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    quantiles = {"lowest": 0.0, "low": 0.1, "median": 0.5, "highest": 1.0}
    expected = [
        (name, len(xs), *np.quantile(xs, list(quantiles.values())))
        for name, xs in groups.items()
    ]
    assert_rows_equal(compute_exact_percentiles(df, ["name"], "x", quantiles), expected)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = [f"link {i:03}" for i in range(120)]
    leaves = [f"ray {i}" for i in range(40)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", leaf) for leaf in leaves),
        ("a", "b"),
        ("b", "a"),
        ("a", "a"),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, "a string, b string", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["a", "b"],
        sorted(["hub", *leaves]),
        chain,
    ]
