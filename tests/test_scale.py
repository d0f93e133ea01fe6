"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from dustline.cli import STANDARD_QUERIES
from dustline.operators.extract import extract_for_requests, resolve_extract_requests
from dustline.operators.joins import prepare_lookup
from dustline.operators.outdoor import join_outdoor_asof
from dustline.plans.report import Selection, summary_report
from dustline.queries.study import Study
from dustline.session import overridden, get_checkpoint_dir
from dustline.sources.store import import_readings
from dustline.sources.tables import EXTRACT_REQUEST_SCHEMA
from tests.support import parse_ts, create_df, get_generated_data_dir

NATIVE_RUNS = [
    "summary_report",
    "indoor_outdoor_hourly",
    "answer_report_requests",
    "answer_metric_requests",
    "list_devices",
    "fill_linear",
    "audit_export_files",
    "audit_responses",
    "rolling_24h_pm25",
    "outdoor_asof_alignment",
    "smooth_pm25",
    "pm25_spikes",
    "fleet_hourly_bands",
    "score_point_anomalies",
]
SMALL_TASK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def capture_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", NATIVE_RUNS)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(spark, capsys, name):
    plan = capture_plan(
        STANDARD_QUERIES[name](spark, get_generated_data_dir("sf0.001")), capsys
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_extract_prunes_columns_and_pushes_down_filters(spark, capsys):
    plan = capture_plan(
        STANDARD_QUERIES["extract_filtered_expression"](
            spark, get_generated_data_dir("sf0.001")
        ),
        capsys,
    )
    assert "ReadSchema: struct<ts:timestamp,device:string,pm_2_5:double>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts.*EqualTo\(device", plan
    )


def test_extract_request_time_ranges_are_pushed_down(spark, capsys):
    request_rows = [
        (1, parse_ts("2024-10-07T12:00"), "2h"),
        (2, parse_ts("2024-10-08T12:00"), "3d"),
        (3, parse_ts("2024-07-10T00:00"), "1"),
    ]
    requests = resolve_extract_requests(
        create_df(spark, EXTRACT_REQUEST_SCHEMA, request_rows)
    )
    plan = capture_plan(
        extract_for_requests(
            Study(spark, get_generated_data_dir("sf0.001")).points(), requests
        ),
        capsys,
    )
    pushed_bounds = re.findall(
        r"(?:Greater|Less)ThanOrEqual\(ts,([0-9-]+)",
        re.search("PushedFilters: .*", plan)[0],
    )
    assert pushed_bounds == ["2024-07-09", "2024-07-10", "2024-10-05", "2024-10-08"]


def test_single_device_report_prunes_to_one_shard(spark, tmp_path, capsys):
    import_readings(
        spark,
        f"{get_generated_data_dir('sf0.001')}/stored_readings.parquet",
        str(tmp_path),
    )
    report = summary_report(
        spark, str(tmp_path), Selection("2024-03-06", "2024-11-08", ["node-000000"])
    )
    plan = capture_plan(report, capsys)
    assert (
        re.search(r"PartitionFilters: .*\(shard#\d+L = \d+\)", plan)
        and "extras" not in plan
    )
    assert re.search(r"PushedFilters: .*EqualTo\(device.*GreaterThanOrEqual\(ts", plan)
    assert report.count() == 1


def test_partial_deduplication_runs_before_shuffle(spark, capsys):
    plan = capture_plan(
        STANDARD_QUERIES["merge_conflicts"](spark, get_generated_data_dir("sf0.001")),
        capsys,
    )
    assert "row_number(), 1, Partial" in plan


def test_skew_join_splits_hot_key_when_lookup_is_not_broadcast(spark, capsys):
    with overridden(spark, SMALL_TASK_CONF):
        df = spark.range(0, 100_000, 1, 8).selectExpr(
            "IF(id % 10 = 0, id, -1) AS key", "id"
        )
        joined = df.join(
            prepare_lookup(df.groupBy("key").agg(F.max("id").alias("last"))),
            "key",
            "left",
        )
        joined.collect()
        assert "skew=true" in capture_plan(joined, capsys)


def test_asof_join_spreads_skewed_timestamp_across_partitions(spark):
    readings = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id = 0, '88439', 'room ' || id) AS device",
        "timestamp_seconds(IF(id = 0, 0, 60)) AS ts",
        "id + 7D AS pm_2_5",
        "70D AS temp_f",
    )
    with overridden(spark, SMALL_TASK_CONF):
        aligned = (
            join_outdoor_asof(readings)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert aligned["outdoor_pm_2_5"].to_pylist() == [7.0] * 99_999
    assert max(Counter(aligned["task"].to_pylist()).values()) <= 25_000


def test_checkpoint_dir_is_read_from_session_config():
    def create_stub_session(checkpoint_dir):
        context = SimpleNamespace(
            master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=print
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_checkpoint_dir(create_stub_session("hdfs:///scratch/")) == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_stub_session(None))
