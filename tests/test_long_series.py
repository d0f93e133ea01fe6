"""Tests that window operations on large inputs keep partition sizes bounded."""

from pyspark.sql.functions import expr

from dustline.operators.exposure import rolling_24h_pm25
from dustline.operators.series import SLICE_ROWS_SETTING
from dustline.session import overridden


def test_rolling_mean_bounds_partition_size_with_too_few_shuffle_partitions(spark):
    readings = spark.range(0, 600_000, 1, 4).selectExpr(
        "string(id DIV 1000) AS device",
        "timestamp_seconds(id % 1000 * 3600) AS ts",
        "double(id % 1000) AS pm_2_5",
    )
    is_correct = "value_count = least(hour + 1, 24) AND pm_2_5_24h = hour - (value_count - 1) / 2"
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "1", SLICE_ROWS_SETTING: "100000"}
    ):
        means = rolling_24h_pm25(readings).selectExpr(
            "*", "unix_seconds(ts) DIV 3600 AS hour", "spark_partition_id() AS task"
        )
        tasks = (
            means.groupBy("task")
            .agg(expr("count(*) AS size"), expr(f"count_if({is_correct}) AS good"))
            .collect()
        )
    assert (
        sum(task.good for task in tasks) == sum(task.size for task in tasks) == 600_000
    )
    assert max(task.size for task in tasks) <= 250_000
