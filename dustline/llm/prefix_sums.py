"""Distributed prefix sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dustline.operators.series import Series, AggregateSpec
from dustline.session import checkpoint_dataframe


def with_prefix_sum(
    df: DataFrame, value: str, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group, ordered by ``order_by``.

    Rows are range-partitioned, each partition is summed in its own task, and only the partition totals
    are propagated. Group keys must not be null; wrap a nullable key in a struct.
    """
    # Range boundaries are sampled, so checkpoint to ensure both passes see the same partitioning.
    partitioned_df = df.repartitionByRange(*group_by, *order_by).selectExpr(
        "*", "0 AS _all", "spark_partition_id() AS _range"
    )
    series = Series.cut_by(
        checkpoint_dataframe(partitioned_df),
        group_by or ["_all"],
        order_by,
        col("_range"),
    )
    return series.with_totals(before={"before": AggregateSpec("sum", value)}).drop(
        "_all", "_range"
    )
