"""Row numbers, streaks and exact percentiles, without sorting a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from dustline.operators.series import Series, AggregateSpec
from dustline.session import checkpoint_dataframe

_BANDS_PER_LOG_UNIT = 8


def with_global_row_number(
    df: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Add a 1-based global row number, using one task per range partition. ``order`` must be unique."""
    # Range boundaries come from a sample, so checkpoint to give both passes the same partitions.
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*order).selectExpr(
            "*", "0 AS _all", "spark_partition_id() AS _part"
        )
    )
    series = Series.cut_by(partitioned, ["_all"], order, col("_part"))
    counted = series.with_totals(before={"_earlier": AggregateSpec("sum", "1")})
    return counted.selectExpr(
        "* EXCEPT (_all, _part, _earlier)", f"_earlier + 1 AS {output_col}"
    )


def with_streak_id(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add ``streak``, an ID for each run of consecutive dates per key (gaps and islands).

    The input has one row per key and date, so the number of dates bounds the window partition size.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {date_col})"
    )
    return df.selectExpr("*", f"unix_date({date_col}) - {row_number_expr} AS streak")


def interpolated_percentile(value: str, quantile: float) -> Column:
    """Build an aggregate expression for an exact percentile over a group's distinct values.

    Each row needs ``weight`` (the value's frequency), ``below`` (the count of smaller values) and the
    group's ``size``. The percentile is interpolated at the zero-based index ``quantile * (size - 1)``.
    """
    position = f"({quantile}D * (size - 1))"

    def value_at(index: str) -> str:
        return f"max(IF(below <= {index}, {value}, NULL))"

    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    return expr(f"{lower} + max({position} - floor({position})) * ({upper} - {lower})")


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact percentiles of the non-null ``value`` column per group, plus the group's ``size``.

    Equal values are counted before the shuffle, and each group is ranked in log-scale buckets, one task
    per bucket. Extra aggregates in ``also`` run over distinct values, with their frequency in ``weight``.
    """
    value_counts = df.groupBy(*keys, value).agg(expr("count(*) AS weight"))
    bucket = expr(f"int(signum({value}) * log1p(abs({value})) * {_BANDS_PER_LOG_UNIT})")
    weight_sum = AggregateSpec("sum", "weight")
    ranked = Series.cut_by(value_counts, keys, [value], bucket).with_totals(
        before={"below": weight_sum}, onward={"rest": weight_sum}
    )
    percentiles = (
        interpolated_percentile(value, quantile).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        ranked.selectExpr("*", "below + rest AS size")
        .groupBy(*keys)
        .agg(expr("sum(weight) AS size"), *percentiles, *also)
    )
