"""Process micro-batches of points together with stored history from the surrounding time ranges."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dustline.functions.times import (
    DAY,
    EPOCH,
    to_micros,
    time_range_aggregates,
    utc_date,
)
from dustline.operators.filters import compute_covering_ranges, filter_ranges
from dustline.operators.joins import prepare_lookup
from dustline.session import cached
from dustline.sources.partitioned import Layout, PartitionedTable
from dustline.streaming.runner import run_batches

POINT_KEY = ("point_id", "device", "ts")


@dataclass(frozen=True)
class PointBatch:
    """A micro-batch's points (``arrived``) and the surrounding ``history``, which includes them.

    Both DataFrames are deduplicated, so a redelivered point appears only once in each.
    """

    arrived: DataFrame
    history: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.arrived.sparkSession

    def refresh(
        self, table: PartitionedTable, changed_keys: DataFrame, current_df: DataFrame
    ) -> None:
        """Replace the table's rows for ``changed_keys`` with the matching rows of ``current_df``."""
        keys_df = changed_keys.distinct()
        if self.history is not self.arrived:
            current_df = current_df.join(
                prepare_lookup(keys_df), keys_df.columns, "left_semi"
            )
        table.replace(keys_df, current_df)


def run_with_history(
    points: DataFrame,
    update: Callable[[PointBatch], None],
    margin: timedelta,
    state_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Store points with a non-null device under ``state_dir`` and call ``update`` for each micro-batch.

    The history is complete within ``margin`` of every point in the batch. A duplicate has the same event
    time as its original, so deduplication only searches that time range, however late the duplicate arrives.
    """

    def process_batch(batch_df: DataFrame) -> None:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in batch_df.dtypes)
        history_table = PartitionedTable(
            batch_df.sparkSession, f"{state_dir}/points", schema, Layout.by_day()
        )
        with cached(batch_df.distinct()) as new_df:
            is_first = history_table.is_new()
            history_table.insert_missing(new_df, POINT_KEY)
            update(
                PointBatch(
                    new_df,
                    (
                        new_df
                        if is_first
                        else _read_nearby_history(history_table, new_df, margin)
                    ),
                )
            )

    return run_batches(
        points.filter("device IS NOT NULL"), process_batch, state_dir, interval
    )


def _read_nearby_history(
    history_table: PartitionedTable, new_df: DataFrame, margin: timedelta
) -> DataFrame:
    daily_bounds_df = new_df.groupBy(utc_date("ts").alias("day")).agg(
        *time_range_aggregates()
    )
    ranges = compute_covering_ranges(daily_bounds_df.drop("day").collect(), margin)
    epoch_days = {
        day
        for start, end in ranges
        for day in range(start // to_micros(DAY), end // to_micros(DAY) + 1)
    }
    dates = [(EPOCH + day * DAY).date().isoformat() for day in sorted(epoch_days)]
    return filter_ranges(history_table.read_partitions(dates), ranges)
