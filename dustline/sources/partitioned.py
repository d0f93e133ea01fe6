"""Appends and upserts on a plain partitioned Parquet table."""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from dustline.functions.sql import is_in
from dustline.functions.times import time_range_aggregates, utc_date
from dustline.operators.dedup import find_new_rows
from dustline.operators.filters import compute_covering_ranges, filter_ranges
from dustline.operators.joins import disable_broadcast
from dustline.paths import Location
from dustline.session import cached, estimate_size_bytes, overridden
from dustline.sources.tables import create_empty_table, read_table

log = logging.getLogger(__name__)

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
_FILTERABLE_TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Spark packs files into tasks by size plus open cost, so a huge open cost gives one file per task.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "64g"}
# Above this partition count, a task by default buffers its shuffle output in memory instead of streaming it.
_MAX_STREAMED_PARTITIONS = 200
_USUAL_TASK_BYTES = 64 * 1024 * 1024
_SMALL_FILE_BYTES = 8 * 1024 * 1024
_STAGED = "_staged-"
_READY = "_ready.json"
_PUBLISHED = "_published"

Fetch = Callable[[DataFrame], DataFrame]


def write_table(rows: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Overwrite or append to the Parquet table at ``path``, and return its updated contents."""
    Location(rows.sparkSession, path).require_replaceable("parquet")
    with overridden(rows.sparkSession, _FILTERABLE_TIMES):
        _create_writer(rows, mode).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def _create_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    # All writes default to attempt ID 0, so a write would also commit files left behind by a killed one.
    return rows.write.mode(mode).option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )


def _small_write_settings(rows: DataFrame) -> dict[str, str]:
    """Return AQE settings that shrink tasks, so a small write's largest partition does not leave most cores idle."""
    bytes_per_core = (
        estimate_size_bytes(rows) // rows.sparkSession.sparkContext.defaultParallelism
    )
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    if bytes_per_core < _USUAL_TASK_BYTES:
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
            max(bytes_per_core, _SMALL_FILE_BYTES)
        )
    return settings


def _choose_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, raised if that costs no memory. Empty partitions add no tasks."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_STREAMED_PARTITIONS,
    )


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme and the sort order within its files.

    A *partition* holds the rows that share a ``value``, which is computed from their key.
    """

    column: str
    data_type: str
    value: Column
    order: Sequence[str]

    @staticmethod
    def shard_of(device: str, shards: int) -> Column:
        return expr(f"pmod(xxhash64({device}), {shards})")

    @classmethod
    def by_device(cls, shards: int, time_column: str = "ts") -> "Layout":
        """Hash-partition by device into ``shards`` partitions, sorted by device and time."""
        return cls(
            "shard", "bigint", cls.shard_of("device", shards), ("device", time_column)
        )

    @classmethod
    def by_day(cls, time_column: str = "ts") -> "Layout":
        """Partition by UTC date, sorted by time."""
        return cls("utc_date", "date", utc_date(time_column), (time_column,))

    def write(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        keep_others: bool = False,
        within: Sequence[str] = (),
        few_files: bool = False,
    ) -> None:
        """Write ``rows`` in this layout, nested under the partition columns ``within``.

        ``keep_others`` enables dynamic partition overwrite. ``few_files`` makes table partitions less likely
        to share a shuffle partition, whose tasks would each write a small file to all of them.
        """
        partition_count_args = (
            [_choose_shuffle_partitions(rows.sparkSession)] if few_files else []
        )
        # Rebalancing writes one file for a small partition and splits a skewed one across many tasks.
        rebalanced_rows = rows.withColumn(self.column, self.value).hint(
            "rebalance", *partition_count_args, self.column
        )
        with overridden(rows.sparkSession, _small_write_settings(rows)):
            self._write_sorted(rebalanced_rows, path, mode, keep_others, within)

    def copy(self, rows: DataFrame, path: str, within: Sequence[str] = ()) -> None:
        """Overwrite ``path`` without a shuffle, using rows read directly from files in this layout.

        Each task reads one file, so it holds no more rows than the task that wrote that file.
        """
        rows_with_partition = rows.withColumn(self.column, self.value)
        with overridden(rows.sparkSession, _ONE_FILE_PER_TASK):
            self._write_sorted(
                rows_with_partition, path, "overwrite", keep_others=False, within=within
            )

    def _write_sorted(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        keep_others: bool,
        within: Sequence[str],
    ) -> None:
        partition_columns = [*within, self.column]
        Location(rows.sparkSession, path).require_replaceable(
            "parquet", partition_columns[0]
        )
        writer = _create_writer(
            rows.sortWithinPartitions(*partition_columns, *self.order), mode
        ).partitionBy(*partition_columns)
        with overridden(rows.sparkSession, _FILTERABLE_TIMES):
            writer.option(
                "partitionOverwriteMode", "DYNAMIC" if keep_others else "STATIC"
            ).parquet(path)


class KeyedTable(ABC):
    """A table whose rows are inserted and replaced by key. Concurrent writers are not supported.

    Input DataFrames are evaluated more than once, so cache them if they are expensive. Only partition
    names are collected to the driver, where Spark already lists them when it opens the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: Layout
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.layout = layout

    @abstractmethod
    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files without modifying existing ones."""

    @abstractmethod
    def replace(self, scope: DataFrame, rows: DataFrame) -> None:
        """Delete the rows that match ``scope`` on its columns and insert ``rows``, which must fall within it."""

    @abstractmethod
    def read_where(self, condition: Column) -> DataFrame:
        """Read the rows that match ``condition``, which may reference the partition column."""

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_where(lit(True))

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the partitions with the given values."""
        return self.read_where(is_in(f"string({self.layout.column})", values))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self.read_partitions(self._homes_of(rows))

    def read_rivals(
        self, rows: DataFrame, reach: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read the existing rows in the same partitions as ``rows`` and within ``reach`` of their time ranges.

        Each append covers a short time range, so a typical incremental load skips nearly every file.
        """
        rows_with_partition = rows.withColumns(
            {"home": self.layout.value, "day": utc_date("ts")}
        )
        time_ranges = rows_with_partition.groupingSets(
            [["home"], ["day"]], "home", "day"
        ).agg(*time_range_aggregates())
        collected_ranges = time_ranges.selectExpr(
            "string(home)", "first_micros", "last_micros"
        ).collect()
        partitions = [
            partition for partition, _, _ in collected_ranges if partition is not None
        ]
        daily_ranges = [
            (first, last)
            for partition, first, last in collected_ranges
            if partition is None
        ]
        return filter_ranges(
            self.read_partitions(partitions),
            compute_covering_ranges(daily_ranges, reach),
        )

    def insert_missing(
        self, rows: DataFrame, key: Sequence[str], fetch: Fetch | None = None
    ) -> None:
        """Insert the rows whose key is not in the table yet. This is idempotent.

        ``rows`` may be a narrow projection if ``fetch`` returns the full rows for any subset of it.
        """
        if not self.is_new():
            existing_rows = (
                self.read_rivals(rows) if "ts" in key else self.read_around(rows)
            )
            rows = find_new_rows(rows, existing_rows, key)
        self.append(fetch(rows) if fetch else rows)

    def keep_lowest(self, rows: DataFrame, key: Sequence[str], rank_expr: str) -> None:
        """Upsert the rows that have a new key or a lower ``rank_expr`` (SQL) than the existing row.

        The key must include ``ts``. If no existing row is superseded, this only appends.
        """
        if self.is_new():
            self.append(rows)
            return
        existing_ranks = disable_broadcast(
            self.read_rivals(rows).selectExpr(*key, f"{rank_expr} AS rival")
        )
        with cached(
            rows.join(existing_ranks, list(key), "left").filter(
                f"rival IS NULL OR {rank_expr} < rival"
            )
        ) as rows_to_write:
            if rows_to_write.filter("rival IS NOT NULL").isEmpty():
                self.append(rows_to_write)
            else:
                self.upsert(rows_to_write, key)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing all existing rows that match on ``key``."""
        self.replace(rows.select(*key).distinct(), rows)

    def _homes_of(self, rows: DataFrame) -> list[str]:
        return [
            partition
            for (partition,) in rows.select(self.layout.value.cast("string"))
            .distinct()
            .collect()
        ]


class PartitionedTable(KeyedTable):
    """A copy-on-write table that any Parquet reader can read, suited to changes that affect few partitions.

    Replacing rows rewrites their partitions. Opening the table completes any change staged by an interrupted run.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: Layout
    ) -> None:
        super().__init__(spark, path, schema, layout)
        self._publish_leftovers()

    def is_new(self) -> bool:
        return not Location(self.spark, self.path).count(f"{self.layout.column}=*")

    def append(self, rows: DataFrame) -> None:
        self.layout.write(rows.selectExpr(*self.columns), self.path, "append")

    def replace(self, scope: DataFrame, rows: DataFrame) -> None:
        if self.is_new():
            self.append(rows)
            return
        # Caching the scope gives Spark its actual size, so it is broadcast only if it is small.
        with cached(scope):
            if partitions := self._homes_of(scope):
                unchanged_rows = self.read_partitions(partitions).join(
                    scope, scope.columns, "left_anti"
                )
                self._rewrite(
                    partitions,
                    unchanged_rows.unionByName(rows.selectExpr(*self.columns)),
                )

    def read_where(self, condition: Column) -> DataFrame:
        return self._scan().filter(condition).selectExpr(*self.columns)

    def compact(self, max_small_files: int = 8) -> None:
        """Rewrite the partitions that have accumulated more than ``max_small_files`` small files."""
        if self.is_new():
            return
        small_file_rows = self._scan().filter(
            f"_metadata.file_size < {_SMALL_FILE_BYTES}"
        )
        small_files = small_file_rows.selectExpr(
            f"string({self.layout.column}) AS home", "_metadata.file_name"
        ).distinct()
        fragmented_partitions = (
            small_files.groupBy("home").count().filter(f"count > {max_small_files}")
        )
        if partitions := [
            partition for partition, _ in fragmented_partitions.collect()
        ]:
            self._rewrite(partitions, self.read_partitions(partitions))

    def _scan(self) -> DataFrame:
        schema = f"{self.schema}, {self.layout.column} {self.layout.data_type}"
        return (
            create_empty_table(self.spark, schema)
            if self.is_new()
            else read_table(self.spark, self.path, schema)
        )

    def _rewrite(self, partitions: Sequence[str], rows: DataFrame) -> None:
        """Rewrite the partitions from a fully staged copy, because Spark replaces them one at a time."""
        staging_path = f"{self.path}/{_STAGED}{uuid.uuid4().hex}"
        with Location(self.spark, staging_path).temporary():
            write_table(rows, f"{staging_path}/rows")
            # The marker is created last and deleted first, so an incomplete copy is never published.
            with Location(
                self.spark, f"{staging_path}/{_READY}"
            ).temporary() as ready_marker:
                ready_marker.create_text(json.dumps(partitions))
                self._publish(staging_path, partitions)

    def _publish(self, staging_path: str, partitions: Sequence[str]) -> None:
        rows = read_table(self.spark, f"{staging_path}/rows", self.schema)
        self.layout.write(rows, self.path, "overwrite", keep_others=True)
        for empty_partition in set(partitions) - set(self._homes_of(rows)):
            write_table(
                rows.limit(0), f"{self.path}/{self.layout.column}={empty_partition}"
            )

    def _publish_leftovers(self) -> None:
        for name in Location(self.spark, self.path).names(f"{_STAGED}*"):
            staging_path = f"{self.path}/{name}"
            ready_marker = Location(self.spark, f"{staging_path}/{_READY}")
            published_marker = Location(self.spark, f"{staging_path}/{_PUBLISHED}")
            if ready_marker.exists() and not published_marker.exists():
                self._publish(staging_path, json.loads(ready_marker.read_text()))
                published_marker.create_text("")
                log.warning(
                    "completed the change of a stopped run; %s is no longer needed",
                    staging_path,
                )
