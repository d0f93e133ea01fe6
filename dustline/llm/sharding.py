"""A uniformly random shuffle into equally sized shards, using a single exchange.

Under a uniform permutation, the row counts sent from each input partition to each output partition
form a multivariate hypergeometric matrix. Sampling that matrix, permuting each input partition,
exchanging, and permuting each output partition therefore makes every order equally likely (Gustedt,
"Efficient sampling of random permutations", 2008). A shard consists of consecutive output partitions,
so no task has to hold a whole shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from dustline.llm.columns import unique_column_name
from dustline.llm.text import counts_to_offsets
from dustline.session import overridden
from dustline.sources.tables import read_table

_ROUTE_FIELDS = {
    "piece": "int",
    "shard": "int",
    "first_slot": "bigint",
    "lot": "bigint",
    "row": "bigint",
}


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle a DataFrame into new ``path/shard=N`` directories, numbered from 0, and return the written table.

    Shard sizes differ by at most one row. ``slot`` is the zero-based row index within a shard, in file
    order. Input columns named ``shard`` or ``slot`` are replaced. Assignment ignores row values, so nulls
    and duplicates are distributed like any other row. The same seed and input partitions give the same order.

    The input is read twice, the first time only to count rows. Its partitions must be deterministic, as
    those of a table scan are; otherwise checkpoint it first. The job fails if a row count changes.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    spark = df.sparkSession
    # Both passes must partition the input identically, even if executors are added or removed between them.
    stable_partitioning_conf = {
        "spark.sql.files.minPartitionNum": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, stable_partitioning_conf):
        df = df.drop("shard", "slot")
        input_sizes = _partition_sizes(df)
        partitions_per_shard = -(-len(input_sizes) // shards)
        output_sizes = np.array(
            [
                _split_evenly(size, partitions_per_shard)
                for size in _split_evenly(input_sizes.sum(), shards)
            ]
        )

        route_col = unique_column_name(df, "route")
        partition_col = unique_column_name(df, "piece")
        row_number = F.row_number().over(
            Window.partitionBy(partition_col).orderBy(
                f"{route_col}.lot", f"{route_col}.row"
            )
        )
        sharded_df = (
            df.withColumn(
                route_col, _assign_routes(df, input_sizes, output_sizes, seed)
            )
            .withColumn(partition_col, col(f"{route_col}.piece"))
            .repartitionById(output_sizes.size, partition_col)
            .withColumns(
                {
                    "slot": col(f"{route_col}.first_slot") + row_number - 1,
                    "shard": col(f"{route_col}.shard"),
                }
            )
            .drop(route_col, partition_col)
        )
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return read_table(spark, path, sharded_df.schema)


def sample_transfer_counts(
    offsets: np.ndarray, counts: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Sample how many rows one input partition sends to each output partition.

    ``offsets`` holds the cumulative input row counts, and ``counts`` the row count of each output partition.
    The counts are split between the two halves of the input partitions, then again within the half containing
    ``partition_id``. All tasks draw the same sample at each split, so the full matrix is never materialized.
    """
    low, high = 0, len(offsets) - 1
    while high - low > 1:
        mid = (low + high) // 2
        left_counts = sample_hypergeometric(
            counts,
            offsets[mid] - offsets[low],
            np.random.default_rng([seed, low, high]),
        )
        low, high, counts = (
            (low, mid, left_counts)
            if partition_id < mid
            else (mid, high, counts - left_counts)
        )
    return counts


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-category counts of ``sample_size`` items drawn without replacement from ``counts``.

    NumPy's sampler is limited to a billion items. This one adds or removes items by Bernoulli trials until
    the sample has the requested size. All items are treated identically, so every subset is equally likely.
    """
    sampled = np.zeros_like(counts)
    while deficit := sample_size - sampled.sum():
        pool = counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _partition_sizes(df: DataFrame) -> np.ndarray:
    """Count rows per partition inside tasks, since the optimizer folds a local table's ``spark_partition_id`` to 0."""

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "partition": [TaskContext.get().partitionId()],
                "size": [sum(map(len, batches))],
            }
        )

    row_counts = dict(
        df.select(lit(True).alias("row"))
        .mapInArrow(count_rows, "partition bigint, size bigint")
        .collect()
    )
    return np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )


def _assign_routes(
    df: DataFrame, input_sizes: np.ndarray, output_sizes: np.ndarray, seed: int
) -> Column:
    """Assign each row an output partition (``piece``) and a random sort key (``lot``). Row data stays in the JVM."""
    broadcast_sizes = df.sparkSession.sparkContext.broadcast(
        (counts_to_offsets(input_sizes), output_sizes)
    )

    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offsets, sizes_by_shard = broadcast_sizes.value
        first_slots = (sizes_by_shard.cumsum(axis=1) - sizes_by_shard).ravel()
        partition_id = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, partition_id, partition_id + 1])
        is_counted = partition_id + 1 < len(offsets)
        transfer_counts = (
            sample_transfer_counts(offsets, sizes_by_shard.ravel(), partition_id, seed)
            if is_counted
            else 0
        )
        targets = rng.permutation(
            np.repeat(np.arange(sizes_by_shard.size, dtype=np.int32), transfer_counts)
        )
        rows_seen = 0
        for batch in batches:
            start = rows_seen
            rows_seen = rows_seen + len(batch)
            if rows_seen > len(targets):
                break
            batch_targets = targets[start:rows_seen]
            sort_keys = rng.integers(1 << 63, size=len(batch))
            row_ids = offsets[partition_id] + np.arange(start, rows_seen)
            fields = [
                batch_targets,
                batch_targets // sizes_by_shard.shape[1],
                first_slots[batch_targets],
                sort_keys,
                row_ids,
            ]
            yield pa.StructArray.from_arrays(fields, list(_ROUTE_FIELDS))
        if rows_seen != len(targets):
            raise RuntimeError(
                f"partition {partition_id} changed since it was counted; checkpoint the input first"
            )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ROUTE_FIELDS.items()
    )
    return arrow_udf(route, schema).asNondeterministic()(lit(True))
