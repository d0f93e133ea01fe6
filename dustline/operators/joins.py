"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from dustline.functions.sql import quoted
from dustline.functions.times import time_range_aggregates
from dustline.session import checkpoint_dataframe

MAX_BROADCAST_ROWS = 100_000
# Maximum number of 64-bit words in a broadcast Bloom filter table.
MAX_FILTER_WORDS = 1 << 20

_KEYS_PER_FILTER_WORD = 4
_BITS_PER_KEY = 3


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Add a rebalance hint to the aggregated side of a join whose other side may be skewed.

    Adaptive query execution (AQE) measures this side and broadcasts it if it is small. Otherwise it
    splits skewed partitions, but only if both sides come directly from a shuffle, which is not the
    case for an aggregate already partitioned by the join key.
    """
    return lookup_df.hint("rebalance")


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Eagerly checkpoint and count a lookup; broadcast it if small, otherwise apply ``prepare_lookup``.

    AQE chooses a broadcast only after shuffling the other side too; deciding up front avoids that shuffle.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    return (
        broadcast(lookup_df)
        if lookup_df.count() <= MAX_BROADCAST_ROWS
        else prepare_lookup(lookup_df)
    )


def prefiltered_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join a wide ``df`` to an aggregated lookup that matches only some of its rows.

    A small lookup is broadcast. For a larger one, a broadcast Bloom filter drops most unmatched rows
    before the shuffle, so the shuffled data is about the size of the result.
    """
    lookup_df = checkpoint_dataframe(lookup_df)
    row_count = lookup_df.count()
    if row_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key)
    words = min(row_count // _KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    return disable_broadcast(apply_bloom_filter(df, lookup_df, key, words)).join(
        prepare_lookup(lookup_df), key
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, words: int
) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, plus some false positives.

    The false positive rate is about 1% at four keys per word. All bits for a key are in one word,
    so the membership test is a broadcast equi-join.
    """
    common_type = (
        df.select(quoted(key)).union(keys_df.select(quoted(key))).schema[0].dataType
    )

    def compute_index_and_mask(side: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(side[quoted(key)].cast(common_type))
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % words, reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = compute_index_and_mask(keys_df)
    bloom = keys_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    word_index, mask = compute_index_and_mask(df)
    return df.join(
        broadcast(bloom),
        (bloom["word"] == word_index) & (bloom["bits"].bitwiseAND(mask) == mask),
        "semi",
    )


def can_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast threshold."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a materialized DataFrame if its known ``row_count`` is small; otherwise disable broadcast."""
    return broadcast(df) if can_broadcast(row_count) else disable_broadcast(df)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that grows with the number of readings.

    Sorted keys compress so well that Spark would underestimate the size and broadcast millions of rows.
    """
    return df.hint("merge")


def get_time_bounds(df: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum ``ts`` in epoch microseconds, or zeros if ``df`` is empty."""
    first, last = df.agg(*time_range_aggregates()).first()
    return first or 0, last or 0


def range_join(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    block_size: int,
    bounds: tuple[int, int],
) -> DataFrame:
    """Join each row to the ranges that match on ``keys`` and contain its integer ``position``.

    Ranges run from ``first_position`` to ``last_position``, inclusive. Each is split into blocks of
    ``block_size`` positions, which makes this an equi-join and spreads a skewed key over many tasks.
    All positions must lie within ``bounds``; ranges are clipped to them, so any excess costs nothing.
    """
    low, high = bounds
    first_block = f"(greatest(first_position, {low}) - ({low})) DIV {block_size}"
    last_block = f"(least(last_position, {high}) - ({low})) DIV {block_size}"
    blocks = ranges.filter(
        f"first_position <= last_position AND first_position <= {high} AND last_position >= {low}"
    ).selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
    return (
        df.selectExpr("*", f"(position - ({low})) DIV {block_size} AS block")
        .join(blocks, [*keys, "block"])
        .filter("position >= first_position AND position <= last_position")
        .drop("block")
    )
