"""Benchmark decontamination: detect and remove documents with exact or fuzzy matches to benchmark items.

The benchmark is indexed and broadcast, and every window of every document is searched within its
partition, so the corpus is never shuffled. See ``edit_lsh`` for the matching algorithm.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, size

from dustline.llm import text
from dustline.llm.edit_lsh import EditIndex
from dustline.llm.prefix_sums import with_prefix_sum
from dustline.llm.text import Words

_LEAK_FIELDS = ("item_id", "edits", "first_word", "end_word")
_LEAKS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for fuzzy matching against a benchmark.

    A passage matches an item if their word-level edit distance is at most ``edit_share`` times the
    item's word count. Words are lowercased runs of letters and digits. Items shorter than ``min_words``
    are ignored because they match by chance. Exact matches are always found, ``recall`` is the target
    detection rate at the maximum edit distance, and nothing beyond that distance is reported. The
    benchmark is indexed in blocks of ``block_bytes`` of text to limit the size of each broadcast.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 1 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(
                f"shares must lie between 0 and 1, and an item needs a word: {self}"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    ``edits`` is the exact word-level edit distance to the passage at the zero-based range
    [``first_word``, ``end_word``). Different items with the same text are reported separately,
    while duplicate benchmark rows are reported once.
    """
    block_dfs = (
        docs.select("doc_id", inline(leaks))
        for leaks in _leaks_by_block(benchmark, config)
    )
    return reduce(DataFrame.union, block_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item. Empty texts are kept, and an empty benchmark is a no-op."""
    for leaks in _leaks_by_block(benchmark, config):
        docs = docs.filter(size(leaks) == 0)
    return docs


def _leaks_by_block(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    items = benchmark.select(
        col("item_id").cast("bigint"), text.sanitized_text().alias("text")
    ).distinct()
    sized_df = items.selectExpr(
        "*", "xxhash64(item_id, text) AS key", "octet_length(text) + 1 AS bytes"
    )
    blocks = with_prefix_sum(sized_df, "bytes", ["key"]).withColumn(
        "block", expr(f"before DIV {config.block_bytes}")
    )
    for block_id in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        yield _match_benchmark_block(blocks.filter(col("block") == block_id), config)


def _match_benchmark_block(block_df: DataFrame, config: MatchConfig) -> Column:
    items = block_df.select("key", "item_id", "text").toArrow().sort_by("key")
    texts = items["text"].combine_chunks().cast(pa.large_string())
    has_min_words = Words.normalized(texts).counts >= config.min_words
    block_index = EditIndex.build(
        texts.filter(has_min_words), config.edit_share, config.recall
    )
    # Serialize with cloudpickle, like a task closure, so executors don't need the package installed.
    payload = cloudpickle.dumps(
        (block_index, items["item_id"].combine_chunks().filter(has_min_words))
    )
    broadcast_index = block_df.sparkSession.sparkContext.broadcast(payload)
    index_cache = []

    def match_batch(batch: pa.LargeStringArray) -> pa.ListArray:
        if not index_cache:
            index_cache.extend(cloudpickle.loads(broadcast_index.value))
        index, item_ids = index_cache
        text_idx, item_idx, *match_fields = index.matches(batch).T
        leaks = pa.StructArray.from_arrays(
            [item_ids.take(item_idx), *map(pa.array, match_fields)], _LEAK_FIELDS
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(batch) + 1)), leaks
        )

    return text.map_text_batches(match_batch, _LEAKS_TYPE)
