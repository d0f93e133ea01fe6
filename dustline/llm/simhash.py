"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

For a Hamming radius r, each bit position is assigned a non-zero vector of r + 1 bits, and each
non-zero vector v defines a mask: the positions whose vector has an odd dot product with v. For any r
positions, some v is orthogonal to all their vectors, so fingerprints that differ only there match under
its mask (Pagh, "Locality-sensitive hashing without false negatives", 2016). No matching pair is missed.

Fingerprints are deduplicated before the search. Oversized buckets are split again on their unmasked
bits instead of being compared pairwise, which bounds the work per bucket.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnull, struct

from dustline.llm import text
from dustline.llm.columns import unique_column_name
from dustline.llm.text import Words
from dustline.llm.xxh64 import xxh64
from dustline.operators.components import connected_components
from dustline.operators.joins import (
    materialize_lookup,
    prepare_lookup,
    disable_broadcast,
)
from dustline.session import checkpoint_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256
HASH_SEED = 42


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the space-joined shingles. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and a text with no words hashes to 0.
    """
    return text.map_text_batches(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts without words
    form a group like any other. A component's id is null only if all its document ids are null.
    ``max_bucket_size`` does not affect the result.
    """
    fingerprints = checkpoint_dataframe(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    representatives = _find_component_representatives(
        fingerprints, col("doc_id"), max_distance, max_bucket_size
    )
    return fingerprints.join(prepare_lookup(representatives), "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id, nulls last.

    Ties between texts with the same id are broken by hash. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    digest_col = unique_column_name(docs, "identity")
    digest = expr("unhex(md5(concat_ws(':', coalesce(string(doc_id), ''), text)))")
    hashed_df = docs.withColumn(digest_col, digest)
    fingerprints = checkpoint_dataframe(
        hashed_df.select(
            "doc_id", digest_col, fingerprint(shingle_words).alias("fingerprint")
        )
    )
    representatives = _find_component_representatives(
        fingerprints,
        struct(isnull("doc_id"), "doc_id", digest_col),
        max_distance,
        max_bucket_size,
    )
    digests_to_keep = representatives.select(f"leader.{digest_col}").distinct()
    deduplicated_df = hashed_df.dropDuplicates([digest_col]).join(
        disable_broadcast(digests_to_keep), digest_col, "left_semi"
    )
    return deduplicated_df.drop(digest_col)


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return supersets of ``base_mask`` such that any ``radius`` other bits are all excluded by at least one."""
    # Assigning unit vectors first adds a bit to every mask, so splitting a bucket always makes progress.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = list(
        zip((bit for bit in range(64) if not base_mask >> bit & 1), cycle(vectors))
    )
    masks = (
        sum(
            1 << bit for bit, vector in free_bits if (vector & selector).bit_count() % 2
        )
        for selector in vectors
    )
    return [base_mask | (mask - (mask >> 63 << 64)) for mask in masks]


def build_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct fingerprints that give the same components as all matching pairs."""
    if not 0 <= max_distance <= 8 or max_bucket_size < 1 << max_distance:
        raise ValueError(
            "the distance must lie from 0 to 8, and a bucket must hold 2 to that power"
        )

    def build_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _spanning_edges(*text.flatten_lists(batch["members"]), max_distance),
                ["a", "b"],
            )

    pending_df = distinct_df.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    bucket_dfs = []
    while masks:
        entries = _expand_masks(pending_df, masks, max_distance)
        bucket_sizes = entries.groupBy("mask", "key").count()
        oversized_buckets = materialize_lookup(
            bucket_sizes.filter(col("count") > max_bucket_size).drop("count")
        )
        small_buckets = entries.join(
            oversized_buckets, ["mask", "key"], "left_anti"
        ).groupBy("mask", "key")
        bucket_dfs.append(
            small_buckets.agg(collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            pending_df = checkpoint_dataframe(
                entries.join(oversized_buckets, ["mask", "key"], "left_semi").drop(
                    "key"
                )
            )
    return (
        reduce(DataFrame.union, bucket_dfs)
        .filter("size(members) > 1")
        .mapInArrow(build_bucket_edges, "a bigint, b bigint")
    )


def _expand_masks(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each row's ``mask`` into its covering masks and add the bucket ``key`` for each."""
    map_args = (
        f"{mask}L, array({', '.join(f'{child}L' for child in covering_masks(mask, radius))})"
        for mask in masks
    )
    entries = df.selectExpr(
        "fingerprint", f"explode(map({', '.join(map_args)})[mask]) AS mask"
    )
    # Deduplicate, since two masks can expand to the same child mask.
    return (entries.distinct() if len(masks) > 1 else entries).selectExpr(
        "*", "fingerprint & mask AS key"
    )


def _find_component_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Map each fingerprint to ``leader``, the minimum ``sort_key`` in its connected component."""
    distinct_df = checkpoint_dataframe(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_df, max_distance, max_bucket_size)
    )
    connected_df = distinct_df.join(
        disable_broadcast(components.withColumnRenamed("node", "fingerprint")),
        "fingerprint",
    )
    min_by_component = connected_df.groupBy("component").agg(
        F.min("leader").alias("lowest")
    )
    representatives = components.join(
        prepare_lookup(min_by_component), "component"
    ).selectExpr("node AS fingerprint", "lowest")
    joined_df = distinct_df.join(
        disable_broadcast(representatives), "fingerprint", "left"
    )
    return joined_df.selectExpr("fingerprint", "coalesce(lowest, leader) AS leader")


def _spanning_edges(
    members: np.ndarray, offsets: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Run union-find on each bucket's pairs within ``radius``; return one edge from each non-root to its root."""
    indices = np.arange(len(members))
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = indices.copy()
    left_indices = indices
    for gap in range(1, np.diff(offsets).max(initial=0)):
        left_indices = left_indices[left_indices + gap < bucket_ends[left_indices]]
        matches = left_indices[
            np.bitwise_count(
                (members[left_indices] ^ members[left_indices + gap]).view(np.uint64)
            )
            <= radius
        ]
        while len(matches := matches[roots[matches] != roots[matches + gap]]):
            left_roots = roots[matches]
            right_roots = roots[matches + gap]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(ancestors := roots[roots], roots):
                roots = ancestors
    has_parent = roots != indices
    return [members[has_parent], members[roots[has_parent]]]


def _compute_fingerprints(texts: pa.LargeStringArray, shingle_words: int) -> np.ndarray:
    words = Words.split(pc.ascii_lower(texts))
    # Append one space to every word so that each shingle is a contiguous byte range.
    space = pa.scalar(" ", pa.large_string())
    empty = pa.scalar("", pa.large_string())
    data, starts = text.utf8_buffers(
        pc.binary_join_element_wise(words.strings(), empty, space)
    )
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = text.concat_ranges(words.offsets[:-1], shingle_counts)
    hashes = xxh64(
        data,
        starts[first_words],
        starts[first_words + np.repeat(widths, shingle_counts)] - 1,
        HASH_SEED,
    )

    offsets = text.counts_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        fingerprints |= (
            2 * text.segment_sums(hashes >> bit & 1, offsets) > shingle_counts
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
