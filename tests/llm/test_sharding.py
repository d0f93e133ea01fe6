"""Sharding produces exact shard sizes, preserves every row and shuffles uniformly."""

import zlib
from collections import Counter
from itertools import product
from math import comb, prod

import numpy as np
import pyarrow.parquet as pq
import pytest

from dustline.llm import queries
from dustline.llm.sharding import (
    sample_transfer_counts,
    sample_hypergeometric,
    write_shards,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_generated_data_dir,
    collect_sorted_rows,
)


def assert_balanced_and_contiguous(sharded_df, num_shards):
    total = sharded_df.count()
    sizes = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert collect_sorted_rows(sharded_df.select("shard", "slot")) == expected


def test_all_documents_are_sharded_evenly(spark):
    sharded_df = queries.shuffled_shards(spark, get_generated_data_dir("sf0.01"))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in support.read_generated_rows("documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(sharded_df, 8)


def test_samples_follow_hypergeometric_distribution():
    population = np.array([3, 0, 2, 4])
    rng = np.random.default_rng(0)
    observed = Counter(
        tuple(sample_hypergeometric(population, 4, rng)) for _ in range(10_000)
    )
    for outcome in product(range(5), repeat=4):
        probability = (
            prod(map(comb, population.tolist(), outcome))
            / comb(9, 4)
            * (sum(outcome) == 4)
        )
        assert (
            abs(observed[outcome] - 10_000 * probability)
            <= 4 * (10_000 * probability) ** 0.5
        )


def test_transfer_counts_sampled_per_partition_have_exact_marginals():
    source_sizes = np.array([7 * 10**11, 0, 5, 3 * 10**11, 1])
    target_sizes = np.array([10**12, 0, 4, 2])
    bounds = np.concatenate([[0], source_sizes.cumsum()])
    matrix = np.array(
        [
            sample_transfer_counts(bounds, target_sizes, partition, seed=3)
            for partition in range(5)
        ]
    )
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_shuffle_is_uniform_reproducible_and_matches_file_order(spark, tmp_path):
    def shuffle_ids(name, seed):
        sharded_df = write_shards(
            spark.range(0, 6_001, 1, 10), str(tmp_path / name), 3, seed
        )
        assert_balanced_and_contiguous(sharded_df, 3)
        return [
            row[-1]
            for row in collect_sorted_rows(sharded_df.select("shard", "slot", "id"))
        ]

    order = shuffle_ids("first", 0)
    assert order == shuffle_ids("again", 0) != shuffle_ids("other", 1)
    files = sorted(list_data_files(tmp_path / "first"))
    assert (
        len(files) == 12
        and [
            row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
        ]
        == order
    )

    bin_counts, _, _ = np.histogram2d(order, np.arange(len(order)), bins=10)
    assert 45 < ((bin_counts - 60) ** 2 / 60).sum() < 130
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.05


@pytest.mark.parametrize(
    "rows",
    [[], EDGE_CASE_DOCUMENTS[:3], EDGE_CASE_DOCUMENTS],
    ids=["none", "fewer than shards", "odd"],
)
def test_preserves_all_rows_and_columns(strained, tmp_path, rows):
    docs = support.with_clashing_columns(
        create_documents_df(strained, rows)
    ).selectExpr("*", "'old' AS shard", "-1 AS SLOT")
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 4)
    assert_rows_equal(sharded_df.select("doc_id", "text", "source"), rows)
    assert_balanced_and_contiguous(sharded_df, 4)
    assert not rows or support.preserves_clashing_columns(sharded_df)


def test_accepts_input_with_upstream_shuffle(spark, tmp_path):
    sharded_df = write_shards(
        spark.range(500).selectExpr("id % 101 AS id").distinct(),
        str(tmp_path / "shards"),
        2,
    )
    assert_rows_equal(sharded_df.select("id"), zip(range(101)))
    assert_balanced_and_contiguous(sharded_df, 2)
