"""Test joins that avoid shuffling wide rows."""

import pytest

from dustline.operators import joins
from dustline.operators.joins import apply_bloom_filter, prefiltered_join
from tests.support import assert_rows_equal, create_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id AS `a.key`", "id AS word", "id AS bits")
    keys = spark.range(0, 100_000, 50).selectExpr("int(id) AS `a.key`")
    filtered = apply_bloom_filter(df, keys, "a.key", words=500)
    assert filtered.columns == df.columns
    assert filtered.filter("word % 50 = 0").count() == 2_000
    assert filtered.filter("word % 50 != 0").count() < 2_000


@pytest.mark.parametrize("limit", [0, 100], ids=["filtered", "broadcast"])
def test_prefiltered_join_matches_inner_join(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    left = create_df(
        spark,
        "key bigint, body string",
        [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (-(2**63), "d")],
    )
    right = create_df(
        spark, "key bigint, mark int", [(1, 10), (3, 30), (None, 40), (-(2**63), 50)]
    )
    assert_rows_equal(
        prefiltered_join(left, right, "key"),
        [(1, "a", 10), (1, "a", 10), (-(2**63), "d", 50)],
    )


def test_rows_are_filtered_before_shuffle(strained, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    joined = prefiltered_join(
        strained.range(1_000).selectExpr("id", "string(id) AS body"),
        strained.range(5),
        "id",
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning(id")
        < plan.index("LeftSemi")
    )
