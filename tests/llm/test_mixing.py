"""Test source targets against a reference budget allocation, and mixed output against the mix plan."""

import re
from collections import Counter, defaultdict

import pytest

from dustline.llm import queries
from dustline.llm.mixing import (
    MixBudget,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from dustline.session import overridden
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_generated_data_dir,
    collect_sorted_rows,
)

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while pending_sources := sizes.keys() - targets.keys():
        shares = {
            name: remaining * weights[name] / sum(map(weights.get, pending_sources))
            for name in pending_sources
        }
        allocated = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        } or shares
        targets, remaining = targets | allocated, remaining - sum(allocated.values())
    return targets


def assert_plan_is_exact(plan_df, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(split_words(t))) for doc_id, t, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        epochs = round(target) // max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_each_source_meets_its_target(spark):
    plan_df = queries.source_mix(spark, get_generated_data_dir("sf0.01"))
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in support.read_generated_rows("documents")
    ]
    assert_plan_is_exact(plan_df, rows)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop",
        support.get_executed_plan(plan_df),
    )


def test_mix_matches_plan_with_edge_cases_and_exhausted_sources(strained):
    small_source_rows = [
        (1, "just three words", "A"),
        (2, generate_text(2, 900), "b"),
        (3, "", "empty"),
        (4, generate_text(4, 9), "é"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *small_source_rows,
        *((i, generate_text(i, 700), "😀") for i in range(10, 60)),
    ]
    docs_df = support.with_clashing_columns(create_documents_df(strained, rows))
    weights_df = assign_round_robin_weights(docs_df, (5, 2, 1))
    plan_df = plan_mix(docs_df, weights_df)
    mixed_df = mix_sources(docs_df, weights_df)
    assert_plan_is_exact(plan_df, rows)

    assert mixed_df.columns == docs_df.columns and support.preserves_clashing_columns(
        mixed_df
    )
    texts_by_id = defaultdict(list)
    word_counts = Counter()
    for doc_id, text, _ in rows:
        texts_by_id[doc_id].append(text or "")
    for row in mixed_df.collect():
        word_counts[row.doc_id] += len(split_words(row.text))
        assert any(text.startswith(row.text) for text in texts_by_id[row.doc_id])
    assert word_counts == Counter(
        dict(plan_df.groupBy("doc_id").sum("taken").collect())
    )


def test_duplicate_rows_at_cutoff_fill_budget_exactly(spark):
    docs_df = create_documents_df(spark, [(7, " a  b\nc d ", "s")] * 5)
    weights_df = create_df(spark, WEIGHT_SCHEMA, [("s", 1.0)])
    mixed_df = mix_sources(docs_df, weights_df, MixBudget(share=0.5))
    assert_rows_equal(
        mixed_df.select("text"), [(" a  b\nc d ",), (" a  b\nc d ",), (" a  b",)]
    )


def test_unweighted_sources_are_excluded_even_when_others_are_exhausted(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a b", "small"),
            (2, generate_text(2, 100), "unlisted"),
            (3, generate_text(3, 100), "zero"),
        ],
    )
    weights_df = create_df(
        spark,
        WEIGHT_SCHEMA,
        [("small", 1.0), ("zero", 0.0), ("absent", 9.0), (None, None)],
    )
    plan_df = plan_mix(docs_df, weights_df, MixBudget(max_epochs=4)).select(
        "doc_id", "target", "taken"
    )
    assert_rows_equal(plan_df, [(1, 8.0, 8), (2, 0.0, 0), (3, 0.0, 0)])


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(i, generate_text(i, 5 + i % 9), "s") for i in range(200)]
    )

    def collect_plan(df, seed):
        return collect_sorted_rows(
            plan_mix(
                df,
                create_df(spark, WEIGHT_SCHEMA, [("s", 1.0)]),
                MixBudget(0.5, seed=seed),
            )
        )

    assert (
        collect_plan(docs_df, 1)
        == collect_plan(docs_df.repartition(13), 1)
        != collect_plan(docs_df, 2)
    )


def test_many_duplicates_at_cutoff_are_spread_across_partitions(strained):
    docs_df = create_documents_df(strained, [(None, "a b c", "s")] * 4_001)
    weights_df = create_df(strained, WEIGHT_SCHEMA, [("s", 1.0)])
    with overridden(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan_df = plan_mix(docs_df, weights_df, MixBudget(share=1 / 3))
        plan_rows = plan_df.selectExpr(
            "taken", "spark_partition_id() AS task"
        ).collect()
    assert Counter(row.taken for row in plan_rows) == {3: 1_333, 2: 1, 0: 2_667}
    assert max(Counter(row.task for row in plan_rows).values()) < 0.6 * len(plan_rows)
