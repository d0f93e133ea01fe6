"""Test leak detection against a brute-force edit-distance search, including recall at the edit threshold."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustline.llm import queries
from dustline.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from dustline.llm.edit_lsh import EditIndex, find_closest_passages
from tests.llm import support
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, get_generated_data_dir

BENCHMARK_ITEMS = [
    generate_words(("item", i), length)
    for i, length in enumerate([5, 9, 14, 15, 20, 33, 40, 61, 150])
]
SYMBOL_LISTS = st.lists(st.integers(1, 3), min_size=1, max_size=12)


def min_substring_edit_distance(pattern, words):
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[i : i + 1] = rng.choice([[], ["other"], ["added", words[i]]])
    return words


def to_arrow_array(word_lists):
    return pa.array(map(" ".join, word_lists), pa.large_string())


@pytest.fixture(scope="module")
def index():
    return EditIndex.build(to_arrow_array(BENCHMARK_ITEMS), edit_share=0.2, recall=0.99)


@settings(deadline=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS)
def test_find_closest_passages_returns_exact_distance_and_span(pattern, region):
    (edits,), (start,), (end,) = find_closest_passages(
        *map(np.array, ([[*pattern, 0]], [len(pattern)], [region]))
    )
    assert (
        edits
        == min_substring_edit_distance(pattern, region)
        == min_substring_edit_distance(pattern, region[start:end])
    )


@pytest.mark.parametrize(
    ("share", "least_recall"), [(0, 1), (0.1, 0.99), (0.2, 0.97), (0.3, 0.9)]
)
def test_recall_against_brute_force(index, share, least_recall):
    rng = random.Random(share)
    item_ids = [i % len(BENCHMARK_ITEMS) for i in range(360)]
    texts = [
        [
            *generate_words(i, i % 7),
            *apply_random_edits(
                BENCHMARK_ITEMS[item_id],
                int(share * len(BENCHMARK_ITEMS[item_id])),
                rng,
            ),
            *generate_words(-i, i % 5),
        ]
        for i, item_id in enumerate(item_ids)
    ]
    distances = [
        (i, item_id, min_substring_edit_distance(BENCHMARK_ITEMS[item_id], texts[i]))
        for i, item_id in enumerate(item_ids)
    ]
    expected = {
        (i, item_id, edits)
        for i, item_id, edits in distances
        if edits <= len(BENCHMARK_ITEMS[item_id]) // 5
    }
    actual = {tuple(row[:3]) for row in index.matches(to_arrow_array(texts)).tolist()}
    assert actual <= expected and len(actual) >= least_recall * len(expected)


def test_matches_do_not_cross_document_boundaries(index):
    assert not len(
        index.matches(
            to_arrow_array([BENCHMARK_ITEMS[6][:20], BENCHMARK_ITEMS[6][20:]])
        )
    )


def test_finds_all_verbatim_leaks_without_false_positives(spark):
    items = support.read_generated_rows("benchmark")
    docs = support.read_generated_rows("documents")
    expected = [
        (doc["doc_id"], item["item_id"], 0)
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    ]
    actual = (
        queries.benchmark_leaks(spark, get_generated_data_dir("sf0.01"))
        .select("doc_id", "item_id", "edits")
        .collect()
    )
    assert expected and set(expected) <= set(actual)
    for doc_id, item_id, edits in set(actual) - set(expected):
        item_words, doc_words = (
            support.split_normalized_words(row["text"])
            for row in (items[item_id], docs[doc_id])
        )
        assert (
            edits
            == min_substring_edit_distance(item_words, doc_words)
            <= len(item_words) // 5
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150], ids=["one block", "several"])
def test_handles_edge_case_documents_and_benchmark_items(strained, block_bytes):
    first = " ".join(BENCHMARK_ITEMS[4])
    second = " ".join(BENCHMARK_ITEMS[5])
    items = [
        (1, first),
        (1, first),
        (2, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "?! ..."),
    ]
    contaminated = [
        (1, f"{generate_text('long', 90_000)} {first}"),
        *[(None, f"“{second.upper().replace(' ', ',\n')}”")] * 2,
    ]
    docs_df = support.with_clashing_columns(
        create_documents_df(strained, [*EDGE_CASE_DOCUMENTS, *contaminated])
    )
    benchmark_df = support.with_clashing_columns(
        create_df(strained, BENCHMARK_SCHEMA, items)
    )
    config = MatchConfig(block_bytes=block_bytes)

    expected = [
        (1, 1, 0, 90_000, 90_020),
        (1, 2, 0, 90_000, 90_020),
        *[(None, None, 0, 0, 33)] * 2,
    ]
    assert_rows_equal(find_leaks(docs_df, benchmark_df, config), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df, config)
    assert_rows_equal(clean_df.select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS)
    assert support.preserves_clashing_columns(
        clean_df
    ) and "Exchange" not in support.get_executed_plan(clean_df)


def test_empty_benchmark_removes_no_documents(spark):
    assert_rows_equal(
        drop_contaminated(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS),
            create_df(spark, BENCHMARK_SCHEMA, []),
        ),
        EDGE_CASE_DOCUMENTS,
    )
