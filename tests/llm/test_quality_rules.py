"""Test quality metrics against a pure-Python reference, and the rule cascade against evaluating every rule."""

import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dustline.llm import queries
from dustline.llm.quality_rules import (
    BASIC_METRICS,
    DEFAULT_RULES,
    Rule,
    greedy_rule_order,
    filter_by_rules,
    n_words,
    order_rules,
    rule_report,
)
from dustline.llm.text import Words
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, get_generated_data_dir

# Synthetic texts keyed by the single rule each violates, or None if it passes all rules.
RULE_VIOLATIONS = {
    "too_short": generate_text(0, 9),
    "repeated_phrases": f"{generate_text(1, 20)} and {generate_text(1, 20)}",
    "repeated_lines": "\nmenu\n".join(generate_words(2, 30)),
    "symbols": "$$ ".join(generate_words(3, 30)),
    "word_length": " ".join(word * 9 for word in generate_words(4, 30)),
    "few_letters": " ".join(map(str, range(100, 130))),
    "shouting": generate_text(5, 30).upper(),
    None: generate_text(6, 10),
}


def measured_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é#", "\n", "b\n", " ", "\r"])).map(
            "".join
        ),
        max_size=4,
    )
)
def test_metrics_match_reference_implementation(texts):
    words = Words.split(pa.array(texts, pa.large_string()))
    assert list(zip(*(metric(words).tolist() for metric in BASIC_METRICS))) == list(
        map(measured_plainly, texts)
    )


def test_rule_results_match_reference_on_corpus_and_edge_cases(spark, tmp_path):
    rows = [
        *(
            (row["doc_id"], row["text"])
            for row in support.read_generated_rows("documents")
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    results_df = queries.quality_rule_results(
        spark, support.write_corpus(tmp_path, documents=rows)
    )
    expected = [(doc_id, *measured_plainly(text)) for doc_id, text, *_ in rows]
    assert_rows_equal(
        results_df.drop("kept"),
        [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected],
    )
    assert results_df.filter("base_failed AND kept").isEmpty()


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark):
    results = {
        row.doc_id: row
        for row in queries.quality_rule_results(
            spark, get_generated_data_dir("sf0.01")
        ).collect()
    }
    labelled = [
        (row["quality"], results[row["doc_id"]])
        for row in support.read_generated_rows("labels")
    ]
    assert all(row.kept or row.base_failed for quality, row in labelled if quality)
    assert np.mean([row.kept for quality, row in labelled if not quality]) < 0.05


def test_each_rule_detects_its_violation_regardless_of_order(spark):
    docs_df = create_documents_df(
        spark, [(0, text, name) for name, text in RULE_VIOLATIONS.items()]
    ).coalesce(1)
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert_rows_equal(
            docs_df.select("source", rule_report(rules)["rejected_by"]),
            zip(RULE_VIOLATIONS, RULE_VIOLATIONS),
        )


def test_rules_short_circuit_after_rejection(spark):
    def strict_word_count(words):
        if (words.counts < 10).any():
            raise ValueError("a short text came through")
        return words.counts

    docs_df = create_documents_df(
        spark, [(i, generate_text(i, i)) for i in range(40)]
    ).repartition(1)
    report = rule_report(
        [
            DEFAULT_RULES[0],
            Rule("long", [strict_word_count], lambda counts: counts > 30),
        ]
    )
    counts_df = (
        docs_df.select(report.alias("report")).groupBy("report.rejected_by").count()
    )
    assert_rows_equal(counts_df, [("too_short", 10), ("long", 9), (None, 21)])


def test_greedy_order_uses_marginal_rejections_and_metric_cost():
    rules = [
        Rule(name, metrics, None)
        for name, metrics in zip("abcde", ["w", "x", "y", "z", "x"])
    ]
    rejected = np.array(
        [[1, 1, 1, 1, 1], [1, 1, 1, 0, 0], [1, 1, 0, 0, 0], [0, 0, 0, 1, 0], [0] * 5],
        bool,
    )
    order = greedy_rule_order(
        rules, {"w": 10.0, "x": 1.0, "y": 1.0, "z": 1.0}, rejected
    )
    assert [rule.name for rule in order] == list("bedac")


def test_profiling_orders_slow_rule_last(spark):
    def slow_word_count(words):
        deadline = time.thread_time() + 0.05
        while time.thread_time() < deadline:
            pass
        return words.counts

    rules = [
        Rule("slow", [slow_word_count], lambda counts: counts < 30),
        Rule("fast", [n_words], lambda counts: counts < 10),
    ]
    docs_df = create_documents_df(
        spark, [(i, generate_text(i, i % 40)) for i in range(400)]
    )
    assert [rule.name for rule in order_rules(docs_df, rules, sample_rows=100)] == [
        "fast",
        "slow",
    ]


def test_filter_preserves_duplicate_rows_and_all_columns(strained):
    filtered_df = filter_by_rules(
        support.with_clashing_columns(
            create_documents_df(strained, EDGE_CASE_DOCUMENTS)
        )
    )
    assert_rows_equal(
        filtered_df.select("doc_id"),
        zip([1_010, 2_000, 2_000, 2_000, 2_000, None, -(2**63)]),
    )
    assert support.preserves_clashing_columns(filtered_df)
