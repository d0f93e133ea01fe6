"""Test the quality classifier's solver for optimality and its scores against held-out labels."""

import zlib

import numpy as np
import pytest

from dustline.llm import queries
from dustline.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from dustline.llm.training import join_labels, log_odds
from tests.llm import support
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, get_generated_data_dir

# Synthetic training data: every third document is low quality, with symbols between its words.
TRAINING_DOCS = [
    (i, (" " if i % 3 else " $$ ").join(generate_words(i, 60))) for i in range(90)
]
TRAINING_LABELS = [(i, int(i % 3 > 0)) for i in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = support.with_clashing_columns(create_documents_df(spark, TRAINING_DOCS))
    return fit_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, TRAINING_LABELS))


def test_predicts_held_out_labels(spark):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(
            spark, get_generated_data_dir("sf0.01")
        ).collect()
    }
    assert len(scores) == len(support.read_generated_rows("documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        row
        for row in support.read_generated_rows("labels")
        if scores[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scores[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.95
        )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    def collect_scores(name, labels):
        data_dir = support.write_corpus(
            tmp_path / name, documents=TRAINING_DOCS, labels=labels
        )
        return sorted(queries.quality_scores(spark, data_dir).collect())

    flipped = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, label in TRAINING_LABELS
    ]
    assert collect_scores("true", TRAINING_LABELS) == collect_scores("flipped", flipped)


def test_solver_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 5)) / 3
    labels = np.sign(features @ [2, -1, 0, 0, 1] + 0.2 + rng.normal(size=200) / 4)
    weights, bias = dual_coordinate_descent(
        [(np.arange(5), row) for row in features], labels, 5, cost=1.0
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - labels * (features @ params[:5] + params[5]), 0).sum()
        )

    solution = np.append(weights, bias)
    perturbed = [
        solution + scale * rng.normal(size=6)
        for scale in (0.01, 0.1, 1)
        for _ in range(500)
    ]
    assert objective(solution) <= 1.01 * min(map(objective, perturbed))


def test_unseen_feature_has_zero_log_odds_despite_class_imbalance():
    odds = log_odds(
        np.array([0.0, 90, 90, 1]), np.array([0.0, 10, 0, 0]), share=0.9, prior=4
    )
    assert odds[:2] == pytest.approx(0) and odds[2] > 3 > 0.3 > odds[3] > 0


def test_labels_are_resolved_by_majority_vote(spark):
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (None, 1),
        (99, 1),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)]
    )
    assert_rows_equal(
        join_labels(docs_df, create_df(spark, LABEL_SCHEMA, labels)).select(
            "doc_id", "label"
        ),
        [(1, 1), (5, 0)],
    )


def test_subsampled_model_uses_counts_from_all_labels(spark, model):
    sampled_model = fit_quality_model(
        create_documents_df(spark, TRAINING_DOCS),
        create_df(spark, LABEL_SCHEMA, TRAINING_LABELS),
        max_examples=10,
    )
    assert np.array_equal(sampled_model.ratios, model.ratios)
    assert 0 < np.count_nonzero(sampled_model.weights) < np.count_nonzero(model.weights)


def test_edge_case_scores_are_valid_and_equal_for_identical_texts(strained, model):
    scored = (
        create_documents_df(strained, EDGE_CASE_DOCUMENTS)
        .select("text", quality_score(strained, model))
        .collect()
    )
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert len({(text or "", score) for text, score in scored}) == len(
        {text or "" for text, _ in scored}
    )


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    text_with_noisy_suffix = (
        f"{generate_text('start', 300)} {' $$ '.join(generate_words('rest', 3_000))}"
    )
    docs_df = support.with_clashing_columns(
        create_documents_df(
            spark, [(1, generate_text("new", 80)), (2, text_with_noisy_suffix)] * 2
        )
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (1,)])
    assert (
        filtered_df.columns == docs_df.columns
        and support.preserves_clashing_columns(filtered_df)
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(doc_id, 1) for doc_id, *_ in EDGE_CASE_DOCUMENTS]],
    ids=["none", "all good"],
)
def test_filter_keeps_all_documents_without_negative_examples(spark, labels):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assert filter_by_quality(
        docs_df, fit_quality_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    ).count() == len(EDGE_CASE_DOCUMENTS)
