"""Check maximal segments against a reference, and toxicity scores against injected passages and held-out labels."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dustline.llm import queries
from dustline.llm.segments import ExtremeValues, find_maximal_segments
from dustline.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_report
from tests.llm import support
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, get_generated_data_dir

# Synthetic placeholders for insults.
TOXIC_PHRASE = "wuzzok xyvjah wuzzok"
DUPLICATED_TEXT = generate_text("copied", 200)
TRAINING_DOCS = [
    *((i, generate_text(i, 80)) for i in range(300)),
    *(
        (i, f"{generate_text(i, 40)} {TOXIC_PHRASE} {generate_text(-i, 40)}")
        for i in range(300, 360)
    ),
    *(
        (i, f"{DUPLICATED_TEXT} {TOXIC_PHRASE} {generate_text(i, 1)}")
        for i in range(360, 460)
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id >= 300)) for doc_id, _ in TRAINING_DOCS],
    )
    return fit_toxicity_model(
        support.with_clashing_columns(create_documents_df(spark, TRAINING_DOCS)), labels
    )


def reports(spark, model, rows):
    return [
        row[0]
        for row in create_documents_df(spark, rows)
        .select(toxicity_report(spark, model))
        .collect()
    ]


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = combinations(range(len(scores) + 1), 2)
    best_score, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if best_score <= 0:
        return []
    before = reference_segments(scores[:start], offset)
    after = reference_segments(scores[end:], offset + end)
    return [*before, (offset + start, offset + end, best_score), *after]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 2, 3, 4, 5, 8]), max_size=40))
def test_maximal_segments_match_reference(weights):
    actual = find_maximal_segments(
        [(position, weight) for position, weight in enumerate(weights) if weight],
        toll=2,
    )
    assert actual == reference_segments([weight - 2 for weight in weights])


def test_p_values_are_conservative_on_random_text():
    rng = np.random.default_rng(0)
    hits = rng.random((4_000, 500)) < 0.004
    segments_per_text = [
        find_maximal_segments(
            [(position, 2.0) for position in np.flatnonzero(row)], 0.05
        )
        for row in hits
    ]
    scores = [score for segments in segments_per_text for *_, score in segments]
    null_model = ExtremeValues.fit(
        500 * len(segments_per_text), len(scores), sum(scores), least_score=1.95
    )
    p_values = [
        null_model.p_value(max(score for *_, score in segments), 500)
        for segments in segments_per_text
        if segments
    ]
    assert all(
        sum(p <= alpha for p in p_values) <= alpha * len(segments_per_text)
        for alpha in (0.01, 0.05, 0.2)
    )
    assert null_model.p_value(8, 100) < null_model.p_value(8, 10_000)
    assert (
        null_model.evidence([], 0)
        == 0
        < null_model.evidence([9], 500)
        < null_model.evidence([9, 9], 500)
    )


def test_predicts_held_out_labels(spark):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(
            spark, get_generated_data_dir("sf0.1")
        ).collect()
    }
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        row
        for row in support.read_generated_rows("labels", "sf0.1")
        if scores[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [
                    scores[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["toxic"] == label
                ]
            )
            > min_recall
        )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 50_000)} {TOXIC_PHRASE.upper()}! {generate_text(2, 50_000)} {TOXIC_PHRASE}"
    (report,) = reports(spark, model, [(1, text)])
    assert [(passage.first_word, passage.end_word) for passage in report.passages] == [
        (50_000, 50_003),
        (100_003, 100_006),
    ]
    assert report.passages[1].words == TOXIC_PHRASE and report.score > 0.5


def test_words_with_unseen_suffixes_match_by_stem(spark, model):
    (report,) = reports(
        spark, model, [(1, f"{generate_text('new', 60)} wuzzoken xyvjahs wuzzokish")]
    )
    assert report.score > 0.5


def test_toxic_training_duplicates_do_not_flag_benign_words(spark, model):
    (report,) = reports(spark, model, [(1, DUPLICATED_TEXT)])
    assert report.score < 0.5 and not report.passages


def test_filter_preserves_edge_case_rows_and_all_columns(strained, model):
    docs = support.with_clashing_columns(
        create_documents_df(
            strained, [*EDGE_CASE_DOCUMENTS, TRAINING_DOCS[300], TRAINING_DOCS[300]]
        )
    )
    filtered_df = drop_toxic(docs, model)
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS
    )
    assert support.preserves_clashing_columns(filtered_df)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_null_or_single_class_labels_yield_no_toxic_predictions(spark, label):
    labels = create_df(
        spark, LABEL_SCHEMA, [(doc_id, label) for doc_id, *_ in EDGE_CASE_DOCUMENTS]
    )
    model = fit_toxicity_model(create_documents_df(spark, EDGE_CASE_DOCUMENTS), labels)
    assert all(
        0 <= report.score < 0.5 for report in reports(spark, model, EDGE_CASE_DOCUMENTS)
    )
