"""End-to-end pipeline tests on a corpus with one synthetic case for each stage."""

import inspect
from itertools import accumulate

import pytest

import corpus_pipeline
from dustline.llm import corpus, queries
from dustline.session import scratch_tables
from tests.llm import support
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_words, generate_text

RUNS = [
    run
    for name, run in inspect.getmembers(queries, inspect.isfunction)
    if run.__module__ == queries.__name__ and not name.startswith("_")
]
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(i, generate_text(i, 80), "abc"[i % 3]) for i in range(48)]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (i, " %% ".join(generate_words(i, 80)), "a") for i in range(100, 130)
]
DUPLICATE_DOC = (200, CLEAN_DOCS[7][1].replace(" ", "  "), "a")
CONTAMINATED_DOC = (300, f"{generate_text(300, 50)} {BENCHMARK_ITEM}", "a")


def write_test_corpus(data_dir, extra_docs=()):
    labels = [
        *((doc_id, 1) for doc_id, *_ in CLEAN_DOCS),
        *((doc_id, 0) for doc_id, *_ in LOW_QUALITY_DOCS[:25]),
    ]
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        DUPLICATE_DOC,
        CONTAMINATED_DOC,
        *extra_docs,
    ]
    return support.write_corpus(
        data_dir, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_tokenizes_only_clean_documents_in_target_proportions(spark, tmp_path):
    rows = (
        corpus_pipeline.run(spark, write_test_corpus(tmp_path))
        .orderBy("start")
        .collect()
    )
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids) and set(ids) <= set(range(48))
    assert [sum(doc_id % 3 == source for doc_id in ids) for source in range(3)] == [
        30,
        12,
        6,
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.token_ids) for row in rows[:-1]),
    ]
    assert all(row.token_ids[-1] == corpus.EOS_TOKEN_ID for row in rows)


def test_stages_handle_edge_cases_and_preserve_columns(strained, tmp_path):
    data_dir = write_test_corpus(tmp_path, EDGE_CASE_DOCUMENTS)
    docs_df = support.with_clashing_columns(
        corpus.table(strained, data_dir, "documents")
    )
    known_ids = {
        doc_id
        for doc_id, *_ in (
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            DUPLICATE_DOC,
            CONTAMINATED_DOC,
        )
    }
    with scratch_tables(strained) as materialize:
        *filtered_dfs, mixed_df, encoded_df = (
            materialize(stage(strained, docs_df, data_dir))
            for _, stage in corpus_pipeline.STAGES
        )
        dropped_ids = [
            known_ids - {row.doc_id for row in df.select("doc_id").collect()}
            for df in filtered_dfs
        ]
        assert dropped_ids == [set(range(100, 130)), {200}, {300}]
        assert all(
            df.dtypes == docs_df.dtypes and support.preserves_clashing_columns(df)
            for df in (*filtered_dfs, mixed_df)
        )
        assert (
            mixed_df.filter("NOT n_chars <=> length(text)").isEmpty()
            and encoded_df.count() == docs_df.count()
        )


@pytest.mark.parametrize(
    "run", [*RUNS, corpus_pipeline.run], ids=lambda run: run.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, run):
    assert run(spark, support.write_corpus(tmp_path)).collect() == []
