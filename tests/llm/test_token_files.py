"""Check token files against direct tokenizer output and verify their Parquet layout."""

import json
import os
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dustline.llm import encoding, queries
from dustline.llm.encoding import Encoder, supports_wordwise_encoding
from dustline.llm.token_files import Layout, read_token_files, write_token_files
from tests.llm import support
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_rows_equal, list_data_files, get_generated_data_dir

WORD_BPE, BYTE_BPE = (
    f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    for name in ("word_bpe_49k", "byte_bpe_50k")
)
TEXT_FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "'s",
        "'",
        " ",
        "\n",
        "\u0301",
        "Σ",
        "a",
        "B",
        ".",
        "7",
        "\x00",
        "\x1c",
    ]
)


def expected_stream(tokenizer_file, rows, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


def test_corpus_token_checksums_match_reference(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in support.read_generated_rows("documents", "sf0.001")
    ]
    expected = [
        (*doc_span, zlib.crc32(np.array(ids, "<u4")))
        for *doc_span, ids in expected_stream(WORD_BPE, rows, 1)
    ]
    assert_rows_equal(
        queries.token_ids(spark, get_generated_data_dir("sf0.001")), expected
    )


@pytest.mark.parametrize(
    "tokenizer_file", [WORD_BPE, BYTE_BPE], ids=["word by word", "whole texts"]
)
def test_edge_case_rows_and_metadata_round_trip(strained, tmp_path, tokenizer_file):
    docs = support.with_clashing_columns(
        create_documents_df(strained, EDGE_CASE_DOCUMENTS)
    )
    write_token_files(
        docs, str(tmp_path), tokenizer_file, end_id=0, metadata=["source", "a.b"]
    )
    tokens_df = read_token_files(strained, str(tmp_path))
    expected = expected_stream(tokenizer_file, EDGE_CASE_DOCUMENTS, 0)
    assert_rows_equal(
        tokens_df.select("doc_id", "start", "n_tokens", "token_ids"), expected
    )
    assert_rows_equal(
        tokens_df.select("doc_id", "source", "`a.b`"),
        [(doc_id, source, "a.b") for doc_id, _, source in EDGE_CASE_DOCUMENTS],
    )


def test_rows_with_duplicate_ids_span_multiple_files_in_order(spark, tmp_path):
    rows = [
        (None, generate_text(i % 100, 20) + " more" * (i // 100)) for i in range(300)
    ]
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        WORD_BPE,
        1,
        layout=Layout(input_bytes_per_file=1_000),
    )
    tokens_df = read_token_files(spark, str(tmp_path)).select(
        "doc_id", "start", "n_tokens", "token_ids"
    )
    assert_rows_equal(tokens_df, expected_stream(WORD_BPE, rows, 1))
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / "documents")
        )
        < len(rows) / 2
    )


@pytest.fixture(scope="module")
def encoders():
    return Encoder(Path(WORD_BPE).read_text(), word_by_word=True), Tokenizer.from_file(
        WORD_BPE
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4), max_size=12).map("".join),
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "change",
    [
        {},
        {"normalizer": None},
        {
            "normalizer": {
                "type": "Sequence",
                "normalizers": [{"type": "NFD"}, {"type": "StripAccents"}],
            }
        },
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"pre_tokenizer": {"type": "WhitespaceSplit"}},
    ],
    ids=[
        "as it is",
        "cased",
        "without accents",
        "underscore as a letter",
        "marks stay on the word",
    ],
)
def test_encoder_matches_tokenizer_on_case_accents_and_punctuation(change):
    tokenizer_json = json.dumps(json.loads(Path(WORD_BPE).read_text()) | change)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, supports_wordwise_encoding(tokenizer_json))
    character_cases = [
        f"{char} {char}b, A{char}... a{char}Z" for char in map(chr, range(0x21, 0x500))
    ]
    punctuation_cases = [
        f"{mark} It{mark} Été{mark}{mark}! it{mark}s {mark}it"
        for mark in string.punctuation + "…\u0301"
    ]
    for texts in (
        character_cases,
        punctuation_cases,
        ["End<|endoftext|>.", "<|ENDOFTEXT|>"],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 2_000)
    encoder, tokenizer = encoders
    for text in (generate_text(i, 60) for i in range(8)):
        assert (
            encoder.encode(pa.array([text], pa.large_string()))[0].tolist()
            == tokenizer.encode(text).ids
        )


def test_wordwise_encoding_requires_tokenizer_that_discards_whitespace():
    assert [
        supports_wordwise_encoding(Path(file).read_text())
        for file in (WORD_BPE, BYTE_BPE)
    ] == [True, False]


@pytest.mark.parametrize(
    ("choice", "used"), [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")]
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, choice, used
):
    rows = [(i, generate_text(i, 300)) for i in reversed(range(800))]
    layout = Layout(choice, row_group_bytes=20_000, page_bytes=4_000, page_rows=4)
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), WORD_BPE, 1, layout=layout
    )
    footers = [
        pq.read_metadata(file)
        for file in sorted(list_data_files(tmp_path / "documents"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    bounds = [
        bound
        for group in row_groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert len(row_groups) > 2 * len(footers) and bounds == sorted(bounds)
    for id_column, token_column in (
        (group.column(0), group.column(group.num_columns - 1)) for group in row_groups
    ):
        assert (
            id_column.has_column_index
            and token_column.has_offset_index
            and used in str(token_column.encodings)
        )

    filtered_df = read_token_files(spark, str(tmp_path)).filter(
        "doc_id BETWEEN 402 AND 404"
    )
    expected = list(expected_stream(WORD_BPE, rows[-405:], 1))[402:]
    assert_rows_equal(
        filtered_df.select("doc_id", "start", "n_tokens", "token_ids"), expected
    )
    plan = support.get_executed_plan(filtered_df.select("doc_id", "start"))
    assert "GreaterThanOrEqual(doc_id,402)" in plan and "token_ids" not in plan


def test_rejects_reserved_metadata_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="part"):
        write_token_files(
            support.with_clashing_columns(create_documents_df(spark, [])),
            str(tmp_path),
            WORD_BPE,
            1,
            ["part"],
        )
