"""Check SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from dustline.llm import queries
from dustline.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_words,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, create_df, get_generated_data_dir


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {fp for _, fp in fingerprints}
    groups = find_connected_components(distinct, find_pairs_within_radius(distinct, 2))
    for doc_id, fp in fingerprints:
        yield doc_id, fp, min(
            (
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in groups[fp] and other_id is not None
            ),
            default=None,
        )


def test_corpus_groups_match_reference(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in support.read_generated_rows("documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in expected_groups(rows)
    ]
    assert_rows_equal(
        queries.near_duplicates(spark, get_generated_data_dir("sf0.01")), expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius_at_every_depth(radius):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = covering_masks(fixed_mask, radius)
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            mask & fixed_mask == fixed_mask != mask for mask in masks
        )
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )
        fixed_mask = masks[-1]


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 256), (2, 8), (3, 30)])
def test_oversized_buckets_preserve_connected_components(
    strained, radius, bucket_limit
):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 6)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centers) ^ mask) - 2**63 for mask in flip_masks}
    edges = build_fingerprint_edges(
        create_df(strained, "fingerprint bigint", zip(fingerprints)),
        radius,
        bucket_limit,
    ).collect()
    expected = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
    assert (
        find_connected_components(fingerprints, edges) == expected
        and 3 < len(set(map(id, expected.values()))) < len(fingerprints) - 100
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(strained):
    original = generate_words("original", 3_000)
    near_duplicates = [
        (i, " ".join([*original[: 100 * i], "changed", *original[100 * i + 1 :]]))
        for i in range(5, 15)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        (None, near_duplicates[0][1]),
        (3, generate_text("repeated", 40).upper().replace(" ", "\n ")),
    ]
    docs = support.with_clashing_columns(create_documents_df(strained, rows))
    expected = list(expected_groups(rows))
    assert_rows_equal(
        near_duplicate_groups(docs),
        [
            (doc_id, fp - (fp >> 63 << 64), group_id)
            for doc_id, fp, group_id in expected
        ],
    )
    assert len({fp for _, fp, group_id in expected if group_id == 5}) > 1

    deduplicated_df = drop_near_duplicates(docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip({group_id for *_, group_id in expected})
    )
    assert_rows_equal(
        deduplicated_df.filter("doc_id = 2000").select("text"),
        [(generate_text("same id", 40),)],
    )
    assert (
        deduplicated_df.columns == docs.columns
        and support.preserves_clashing_columns(deduplicated_df)
    )


def test_deduplicates_identical_rows(spark):
    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, [(1, "a b c", "s")] * 50)),
        [(1, "a b c", "s")],
    )
