import random

import pytest
import xxhash

from funnelmill.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, split_ascii_words, documents, prose

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = split_ascii_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def test_fingerprints_and_components_match_brute_force(spark):
    near_duplicates = [
        prose(seed % 5, 400) + " " + prose(seed, seed % 9) for seed in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    actual = sorted(find_near_duplicates(documents(spark, texts)).collect())
    assert [row.fingerprint & UINT64_MASK for row in actual] == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert {row.doc_id for row in actual if row.kept} == set(expected.values())


@pytest.mark.parametrize("tile_size", [16, 1024])
def test_skewed_buckets_preserve_connectivity(spark, tile_size):
    rng = random.Random(1)
    fingerprints = list(
        {
            sum(1 << bit for bit in rng.sample(range(0, 63, 2), 5)) - (1 << 63)
            for _ in range(150)
        }
    )
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= 4
    ]
    components_df = cluster_fingerprints(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        4,
        tile_size,
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(fingerprints, edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_long_chain_forms_single_component(spark):
    rng, fingerprints = random.Random(3), [0]
    for _ in range(500):
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(63), 4))
        )
    components_df = cluster_fingerprints(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        4,
        1024,
    )
    assert sorted(components_df.collect()) == [
        (value, 0) for value in sorted(fingerprints[1:])
    ]


@pytest.mark.parametrize("fingerprint_count", [10, 10**9, 10**11])
def test_similar_fingerprints_match_on_a_block_mask_at_any_scale(fingerprint_count):
    masks = build_block_masks(4, fingerprint_count)
    rng = random.Random(2)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark,
        [prose(1), prose(1), prose(1), prose(2), None, " "],
        [4, 4, None, None, 8, 9],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated_df.collect()) == [
        (0, prose(2)),
        (4, prose(1)),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
