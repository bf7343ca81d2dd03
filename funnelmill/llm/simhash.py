"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into ``b`` blocks, two fingerprints within Hamming distance ``d`` match on at least ``b - d`` blocks.
Joining on every combination of ``b - d`` blocks therefore finds every near-duplicate pair, and a Hamming distance
check removes false positives (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.functions.generators import explode_range
from funnelmill.llm.arrays import (
    to_utf8_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from funnelmill.llm.components import (
    LINK_SCHEMA,
    choose_partition_count,
    find_component_roots,
    build_two_level_links,
    union_pairs,
)
from funnelmill.llm.documents import select_surviving_rows, text_hash, select_doc_texts
from funnelmill.llm.tasks import MEGABYTE, BatchIterator, rebatch_by_size, map_batches
from funnelmill.llm.words import split_lowercase_words
from funnelmill.operators.skew import look_up
from funnelmill.workspace import materialize

_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15

# Average number of unrelated fingerprints per bucket above which more and longer join keys are worth the cost.
_TARGET_COLLISIONS_PER_BUCKET = 64


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and that document is marked ``kept``. Null and blank texts have fingerprint zero and are
    linked like any other. Duplicate rows get identical results, and ``component_id`` is null only if every id in
    the component is null. Other columns are ignored, and empty input gives empty output. ``tile_size`` bounds
    the work per task and does not affect the result.
    """
    fingerprinted = materialize(fingerprints(docs, shingle_words), "fingerprints")
    row_count = fingerprinted.count()
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("claim")),
        "distinct-prints",
        row_count,
    )
    roots = cluster_fingerprints(distinct_fingerprints, max_distance, tile_size)

    clustered = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("root", F.coalesce("root", "fingerprint")),
        "rooted-prints",
        row_count,
    )
    representatives = look_up(
        clustered.drop("claim"),
        clustered.groupBy("root").agg(F.min("claim").alias("winner")),
        ["root"],
    )
    return look_up(
        fingerprinted, representatives.select("fingerprint", "winner"), ["fingerprint"]
    ).select(
        "doc_id",
        "fingerprint",
        F.col("winner.doc_id").alias("component_id"),
        (sort_key == F.col("winner")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`find_near_duplicates` component, preserving all columns."""
    return select_surviving_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint``, whose bits are those set in over half the shingle hashes.

    A shingle is ``shingle_words`` consecutive words with A-Z lowercased. A shorter text forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_partition(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_size(batches, "text", 2 * MEGABYTE):
            simhashes = _compute_simhashes(batch["text"], shingle_words)
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(simhashes)
            )

    texts = select_doc_texts(docs).select("doc_id", text_hash(), "text")
    return map_batches(
        texts, fingerprint_partition, "doc_id long, text_hash long, fingerprint long"
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_lowercase_words(texts)
    word_bytes, word_offsets = to_utf8_buffers(words)
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    joined_words = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_offsets = word_offsets + np.arange(len(word_offsets))
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    shingle_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    doc_indices = lengths_to_parent_indices(shingle_counts)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for offset in range(0, len(shingle_starts), _SHINGLES_PER_CHUNK):
        chunk_starts = shingle_starts[offset : offset + _SHINGLES_PER_CHUNK]
        chunk_docs = doc_indices[offset : offset + _SHINGLES_PER_CHUNK]
        byte_ranges = zip(
            word_offsets[chunk_starts].tolist(),
            (word_offsets[chunk_starts + shingle_widths[chunk_docs]] - 1).tolist(),
        )
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(joined_words[start:stop], _SEED)
                for start, stop in byte_ranges
            ],
            "<u8",
        )
        # Pack four 16-bit counters into each uint64 so that one addition updates all four.
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(np.uint16)
            .view(np.uint64)
            .reshape(-1, 16)
        )
        run_starts, _ = find_runs(chunk_docs)
        bit_counts[chunk_docs[run_starts]] += np.add.reduceat(bits, run_starts).view(
            np.uint16
        )
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8")


def build_block_masks(max_distance: int, fingerprint_count: int) -> list[int]:
    """Build signed bit masks such that near-duplicates match on at least one. Larger corpora get more, wider masks."""
    if not 0 <= max_distance <= 12:
        raise ValueError("max_distance must be between 0 and 12.")
    blocks_per_key = 2
    while (
        blocks_per_key < 6
        and _TARGET_COLLISIONS_PER_BUCKET
        << (64 * blocks_per_key // (blocks_per_key + max_distance))
        < fingerprint_count
    ):
        blocks_per_key += 1
    block_count = blocks_per_key + max_distance
    bit_offsets = [64 * block // block_count for block in range(block_count + 1)]
    block_masks = [
        (1 << high) - (1 << low) for low, high in zip(bit_offsets, bit_offsets[1:])
    ]
    return [
        int(np.uint64(sum(combination)).view(np.int64))
        for combination in combinations(block_masks, blocks_per_key)
    ]


def cluster_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each fingerprint that is connected to a smaller one as ``node``, with its component's ``root``.

    To handle skew, buckets larger than ``tile_size`` are hashed into tiles, and each pair of tiles gets its own
    grouping key. Tasks emit a spanning forest of the verified pairs rather than the pairs themselves.
    """
    fingerprint_count = distinct_fingerprints.count()
    masks = build_block_masks(max_distance, fingerprint_count)
    bucket_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    bucketed = distinct_fingerprints.select(
        "fingerprint", F.explode(bucket_keys).alias("bucket")
    )
    tiles_per_bucket = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = materialize(
        tiles_per_bucket.filter("tiles > 1"), "crowded-buckets", fingerprint_count
    )

    tile_count = F.coalesce("tiles", F.lit(1))
    replicated = look_up(bucketed, skewed_buckets, ["bucket"]).select(
        "*",
        F.pmod(F.xxhash64("fingerprint"), tile_count).alias("own"),
        explode_range(tile_count).alias("visited"),
    )
    tile_pair_key = F.xxhash64(
        "bucket", F.least("own", "visited"), F.greatest("own", "visited")
    ).alias("meeting")
    candidates = replicated.filter(
        (tile_count == 1) | (F.col("own") != F.col("visited"))
    ).select(tile_pair_key, "fingerprint")
    candidate_groups = (
        candidates.groupBy("meeting")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    num_partitions = choose_partition_count(
        fingerprint_count,
        distinct_fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    forests = map_batches(
        candidate_groups,
        partial(_link_verified_pairs, max_distance=max_distance, parts=num_partitions),
        LINK_SCHEMA,
    )
    return find_component_roots(
        materialize(forests, "close-links", 2 * fingerprint_count),
        fingerprint_count,
        num_partitions,
    )


def _link_verified_pairs(
    batches: BatchIterator, max_distance: int, parts: int
) -> BatchIterator:
    for batch in batches:
        simhashes = batch["members"].flatten().to_numpy()
        group_sizes = batch["members"].value_lengths().to_numpy()
        nodes, node_indices = np.unique(simhashes, return_inverse=True)
        roots = np.arange(len(nodes))
        remaining_in_group = np.repeat(group_sizes - 1, group_sizes) - concat_ranges(
            0, group_sizes
        )
        left = np.arange(len(simhashes))
        for offset in range(1, group_sizes.max(initial=0)):
            left = left[remaining_in_group[left] >= offset]
            matches = left[
                np.bitwise_count(
                    (simhashes[left] ^ simhashes[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            union_pairs(roots, node_indices[matches], node_indices[matches + offset])
        yield build_two_level_links(nodes, roots, parts)
