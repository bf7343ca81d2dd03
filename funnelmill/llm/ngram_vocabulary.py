"""Vocabulary of a training corpus: exact word counts and the word ids used in n-gram keys.

Words are identified by a 64-bit hash, and their counts are kept in a table that grows with the corpus. The most
frequent words get dedicated ids and the rest share hash-bucket ids, which bounds the size of the broadcast vocabulary.
A shared id is only used to route an n-gram to its shard. Within the shard, a rare word is identified by its full hash.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.arrays import find_runs
from funnelmill.llm.ngram_trie import ID_BITS
from funnelmill.llm.tasks import MEGABYTE, BatchIterator, rebatch_by_size, map_batches
from funnelmill.llm.words import hash_words, split_lowercase_words
from funnelmill.workspace import materialize

# Additive smoothing, applied to every word and to one extra entry that represents all out-of-vocabulary words.
PSEUDO_COUNT = 0.1

START, UNKNOWN, FIRST_WORD = 1, 2, 3
MAX_DEDICATED_IDS = (1 << ID_BITS - 1) - FIRST_WORD

_MAX_BUFFERED_COUNTS = 2_000_000


class Tokens(NamedTuple):
    """Dictionary-encoded texts: ``distinct`` token hashes, each token's index into them, and token counts per text."""

    distinct: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Split each text into lowercase words and append an end token, represented by the empty string."""
    words, counts = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    distinct = hash_words(pa.concat_arrays([encoded.dictionary, pa.array([b""])]))
    return Tokens(
        distinct,
        np.insert(encoded.indices.to_numpy(), np.cumsum(counts), len(distinct) - 1),
        counts + 1,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the words with dedicated ids, most frequent first, and the token and distinct word counts per id."""

    frequent: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    @property
    def first_shared(self) -> int:
        """The smallest id shared by rare words."""
        return FIRST_WORD + len(self.frequent)

    @cached_property
    def total_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.tokens.sum())

    @cached_property
    def total_mass(self) -> float:
        """The sum of all word counts, including pseudo-counts."""
        return self.total_tokens + PSEUDO_COUNT * int(self.words.sum())

    def mass(self, ids: np.ndarray) -> np.ndarray:
        """Return the total count of the words mapped to each id, including pseudo-counts."""
        return self.tokens.take(ids) + PSEUDO_COUNT * self.words.take(ids)

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to ids. A word whose shared id was not seen in training maps to ``UNKNOWN``."""
        indices = self._places.get_indexer(hashes)
        shared_ids = self.first_shared + hashes % (len(self.tokens) - self.first_shared)
        ids = np.where(indices >= 0, FIRST_WORD + indices, shared_ids)
        return np.where(self.words.take(ids) > 0, ids, UNKNOWN)

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.frequent)


def count_words(texts: DataFrame, own_ids: int) -> tuple[DataFrame, Vocabulary]:
    """Return a DataFrame of each ``word`` and its ``count``, and a vocabulary with up to ``own_ids`` dedicated ids."""
    if not 1 <= own_ids <= MAX_DEDICATED_IDS:
        raise ValueError(f"own_ids must be between 1 and {MAX_DEDICATED_IDS}.")
    partial_counts = map_batches(
        texts.select("text"), _count_partition_words, "word long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )

    # Safe to collect: N tokens produce at most sqrt(2N) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    cutoff_index = np.searchsorted(
        np.cumsum(histogram["words"].to_numpy()), own_ids, "right"
    )
    is_frequent = F.col("count") > (
        histogram["count"][cutoff_index].as_py() if cutoff_index < len(histogram) else 0
    )
    frequent = (
        counts.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    by_shared_id = counts.filter(~is_frequent).groupBy(
        F.pmod("word", F.lit(own_ids)).alias("id")
    )
    rare = by_shared_id.agg(
        F.sum("count").alias("count"), F.count("*").alias("words")
    ).toArrow()

    first_shared = FIRST_WORD + len(frequent)
    tokens_per_id = np.zeros(first_shared + own_ids, np.int64)
    words_per_id = np.zeros(first_shared + own_ids, np.int32)
    tokens_per_id[FIRST_WORD:first_shared], words_per_id[UNKNOWN:first_shared] = (
        frequent["count"].to_numpy(),
        1,
    )
    shared_ids = first_shared + rare["id"].to_numpy()
    tokens_per_id[shared_ids], words_per_id[shared_ids] = (
        rare["count"].to_numpy(),
        rare["words"].to_numpy(),
    )
    return counts, Vocabulary(frequent["word"].to_numpy(), tokens_per_id, words_per_id)


def merge_counts(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``counts`` by key across several arrays. Returns the sorted distinct keys and their totals."""
    all_keys = np.concatenate(keys)
    order = np.argsort(all_keys)
    all_keys = all_keys.take(order)
    starts, _ = find_runs(all_keys)
    return all_keys.take(starts), np.add.reduceat(
        np.concatenate(counts).take(order), starts
    )


def _count_partition_words(batches: BatchIterator) -> BatchIterator:
    words, counts = [], []
    for batch in rebatch_by_size(batches, "text", 4 * MEGABYTE):
        tokens = tokenize_texts(batch["text"])
        words.append(tokens.distinct)
        counts.append(np.bincount(tokens.numbers))
        if sum(map(len, words)) > _MAX_BUFFERED_COUNTS:
            yield pa.record_batch(list(merge_counts(words, counts)), ["word", "count"])
            words, counts = [], []
    if words:
        yield pa.record_batch(list(merge_counts(words, counts)), ["word", "count"])
