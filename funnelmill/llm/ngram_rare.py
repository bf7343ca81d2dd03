"""Compressed table of a shard's n-grams that contain a rare word, stored alongside its trie.

Rare words share ids, so the key alone does not identify these n-grams. Each also has three ``tags``, one per id in the
key: the word's hash if the id is shared, otherwise 0. The key and tags are hashed into a 64-bit fingerprint.
"""

from typing import NamedTuple

import numpy as np
import zstandard

from funnelmill.llm import files
from funnelmill.llm.arrays import lengths_to_offsets, find_runs
from funnelmill.llm.ngram_trie import ID_BITS, ID_MASK, PROBABILITY_CODEBOOK, Smoothing


class RareCounts(NamedTuple):
    """N-gram fingerprints, context fingerprints, each context's trie path (0 if it has none), and n-gram counts."""

    ngrams: np.ndarray
    contexts: np.ndarray
    paths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, tags: np.ndarray, counts: np.ndarray) -> "RareCounts":
        """Fingerprint the n-grams. Contexts with no rare word also get a trie path that ends in ``WILDCARD_ID``."""
        return cls(
            *_compute_fingerprints(keys, tags),
            np.where(tags[:, :2].any(1), 0, keys & ~ID_MASK),
            counts,
        )

    @classmethod
    def merged(cls, parts: list["RareCounts"]) -> "RareCounts":
        """Merge ``parts`` into distinct n-grams sorted by fingerprint, summing their counts."""
        columns = map(np.concatenate, zip(*parts))
        order = np.argsort(ngrams := next(columns))
        starts, _ = find_runs(ngrams.take(order))
        first_indices = order.take(starts)
        contexts = next(columns).take(first_indices)
        paths = next(columns).take(first_indices)
        return cls(
            ngrams.take(first_indices),
            contexts,
            paths,
            np.add.reduceat(next(columns).take(order), starts),
        )


class RareTable(NamedTuple):
    """Sorted fingerprints of rare-word n-grams and contexts, with their quantised probabilities and backoff weights."""

    ngrams: np.ndarray
    contexts: np.ndarray
    shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        rare: RareCounts,
        keys: np.ndarray,
        counts: np.ndarray,
        smoothing: Smoothing,
    ) -> "RareTable":
        """Build the table from merged ``rare`` counts, given the sorted ``keys`` and ``counts`` of all other n-grams."""
        order = np.argsort(rare.contexts)
        starts, fan_outs = find_runs(rare.contexts.take(order))
        first_indices = order.take(starts)
        totals = np.add.reduceat(rare.counts.take(order), starts)
        in_trie = rare.paths.take(first_indices) != 0
        paths = rare.paths.take(first_indices[in_trie])
        prefix_sums = lengths_to_offsets(counts)
        totals[in_trie] += (
            prefix_sums[keys.searchsorted(paths | ID_MASK, "right")]
            - prefix_sums[keys.searchsorted(paths)]
        )
        prob_codes = np.empty(len(order), np.uint8)
        prob_codes[order] = smoothing.shares(
            rare.counts.take(order), np.repeat(totals, fan_outs)
        )
        backoff_codes = smoothing.weights(fan_outs[~in_trie], totals[~in_trie])
        return cls(
            rare.ngrams,
            rare.contexts.take(first_indices[~in_trie]),
            prob_codes,
            backoff_codes,
        )

    def fill_in(
        self, values: np.ndarray, keys: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Update the trie lookup result ``values`` in place with the probabilities and backoff weights in this table."""
        for row, queries, stored, codes in zip(
            values, _compute_fingerprints(keys, tags), self[:2], self[2:]
        ):
            if len(stored):
                order = np.argsort(queries)
                indices = np.minimum(
                    stored.searchsorted(queries.take(order)), len(stored) - 1
                )
                found = stored.take(indices) == queries.take(order)
                row[order[found]] = PROBABILITY_CODEBOOK[codes.take(indices[found])]
        return values

    def save(self, path: str) -> int:
        """Write the two lengths, the byte-shuffled fingerprint deltas and the codes. Returns the file size in bytes."""
        delta_planes = (
            np.diff(np.concatenate(self[:2]), prepend=0).view(np.uint8).reshape(-1, 8).T
        )
        arrays = (
            np.array([len(self.ngrams), len(self.contexts)]),
            delta_planes,
            self.shares,
            self.weights,
        )
        with files.create(path) as stream:
            return stream.write(
                zstandard.compress(b"".join(array.tobytes() for array in arrays), 1)
            )

    @classmethod
    def open(cls, path: str) -> "RareTable":
        """Load the table from ``path``."""
        with files.open_file(path) as file:
            buffer = np.frombuffer(zstandard.decompress(file.read()), np.uint8)
        n_ngrams, n_contexts = buffer[:16].view(np.int64)
        delta_planes, prob_codes, backoff_codes = np.split(
            buffer[16:], np.cumsum([8 * (n_ngrams + n_contexts), n_ngrams])
        )
        deltas = np.frombuffer(delta_planes.reshape(8, -1).T.tobytes(), np.int64)
        return cls(*np.split(deltas.cumsum(), [n_ngrams]), prob_codes, backoff_codes)


def find_rare_words(
    keys: np.ndarray, first_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that contain a shared id and, for those keys, a mask of which ids are shared."""
    prev_rare, prev2_rare, word_rare = (
        (keys >> shift & ID_MASK) >= first_shared for shift in (2 * ID_BITS, ID_BITS, 0)
    )
    is_rare = prev_rare | prev2_rare | word_rare
    return is_rare, np.stack(
        [prev_rare[is_rare], prev2_rare[is_rare], word_rare[is_rare]], 1
    )


def _compute_fingerprints(
    keys: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    contexts = _splitmix64(
        _splitmix64(_splitmix64(keys >> ID_BITS) ^ tags[:, 0]) ^ tags[:, 1]
    )
    return _splitmix64(contexts ^ keys & ID_MASK) ^ tags[:, 2], contexts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which is bijective."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)
