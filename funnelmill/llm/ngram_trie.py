"""One shard of a trigram model, stored as a memory-mapped Elias-Fano trie.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). A path
consists of the last context word, the word before it, and the predicted word. Bigrams use ``WILDCARD_ID`` as the
middle id. Each level is a single monotone sequence in which a node's id is offset by the last value of the
preceding sibling range, and monotone pointers map each node to the range of its children.

Probabilities are smoothed with interpolated absolute discounting. Each leaf stores its discounted probability and
each context stores its backoff weight for the next lower order, both quantised to one byte.
"""

from typing import NamedTuple

import numpy as np

from funnelmill.llm import files
from funnelmill.llm.arrays import lengths_to_offsets, concat_ranges, find_runs
from funnelmill.llm.elias_fano import EliasFano

ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
WILDCARD_ID = 0

_KEYS_PER_CHUNK = 1 << 14

# Codes are evenly spaced in sqrt(-log10(p)), so high-probability events, which occur most often, get the most precision.
_CODES_PER_UNIT = 255 / 4
PROBABILITY_CODEBOOK = 10 ** -((np.arange(256) / _CODES_PER_UNIT) ** 2)


class Smoothing(NamedTuple):
    """Smoothing parameters: ``discount`` is subtracted from each count, and ``strength`` is the lower order's pseudo-count."""

    discount: float
    strength: float

    def weights(self, fan_outs: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return quantised backoff weights, given each context's number of distinct successors and total count."""
        return _quantise_probabilities(
            (self.strength + self.discount * fan_outs) / (totals + self.strength)
        )

    def shares(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Return quantised discounted probabilities, given each n-gram's count and its context's total count."""
        return _quantise_probabilities(
            (counts - self.discount) / (totals + self.strength)
        )


def encode_ngram_key(
    prev_ids: np.ndarray, prev2_ids: np.ndarray | int, word_ids: np.ndarray
) -> np.ndarray:
    """Pack the three ids of each path into one integer key that sorts in trie order."""
    return (prev_ids << ID_BITS | prev2_ids) << ID_BITS | word_ids


class Trie(NamedTuple):
    """The three trie levels, the pointers between them, and the quantised backoff weights and probabilities."""

    last_words: EliasFano
    to_contexts: EliasFano
    contexts: EliasFano
    to_words: EliasFano
    words: EliasFano
    weights: np.ndarray
    shares: np.ndarray

    @classmethod
    def build(
        cls, keys: np.ndarray, counts: np.ndarray, smoothing: Smoothing
    ) -> "Trie":
        """Build a trie from sorted ``keys``, which must include every n-gram of each context they contain.

        Only keys that predict ``WILDCARD_ID`` may be duplicated. Each is a placeholder for a successor stored elsewhere.
        """
        starts, successor_counts = find_runs(keys >> ID_BITS)
        totals = np.add.reduceat(counts, starts)
        is_first = np.append(True, keys[1:] != keys[:-1])
        keys, counts = keys[is_first], counts[is_first]
        word_starts, fan_outs = find_runs(keys >> ID_BITS)
        contexts = keys[word_starts] >> ID_BITS
        context_starts, context_counts = find_runs(contexts >> ID_BITS)
        return cls(
            EliasFano.encode(contexts[context_starts] >> ID_BITS),
            EliasFano.encode(lengths_to_offsets(context_counts)),
            _level(contexts & ID_MASK, context_starts, context_counts),
            EliasFano.encode(lengths_to_offsets(fan_outs)),
            _level(keys & ID_MASK, word_starts, fan_outs),
            smoothing.weights(successor_counts, totals),
            smoothing.shares(counts, np.repeat(totals, fan_outs)),
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return two rows: each n-gram's discounted probability (default 0) and its context's backoff weight (default 1).

        Lookups are fastest with sorted keys, because each context is then searched once and each page read once.
        """
        return np.hstack(
            [
                self._look_up(keys[i : i + _KEYS_PER_CHUNK])
                for i in range(0, len(keys), _KEYS_PER_CHUNK)
            ]
        )

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        values = np.stack([np.zeros(len(keys)), np.ones(len(keys))])
        key_starts, key_counts = find_runs(keys >> ID_BITS)
        contexts = keys[key_starts] >> ID_BITS
        context_starts, context_counts = find_runs(contexts >> ID_BITS)

        nodes, found = self.last_words.successor(contexts[context_starts] >> ID_BITS)
        indices = concat_ranges(context_starts[found], context_counts[found])
        nodes, found = _find_children(
            self.to_contexts,
            self.contexts,
            nodes[found],
            context_counts[found],
            contexts[indices],
        )
        nodes = nodes[found]
        key_counts = key_counts[indices[found]]
        indices = concat_ranges(key_starts[indices[found]], key_counts)
        values[1, indices] = np.repeat(
            PROBABILITY_CODEBOOK[self.weights[nodes]], key_counts
        )
        nodes, found = _find_children(
            self.to_words, self.words, nodes, key_counts, keys[indices]
        )
        values[0, indices[found]] = PROBABILITY_CODEBOOK[self.shares[nodes[found]]]
        return values

    def save(self, path: str) -> int:
        """Write a header of array sizes followed by the arrays, each 8-byte aligned. Returns the file size in bytes."""
        arrays = [
            *(array for sequence in self[:5] for array in sequence),
            self.weights,
            self.shares,
        ]
        with files.create(path) as stream:
            for array in [np.array([array.nbytes for array in arrays]), *arrays]:
                stream.write(array.tobytes() + bytes(-array.nbytes % 8))
            return stream.tell()

    @classmethod
    def open(cls, path: str) -> "Trie":
        """Memory-map the trie at ``path``. Its data is read lazily during lookups."""
        buffer = files.memory_map(path)
        dtypes = [np.int64, np.uint8, np.uint8, np.int64] * 5 + [np.uint8] * 2
        sizes = buffer[: 8 * len(dtypes)].view(np.int64)
        starts = sizes.nbytes + lengths_to_offsets(sizes + -sizes % 8)
        arrays = [
            buffer[start : start + size].view(dtype)
            for start, size, dtype in zip(starts, sizes, dtypes)
        ]
        return cls(
            *(EliasFano(*arrays[i : i + 4]) for i in range(0, 20, 4)), *arrays[20:]
        )


def _level(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> EliasFano:
    return EliasFano.encode(
        ids + np.repeat(lengths_to_offsets(ids[starts + sizes - 1] + 1)[:-1], sizes)
    )


def _find_children(
    pointers: EliasFano,
    level: EliasFano,
    parents: np.ndarray,
    counts: np.ndarray,
    paths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Search for each path's last id among its parent's children. Returns the positions and a mask of those found."""
    starts, stops = pointers.at(np.stack([parents, parents + 1]))
    bases = np.where(starts > 0, level.at(np.maximum(starts - 1, 0)) + 1, 0)
    positions, is_match = level.successor(np.repeat(bases, counts) + (paths & ID_MASK))
    return positions, is_match & (positions < np.repeat(stops, counts))


def _quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(np.sqrt(np.abs(np.log10(probabilities))) * _CODES_PER_UNIT)
    return np.minimum(codes, 255).astype(np.uint8)
