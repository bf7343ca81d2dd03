"""Elias-Fano encoding of non-decreasing integers, with vectorised lookups directly on the encoded data.

Each value is split into low and high bits. The low bits are stored verbatim. The high bits are stored in unary:
the i-th value sets bit ``high + i``, so the h-th zero bit terminates the bucket of values whose high part is h.
``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each (Vigna, "Quasi-Succinct Indices", 2013).
"""

from typing import NamedTuple

import numpy as np

from funnelmill.llm.arrays import lengths_to_offsets, concat_ranges

# Block size in bytes of the rank directory, which stores the number of set high bits before each block.
_DIRECTORY_STEP = 256
_VALUES_PER_CHUNK = 1 << 16


class EliasFano(NamedTuple):
    """An encoded sequence, possibly memory-mapped. ``shape`` holds its length, low-bit width and last value."""

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of values below 2**56."""
        count, max_value = len(values), int(values[-1])
        width = max((max_value // count).bit_length() - 1, 0)
        low = [
            _pack_low_bits(values[start : start + _VALUES_PER_CHUNK], width)
            for start in range(0, count, _VALUES_PER_CHUNK)
        ]
        num_blocks = ((max_value >> width) + count) // (8 * _DIRECTORY_STEP) + 1
        bits = np.zeros(num_blocks * 8 * _DIRECTORY_STEP, bool)
        bits[(values >> width) + np.arange(count)] = True
        high = np.packbits(bits)
        directory = np.append(
            0, np.bitwise_count(high).reshape(num_blocks, -1).sum(1, np.int64).cumsum()
        )
        return cls(
            np.array([count, width, max_value]),
            np.concatenate([*low, np.zeros(8, np.uint8)]),
            high,
            directory,
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``."""
        return (self._select(indices, True) - indices) << self.shape[1] | self._low_at(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if none), and whether it is an exact match.

        The high bits locate each target's bucket directly, so only the low bits of those buckets are read.
        """
        _, width, max_value = self.shape
        buckets, bucket_indices = np.unique(
            np.minimum(targets, max_value) >> width, return_inverse=True
        )
        prev_end_bits, end_bits = self._select(
            np.stack([np.maximum(buckets - 1, 0), buckets]), False
        )
        starts = np.where(buckets > 0, prev_end_bits + 1 - buckets, 0)
        sizes = end_bits - buckets - starts
        values = np.repeat(buckets << width, sizes) | self._low_at(
            concat_ranges(starts, sizes)
        )
        positions = np.searchsorted(values, targets)
        return (
            positions + (starts - lengths_to_offsets(sizes)[:-1]).take(bucket_indices),
            np.append(values, -1).take(positions) == targets,
        )

    def _low_at(self, indices: np.ndarray) -> np.ndarray:
        width = self.shape[1]
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=1)
        bit_offsets = indices * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << width) - 1
        )

    def _select(self, ranks: np.ndarray, is_set: bool) -> np.ndarray:
        """Return the positions of the set (or zero) high bits at ``ranks``. Reads only the blocks that span them."""
        if not ranks.size:
            return ranks
        block_offsets = np.arange(len(self.directory)) * 8 * _DIRECTORY_STEP
        block_ranks = self.directory if is_set else block_offsets - self.directory
        first_block, last_block = (
            np.searchsorted(block_ranks, [ranks.min(), ranks.max()], "right") - 1
        )
        high_bytes = self.high[
            first_block * _DIRECTORY_STEP : (last_block + 1) * _DIRECTORY_STEP
        ]
        positions = np.flatnonzero(
            np.unpackbits(high_bytes if is_set else ~high_bytes).view(bool)
        )
        return (
            positions.take(ranks - block_ranks[first_block])
            + block_offsets[first_block]
        )


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    as_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.packbits(
        np.unpackbits(as_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    )
