"""Binary codes for vectors, and a multi-index hash for finding all codes within a Hamming radius.

Codes are the signs of projections under rotations learned by iterative quantisation (Gong and Lazebnik, 2011).
Each code is split into m substrings, each with its own hash table. Two codes that differ in fewer than
``m * (d + 1)`` bits differ in at most ``d`` bits of some substring, so probing every table up to distance ``d`` finds
all such codes (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from typing import NamedTuple

import numpy as np

from funnelmill.llm.arrays import lengths_to_offsets, concat_ranges


class Coder(NamedTuple):
    """Encodes vectors as binary codes of shape (vector, substring)."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_substrings: int,
        substring_bits: int,
        num_iterations: int = 30,
        seed: int = 0,
    ) -> "Coder":
        """Fit a rotation of the principal components to minimise quantisation error. Long codes use several rotations."""
        if not 1 <= substring_bits <= 16:
            raise ValueError("A substring has between 1 and 16 bits.")
        rng = np.random.default_rng(seed)
        centre = sample.mean(0)
        code_bits = num_substrings * substring_bits
        centred = sample - centre
        centred /= max(np.abs(centred).max(), np.finfo(float).tiny)
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][
            :, :code_bits
        ]
        reduced = centred @ components
        num_components = components.shape[1]
        projections = []
        for _ in range(-(-code_bits // num_components)):
            rotation = np.linalg.qr(rng.normal(size=(num_components, num_components))).Q
            for _ in range(num_iterations):
                u, _, vh = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
                rotation = u @ vh
            projections.append(components @ rotation)
        return cls(centre, np.hstack(projections)[:, :code_bits], substring_bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each vector."""
        signs = (vectors - self.centre) @ self.projection > 0
        shape = (
            len(vectors),
            self.projection.shape[1] // self.substring_bits,
            self.substring_bits,
        )
        return (signs.reshape(shape) @ (1 << np.arange(self.substring_bits))).astype(
            np.uint16
        )


class MultiIndex:
    """One hash table per substring, mapping each substring value to the row indices of the matching codes."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self._codes = codes
        self._tables = np.arange(codes.shape[1]) << substring_bits
        buckets = (codes + self._tables).ravel()
        self._rows = np.argsort(buckets, kind="stable") // codes.shape[1]
        self._sizes = np.bincount(
            buckets, minlength=len(self._tables) << substring_bits
        )
        self._starts = lengths_to_offsets(self._sizes)
        bit_masks = np.arange(1 << substring_bits)
        self._flips = [
            bit_masks[np.bitwise_count(bit_masks) == num_bits]
            for num_bits in range(substring_bits + 1)
        ]

    def within(self, code: np.ndarray, min_results: int) -> tuple[np.ndarray, int]:
        """Find the smallest Hamming radius of ``code`` with at least ``min_results`` rows; return the rows and radius."""
        min_results = min(min_results, len(self._codes))
        distances = np.full(len(self._codes), np.iinfo(np.int32).max)
        seen = np.zeros(len(self._codes), bool)
        for levels_probed, flip_masks in enumerate(self._flips, 1):
            buckets = ((code[:, None] ^ flip_masks) + self._tables[:, None]).ravel()
            previously_seen = seen.copy()
            seen[
                self._rows.take(
                    concat_ranges(self._starts.take(buckets), self._sizes.take(buckets))
                )
            ] = True
            new_rows = np.flatnonzero(seen & ~previously_seen)
            distances[new_rows] = np.einsum(
                "ij->i",
                np.bitwise_count(self._codes.take(new_rows, 0) ^ code),
                dtype=np.int32,
            )
            if (
                np.count_nonzero(distances < levels_probed * len(self._tables))
                >= min_results
            ):
                break
        radius = np.partition(distances, min_results - 1)[min_results - 1]
        return np.flatnonzero(distances <= radius), int(radius)
