"""Vectorised word tokenisation for batches of texts, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from funnelmill.llm.arrays import to_binary_array, to_utf8_buffers


class Words(NamedTuple):
    """The words of a batch of texts, in order and as UTF-8 bytes, and the word count of each text."""

    words: pa.Array
    counts: np.ndarray


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. A null text has no words."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    return extract_words(data, offsets, *compute_word_masks(data, offsets))


def compute_word_masks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the bytes inside a word and those that start one, for texts delimited by ``offsets``."""
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    return in_word, is_word_start


def extract_words(
    data: np.ndarray,
    offsets: np.ndarray,
    in_word: np.ndarray,
    is_word_start: np.ndarray,
) -> Words:
    """Extract words using the masks from :func:`compute_word_masks`."""
    word_bytes = data[in_word]
    bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return Words(
        to_binary_array(word_bytes, bounds),
        np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets)),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)
