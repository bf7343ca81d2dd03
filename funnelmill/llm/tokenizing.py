"""Encode batches of text to token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from funnelmill.llm.arrays import to_utf8_buffers, lengths_to_offsets, concat_ranges
from funnelmill.llm.words import extract_words, compute_word_masks

_MAX_CACHED_WORDS = 1_000_000
_TEXTS_PER_CHUNK = 2_000

# A tokenizer that gives the same ids for this text and its normalised words is assumed to ignore case and whitespace.
_PROBE_TEXT = "The quick,  brown Fox.\nIt's 42 (or so)... Ünder\tthe end."


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR."
        )
    return f"{directory}/{name}"


class NormalisedWords(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` words, each occurrence's index into them, and the count per text."""

    distinct: pa.Array
    numbers: np.ndarray
    counts: np.ndarray


def split_normalised_words(texts: pa.Array) -> NormalisedWords:
    """Split texts into words, lowercasing initial capitals and splitting off a full stop or comma after a letter."""
    data, offsets = to_utf8_buffers(texts)
    in_word, is_word_start = compute_word_masks(data, offsets)
    is_initial_capital = is_word_start & (data - np.uint8(ord("A")) < 26)
    # Skip capitals followed by a non-ASCII byte: a combining mark may compose differently with the lowercase letter.
    is_initial_capital[:-1] &= data[1:] < 0x80
    data = data | (is_initial_capital.view(np.uint8) * np.uint8(0x20))
    is_word_start[1:] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    words, counts = extract_words(data, offsets, in_word, is_word_start)
    encoded_words = words.dictionary_encode()
    return NormalisedWords(
        encoded_words.dictionary.cast(pa.string()),
        encoded_words.indices.to_numpy(),
        counts,
    )


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    If encoding the normalised words gives the same ids as encoding the full text, each word is encoded once and cached.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_whole(probe)[0],
            self._encode_words(split_normalised_words(probe))[0],
        )

    def encode(
        self, texts: pa.Array, words: NormalisedWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the count per text. ``words`` must be ``split_normalised_words(texts)``."""
        return self._encode_words(words) if self._by_word else self._encode_whole(texts)

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.string()),
            np.zeros(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), _TEXTS_PER_CHUNK):
            chunk = (
                texts.slice(start, _TEXTS_PER_CHUNK)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    chunk, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_words(self, words: NormalisedWords) -> tuple[np.ndarray, np.ndarray]:
        cache_indices = self._remember(words.distinct)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts).take(words.numbers)
        ids = self._ids.take(concat_ranges(starts.take(words.numbers), lengths))
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > 32 * _MAX_CACHED_WORDS
        ):
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids, lengths = self._encode_whole(distinct_words.take(cache_misses))
        self._words = pa.concat_arrays([self._words, distinct_words.take(cache_misses)])
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(self._ids, ids)
        return cache_indices


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, which reuses its word cache across tasks and is single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
