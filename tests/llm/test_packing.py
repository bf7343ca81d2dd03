import math
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer
from funnelmill.llm.tokenizing import Encoder, split_normalised_words, vocabulary_path

WORD_BPE_PATH = vocabulary_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(WORD_BPE_PATH)
ENCODER = Encoder(TOKENIZER.to_str())


def reference_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(
        strategies.text("aAIJst.,' \n\x0b\x1c\x85\xa0é1Σ́̌!", max_size=12), max_size=5
    )
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    text_array = pa.array(texts, pa.string())
    token_ids, token_counts = ENCODER.encode(
        text_array, split_normalised_words(text_array)
    )
    assert token_counts.tolist() == [len(reference_token_ids(text)) for text in texts]
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in reference_token_ids(text)
    ]


def make_skewed_texts(count):
    """Generate synthetic texts of varying length with Zipf-distributed word frequencies."""
    rng = np.random.default_rng(0)
    return [
        " ".join(f"w{word_id}" for word_id in rng.zipf(1.2, length))
        for length in rng.integers(1, 400, count)
    ]
