import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from funnelmill.llm import queries
from funnelmill.llm.elias_fano import EliasFano
from funnelmill.llm.ngram_model import score_documents, train_trigram_model
from funnelmill.llm.ngram_trie import Smoothing, Trie, encode_ngram_key
from tests.llm.corpus import EDGE_CASE_TEXTS, split_ascii_words, documents, prose

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(60)),
    "hot hot " * 500,
    "a hot b hot c hot",
]
SCORING_TEXTS = [*TRAINING_TEXTS, prose(100), "never seen kan before", "hot"]
INTEGER_LISTS = strategies.lists(
    strategies.integers(0, 300) | strategies.integers(0, 2**50), min_size=1, max_size=60
)


@settings(deadline=None)
@given(INTEGER_LISTS, INTEGER_LISTS, strategies.integers(1, 200))
def test_elias_fano_finds_values_and_successors(values, targets, num_copies):
    values, targets = np.sort(
        np.add.outer(values, 3 * np.arange(num_copies)).ravel()
    ), np.array(targets + values)
    encoded = EliasFano.encode(values)
    positions, is_match = encoded.successor(targets)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert encoded.at(np.array([len(values) - 1])) == values[-1]
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_memory_mapped_trie_is_compact_and_probabilities_sum_to_one(tmp_path):
    keys, counts = np.unique(
        encode_ngram_key(*np.random.default_rng(0).integers(1, 40, (3, 50_000))),
        return_counts=True,
    )
    path = f"{tmp_path}/shard.trie"
    assert Trie.build(keys, counts, Smoothing(0.75, 1.0)).save(path) < 2 * len(keys)
    discounted_probs, backoff_weights = Trie.open(path).look_up(
        encode_ngram_key(5, 7, np.arange(50))
    )
    assert (discounted_probs + backoff_weights / 50).sum() == pytest.approx(1, abs=0.03)


def reference_scores(training_texts, texts, discount=0.9, strength=8.0):
    def extract_trigrams(text):
        tokens = [None, None, *split_ascii_words(text), b""]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def quantise(probability):
        return 10 ** -(
            (round(math.sqrt(-math.log10(probability)) * 255 / 4) * 4 / 255) ** 2
        )

    counts_by_context = defaultdict(Counter)
    for prev2, prev1, word in (
        trigram for text in training_texts for trigram in extract_trigrams(text)
    ):
        for context in ((), (prev1,), (prev2, prev1)):
            counts_by_context[context][word] += 1
    unigram_counts = counts_by_context[()]
    total_tokens = counts_by_context[()].total()
    for text in texts:
        base_score = score = 0.0
        for prev2, prev1, word in extract_trigrams(text):
            probability = (unigram_counts[word] + 0.1) / (
                total_tokens + 0.1 * (len(unigram_counts) + 1)
            )
            base_score += math.log10(probability)
            for counts in filter(
                None, (counts_by_context[(prev1,)], counts_by_context[prev2, prev1])
            ):
                denominator = counts.total() + strength
                probability *= quantise(
                    (strength + discount * len(counts)) / denominator
                )
                probability += (
                    quantise((counts[word] - discount) / denominator)
                    if counts[word]
                    else 0
                )
            score += math.log10(probability)
        yield len(extract_trigrams(text)), sum(
            word in unigram_counts for *_, word in extract_trigrams(text)
        ), total_tokens, base_score, score


@pytest.mark.parametrize("shard_tokens", [300, 1_000_000])
def test_scores_match_reference_regardless_of_shard_size(spark, shard_tokens):
    model = train_trigram_model(
        documents(spark, TRAINING_TEXTS), shard_tokens=shard_tokens
    )
    scored_rows = sorted(
        score_documents(documents(spark, SCORING_TEXTS), model).collect()
    )
    for row, expected in zip(
        scored_rows, reference_scores(TRAINING_TEXTS, SCORING_TEXTS), strict=True
    ):
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_words_sharing_an_id_keep_exact_counts(spark):
    model = train_trigram_model(documents(spark, TRAINING_TEXTS), own_ids=5)
    scored_rows = sorted(
        score_documents(documents(spark, SCORING_TEXTS), model).collect()
    )
    for row, expected in zip(
        scored_rows, reference_scores(TRAINING_TEXTS, SCORING_TEXTS), strict=True
    ):
        assert row[1:5] == pytest.approx(expected[:4], rel=1e-9)
        assert -math.inf < row.score < 0


@pytest.mark.parametrize(
    "own_ids, shard_tokens", [(1, 1_000_000), (5, 300), (30, 3000)]
)
def test_rare_words_keep_distinct_contexts(spark, own_ids, shard_tokens):
    model = train_trigram_model(
        documents(spark, TRAINING_TEXTS), own_ids=own_ids, shard_tokens=shard_tokens
    )
    scored_rows = sorted(
        score_documents(documents(spark, SCORING_TEXTS), model).collect()
    )
    for row, expected in zip(
        scored_rows, reference_scores(TRAINING_TEXTS, SCORING_TEXTS), strict=True
    ):
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_handles_empty_training_set_duplicate_rows_and_null_ids(spark):
    model = train_trigram_model(documents(spark, []))
    scored_rows = score_documents(
        documents(spark, ["a b", "a b", None], [1, 1, None]), model
    ).collect()
    assert set(scored_rows) == {(1, 6, 0, 0, 0.0, 0.0), (None, 1, 0, 0, 0.0, 0.0)}
    assert score_documents(documents(spark, []), model).collect() == []


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.ngram_scoring(spark, sample_dir).filter("held_out")
    assert (
        held_out_df.agg(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.8
    )
