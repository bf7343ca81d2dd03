"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their stems. The document score is the noisy-OR
``1 - prod(1 - sentence score)``, trained by gradient descent on document-level labels. The sentence scores can
then locate the toxic content without any sentence-level labels.
"""

import sys
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.adam import Adam
from funnelmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from funnelmill.llm.documents import select_doc_texts
from funnelmill.llm.sampling import sample_bottom_k, uniform
from funnelmill.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    rebatch_by_size,
    map_batches,
    make_text_udf,
)
from funnelmill.workspace import materialize

TOXICITY_THRESHOLD = 0.5

# Training cost of a false negative relative to a false positive.
_FALSE_NEGATIVE_COST = 3.0

# Each weight has a zero-mean Gaussian prior, with this variance per unit of its feature's log-likelihood ratio.
_VARIANCE_PER_EVIDENCE = 1 / 3

# Word prefixes of these lengths are also features, so the model generalises to word forms unseen in training.
_STEM_LENGTHS = (4, 5, 6, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OTHER, _LETTER, _SPACE, _STOP, _BREAK = range(5)


class Sentences(NamedTuple):
    """Sentence spans (in code points) for a batch of texts, and the features that occur in each sentence."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    feature_sentences: np.ndarray


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its character class and its lowercase form."""
    lowercase = np.arange(sys.maxunicode + 1, dtype="<u4")
    chars = lowercase.view("<U1")
    classes = np.select(
        [np.strings.isalnum(chars), np.strings.isspace(chars)],
        [_LETTER, _SPACE],
        _OTHER,
    )
    classes[[ord(char) for char in ".!?"]] = _STOP
    classes[[ord(char) for char in "\n\r。！？"]] = _BREAK
    uppercase = np.flatnonzero(np.strings.isupper(chars))
    lowercase[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return classes.astype(np.uint8), lowercase


def split_sentences(texts: list[str]) -> Sentences:
    """Split texts at line breaks and at terminal punctuation followed by whitespace, dropping spans with no words."""
    class_table, lowercase = _build_character_tables()
    code_points = np.frombuffer(
        "".join(f"{text}\n" for text in texts).encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    classes = class_table.take(code_points)
    word_starts, word_ends = (
        np.flatnonzero(np.diff(classes == _LETTER, prepend=False)).reshape(-1, 2).T
    )
    boundaries = classes == _BREAK
    boundaries[:-1] |= (classes[:-1] == _STOP) & (
        (classes[1:] == _SPACE) | (classes[1:] == _BREAK)
    )
    boundaries = np.flatnonzero(boundaries)
    next_boundary = boundaries[np.searchsorted(boundaries, word_starts)]
    first_words, word_counts = find_runs(next_boundary)
    starts = word_starts[first_words]
    ends = next_boundary[first_words]
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    features, word_idx = _hash_word_features(
        lowercase.take(code_points), word_starts, word_ends - word_starts
    )
    lengths = ends - starts + ~np.isin(code_points[ends], [ord("\n"), ord("\r")])
    return Sentences(
        doc_idx,
        starts - offsets[doc_idx],
        lengths,
        features,
        lengths_to_parent_indices(word_counts)[word_idx],
    )


def _hash_word_features(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the words and their stems, and the index of the source word for each hash."""
    word_start = np.zeros(len(code_points), np.int64)
    word_start[starts] = starts
    positions = np.arange(len(code_points)) - np.maximum.accumulate(word_start)
    mixed = (positions << 21 | code_points).view(np.uint64) * _HASH_MULTIPLIER
    prefix_sums = lengths_to_offsets(
        ((mixed ^ (mixed >> np.uint64(29))) * _HASH_MULTIPLIER).view(np.int64)
    )
    features = [~(prefix_sums[starts + lengths] - prefix_sums[starts])]
    word_idx = [np.arange(len(starts))]
    for length in _STEM_LENGTHS:
        word_idx.append(np.flatnonzero(lengths >= length))
        features.append(
            prefix_sums[starts[word_idx[-1]] + length]
            - prefix_sums[starts[word_idx[-1]]]
        )
    return np.concatenate(features), np.concatenate(word_idx)


def _split_arrow_sentences(texts: pa.Array) -> Sentences:
    return split_sentences(texts.fill_null("").to_pylist())


def _match_features(
    sentences: Sentences, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index of every occurrence of ``features``."""
    feature_idx = pd.Index(features).get_indexer(sentences.features)
    matches = np.flatnonzero(feature_idx >= 0)
    return sentences.feature_sentences[matches], feature_idx[matches]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic sentence model: the log-odds of toxicity are a prior plus the weights of the sentence's features.

    The prior is ``bias - dilution * log(sentences in the document)``, so length alone does not make a document toxic.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    dilution: float = 0.0

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return ``-log(1 - score)`` for each sentence. Under noisy-OR, these are additive within a document."""
        sentence_idx, feature_idx = _match_features(sentences, self.features)
        priors = self.bias - self.dilution * np.log(
            np.bincount(sentences.owners)[sentences.owners]
        )
        return np.logaddexp(
            0,
            priors + np.bincount(sentence_idx, self.weights[feature_idx], len(priors)),
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text contains a toxic sentence."""
        sentences = _split_arrow_sentences(texts)
        return pa.array(
            1
            - np.exp(
                -np.bincount(sentences.owners, self.hazards(sentences), len(texts))
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_features: int = 2_000,
    max_occurrences: int = 2_000_000,
    steps: int = 300,
) -> ToxicityModel:
    """Train a model from the ``doc_id`` and ``toxic`` (0 or 1) columns of ``labels``, sampling by a hash of the id.

    The sample has at most ``max_documents`` whole documents. Spark selects the ``max_features`` features most
    strongly associated with toxicity, and at most ``max_occurrences`` occurrences of them are collected for fitting.
    Null labels and ids are ignored, and conflicting labels count as toxic. Without toxic examples, scores stay near 0.
    """
    is_toxic = F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    sampled_labels = sample_bottom_k(
        doc_labels, uniform(F.xxhash64("doc_id")), max_documents, doc_labels.count()
    )
    sample = select_doc_texts(docs).join(
        F.broadcast(materialize(sampled_labels, "chosen-labels")), "doc_id"
    )
    features, llr = _select_features(sample, max_features)
    schema = "doc_id long, toxic boolean, sentences long, holders array<long>, places array<long>"
    bags = materialize(
        map_batches(sample, partial(_build_feature_bags, features=features), schema),
        "sentence-bags",
    )
    return _fit_model(
        _collect_bounded_sample(bags, max_occurrences), features, llr, steps
    )


def _select_features(sample: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features overrepresented in toxic documents, and their log-likelihood ratios (LLR)."""
    counts = map_batches(
        sample, _count_features, "feature long, toxic long, documents long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")
    )
    counts = materialize(counts, "feature-counts")
    base_rate = counts.agg(F.try_divide(F.sum("toxic"), F.sum("documents"))).first()[0]
    if not base_rate or base_rate == 1:
        return np.zeros(0, np.int64), np.zeros(0)

    def llr_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (rate * F.col("documents")))
        ).otherwise(0)

    toxic = F.col("toxic")
    llr = llr_term(toxic, base_rate) + llr_term(
        F.col("documents") - toxic, 1 - base_rate
    )
    candidates = counts.filter(
        (toxic > base_rate * F.col("documents")) & (toxic > 1) & (llr > 0)
    )
    top_rows = (
        candidates.select("feature", llr.alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .take(limit)
    )
    return np.array([row.feature for row in top_rows], np.int64), np.array(
        [row.evidence for row in top_rows]
    )


def _count_features(batches: BatchIterator) -> BatchIterator:
    for batch in rebatch_by_size(batches, "text", MEGABYTE):
        sentences = _split_arrow_sentences(batch["text"])
        feature_idx, features = pd.factorize(sentences.features)
        pairs = np.sort(
            feature_idx * len(batch) + sentences.owners[sentences.feature_sentences]
        )
        feature_idx, doc_idx = np.divmod(pairs[find_runs(pairs)[0]], len(batch))
        toxic_feature_idx = feature_idx[
            batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        ]
        counts = [
            np.bincount(idx, minlength=len(features))
            for idx in (toxic_feature_idx, feature_idx)
        ]
        yield pa.record_batch([features, *counts], ["feature", "toxic", "documents"])


def _build_feature_bags(batches: BatchIterator, features: np.ndarray) -> BatchIterator:
    """Encode each document as its sentence count and the sentence and feature index of each match in ``features``."""
    for batch in rebatch_by_size(batches, "text", MEGABYTE):
        sentences = _split_arrow_sentences(batch["text"])
        sentence_idx, feature_idx = _match_features(sentences, features)
        order = np.lexsort((feature_idx, sentence_idx))
        doc_idx = sentences.owners[sentence_idx[order]]
        bag_sizes, hit_counts = (
            np.bincount(idx, minlength=len(batch))
            for idx in (sentences.owners, doc_idx)
        )
        local_idx = sentence_idx[order] - lengths_to_offsets(bag_sizes)[doc_idx]
        columns = [
            bag_sizes,
            to_list_array(local_idx, hit_counts),
            to_list_array(feature_idx[order], hit_counts),
        ]
        names = ["doc_id", "toxic", "sentences", "holders", "places"]
        yield pa.record_batch([batch["doc_id"], batch["toxic"], *columns], names)


def _collect_bounded_sample(bags: DataFrame, max_occurrences: int) -> pa.Table:
    """Collect bags to the driver in ``doc_id`` hash order, up to a total of ``max_occurrences`` feature occurrences."""
    doc_hash = F.xxhash64("doc_id").alias("turn")
    sizes = sorted(bags.groupBy(doc_hash).agg(F.sum(F.size("places") + 1)).collect())
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_occurrences, "right"
    )
    sampled_bags = (
        bags.filter(doc_hash < sizes[cutoff].turn) if cutoff < len(sizes) else bags
    )
    return sampled_bags.toArrow().sort_by("doc_id")


def _fit_model(
    bags: pa.Table, features: np.ndarray, llr: np.ndarray, steps: int
) -> ToxicityModel:
    """Fit the model by maximising the penalised likelihood of the labels, with weights constrained to be non-negative.

    L2 regularisation spreads weight across co-occurring toxic words, so each still contributes on its own.
    The penalty is stronger for features with a low ``llr``, which limits overfitting to mislabelled documents.
    """
    weights = np.zeros(len(features))
    bias = np.array([-5.0])
    dilution = np.array([0.5])
    if not len(features) or not len(bags):
        return ToxicityModel(features, weights, bias=-30.0)
    toxic = bags["toxic"].to_numpy()
    sizes = bags["sentences"].to_numpy()
    sentence_idx, feature_idx = (
        bags[name].combine_chunks() for name in ("holders", "places")
    )
    doc_offsets = np.repeat(
        lengths_to_offsets(sizes)[:-1], sentence_idx.value_lengths().to_numpy()
    )
    # A document's featureless sentences all have the same score, so only their count is needed.
    matched, sentence_idx = np.unique(
        doc_offsets + sentence_idx.flatten().to_numpy(), return_inverse=True
    )
    doc_idx = np.searchsorted(lengths_to_offsets(sizes), matched, "right") - 1
    feature_idx = feature_idx.flatten().to_numpy()
    n_featureless = sizes - np.bincount(doc_idx, minlength=len(sizes))

    log_sizes = np.log(np.maximum(sizes, 1))
    variances = _VARIANCE_PER_EVIDENCE * llr
    optimiser = Adam([weights, bias, dilution], rate=0.5, steps=steps)
    for _ in range(steps):
        priors = bias - dilution * log_sizes
        hazards = np.logaddexp(
            0,
            priors[doc_idx]
            + np.bincount(sentence_idx, weights[feature_idx], len(matched)),
        )
        base_hazards = np.logaddexp(0, priors)
        doc_hazards = (
            np.bincount(doc_idx, hazards, len(sizes)) + n_featureless * base_hazards
        )
        doc_grad = np.where(
            toxic, -_FALSE_NEGATIVE_COST / np.expm1(doc_hazards.clip(1e-9, 50)), 1.0
        )
        logit_grad = doc_grad[doc_idx] * -np.expm1(-hazards)
        prior_grad = np.bincount(
            doc_idx, logit_grad, len(sizes)
        ) + doc_grad * n_featureless * -np.expm1(-base_hazards)
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], len(features))
            + weights / variances
        )
        optimiser.update(
            [weight_grad, prior_grad.sum(), -(prior_grad * log_sizes).sum()]
        )
        np.maximum(weights, 0, out=weights)
        np.clip(dilution, 0, 1, out=dilution)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], bias.item(), dilution.item()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that any sentence in its full text is toxic.

    A text that is null or has no words scores 0. Null and duplicate ids are passed through, other columns are
    ignored, and empty input gives empty output.
    """
    return select_doc_texts(docs).select(
        "doc_id", _predict_toxicity(docs, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(_predict_toxicity(docs, model) < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.scores, "double", MEGABYTE // 4)(
        "text"
    )


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``start`` (0-based, in code points), ``sentence`` and ``score`` for each flagged sentence.

    A sentence is flagged if its score reaches ``threshold``. If a document reaches the threshold only through the
    combined score of its sentences, its highest-scoring sentences are flagged.
    """

    def flag_sentences(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_size(batches, "text", MEGABYTE):
            texts = batch["text"].to_pylist()
            sentences = split_sentences(texts)
            doc_idx = sentences.owners
            hazards = model.hazards(sentences)
            scores = -np.expm1(-hazards)
            max_scores = np.zeros(len(texts))
            np.maximum.at(max_scores, doc_idx, scores)
            is_toxic = (
                -np.expm1(-np.bincount(doc_idx, hazards, len(texts))) >= threshold
            )
            flagged = np.flatnonzero(
                is_toxic[doc_idx]
                & (scores >= np.minimum(max_scores, threshold)[doc_idx])
            )
            spans = zip(
                doc_idx[flagged], sentences.starts[flagged], sentences.lengths[flagged]
            )
            snippets = pa.array(
                [texts[i][start : start + length] for i, start, length in spans],
                pa.string(),
            )
            columns = [
                batch["doc_id"].take(doc_idx[flagged]),
                sentences.starts[flagged],
                snippets,
                scores[flagged],
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "sentence", "score"])

    return map_batches(
        select_doc_texts(docs),
        flag_sentences,
        "doc_id long, start long, sentence string, score double",
    )
