"""Language identification with a byte-level bidirectional GRU.

Each text is split in full into consecutive windows, which run through the network in batches. Every byte gets a
probability for each language, and these are mean-pooled per document. Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.adam import Adam
from funnelmill.llm.arrays import (
    to_utf8_buffers,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from funnelmill.llm.documents import select_doc_texts
from funnelmill.llm.gru import PAD, Network
from funnelmill.llm.sampling import sample_bottom_k, uniform
from funnelmill.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    rebatch_by_size,
    value_lengths,
    map_batches,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"

# Windows per batch, chosen so that the hidden state fits in one core's CPU cache.
_INFERENCE_BATCH_SIZE = 1024
_TRAIN_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its output languages and its window size in bytes."""

    network: Network
    languages: tuple[str, ...]
    window: int

    def pooled(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language as ``lang_pred`` and its mean probability as ``score``."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, mask, probabilities in self._read(texts):
            probabilities *= mask
            np.add.at(totals, text_indices, probabilities.sum(1).T)
        predictions = np.array(self.languages, object)[totals.argmax(1)]
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions[~has_letter] = UNDETERMINED
        scores = np.where(
            predictions == UNDETERMINED,
            0.0,
            totals.max(1) / np.maximum(totals.sum(1), 1e-9),
        )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )

    def labels(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the most likely language for every byte of ``texts``."""
        batch_labels = [
            probabilities.argmax(0).T[mask.T]
            for _, mask, probabilities in self._read(texts)
        ]
        return np.concatenate([np.zeros(0, np.int64), *batch_labels])

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run inference on batches of windows, yielding their text indices, non-padding mask and probabilities."""
        data, offsets = to_utf8_buffers(texts)
        window_counts = -(-np.diff(offsets) // self.window)
        text_indices = lengths_to_parent_indices(window_counts)
        starts = offsets[text_indices] + concat_ranges(0, window_counts) * self.window
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            tokens = _build_byte_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], self.window
            )
            yield text_indices[batch], tokens != PAD, self.network.probabilities(tokens)


def _build_byte_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, window: int
) -> np.ndarray:
    positions = starts + np.arange(window)[:, None]
    return np.where(positions < stops, data.take(positions, mode="clip"), np.intp(PAD))


def train_language_model(
    docs: DataFrame,
    max_examples: int = 16_000,
    window: int = 64,
    hidden_size: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on at most ``max_examples`` excerpts, balanced by language.

    Rows with no language or no letters are skipped. If no rows remain, the model always predicts ``und``.
    Sampling is deterministic and independent of row order and partitioning.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    examples = _sample_excerpts(labelled, lang_counts, max_examples, window)
    rng = np.random.default_rng(seed)
    if not examples:
        return LanguageModel(
            Network.untrained(hidden_size, 1, rng), (UNDETERMINED,), window
        )

    languages, labels = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    data, offsets = to_utf8_buffers(pa.array([example.excerpt for example in examples]))
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    network = Network.untrained(hidden_size, len(languages), rng)
    optimiser = Adam(network, rate=0.04, steps=steps)
    for batch_indices in rng.choice(
        len(labels), (steps, _TRAIN_BATCH_SIZE), p=sampling_probs
    ):
        tokens = _build_byte_windows(
            data, offsets[batch_indices], offsets[batch_indices + 1], window
        )
        # Splice some windows with their neighbour in the batch, so the network learns mid-text language switches.
        prefix_mask = np.arange(window)[:, None] < rng.integers(
            1, 3 * window, len(batch_indices)
        )
        spliced = (
            np.where(prefix_mask, values, np.roll(values, 1, -1))
            for values in (tokens, labels[batch_indices])
        )
        optimiser.update(network.gradients(*spliced))
    return LanguageModel(network, tuple(languages.tolist()), window)


def _sample_excerpts(
    labelled: DataFrame, lang_counts: dict[str, int], limit: int, length: int
) -> list:
    """Sample excerpts at random offsets, prioritising rare languages. A small corpus yields several per text."""
    if not lang_counts:
        return []
    draws_per_text = min(-(-limit // sum(lang_counts.values())), 32)
    lang_count = F.create_map(
        *(F.lit(item) for pair in lang_counts.items() for item in pair)
    )[F.col("lang")]
    draws = F.explode(
        F.array(
            *(
                F.xxhash64("doc_id", "text", F.lit(draw))
                for draw in range(draws_per_text)
            )
        )
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - length + 1, F.lit(1))).cast("int")
        + 1
    )
    exploded = labelled.select("*", draws.alias("draw"))
    # Scale by language frequency so that each language has about as many draws below any small threshold.
    sampling_key = (
        uniform(F.col("draw"))
        * lang_count
        * (len(lang_counts) / sum(lang_counts.values()))
    )
    excerpts = exploded.select(
        sampling_key.alias("turn"),
        "lang",
        F.substring("text", start, length).alias("excerpt"),
    )
    return sample_bottom_k(
        excerpts, F.col("turn"), limit, draws_per_text * sum(lang_counts.values())
    ).collect()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the mean probability of that language) for each row.

    Null texts and texts with no letters are labelled ``und`` with score 0. Ties are broken alphabetically.
    Null and duplicate ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    return (
        select_doc_texts(docs)
        .select("doc_id", _predict_language(docs, model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs``, with all their columns, whose language is identified with at least ``min_score``.

    A model trained on no languages cannot score texts, so every text that contains a letter is kept.
    """
    if model.languages == (UNDETERMINED,):
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction = _predict_language(docs, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return make_text_udf(
        docs.sparkSession, model.pooled, "lang_pred string, score double", 8 * MEGABYTE
    )("text")


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length`` and ``lang_pred`` for each run of bytes with the same language.

    The spans cover each text's UTF-8 encoding without gaps. Null and empty texts produce no spans.
    """

    def detect_spans(batches: BatchIterator) -> BatchIterator:
        languages = pa.array(model.languages)
        for batch in rebatch_by_size(batches, "text", MEGABYTE):
            text_lengths = value_lengths(batch["text"])
            text_indices = lengths_to_parent_indices(text_lengths)
            labels = model.labels(batch["text"])
            starts, lengths = find_runs(text_indices * len(languages) + labels)
            columns = [
                batch["doc_id"].take(text_indices[starts]),
                concat_ranges(0, text_lengths)[starts],
                lengths,
            ]
            yield pa.record_batch(
                [*columns, languages.take(labels[starts])],
                ["doc_id", "start", "length", "lang_pred"],
            )

    return map_batches(
        select_doc_texts(docs),
        detect_spans,
        "doc_id long, start long, length long, lang_pred string",
    )
