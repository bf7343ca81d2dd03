"""Train a trigram language model on a full corpus and score documents with it.

The model grows with the corpus, so it is stored as a directory of trie shards, and n-grams are shuffled to the shard
that holds their context. No n-grams are pruned. Counts are pre-aggregated map-side and shuffled as compressed arrays
rather than rows. To limit skew, contexts ending in a very frequent word are salted across shards by the preceding word.
N-grams containing a rare word are shuffled with that word's hash and stored in a separate table alongside the trie.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    group_indices_by_label,
    find_runs,
)
from funnelmill.llm.documents import select_doc_texts
from funnelmill.llm.ngram_rare import RareCounts, RareTable, find_rare_words
from funnelmill.llm.ngram_trie import (
    WILDCARD_ID,
    ID_BITS,
    ID_MASK,
    Smoothing,
    Trie,
    encode_ngram_key,
)
from funnelmill.llm.ngram_vocabulary import (
    MAX_DEDICATED_IDS,
    PSEUDO_COUNT,
    START,
    UNKNOWN,
    Tokens,
    Vocabulary,
    merge_counts,
    count_words,
    tokenize_texts,
)
from funnelmill.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    rebatch_by_size,
    map_batches,
    map_groups,
    choose_task_count,
)
from funnelmill.workspace import new_temp_path, materialize

_BLOCK_BYTES = 6 * MEGABYTE
_NULL_ID_SENTINEL = -(1 << 63)
_BIGRAM_TAG_MASK = np.array([1, 0, 1])

# Gains are shuffled as fixed-point multiples of this unit, so they compress well and their sum is order-independent.
_GAIN_UNIT = 2.0**-36


class Routes(NamedTuple):
    """Shard routing table: for each word id, the first shard and the number of shards for contexts ending in it."""

    first: np.ndarray
    spread: np.ndarray

    @classmethod
    def balanced(cls, vocabulary: Vocabulary, shard_tokens: int) -> "Routes":
        """Build routes that assign about ``shard_tokens`` training tokens to each shard."""
        token_counts = vocabulary.tokens.copy()
        token_counts[START] = token_counts[
            vocabulary.ids_of(tokenize_texts(pa.array([""])).distinct)
        ].item()
        first_shards = lengths_to_offsets(token_counts)[:-1] // shard_tokens
        return cls(
            first_shards.astype(np.int32),
            np.maximum(token_counts // shard_tokens, 1).astype(np.int32),
        )

    @property
    def shard_count(self) -> int:
        """Upper bound on the number of shards."""
        return int((self.first + self.spread).max())

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that holds each n-gram's context."""
        prev_ids = keys >> 2 * ID_BITS
        prev2_ids = (keys >> ID_BITS & ID_MASK).astype(np.int32)
        return self.first.take(prev_ids) + prev2_ids % self.spread.take(prev_ids)

    def split(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition ``keys`` by shard, yielding each shard with the indices of its keys in ascending order."""
        return group_indices_by_label(self.shards_of(keys))


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model. ``shards`` lists each shard in ``folder`` with its ``ngrams`` count and size in ``bytes``."""

    folder: str
    shards: DataFrame
    word_counts: DataFrame
    vocabulary: Broadcast
    routes: Broadcast
    shard_tokens: int


def train_trigram_model(
    docs: DataFrame,
    folder: str | None = None,
    smoothing: Smoothing = Smoothing(discount=0.9, strength=8.0),
    own_ids: int = MAX_DEDICATED_IDS,
    shard_tokens: int = 1_000_000,
) -> TrigramModel:
    """Count all unigrams, bigrams and trigrams in ``docs`` and write the shards to ``folder`` or a shared temp path.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. Null text is
    treated as empty, and duplicate rows are all counted. Scores do not depend on ``own_ids`` or ``shard_tokens``.
    """
    spark = docs.sparkSession
    texts = select_doc_texts(docs)
    folder = folder or new_temp_path(spark, "trigram-model")
    word_counts, vocab = count_words(texts, own_ids)
    vocabulary, routes = (
        spark.sparkContext.broadcast(value)
        for value in (vocab, Routes.balanced(vocab, shard_tokens))
    )
    first_shared = vocab.first_shared

    def build_shard(shard: int, batches: BatchIterator) -> BatchIterator:
        keys, counts, rare, n_tokens = _merge_shard_counts(
            batches, 2 * shard_tokens, first_shared
        )
        n_ngrams = len(keys) + len(rare.ngrams)
        n_bytes = RareTable.build(rare, keys, counts, smoothing).save(
            _shard_path(folder, RareTable, shard)
        )
        keys = np.append(keys, rare.paths[rare.paths != 0])
        counts = np.append(counts, rare.counts[rare.paths != 0])
        del rare
        counts = counts.take(np.argsort(keys, kind="stable"))
        keys.sort()
        if len(keys):
            n_bytes += Trie.build(keys, counts, smoothing).save(
                _shard_path(folder, Trie, shard)
            )
        yield pa.record_batch(
            {
                "shard": [shard],
                "ngrams": [n_ngrams],
                "tokens": [n_tokens],
                "bytes": [n_bytes],
            }
        )

    count_ngrams = partial(_count_ngrams, vocabulary=vocabulary, routes=routes)
    schema = "shard long, gaps binary, counts binary, keys binary, tags binary"
    partial_counts = map_batches(texts.select("text"), count_ngrams, schema)
    schema = "shard long, ngrams long, tokens long, bytes long"
    n_tasks = choose_task_count(spark, routes.value.shard_count)
    shards = materialize(
        map_groups(partial_counts, "shard", build_shard, schema, tasks=n_tasks),
        "trie-shards",
    )
    return TrigramModel(folder, shards, word_counts, vocabulary, routes, shard_tokens)


def score_documents(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each ``doc_id``.

    ``score`` is the log10 probability of the full text, including its end token, and ``base_score`` is the same
    under the smoothed unigram model. A null or empty text is a single end token. Rows with the same id, including
    a null id, are scored as parts of one document. Other columns are ignored, and empty input gives empty output.
    A model trained on an empty corpus contains only the unknown word and scores every document as 0.
    """
    texts = select_doc_texts(docs)
    vocabulary = model.vocabulary.value
    schema = "doc_id long, word long, n_tokens long, n_known long, base_score double"
    unigram_scores = map_batches(
        texts, partial(_look_up_words, vocabulary=model.vocabulary), schema
    )
    partial_scores = unigram_scores.unionByName(
        _compute_trigram_gains(texts, model), allowMissingColumns=True
    )
    return (
        _join_rare_word_counts(partial_scores, model)
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(vocabulary.total_tokens).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            (F.sum("base_score") + F.sum("gain") * _GAIN_UNIT + F.sum("lifted")).alias(
                "score"
            ),
        )
    )


def _join_rare_word_counts(parts: DataFrame, model: TrigramModel) -> DataFrame:
    """Finish scoring rare words by joining the word count table. Frequent words are already scored map-side."""
    joined = parts.join(model.word_counts, "word", "left").fillna({"count": 0})
    unigram_prob = (F.col("count") + PSEUDO_COUNT) / model.vocabulary.value.total_mass
    return joined.select(
        "doc_id",
        "n_tokens",
        F.coalesce(
            "n_known", F.when(F.col("count") > 0, F.col("n_tokens")), F.lit(0)
        ).alias("n_known"),
        F.coalesce("base_score", F.col("n_tokens") * F.log10(unigram_prob)).alias(
            "base_score"
        ),
        "gain",
        # Cast to decimal so that the sum is order-independent.
        F.coalesce(F.log10(1 + F.col("lift") / unigram_prob), F.lit(0))
        .cast("decimal(18, 15)")
        .alias("lifted"),
    )


def _look_up_words(batches: BatchIterator, vocabulary: Broadcast) -> BatchIterator:
    vocab = vocabulary.value
    column_names = ["doc_id", "word", "n_tokens", "n_known", "base_score"]
    for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        tokens = tokenize_texts(batch["text"])
        ids, row_indices = vocab.ids_of(tokens.distinct), lengths_to_parent_indices(
            tokens.counts
        )
        is_resolved = ids < vocab.first_shared
        word_stats = (
            is_resolved,
            is_resolved & (ids != UNKNOWN),
            is_resolved * np.log10(vocab.mass(ids) / vocab.total_mass),
        )
        n_tokens, n_known, base_scores = (
            np.bincount(row_indices, stat.take(tokens.numbers)) for stat in word_stats
        )
        # These rows need no word count, so use an arbitrary, well-distributed join key to avoid skew.
        join_keys = np.add.reduceat(
            tokens.distinct.take(tokens.numbers), lengths_to_offsets(tokens.counts)[:-1]
        )
        join_keys += np.arange(len(batch))
        yield pa.record_batch(
            [
                batch["doc_id"],
                join_keys,
                n_tokens.astype(int),
                n_known.astype(int),
                base_scores,
            ],
            column_names,
        )

        rare_indices = np.flatnonzero(~is_resolved.take(tokens.numbers))
        pairs, pair_counts = np.unique(
            row_indices[rare_indices] << 32 | tokens.numbers[rare_indices],
            return_counts=True,
        )
        null_columns = pa.nulls(len(pairs), pa.int64()), pa.nulls(
            len(pairs), pa.float64()
        )
        word_hashes = tokens.distinct[pairs & 0xFFFFFFFF]
        yield pa.record_batch(
            [
                batch["doc_id"].take(pairs >> 32),
                word_hashes,
                pair_counts,
                *null_columns,
            ],
            column_names,
        )


def _compute_trigram_gains(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute each document's ``gain``, the log10 likelihood ratio of the trigram model to the unigram model.

    A rare ``word`` seen in the same context in training also gets a row, with a ``lift`` to add to its unigram probability.
    """
    folder = model.folder
    vocabulary = model.vocabulary
    routes = model.routes
    # A very common word pair can skew a shard, so salt oversized shards across several tasks.
    shard_tasks = model.shards.select(
        "shard", F.floor(F.col("tokens") / model.shard_tokens).alias("tasks")
    )
    salt_counts = texts.sparkSession.sparkContext.broadcast(
        dict(shard_tasks.filter("tasks > 2").collect())
    )

    def build_requests(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            tokens = tokenize_texts(batch["text"])
            keys, tags = _build_trigram_keys(tokens, vocabulary.value)
            doc_ids = np.repeat(
                batch["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy(), tokens.counts
            )
            rows = []
            sender_id = int(doc_ids[0] ^ tokens.distinct.sum())
            for shard, shard_indices in routes.value.split(keys):
                for salt, salt_indices in group_indices_by_label(
                    doc_ids[shard_indices] % salt_counts.value.get(shard, 1)
                ):
                    indices = shard_indices[salt_indices]
                    starts, lengths = find_runs(doc_ids[indices])
                    doc_id_deltas = np.diff(doc_ids[indices[starts]], prepend=0)
                    packed_ngrams = _pack_keys(keys[indices]), _pack_tags(
                        tags.take(indices, 0)
                    )
                    rows.append(
                        (
                            shard,
                            salt,
                            sender_id,
                            *packed_ngrams,
                            _pack_ints(doc_id_deltas),
                            _pack_ints(lengths),
                        )
                    )
            column_names = [
                "shard",
                "turn",
                "sender",
                "keys",
                "tags",
                "doc_gaps",
                "lengths",
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), column_names)

    def score_requests(shard: int, batches: BatchIterator) -> BatchIterator:
        load_shard = cache(partial(_open_shard, folder))
        for batch in rebatch_by_size(batches, "keys", 2 * MEGABYTE):
            keys = np.concatenate(
                [_unpack_keys(packed) for packed in batch["keys"].to_pylist()]
            )
            is_rare, tags = _unpack_tags(
                b"".join(batch["tags"].to_pylist()), keys, vocabulary.value.first_shared
            )
            lengths = [_unpack_ints(packed) for packed in batch["lengths"].to_pylist()]
            gains, lifts = _compute_shard_gains(
                keys, is_rare, tags, shard, load_shard, vocabulary.value, routes.value
            )
            doc_offsets, row_splits = (
                lengths_to_offsets(np.concatenate(lengths)),
                lengths_to_offsets(list(map(len, lengths)))[1:-1],
            )
            doc_gains = np.rint(np.add.reduceat(gains, doc_offsets[:-1]) / _GAIN_UNIT)
            lift_offsets = np.searchsorted(
                np.flatnonzero(is_rare)[lifts > 0], doc_offsets
            )
            result_columns = {
                "gains": list(map(_pack_ints, np.split(doc_gains, row_splits))),
                "lifted": list(
                    map(_pack_ints, np.split(np.diff(lift_offsets), row_splits))
                ),
                "words": [
                    chunk.tobytes()
                    for chunk in np.split(tags[lifts > 0, 2], lift_offsets[row_splits])
                ],
                "lifts": [
                    zstandard.compress(chunk.tobytes(), 1)
                    for chunk in np.split(lifts[lifts > 0], lift_offsets[row_splits])
                ],
            }
            yield pa.record_batch(
                {
                    "sender": batch["sender"],
                    "doc_gaps": batch["doc_gaps"],
                    **result_columns,
                }
            )

    schema = "shard long, turn long, sender long, keys binary, tags binary, doc_gaps binary, lengths binary"
    requests = map_batches(texts, build_requests, schema)
    n_tasks = choose_task_count(
        texts.sparkSession, routes.value.shard_count + sum(salt_counts.value.values())
    )
    schema = "sender long, doc_gaps binary, gains binary, lifted binary, words binary, lifts binary"
    responses = map_groups(
        requests, "shard", score_requests, schema, tasks=n_tasks, salt=["turn"]
    )
    schema = "doc_id long, word long, gain long, lift double"
    return map_groups(
        responses, "sender", _sum_gains_by_document, schema, tasks=n_tasks // 4 + 1
    )


def _sum_gains_by_document(_: int, batches: BatchIterator) -> BatchIterator:
    def to_record_batch(
        doc_ids: np.ndarray, *columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(doc_ids, mask=doc_ids == _NULL_ID_SENTINEL), *columns],
            ["doc_id", "word", "gain", "lift"],
        )

    for batch in rebatch_by_size(batches, "gains", 4 * MEGABYTE):
        doc_id_arrays = [
            np.cumsum(_unpack_ints(packed)) for packed in batch["doc_gaps"].to_pylist()
        ]
        doc_ids, gains = merge_counts(
            doc_id_arrays,
            [_unpack_ints(packed) for packed in batch["gains"].to_pylist()],
        )
        # These rows need no word count, so use the document id as the join key to avoid skew.
        yield to_record_batch(
            doc_ids, doc_ids, gains, pa.nulls(len(gains), pa.float64())
        )

        lift_counts = np.concatenate(
            [_unpack_ints(packed) for packed in batch["lifted"].to_pylist()]
        )
        word_hashes = np.frombuffer(b"".join(batch["words"].to_pylist()), np.int64)
        lifts = np.frombuffer(
            b"".join(map(zstandard.decompress, batch["lifts"].to_pylist())), np.float64
        )
        yield to_record_batch(
            np.repeat(np.concatenate(doc_id_arrays), lift_counts),
            word_hashes,
            pa.nulls(len(word_hashes), pa.int64()),
            lifts,
        )


def _compute_shard_gains(
    keys: np.ndarray,
    is_rare: np.ndarray,
    tags: np.ndarray,
    shard: int,
    load_shard: Callable[[type, int], Trie | RareTable | None],
    vocabulary: Vocabulary,
    routes: Routes,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's log10 ratio of trigram to unigram probability, and a lift for each one where ``is_rare``.

    The unigram probability of a rare predicted word is not available here, so its gain covers only the backoff
    weights. Its discounted probability, divided by those weights, is returned as the lift.
    """

    def look_up_in_trie(shard_id: int, ngrams: np.ndarray) -> np.ndarray:
        return (
            trie.look_up(ngrams)
            if (trie := load_shard(Trie, shard_id))
            else np.tile([[0.0], [1.0]], len(ngrams))
        )

    def fill_from_rare_table(
        shard_id: int, values: np.ndarray, ngrams: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        return (
            table.fill_in(values, ngrams, hashes)
            if (table := load_shard(RareTable, shard_id))
            else values
        )

    def compute_gains(
        ngrams: np.ndarray, probs: np.ndarray, backoffs: np.ndarray
    ) -> np.ndarray:
        return np.log10(
            backoffs + probs * vocabulary.total_mass / vocabulary.mass(ngrams & ID_MASK)
        )

    trigrams, trigram_inverse = np.unique(keys, return_inverse=True)
    bigrams, bigram_inverse = np.unique(_to_bigram_keys(trigrams), return_inverse=True)
    higher_order = look_up_in_trie(shard, trigrams)
    lower_order = np.empty((2, len(bigrams)))
    for shard_id, indices in routes.split(bigrams):
        lower_order[:, indices] = look_up_in_trie(shard_id, bigrams[indices])
    lower_order = lower_order.take(bigram_inverse, 1)
    gains = compute_gains(
        trigrams,
        higher_order[0] + higher_order[1] * lower_order[0],
        higher_order[1] * lower_order[1],
    ).take(trigram_inverse)

    trigrams = keys[is_rare]
    bigrams = _to_bigram_keys(keys[is_rare])
    higher_order = fill_from_rare_table(
        shard, higher_order.take(trigram_inverse[is_rare], 1), trigrams, tags
    )
    lower_order = lower_order.take(trigram_inverse[is_rare], 1)
    for shard_id, indices in routes.split(bigrams):
        lower_order[:, indices] = fill_from_rare_table(
            shard_id,
            lower_order[:, indices],
            bigrams[indices],
            tags[indices] * _BIGRAM_TAG_MASK,
        )
    probs = higher_order[0] + higher_order[1] * lower_order[0]
    backoffs = higher_order[1] * lower_order[1]
    is_rare_target = tags[:, 2] != 0
    gains[is_rare] = compute_gains(trigrams, probs * ~is_rare_target, backoffs)
    return gains, probs * is_rare_target / backoffs


def _build_trigram_keys(
    tokens: Tokens, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram key and tags of each token. Each text is left-padded with two start tokens."""
    ids = vocabulary.ids_of(tokens.distinct)
    text_starts = lengths_to_offsets(tokens.counts)[:-1]

    def build_trigram_columns(values: np.ndarray, pad_value: int) -> list[np.ndarray]:
        current = values.take(tokens.numbers)
        prev = np.roll(current, 1)
        prev[text_starts] = pad_value
        prev2 = np.roll(prev, 1)
        prev2[text_starts] = pad_value
        return [prev, prev2, current]

    tags = np.where(
        ids >= vocabulary.first_shared, tokens.distinct + (tokens.distinct == 0), 0
    )
    return encode_ngram_key(*build_trigram_columns(ids, START)), np.stack(
        build_trigram_columns(tags, 0), 1
    )


def _to_bigram_keys(trigrams: np.ndarray) -> np.ndarray:
    return encode_ngram_key(trigrams >> 2 * ID_BITS, WILDCARD_ID, trigrams & ID_MASK)


def _count_ngrams(
    batches: BatchIterator, vocabulary: Broadcast, routes: Broadcast
) -> BatchIterator:
    """Yield one row of packed n-gram counts per batch and shard. Contexts are sorted and XOR-delta encoded.

    N-grams containing a rare word seldom repeat within a batch, so they are not pre-aggregated.
    """
    for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        keys, tags = _build_trigram_keys(
            tokenize_texts(batch["text"]), vocabulary.value
        )
        bigrams = _to_bigram_keys(keys)
        is_rare = tags.any(1)
        is_rare_bigram = (tags[:, 0] | tags[:, 2]) != 0
        rare_keys = np.concatenate([keys[is_rare], bigrams[is_rare_bigram]])
        tags = np.concatenate([tags[is_rare], tags[is_rare_bigram] * _BIGRAM_TAG_MASK])
        keys, counts = np.unique(
            np.concatenate([keys[~is_rare], bigrams[~is_rare_bigram]]),
            return_counts=True,
        )
        frequent_by_shard, rare_by_shard, rows = (
            dict(routes.value.split(keys)),
            dict(routes.value.split(rare_keys)),
            [],
        )
        for shard in frequent_by_shard | rare_by_shard:
            indices, rare_indices = (
                by_shard.get(shard, np.zeros(0, int))
                for by_shard in (frequent_by_shard, rare_by_shard)
            )
            packed_deltas = _pack_keys(
                keys[indices] ^ np.append(0, keys[indices[:-1]] & ~ID_MASK)
            )
            rare_indices = rare_indices[np.argsort(rare_keys[rare_indices])]
            rows.append(
                (
                    shard,
                    packed_deltas,
                    _pack_ints(counts[indices]),
                    _pack_keys(rare_keys[rare_indices]),
                    _pack_tags(tags[rare_indices]),
                )
            )
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["shard", "gaps", "counts", "keys", "tags"]
        )


def _merge_shard_counts(
    batches: BatchIterator, max_buffered: int, first_shared: int
) -> tuple[np.ndarray, np.ndarray, RareCounts, int]:
    """Merge a shard's partial counts incrementally, buffering about ``max_buffered`` n-grams between merges.

    Returns the keys and counts of n-grams with no rare word, the rare n-gram counts, and the shard's token count.
    """
    keys, counts, rare_counts, n_buffered, n_tokens = [], [], [], 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            deltas = _unpack_keys(row["gaps"])
            rare_keys = _unpack_keys(row["keys"])
            keys.append(np.bitwise_xor.accumulate(deltas & ~ID_MASK) | deltas & ID_MASK)
            counts.append(_unpack_ints(row["counts"]))
            _, tags = _unpack_tags(row["tags"], rare_keys, first_shared)
            rare_counts.append(
                RareCounts.of(rare_keys, tags, np.ones(len(rare_keys), np.int64))
            )
            n_tokens += int(
                counts[-1][keys[-1] != _to_bigram_keys(keys[-1])].sum()
                + (rare_keys != _to_bigram_keys(rare_keys)).sum()
            )
            if (n_buffered := n_buffered + len(deltas) + len(rare_keys)) > max_buffered:
                keys, counts = ([array] for array in merge_counts(keys, counts))
                rare_counts = [RareCounts.merged(rare_counts)]
                n_buffered = 0
    return *merge_counts(keys, counts), RareCounts.merged(rare_counts), n_tokens


def _pack_ints(numbers: np.ndarray, width: int = 8) -> bytes:
    """Split ``numbers`` into byte planes and compress them. This byte shuffle greatly improves the compression ratio."""
    planes = (
        numbers.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    return zstandard.compress(planes.tobytes(), 1)


def _unpack_ints(packed: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(width, -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack_ints(
        np.concatenate(
            [keys >> 2 * ID_BITS, keys >> ID_BITS & ID_MASK, keys & ID_MASK]
        ),
        3,
    )


def _unpack_keys(packed: bytes) -> np.ndarray:
    return encode_ngram_key(*_unpack_ints(packed, 3).reshape(3, -1))


def _pack_tags(tags: np.ndarray) -> bytes:
    return tags[tags != 0].tobytes()


def _unpack_tags(
    packed: bytes, keys: np.ndarray, first_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` that contain a rare word, and the tags of those keys."""
    is_rare, is_tagged = find_rare_words(keys, first_shared)
    tags = np.zeros(is_tagged.shape, np.int64)
    tags[is_tagged] = np.frombuffer(packed, np.int64)
    return is_rare, tags


def _shard_path(folder: str, kind: type, shard: int) -> str:
    return (
        f"{folder}/{shard // 1000:05}/{shard:08}.{'trie' if kind is Trie else 'rare'}"
    )


def _open_shard(folder: str, kind: type, shard: int) -> Trie | RareTable | None:
    """Open the trie or rare n-gram table of ``shard``. Returns None if the shard received no n-grams for it."""
    try:
        return kind.open(_shard_path(folder, kind, shard))
    except FileNotFoundError:
        return None
