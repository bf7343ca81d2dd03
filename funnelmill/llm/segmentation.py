"""Encode texts as their N best SentencePiece segmentations, and decode ids to text. Neither needs a shuffle.

A segmentation's score is the sum of its piece scores. In a unigram model these are log-probabilities. In a BPE
model they are negated merge ranks, so the best path prefers early merges but may differ from standard BPE output.

Pieces never span words, so the forward pass runs once per distinct word in a batch. A text's N best paths can differ
from its best path only in the N - 1 words with the smallest score margins, so searching just those words is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from funnelmill.llm import files
from funnelmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_utf8_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from funnelmill.llm.documents import select_doc_texts
from funnelmill.llm.piece_lattice import SPACE_MARKER, Lattice, PieceModel, piece_model
from funnelmill.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    rebatch_by_size,
    map_batches,
    make_text_udf,
)


def n_best_segmentations(docs: DataFrame, model_path: str, n: int = 4) -> DataFrame:
    """Return up to ``n`` rows per input row: ``doc_id``, 1-based ``rank``, ``score``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text, which fails only when the model's own
    normalisation changes it. A text with fewer than ``n`` segmentations yields fewer rows, and a null or empty text
    yields one row with no ids. Ties are broken deterministically. Null and duplicate document ids are passed
    through, other columns are ignored, and empty input gives empty output.
    """
    if n < 1:
        raise ValueError("n must be at least 1.")
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)

    def encode_partition(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_size(batches, "text", 2 * MEGABYTE):
            yield from _encode_block(batch, piece_model(broadcast_model.value), n)

    schema = "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
    return map_batches(select_doc_texts(docs), encode_partition, schema)


def decode_piece_ids(spark: SparkSession, ids: str | Column, model_path: str) -> Column:
    """Decode a column of piece id lists to text, preserving nulls.

    Control pieces are skipped, null or out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_model = _broadcast_model(spark, model_path)
    return make_text_udf(
        spark,
        lambda id_lists: decode(id_lists, piece_model(broadcast_model.value)),
        "string",
        MEGABYTE,
    )(ids)


def decode(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    """Decode each list of piece ids to text."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(model.surface_sizes)), ids, np.intp(model.unknown)
    )
    sizes = model.surface_sizes.take(ids)
    data = model.surface_bytes.take(
        concat_ranges(model.surface_starts.take(ids), sizes)
    ).tobytes()
    piece_offsets = lengths_to_offsets(sizes)
    text_offsets = piece_offsets[lengths_to_offsets(counts)]
    # The dummy prefix space added by encoding is part of the first piece, never a byte piece or the unknown piece.
    first_ids = np.append(ids, model.unknown)[
        np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
    ]
    has_dummy_prefix = (
        model.adds_space
        & (first_ids != model.unknown)
        & (first_ids != model.byte_ids[ord(" ")])
    )
    texts = [
        data[start:stop].removeprefix(b" " * strip_prefix).decode(errors="replace")
        for start, stop, strip_prefix in zip(
            text_offsets.tolist(), text_offsets[1:].tolist(), has_dummy_prefix.tolist()
        )
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    with files.open_file(path) as file:
        return spark.sparkContext.broadcast(file.read())


def _build_lattice(
    texts: pa.Array, model: PieceModel
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the lattice of distinct words, each word occurrence's index into it, and each text's word offsets."""
    normalised = [model.processor.normalize(text) for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
    text_offsets = lengths_to_offsets(list(map(len, normalised)))
    is_word_start = np.zeros(len(code_points) + 1, bool)
    if model.splits_at_words:
        is_word_start[1:-1] = (code_points[1:] == ord(SPACE_MARKER)) & (
            code_points[:-1] != ord(SPACE_MARKER)
        )
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    encoded_words = to_binary_array(code_points, word_offsets).dictionary_encode()
    dictionary_bytes, dictionary_offsets = to_utf8_buffers(encoded_words.dictionary)
    lattice = Lattice(
        model, dictionary_bytes.view("<u4"), np.diff(dictionary_offsets) // 4
    )
    return (
        lattice,
        encoded_words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def _encode_block(batch: pa.RecordBatch, model: PieceModel, n: int) -> BatchIterator:
    """Yield one batch per rank. Each path is built from its text's best path by resegmenting a few words."""
    lattice, word_indices, text_offsets = _build_lattice(batch["text"], model)
    piece_ids, end_positions, piece_counts = lattice.best_paths()
    best_scores = np.bincount(
        lengths_to_parent_indices(np.diff(text_offsets)),
        lattice.scores.take(word_indices),
        len(batch),
    ).astype(float)
    margins = lattice.margins.take(word_indices)

    losses = np.full((n, len(batch)), np.inf)
    substitutions, variants = [], []
    for row, (start, stop) in enumerate(
        zip(text_offsets.tolist(), text_offsets[1:].tolist())
    ):
        positions = (start + _smallest_k_indices(margins[start:stop], n - 1)).tolist()
        for rank, (loss, pieces_by_word) in enumerate(
            lattice.n_best(word_indices[positions].tolist(), n)
        ):
            losses[rank, row] = loss
            substitutions += [(rank, position) for position in positions]
            variants += pieces_by_word

    variant_edges = np.array(
        [edge for variant in variants for edge in variant], np.int32
    ).reshape(-1, 2)
    ids, id_counts = lattice.with_byte_fallback(
        np.append(piece_ids, variant_edges[:, 0]),
        np.append(end_positions, variant_edges[:, 1]),
    )
    path_offsets = lengths_to_offsets(id_counts)[
        lengths_to_offsets([*piece_counts.tolist(), *map(len, variants)])
    ]
    ranks, positions = np.array(substitutions, np.int64).reshape(-1, 2).T
    for rank in range(n):
        path_indices = word_indices.astype(np.int64)
        path_indices[positions[ranks == rank]] = len(piece_counts) + np.flatnonzero(
            ranks == rank
        )
        lengths = np.diff(path_offsets).take(path_indices)
        id_lists = to_list_array(
            ids.take(concat_ranges(path_offsets.take(path_indices), lengths)),
            np.diff(lengths_to_offsets(lengths)[text_offsets]),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "rank": np.full(len(batch), rank + 1, np.int32),
        }
        columns |= {"score": best_scores - losses[rank], "ids": id_lists}
        columns["round_trip"] = pc.equal(decode(id_lists, model), batch["text"])
        yield pa.record_batch(columns).filter(np.isfinite(losses[rank]))


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest values, in index order. Ties go to the lower index."""
    if len(values) <= k or k == 0:
        return np.arange(min(len(values), k))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return np.sort(candidates[values[candidates].argsort(kind="stable")[:k]])
