"""SentencePiece segmentation lattice with best-path and N-best search.

A forward Viterbi pass computes the best score from the start to every position. A backward A* search then uses
those scores as its heuristic. Because the heuristic is exact, complete paths are found in score order, and every
expanded hypothesis belongs to one of them (Nagata, "A Stochastic Japanese Morphological Analyzer Using a
Forward-DP Backward-A* N-Best Search Algorithm", 1994).
"""

import sys
from bisect import insort
from functools import lru_cache

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from funnelmill.llm.arrays import lengths_to_offsets, concat_ranges

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MIN_VECTORISED_WORDS = 8
_NUM_CODE_POINTS = sys.maxunicode + 1


class PieceModel:
    """A SentencePiece vocabulary stored as a code point trie, with the score and surface bytes of each id."""

    def __init__(self, serialized: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=serialized)
        ids = range(processor.get_piece_size())
        pieces = [processor.id_to_piece(piece_id) for piece_id in ids]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]

        self.unknown = processor.unk_id()
        # The trailing score belongs to the sentinel id -1, which means "no piece".
        self.scores = np.array([*map(processor.get_score, ids), -np.inf])
        self.scores[self.unknown] = self.scores[normal_ids].min() - _UNKNOWN_PENALTY
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.adds_space = processor.normalize("a").startswith(SPACE_MARKER)
        self.splits_at_words = not any(
            SPACE_MARKER in pieces[piece_id].lstrip(SPACE_MARKER)
            for piece_id in normal_ids
        )
        self.longest = max(len(pieces[piece_id]) for piece_id in normal_ids)

        transitions, terminal_pieces = {}, {}
        for piece_id in normal_ids:
            node = 0
            for character in pieces[piece_id]:
                node = transitions.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(transitions) + 1
                )
            terminal_pieces[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [terminal_pieces.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

        surfaces = [self._surface(piece_id, pieces[piece_id]) for piece_id in ids]
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_sizes = np.array([len(surface) for surface in surfaces])
        self.surface_starts = lengths_to_offsets(self.surface_sizes)

    def _surface(self, piece_id: int, piece: str) -> bytes:
        if self.processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self.processor.is_control(piece_id) or self.processor.is_unknown(piece_id):
            return self.processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARKER, " ").encode()

    def edges(self, code_points: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return a table where ``[k, i]`` is the id of the piece of length ``k + 1`` ending at character ``i``, or -1.

        Pieces never cross a boundary in ``is_word_start``, which must also mark the position after the last character.
        """
        table = np.full((self.longest, len(code_points)), -1, np.int32)
        end_positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        for row in table:
            nodes = (
                self._steps.get_indexer(
                    nodes * _NUM_CODE_POINTS + code_points.take(end_positions)
                )
                + 1
            )
            row[end_positions] = self._piece_at.take(nodes)
            active = np.flatnonzero(
                (nodes > 0) & ~is_word_start.take(end_positions + 1)
            )
            end_positions = end_positions.take(active) + 1
            nodes = nodes.take(active)
        table[0, table[0] < 0] = self.unknown
        return table[
            : max(np.flatnonzero(table.max(1, initial=-1) >= 0), default=0) + 1
        ]


@lru_cache(maxsize=1)
def piece_model(serialized: bytes) -> PieceModel:
    """Load a model from the bytes of a ``.model`` file, cached per worker."""
    return PieceModel(serialized)


class Lattice:
    """Segmentation lattices for a batch of words. The forward Viterbi pass runs on construction.

    ``best`` holds, for each character, the best path score from the start of its word through that character.
    ``margins`` holds, for each word, the score gap between its best and second-best paths.
    """

    def __init__(
        self, model: PieceModel, code_points: np.ndarray, word_lengths: np.ndarray
    ):
        self.model = model
        self.points = code_points
        self.bounds = lengths_to_offsets(word_lengths)
        is_word_start = np.zeros(len(code_points) + 1, bool)
        is_word_start[self.bounds] = True
        self._edges = model.edges(code_points, is_word_start)
        self._begins = is_word_start
        self.best = np.zeros(len(code_points))
        self._steps_back = np.zeros(len(code_points), np.int64)
        margins = np.zeros(len(code_points))

        # Vectorise across words, one character per iteration, until only a few very long words remain.
        positions, depth = self.bounds[:-1], 0
        while len(positions) > (_MIN_VECTORISED_WORDS if depth > model.longest else 0):
            best = np.full(len(positions), -np.inf)
            second_best = np.full(len(positions), -np.inf)
            best_lengths = np.zeros(len(positions), np.int64)
            for length, piece_ids in enumerate(self._edges[: depth + 1], 1):
                score = model.scores.take(piece_ids.take(positions)) + (
                    self.best.take(positions - length) if length <= depth else 0
                )
                np.maximum(second_best, np.minimum(best, score), out=second_best)
                np.putmask(best_lengths, score >= best, length)
                np.maximum(best, score, out=best)
            self.best[positions], self._steps_back[positions] = best, best_lengths
            margins[positions] = np.minimum(
                best - second_best,
                np.where(
                    best_lengths <= depth,
                    margins.take(positions - best_lengths),
                    np.inf,
                ),
            )
            positions = positions[~is_word_start.take(positions + 1)] + 1
            depth = depth + 1
        for position in positions.tolist():
            self._advance_alone(position, margins)
        self.scores, self.margins = (
            self.best[self.bounds[1:] - 1],
            margins[self.bounds[1:] - 1],
        )

    def _advance_alone(self, position: int, margins: np.ndarray) -> None:
        """Finish one word's forward pass. ``position`` must be beyond any piece that begins at the word's start."""
        while not self._begins[position]:
            incoming = enumerate(self._edges[:, position].tolist(), 1)
            candidates = [
                (self.best[position - length] + self.model.scores[piece_id], length)
                for length, piece_id in incoming
                if piece_id >= 0
            ]
            (second_best, _), (best, length) = sorted([(-np.inf, 0), *candidates])[-2:]
            self.best[position], self._steps_back[position], margins[position] = (
                best,
                length,
                min(best - second_best, margins[position - length]),
            )
            position += 1

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backtrack each word's best path. Return the piece ids in order, their end positions and the count per word."""
        is_piece_end = np.zeros(len(self.points), bool)
        positions = self.bounds[1:] - 1
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._steps_back.take(positions)
            positions = positions[~self._begins.take(positions + 1)]
        end_positions = np.flatnonzero(is_piece_end)
        return (
            self._edges[self._steps_back[end_positions] - 1, end_positions],
            end_positions,
            np.diff(np.searchsorted(end_positions, self.bounds)),
        )

    def n_best(
        self, word_indices: list[int], n: int
    ) -> list[tuple[float, list[list[tuple[int, int]]]]]:
        """Return the ``n`` best paths through a sequence of words, best first, using backward A* search.

        Each result holds its score loss relative to the best path and, per word, its ``(piece_id, end_position)``
        pairs. A hypothesis is a path suffix, ranked by the loss of the best path with that suffix. The ranking is
        exact, so the agenda can be pruned to the number of paths still to be found.
        """
        word_starts = [int(self.bounds[word]) for word in word_indices]
        spans = [
            slice(self.bounds[word], self.bounds[word + 1]) for word in word_indices
        ]
        forward_scores = [[0.0, *self.best[span].tolist()] for span in spans]
        incoming = [self._edges[:, span].T.tolist() for span in spans]
        get_score = self.model.scores.item

        agenda = [(0.0, 0, len(word_indices), 0, None)]
        paths = []
        tie_breaker = 0
        while agenda:
            loss, _, word, position, suffix = agenda.pop(0)
            if position == 0 and word == 0:
                paths.append((loss, _unroll_suffix(suffix, len(word_indices))))
                continue
            if position == 0:
                word, position = word - 1, len(incoming[word - 1])
            prefix_scores = forward_scores[word]
            for length, piece_id in enumerate(incoming[word][position - 1], 1):
                if piece_id >= 0:
                    tie_breaker -= 1
                    edge_loss = prefix_scores[position] - (
                        prefix_scores[position - length] + get_score(piece_id)
                    )
                    extended_suffix = (
                        word,
                        piece_id,
                        word_starts[word] + position - 1,
                        suffix,
                    )
                    insort(
                        agenda,
                        (
                            loss + edge_loss,
                            tie_breaker,
                            word,
                            position - length,
                            extended_suffix,
                        ),
                    )
            del agenda[n - len(paths) :]
        return paths

    def with_byte_fallback(
        self, piece_ids: np.ndarray, end_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand unknown characters to UTF-8 byte ids, if the model has them. Return the ids and the count per piece."""
        id_counts = np.ones(len(piece_ids), np.int64)
        unknown_indices = np.flatnonzero(piece_ids == self.model.unknown)
        if self.model.byte_ids[0] == self.model.unknown:
            return piece_ids, id_counts
        code_points = self.points[end_positions[unknown_indices]]
        id_counts[unknown_indices] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(piece_ids, id_counts)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[
            concat_ranges(
                lengths_to_offsets(id_counts)[unknown_indices],
                id_counts[unknown_indices],
            )
        ] = self.model.byte_ids[utf8]
        return ids, id_counts


def _unroll_suffix(
    suffix: tuple | None, word_count: int
) -> list[list[tuple[int, int]]]:
    pieces_by_word = [[] for _ in range(word_count)]
    while suffix:
        word, piece_id, end_position, suffix = suffix
        pieces_by_word[word].append((piece_id, end_position))
    return pieces_by_word
