"""Marginal likelihoods over all subword segmentations under a fixed vocabulary."""

from collections.abc import Iterable
from itertools import pairwise
from math import exp, log1p
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

_WORD_START = "▁"
# Out-of-vocabulary letters map to one fallback piece per block of 128 code points.
_FALLBACK_PIECES = 1024
# Few spans are longer than this, and with so few a scalar loop is faster than vectorized steps.
_ARRAY_DEPTH = 64


class PieceVocabulary:
    """A vocabulary of lowercased alphabetic pieces, stored as a trie over code points."""

    def __init__(self, pieces: Iterable[str]):
        lowercased = {piece.lower() for piece in pieces}
        alphabetic = {
            piece for piece in lowercased if piece.removeprefix(_WORD_START).isalpha()
        }
        self.pieces = sorted(alphabetic | {_WORD_START})
        self.size = len(self.pieces) + _FALLBACK_PIECES
        prefixes = sorted({p[: end + 1] for p in self.pieces for end in range(len(p))})
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)} | {
            "": -1
        }
        self._steps = pd.Index(
            [self._step(node_ids[p[:-1]], ord(p[-1])) for p in prefixes]
        )
        self._piece_at_node = pd.Index(self.pieces).get_indexer(prefixes)

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "PieceVocabulary":
        """Load the pieces of a SentencePiece model, ignoring its scores and merges."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return cls(model.id_to_piece(list(range(model.get_piece_size()))))

    @staticmethod
    def _step(node, code_point):
        return node * 0x110000 + code_point

    def occurrences(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece ID of every match, including overlapping matches."""
        padded = np.append(code_points, 0)
        starts = np.arange(len(code_points))
        nodes = self._steps.get_indexer(self._step(-1, code_points))
        char_ids = np.where(nodes >= 0, self._piece_at_node[nodes], -1)
        fallback_ids = len(self.pieces) + np.minimum(
            code_points >> 7, _FALLBACK_PIECES - 1
        )
        matches = [
            (starts, starts + 1, np.where(char_ids >= 0, char_ids, fallback_ids))
        ]
        while (is_active := nodes >= 0).any():
            starts = starts[is_active]
            length = len(matches) + 1
            nodes = self._steps.get_indexer(
                self._step(nodes[is_active], padded[starts + length - 1])
            )
            is_piece = (nodes >= 0) & (self._piece_at_node[nodes] >= 0)
            matches.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length,
                    self._piece_at_node[nodes[is_piece]],
                )
            )
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))


class Lattice:
    """A segmentation lattice for a batch of words, with one edge per piece occurrence.

    Non-letters are dropped, and each run of letters is prefixed with the word-start marker. The
    sum over paths factorizes at positions that no piece crosses, so the spans between these cut
    points are independent and are processed together.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        """Build the lattice. ``words`` must be lowercase and contain no spaces."""
        joined = " ".join(["", *words.to_numpy(zero_copy_only=False)]).encode(
            "utf-32-le"
        )
        code_points = np.frombuffer(joined, "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        keep_mask = is_letter | np.append(is_letter[1:], False)
        symbols = np.where(is_letter, code_points, ord(_WORD_START))[keep_mask].astype(
            np.int64
        )
        word_indices = (np.cumsum(code_points == ord(" ")) - 1)[keep_mask]

        self._starts, self._ends, self.pieces = vocabulary.occurrences(symbols)
        positions = np.arange(len(symbols) + 1)
        max_ends = positions.copy()
        np.maximum.at(max_ends, self._starts + 1, self._ends)
        self._is_cut = np.maximum.accumulate(max_ends) == positions
        self._cuts = np.flatnonzero(self._is_cut)
        self._stretch = (np.cumsum(self._is_cut) - 1)[self._starts]
        self._stretch_words = word_indices[self._cuts[:-1]]
        self.edge_words = word_indices[self._starts]
        self.lengths = np.bincount(word_indices, minlength=len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood per word and column of ``log_probabilities``."""
        span_totals = self._forward(log_probabilities)[self._cuts[1:]]
        return np.stack(
            [
                np.bincount(self._stretch_words, column, len(self.lengths))
                for column in span_totals.T
            ],
            1,
        )

    def edge_shares(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge under a single piece distribution."""
        weights = log_probabilities[:, None]
        span_ends = self._cuts[self._stretch + 1]
        forward = self._forward(weights)[:, 0]
        backward = self._sweep(
            self._ends, self._starts, span_ends - self._starts, weights
        )[:, 0]
        log_alpha = np.where(self._is_cut, 0, forward)[self._starts]
        log_beta = np.where(self._is_cut, 0, backward)[self._ends]
        return np.exp(
            log_alpha + log_probabilities[self.pieces] + log_beta - forward[span_ends]
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        depths = self._ends - self._cuts[self._stretch]
        return self._sweep(self._starts, self._ends, depths, log_probabilities)

    def _sweep(self, sources, targets, depths, weights) -> np.ndarray:
        """Return, per position, the log-sum-exp of all path scores from its span's boundary."""
        origin = len(self._is_cut)
        log_sums = np.zeros((origin + 1, weights.shape[1]))
        # Edges of equal depth and length have distinct targets, so one vectorized step adds them.
        lengths = self._ends - self._starts
        step_keys = depths * lengths.max(initial=0) + lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max(initial=0))),
            kind="stable",
        )
        sources = np.where(self._is_cut[sources], origin, sources)[order]
        targets = targets[order]
        pieces = self.pieces[order]
        n_shallow = np.count_nonzero(depths <= _ARRAY_DEPTH)
        step_starts = np.flatnonzero(
            np.diff(step_keys[order[:n_shallow]], prepend=-1)
        ).tolist()
        for start, stop in pairwise([*step_starts, n_shallow]):
            step_targets = targets[start:stop]
            scores = log_sums.take(sources[start:stop], 0) + weights.take(
                pieces[start:stop], 0
            )
            # The single-letter edge always initializes a target. No other path is much more
            # likely, so the exponential does not overflow.
            if lengths[order[start]] > 1:
                previous = log_sums.take(step_targets, 0)
                scores = previous + np.log(1 + np.exp(scores - previous))
            log_sums[step_targets] = scores
        deep_edges = (
            sources[n_shallow:],
            targets[n_shallow:],
            lengths[order[n_shallow:]],
        )
        for column, column_weights in zip(log_sums.T, weights.T):
            _accumulate_path_sums(
                *map(
                    memoryview,
                    (column, *deep_edges, column_weights[pieces[n_shallow:]]),
                )
            )
        return log_sums[:origin]


def _accumulate_path_sums(log_sums: memoryview, *edges: memoryview) -> None:
    """Continue a forward or backward pass edge by edge, updating ``log_sums`` in place."""
    for source, target, length, weight in zip(*edges):
        if length == 1:
            log_sums[target] = log_sums[source] + weight
        else:
            log_sums[target] += log1p(exp(log_sums[source] + weight - log_sums[target]))
