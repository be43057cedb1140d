"""SentencePiece-compatible segmentation as a path search over the lattice of piece matches.

An edge is ``(start, end, piece)``. Edges are sorted by end position, longest first, so the best
path to an edge's start is known when the edge is relaxed. The result holds one backpointer per
position: the last piece of the path ending there, or ``NO_PIECE`` at the start of a string.

A piece ID is its index in ``surfaces``. An out-of-vocabulary character gets the ID
``len(surfaces) + ord(character)``.
"""

import math
from collections.abc import Iterable
from functools import lru_cache
from itertools import compress

import numpy as np

NO_PIECE = -1
# SentencePiece scoring constants: the penalty for an unknown character, and the bonus for each
# byte of a user-defined piece after the first.
UNKNOWN_PENALTY = 10.0
USER_DEFINED_BONUS = 0.1

Edges = Iterable[tuple[int, int, int]]


class UnigramLattice:
    """Viterbi search for the path with the highest total log probability.

    Ties are broken by floating-point rounding, so SentencePiece may choose a different tied path.
    """

    def __init__(
        self, surfaces: list[str], scores: list[float], user_defined: np.ndarray
    ):
        bonuses = [
            USER_DEFINED_BONUS * (len(surface.encode()) - 1) for surface in surfaces
        ]
        self._scores = np.where(user_defined, bonuses, scores).tolist()
        self._unknown_score = (
            min(compress(scores, ~user_defined), default=0.0) - UNKNOWN_PENALTY
        )

    def admits(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return a mask allowing every edge. User-defined pieces are favoured by score alone."""
        return np.ones(len(pieces), bool)

    def relax(self, edges: Edges, length: int) -> list[int]:
        backpointers = [NO_PIECE] * length
        best_scores = [0.0] * length
        scores = self._scores
        vocab_size = len(self._scores)
        for start, end, piece in edges:
            score = best_scores[start] + (
                scores[piece] if piece < vocab_size else self._unknown_score
            )
            if backpointers[end] == NO_PIECE or score > best_scores[end]:
                backpointers[end], best_scores[end] = piece, score
        return backpointers


class MergeLattice:
    """Search for the path that matches the byte-pair encoding (BPE) segmentation.

    BPE scores are merge priorities, so summing them is meaningless. Instead, a path is the BPE
    result if and only if every adjacent pair is compatible: encoding the pair in isolation yields
    the same two pieces. Relaxation finds the one edge into each position that is compatible with
    the path to its start.
    """

    def __init__(
        self, surfaces: list[str], scores: list[float], user_defined: np.ndarray
    ):
        self._surfaces = surfaces
        self._whole = frozenset(np.flatnonzero(user_defined).tolist())
        self._priority = dict(zip(surfaces, scores))
        self._history = lru_cache(maxsize=2**16)(self._merge_history)
        self._may_follow = lru_cache(maxsize=2**18)(self._stay_apart)

    def admits(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Select leftmost-longest user-defined pieces and mask out the edges that overlap them."""
        user_edges = np.flatnonzero(np.isin(pieces, list(self._whole)))
        is_selected = np.zeros(len(pieces), bool)
        is_covered = np.zeros(ends.max(initial=0), bool)
        covered_end = 0
        for edge in user_edges[np.lexsort((-ends[user_edges], starts[user_edges]))]:
            if starts[edge] >= covered_end:
                covered_end = ends[edge]
                is_selected[edge] = is_covered[starts[edge] : covered_end] = True
        covered_cumsum = np.concatenate([[0], np.cumsum(is_covered)])
        return is_selected | (covered_cumsum[starts] == covered_cumsum[ends])

    def relax(self, edges: Edges, length: int) -> list[int]:
        backpointers = [NO_PIECE] * length
        is_compatible = self._may_follow
        for start, end, piece in edges:
            if backpointers[end] == NO_PIECE and is_compatible(
                backpointers[start], piece
            ):
                backpointers[end] = piece
        return backpointers

    def _merge_history(self, piece: int) -> list[tuple[float, str, str]] | None:
        """Return ``(priority, first symbol, last symbol)`` for each merge that builds the piece.

        Symbols are recorded before the merge. Return None if BPE cannot produce the piece.
        """
        vocab_size = len(self._surfaces)
        symbols = list(
            self._surfaces[piece] if piece < vocab_size else chr(piece - vocab_size)
        )
        history = []
        while len(symbols) > 1:
            priorities = [
                self._priority.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_priority = max(priorities)
            if best_priority == -math.inf:
                return None
            history.append((best_priority, symbols[0], symbols[-1]))
            idx = priorities.index(best_priority)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return [*history, (-math.inf, symbols[0], symbols[0])]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both merge histories by priority and check that no cross-boundary merge wins."""
        if right in self._whole:
            return True
        right_merges = self._history(right)
        if right_merges is None or left == NO_PIECE or left in self._whole:
            return right_merges is not None
        left_merges = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            left_priority, _, left_symbol = left_merges[left_idx]
            right_priority, right_symbol, _ = right_merges[right_idx]
            cross_priority = self._priority.get(left_symbol + right_symbol, -math.inf)
            # On equal priority, the leftmost merge is applied first.
            if cross_priority > left_priority and cross_priority >= right_priority:
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                left_idx += 1
            else:
                right_idx += 1
