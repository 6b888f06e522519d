"""Streaming Viterbi tokenization, vectorized over many strings.

Each string is a vector lane, and all lanes advance one character per step. Each boundary between
characters stores the score and last piece of the best path ending there. A boundary stays active
while a piece starting there could still be completed, so the maximum piece length bounds the
number of survivor paths. Once the backpointers of all survivor paths converge, everything before
that point is final: those ids are committed and evicted from the window.

For a unigram model, a path's score is the sum of its piece scores. BPE scores only rank merges,
so a BPE transition scores zero if encoding the concatenated text of the two adjacent pieces
returns the same two pieces, and is invalid otherwise. The only valid path is the BPE encoding.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import GOLDEN_RATIO
from tallyhouse.llm.piece_model import BPE, UNKNOWN, PieceModel

NO_PIECE = -1
UNKNOWN_PENALTY = 10.0
# Longer strings are too rare to batch, so vectorized steps would be nearly all overhead.
MAX_LANE_LENGTH = 128


@dataclass
class _LatticeWindow:
    """Sliding lattice window: rows are boundaries from ``base`` on, columns are active lanes."""

    base: int
    scores: np.ndarray
    last_pieces: np.ndarray

    def extend(self, num_rows: int) -> None:
        self.scores = np.pad(
            self.scores, ((0, num_rows), (0, 0)), constant_values=-np.inf
        )
        self.last_pieces = np.pad(self.last_pieces, ((0, num_rows), (0, 0)))

    def trim(self, base: int, num_lanes: int) -> None:
        region = np.s_[base - self.base :, :num_lanes]
        self.base, self.scores, self.last_pieces = (
            base,
            self.scores[region],
            self.last_pieces[region],
        )


class StreamingViterbi:
    """Segments strings into pieces; out-of-vocabulary characters get the id ``unknown``."""

    def __init__(self, model: PieceModel) -> None:
        self.unknown = model.kinds.index(UNKNOWN)
        self._ids = model.text_ids()
        self._lengths = np.array([len(piece) for piece in model.pieces])
        self._lengths[self.unknown] = 1
        self._max_length = max(map(len, self._ids))
        self._scores = np.array(model.scores)
        self._scores[self.unknown] = min(model.scores) - UNKNOWN_PENALTY
        self._follows = (
            _PairCache(_BpePairValidator(model).keep_apart)
            if model.algorithm == BPE
            else None
        )
        # A lane's state is the longest suffix of its text that is a prefix of some piece.
        self._prefixes = ["", *{p[:n] for p in self._ids for n in range(1, len(p) + 1)}]
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._depths = np.array([len(prefix) for prefix in self._prefixes])
        self._advance = _PairCache(self._next_state)
        self._longest = np.array(
            [self._piece_ending(prefix) for prefix in self._prefixes]
        )
        self._shorter = np.array(
            [self._piece_ending(piece[1:]) for piece in model.pieces]
        )
        self._shorter[self._lengths == 1] = NO_PIECE
        self._step = lru_cache(1 << 16)(self._state_and_pieces)

    def segment(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character, or ``NO_PIECE``.

        ``offsets`` delimits the strings in ``characters``.
        """
        piece_ids = np.full(len(characters), NO_PIECE, np.int32)
        lengths = np.diff(offsets)
        long_idx, short_idx = np.split(
            np.argsort(-lengths), [np.count_nonzero(lengths > MAX_LANE_LENGTH)]
        )
        for ends, pieces in self._search_lanes(
            characters, offsets[short_idx], lengths[short_idx]
        ):
            piece_ids[ends - 1] = pieces
        for start, stop in zip(
            offsets[long_idx].tolist(), offsets[long_idx + 1].tolist(), strict=True
        ):
            for end, piece in self._search_one(characters[start:stop].data):
                piece_ids[start + end - 1] = piece
        return piece_ids

    def _search_one(self, characters: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the end offset and id of each piece of one string as soon as it is final."""
        window = [(0.0, self.unknown, 0)]
        base = 0
        state = 0
        next_check = 0
        for position, character in enumerate(characters, start=1):
            state, candidates = self._step(state, character)
            best = (-math.inf,)
            for score, piece, length in candidates:
                prev_score, prev_piece, _ = window[-length]
                if self._follows is not None:
                    best = (0.0, piece, length)
                    if self._follows.one(prev_piece, piece):
                        break
                elif prev_score + score > best[0]:
                    best = (prev_score + score, piece, length)
            window.append(best)
            if position < min(next_check, len(characters)):
                continue
            lookback = self._depths[state] if position < len(characters) else 0
            heads = set(range(len(window) - 1 - lookback, len(window)))
            while len(heads) > 1:
                heads.remove(last_head := max(heads))
                heads.add(last_head - window[last_head][2])
            row = converged_row = heads.pop()
            while row:
                yield base + row, window[row][1]
                row -= window[row][2]
            window = window[converged_row:]
            base = base + converged_row
            next_check = position + max(self._max_length, len(window))

    def _search_lanes(
        self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a vectorized ``_search_one`` over strings sorted by descending length."""
        states, committed = np.zeros((2, len(starts)), np.int64)
        window = _LatticeWindow(
            0, np.zeros((1, len(starts))), np.full((1, len(starts)), self.unknown)
        )
        position = 0
        while num_lanes := np.count_nonzero(lengths > position):
            lengths = lengths[:num_lanes]
            states = states[:num_lanes]
            committed = committed[:num_lanes]
            window.trim(committed.min(), num_lanes)
            # Back off convergence checks while paths stay separate, to keep the runtime linear.
            steps = min(
                max(self._max_length, position - window.base), lengths[0] - position
            )
            window.extend(steps)
            for _ in range(steps):
                num_active = np.count_nonzero(lengths > position)
                states[:num_active] = self._advance(
                    states[:num_active], characters[starts[:num_active] + position]
                )
                position += 1
                self._relax(window, position - window.base, states[:num_active])
            lookback = np.where(lengths > position, self._depths[states], 0)
            frontier = np.minimum(lengths, position)
            for boundary, lanes, pieces in self._converged(
                window, frontier, lookback, committed.copy()
            ):
                yield starts[lanes] + boundary, pieces
                committed[lanes] = np.maximum(committed[lanes], boundary)

    def _relax(self, window: _LatticeWindow, row: int, states: np.ndarray) -> None:
        """Select the best piece ending at boundary ``row``, breaking ties by longest piece."""
        lanes = np.arange(len(states))
        pieces = self._longest[states]
        best_scores = window.scores[row]
        best_pieces = window.last_pieces[row]
        while len(lanes):
            predecessors = (row - self._lengths[pieces]) * len(best_scores) + lanes
            if self._follows is None:
                scores = window.scores.take(predecessors) + self._scores[pieces]
                is_better = scores > best_scores[lanes]
                best_scores[lanes[is_better]] = scores[is_better]
                is_pending = self._shorter[pieces] != NO_PIECE
            else:
                is_better = (
                    self._follows(window.last_pieces.take(predecessors), pieces) == 1
                )
                is_better |= self._shorter[pieces] == NO_PIECE
                is_pending = ~is_better
            best_pieces[lanes[is_better]] = pieces[is_better]
            lanes = lanes[is_pending]
            pieces = self._shorter[pieces[is_pending]]

    def _converged(
        self,
        window: _LatticeWindow,
        frontier: np.ndarray,
        lookback: np.ndarray,
        committed: np.ndarray,
    ):
        """Backtrack survivor paths, yielding each boundary with its converged lanes and pieces."""
        boundaries = window.base + np.arange(len(window.scores))[:, None]
        on_path = (boundaries <= frontier) & (boundaries >= frontier - lookback)
        path_counts = lookback + 1
        for row in range(len(on_path) - 1, 0, -1):
            lanes = np.flatnonzero(on_path[row] & (committed < window.base + row))
            pieces = window.last_pieces[row][lanes]
            is_converged = path_counts[lanes] == 1
            yield window.base + row, lanes[is_converged], pieces[is_converged]
            predecessors = (row - self._lengths[pieces]) * len(path_counts) + lanes
            path_counts[lanes] -= on_path.take(predecessors)
            on_path.put(predecessors, True)

    def _state_and_pieces(self, state: int, character: int) -> tuple[int, list[tuple]]:
        """Return the next state and the score, id and length of each piece ending there."""
        state = self._next_state(state, character)
        candidates = []
        piece = self._longest[state]
        while piece != NO_PIECE:
            candidates.append(
                (float(self._scores[piece]), int(piece), int(self._lengths[piece]))
            )
            piece = self._shorter[piece]
        return state, candidates

    def _next_state(self, state: int, character: int) -> int:
        text = self._prefixes[state] + chr(character)
        while text not in self._states:
            text = text[1:]
        return self._states[text]

    def _piece_ending(self, text: str) -> int:
        while text and text not in self._ids:
            text = text[1:]
        return self._ids.get(text, self.unknown)


class _BpePairValidator:
    """Checks whether two pieces can be adjacent in a valid BPE encoding."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._scores = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.text_ids().items()
        }
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def keep_apart(self, left: int, right: int) -> bool:
        """Return whether both pieces are complete before any cross-boundary merge applies."""
        right_history = self._history(right)
        if right_history[-1][0] != self._model.pieces[right]:
            return False
        if self._model.kinds[left] == UNKNOWN:
            return True
        left_history, i, j = self._history(left), 0, 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            cross_score = self._scores.get(last + first, -math.inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of ``piece``."""
        if piece not in self._histories:
            symbols = list(self._model.pieces[piece])
            history = []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                history.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                merge_idx = scores.index(best_score)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            self._histories[piece] = history
        return self._histories[piece]


class _PairCache:
    """Applies a function of two 21-bit integers element-wise, memoized in a fixed-size cache."""

    BITS, MASK, SLOT_BITS = 21, (1 << 21) - 1, 20

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self.one = lru_cache(1 << 16)(function)
        self._slots = np.full(1 << self.SLOT_BITS, -1, np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << self.BITS | right
        slots = (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - self.SLOT_BITS).view(
            np.int64
        )
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries >> self.BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values = [
                self._function(key >> self.BITS, key & self.MASK)
                for key in new_keys.tolist()
            ]
            entries[misses] = self._slots[slots[misses]] = (
                new_keys << self.BITS | values
            )[inverse]
        return entries & self.MASK
