"""Prefix-free parsing and suffix array construction.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Triggers are
content-defined windows selected by a rolling hash. A phrase extends to the end of the next trigger,
so no phrase suffix containing its trigger is a prefix of another. Each text suffix is such a phrase
suffix followed by a parse suffix. Text suffixes are sorted by the phrase suffix's rank among the
dictionary suffixes, then by the parse suffix's rank.

Two design choices let tasks sort their corpus partitions independently. First, a window is a
trigger when its minimum rolling hash is its first or last. Every substring of ``depth`` bytes then
contains a complete trigger, so equal substrings share their first trigger. Second, parse suffixes
are ranked by only the first ``depth`` bytes of their text, so each phrase can store its sort key.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import (
    to_binary_array,
    hash_columns,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    mark_run_starts,
)

NGRAM_SIZE = 5
HASH_BASE = np.uint32(0x9E3779B1)
MIN_DEPTH, MAX_DEPTH = 10, 4096


class Phrases(NamedTuple):
    """Phrase occurrences, by text index (``owner``) and closing trigger offset (``position``).

    ``lead`` is the number of phrase bytes before the trigger, and ``tail`` is the number of bytes
    stored from the start of the trigger. An occurrence represents every substring of ``depth``
    bytes in that range.
    """

    owner: np.ndarray
    position: np.ndarray
    lead: np.ndarray
    tail: np.ndarray

    def take(self, indexer: np.ndarray) -> "Phrases":
        return Phrases(*(column[indexer] for column in self))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses text and sorts its suffixes to find equal substrings of ``depth`` bytes."""

    depth: int

    @property
    def window(self) -> int:
        """The trigger length in bytes."""
        return (self.depth + NGRAM_SIZE + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum distance from any byte to the start of the next trigger."""
        return self.window - NGRAM_SIZE - 1

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse the texts delimited by ``offsets``, each at least ``depth`` bytes, into phrases."""
        position = self._triggers(data)
        text_indices = lengths_to_parent_indices(
            np.diff(np.searchsorted(position, offsets))
        )
        lead = np.minimum(
            np.diff(position, prepend=-1) - 1, position - offsets[text_indices]
        )
        tail = np.minimum(offsets[text_indices + 1] - position, self.depth)
        return Phrases(text_indices, position, lead, tail).take(
            lead + tail >= self.depth
        )

    def single_strings(self, phrases: Phrases) -> Phrases:
        """Explode ``phrases`` into one occurrence per substring of ``depth`` bytes."""
        indices, lead = self._strings(phrases.lead, phrases.tail)
        return phrases.take(indices)._replace(lead=lead, tail=self.depth - lead)

    def contexts(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Build one row per occurrence: its trigger-aligned bytes, then its lead and tail."""
        padded = np.pad(data, (self.reach, self.depth))
        rows = sliding_window_view(padded, self.reach + self.depth)[phrases.position]
        extents = np.column_stack([phrases.lead, phrases.tail]).astype("<i2")
        columns = np.arange(-self.reach, self.depth, dtype=np.int16)
        rows *= (columns >= -extents[:, :1]) & (columns < extents[:, 1:])
        return np.hstack([rows, extents.view(np.uint8)])

    def suffix_order(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the suffix array of the substrings in ``contexts``.

        Returns each suffix's row, its distance before the trigger, and whether its first ``depth``
        bytes differ from those of the previous suffix.
        """
        leads, tails = decode_extents(contexts)
        rows, distances = self._strings(leads, tails)
        phrase_rank = self._dictionary_ranks(contexts, leads, rows, distances)
        parse_suffixes = contexts[:, self.reach : self.reach + self.depth]
        order = np.argsort(
            phrase_rank * len(contexts) + _dense_rank_rows(parse_suffixes)[rows]
        )
        rows, distances = rows[order], distances[order]

        is_run_start = mark_run_starts(phrase_rank[order])
        tied = np.flatnonzero(~is_run_start)
        mismatches = parse_suffixes[rows[tied]] != parse_suffixes[rows[tied - 1]]
        is_run_start[tied] = mismatches.any(axis=1) & (
            mismatches.argmax(axis=1) < self.depth - distances[tied]
        )
        return rows, distances, is_run_start

    def _dictionary_ranks(
        self,
        contexts: np.ndarray,
        leads: np.ndarray,
        rows: np.ndarray,
        distances: np.ndarray,
    ) -> np.ndarray:
        """Rank the suffixes of the distinct phrases and look up the rank for each substring."""
        width = self.reach + self.window
        phrase_ids, unique_rows = factorize_rows(
            np.hstack([contexts[:, :width], contexts[:, -4:-2]])
        )
        dictionary = np.pad(contexts[unique_rows, :width], ((0, 0), (0, self.reach)))
        counts = leads[unique_rows] + 1
        windows = sliding_window_view(dictionary, width, axis=1)
        ranks = _dense_rank_rows(
            windows[lengths_to_parent_indices(counts), self.reach - ranges(0, counts)]
        )
        return ranks[lengths_to_offsets(counts)[phrase_ids[rows]] + distances]

    def _strings(
        self, leads: np.ndarray, tails: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``depth``-byte substring's occurrence index and distance to its trigger."""
        counts = leads + tails - self.depth + 1
        return lengths_to_parent_indices(counts), ranges(self.depth - tails, counts)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(data) - NGRAM_SIZE + 1, np.uint32)
        for shift in range(NGRAM_SIZE):
            hashes += data[shift : shift + len(hashes)]
            hashes *= HASH_BASE
        num_ngrams = self.window - NGRAM_SIZE + 1
        rolling_min = hashes
        covered = 1
        while covered < num_ngrams:
            step = min(covered, num_ngrams - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        first = hashes[: len(rolling_min)]
        last = hashes[num_ngrams - 1 :]
        return np.flatnonzero((first == rolling_min) | (last == rolling_min))


def decode_extents(contexts: np.ndarray) -> np.ndarray:
    """Decode the lead and tail lengths stored by ``PrefixFreeParser.contexts``."""
    return np.ascontiguousarray(contexts[:, -4:]).view("<i2").astype(np.int64).T


def hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each offset in ``starts``. ``width`` must be at least 8."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    shifts = (*range(0, width - 8, 8), width - 8)
    return hash_columns(*(words[starts + shift] for shift in shifts)).view(np.int64)


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a byte matrix, returning each row's code and one row index per code."""
    encoded = rows_as_binary(matrix).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_rows = np.zeros(len(encoded.dictionary), np.int64)
    unique_rows[codes] = np.arange(len(matrix))
    return codes, unique_rows


def rows_as_binary(matrix: np.ndarray):
    """Convert the rows of a byte matrix to an Arrow binary array."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _dense_rank_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the dense rank of each row of a byte matrix in lexicographic order."""
    strings = np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()
    return np.unique(strings, return_inverse=True)[1]
