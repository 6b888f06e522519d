"""Count greedy WordPiece tokens in linear time without materializing them.

Implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (EMNLP 2021): a vocabulary
trie with failure links that indicate where matching resumes after a mismatch. Each node stores
only the number of failure pops rather than the tokens themselves.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import lengths_to_offsets, split_words, iter_text_blocks
from tallyhouse.llm.corpus import doc_id, sanitized_text
from tallyhouse.llm.piece_model import PieceModel

WORD_START, INSIDE_WORD, DEAD_END = 0, 1, -1


class WordPieceCounter:
    """Token counter for a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._links = [DEAD_END] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([WORD_START, INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = INSIDE_WORD, 1
                    continue
                link = self._links[parent]
                pops = self._pops[parent]
                while link != DEAD_END and character not in self._edges[link]:
                    link, pops = self._links[link], pops + self._pops[link]
                if link != DEAD_END:
                    self._links[node], self._pops[node] = (
                        self._edges[link][character],
                        pops,
                    )

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "WordPieceCounter":
        """Build a counter from a WordPiece vocabulary, such as the lines of a ``vocab.txt``."""
        pieces = list(pieces)
        return cls(
            pieces,
            (piece[len(prefix) :] for piece in pieces if piece.startswith(prefix)),
        )

    @classmethod
    def from_sentence_pieces(cls, model: PieceModel) -> "WordPieceCounter":
        """Build a counter from a SentencePiece vocabulary, where a leading space starts a word.

        A standalone space is also a piece, so any single-character piece can start a word.
        """
        pieces = model.text_ids()
        initial_pieces = (
            p.removeprefix(" ") for p in pieces if p[0] == " " or len(p) == 1
        )
        return cls(initial_pieces, (p for p in pieces if p[0] != " "))

    def count(self, word: str) -> int:
        """Return the longest-match-first token count for ``word``, or 0 if tokenization fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, total = WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, total = links[node], total + pops[node]
                if node == DEAD_END:
                    return 0
            node = edges[node][character]
        while node > INSIDE_WORD:
            node, total = links[node], total + pops[node]
        return total if node == INSIDE_WORD else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row in one pass.

    Words are split on ASCII whitespace and have no length limit. A word that can't be tokenized
    counts as one unknown token. Null or empty text has zero counts. Null IDs and duplicate rows
    are preserved, and empty input returns an empty result.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, n_words = split_words(block["text"])
            encoded = words.dictionary_encode()
            counts = np.fromiter(
                map(counter.count, encoded.dictionary.to_numpy(False)), np.int64
            )
            n_pieces = counts[encoded.indices.to_numpy()]
            offsets = lengths_to_offsets(n_words)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": n_words,
                    "n_tokens": np.diff(
                        lengths_to_offsets(np.maximum(n_pieces, 1))[offsets]
                    ),
                    "n_unknown": np.diff(lengths_to_offsets(n_pieces == 0)[offsets]),
                }
            )

    return docs.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        count_batches, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )
