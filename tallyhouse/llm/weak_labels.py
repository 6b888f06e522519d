"""Heuristic labelling functions for text quality, and a label model that combines their votes.

The heuristics follow the document filters of Rae et al., "Scaling Language Models" (2021), and
assume whitespace-delimited words. They overlap on purpose: each kind of low-quality text triggers
several, and their accuracies are estimated from their agreement (Dawid and Skene, 1979).
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    decode_code_points,
    hash_columns,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    mark_run_starts,
    split_words,
)

ABSTAIN, GOOD, BAD = range(3)
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL = range(5)
PROSE_PUNCTUATION = ".,;:'\"()-’‘“”«»–—"


class WordStats:
    """Word statistics for a batch of texts. Word feature arrays have one entry per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.counts = split_words(texts)
        encoded = words.dictionary_encode()
        self.codes, self.owner = encoded.indices.to_numpy(), lengths_to_parent_indices(
            self.counts
        )
        self._characters, self._offsets = decode_code_points(encoded.dictionary)
        self._kinds = _classify_characters(self._characters)
        self.lengths = np.diff(self._offsets)
        bin_indices = 5 * lengths_to_parent_indices(self.lengths) + self._kinds
        class_counts = np.bincount(
            bin_indices, minlength=5 * len(self.lengths)
        ).reshape(-1, 5)
        self.lower, self.upper, _, _, self.symbols = class_counts.T
        self.letters = self.lower + self.upper

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of a word feature for each text, or 0 if it has no words."""
        totals = np.diff(
            lengths_to_offsets(values[self.codes])[lengths_to_offsets(self.counts)]
        )
        return totals / np.maximum(self.counts, 1)

    def ratio(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Return the ratio of two word features' sums for each text, or 0 if both are zero."""
        return self.mean(numerator) / np.maximum(self.mean(denominator), 1e-9)

    @cached_property
    def stutter(self) -> np.ndarray:
        """The fraction of words in each text that repeat the previous word."""
        return self._share(self.owner[~mark_run_starts(self.codes, self.owner)])

    def repeated(self, n: int) -> np.ndarray:
        """Return the fraction of words in each text that start an n-gram seen earlier in it."""
        num_ngrams = max(len(self.codes) - n + 1, 0)
        hashes = hash_columns(
            *(self.codes[shift : shift + num_ngrams] for shift in range(n))
        )
        keys = self.owner[:num_ngrams] << 42 | (hashes >> 22).view(np.int64)
        keys = np.sort(keys[self.owner[:num_ngrams] == self.owner[n - 1 :]])
        return self._share(keys[~mark_run_starts(keys)] >> 42)

    def spellings(self) -> np.ndarray:
        """Hash each distinct word."""
        char_hashes = hash_columns(self._characters, ranges(0, self.lengths))
        return np.add.reduceat(char_hashes, self._offsets[:-1])

    def shapes(self) -> np.ndarray:
        """Hash each distinct word's shape: first and last character class, casing and symbols."""
        first = self._kinds[self._offsets[:-1]]
        last = self._kinds[self._offsets[1:] - 1]
        capped_counts = (
            np.minimum(self.lower, 1),
            np.minimum(self.upper, 2),
            np.minimum(self.symbols, 3),
        )
        return hash_columns(first, last, *capped_counts)

    def _share(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.counts)) / np.maximum(
            self.counts, 1
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good where ``signal`` is at most ``good``, and bad where it is at least ``bad``.

    Abstains between the thresholds, and on texts with too few words for reliable ratios.
    """

    name: str
    signal: Callable[[WordStats], np.ndarray]
    good: float
    bad: float
    min_words: int = 12

    def vote(self, stats: WordStats) -> np.ndarray:
        signal = self.signal(stats)
        conditions = [
            stats.counts < self.min_words,
            signal >= self.bad,
            signal <= self.good,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbol characters", lambda w: w.ratio(w.symbols, w.lengths), 0.02, 0.07
    ),
    LabellingFunction("words with symbols", lambda w: w.mean(w.symbols > 0), 0.1, 0.3),
    LabellingFunction(
        "words without letters", lambda w: w.mean(w.letters == 0), 0.2, 0.35
    ),
    LabellingFunction(
        "capital letters", lambda w: w.ratio(w.upper, w.letters), 0.15, 0.5
    ),
    LabellingFunction(
        "words in capitals", lambda w: w.mean((w.upper > 1) & (w.lower == 0)), 0.1, 0.4
    ),
    LabellingFunction(
        "unusual word length", lambda w: abs(w.mean(w.lengths) - 5.5), 1.5, 3.0
    ),
    LabellingFunction("stuttered words", lambda w: w.stutter, 0.1, 0.3),
    LabellingFunction("repeated word pairs", lambda w: w.repeated(2), 0.3, 0.6),
    LabellingFunction("repeated passages", lambda w: w.repeated(5), 0.15, 0.5),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labelling function's accuracy per class.

    Assumes votes are conditionally independent given the true label, and abstentions are
    uninformative.
    """

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @staticmethod
    def fit(
        votes: np.ndarray, counts: np.ndarray, prior_weight: float = 20.0
    ) -> "LabelModel":
        """Run expectation-maximisation on the rows of ``votes``, weighted by ``counts``.

        The prior has a pseudo-count of ``prior_weight`` texts. It prevents label switching, and
        keeps a tiny or single-class corpus from being split into two classes.
        """
        prior = model = LabelModel(
            0.8, np.full(votes.shape[1], 0.99), np.full(votes.shape[1], 0.4)
        )

        def smooth_rate(successes, trials, prior_rate):
            return (successes + prior_weight * prior_rate) / (trials + prior_weight)

        has_vote = votes != ABSTAIN
        posterior = prior.posterior(votes)
        for _ in range(1_000):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = LabelModel(
                smooth_rate(good_counts.sum(), counts.sum(), prior.good_share),
                smooth_rate(
                    good_counts @ (votes == GOOD),
                    good_counts @ has_vote,
                    prior.right_on_good,
                ),
                smooth_rate(
                    bad_counts @ (votes == BAD),
                    bad_counts @ has_vote,
                    prior.right_on_bad,
                ),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of ``votes``."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_weights = np.log((1 - self.right_on_good) / self.right_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return logistic(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            + (votes == BAD) @ bad_weights
        )


def encode_vote_patterns(
    stats: WordStats, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Encode each text's votes as the digits of a base-3 integer."""
    return sum(labeller.vote(stats) * 3**i for i, labeller in enumerate(labellers))


def decode_vote_patterns(patterns: np.ndarray, num_labellers: int) -> np.ndarray:
    """Invert ``encode_vote_patterns``, returning one column per labelling function."""
    return patterns[:, None] // 3 ** np.arange(num_labellers) % 3


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _classify_characters(characters: np.ndarray) -> np.ndarray:
    counts = np.bincount(characters)
    char_classes = np.zeros(len(counts), np.int8)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))
        fallback = PUNCTUATION if chr(code_point) in PROSE_PUNCTUATION else SYMBOL
        char_class = {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], fallback)
        char_classes[code_point] = UPPER if category == "Lu" else char_class
    return char_classes[characters]
