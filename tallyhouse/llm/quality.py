"""A weakly supervised document quality classifier that needs no manual labels.

The first pass counts the vote patterns of the labelling functions in ``weak_labels`` over all
documents, and expectation-maximisation on those counts estimates each function's accuracy. The
posterior labels of a bounded sample then train a logistic regression on hashed words, word shapes
and repetition features. A final pass scores every text in full. No text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when, xxhash64

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    iter_text_blocks,
)
from tallyhouse.llm.corpus import doc_id, sum_vectors, sanitized_text
from tallyhouse.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    WordStats,
    logistic,
    encode_vote_patterns,
    decode_vote_patterns,
)

FEATURE_BITS = 18
MAX_LABELLERS = 12
# Features are normalised by word count. Adding this smoothing term to the count stops a few
# unusual words from dominating the score of a very short text.
PADDING_WORDS = 12
STEPS, BATCH_ROWS, LEARNING_RATE = 2_000, 32, 8.0
SAMPLE_SCHEMA = "draw long, pattern long, features array<int>, values array<float>"


@dataclass(frozen=True)
class QualityModel:
    """Estimated labelling function accuracies and one classifier weight per hash bucket."""

    label_model: LabelModel
    weights: np.ndarray

    @staticmethod
    def fit(
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        sample_documents: int = 20_000,
        sample_words: int = 4_000_000,
        seed: int = 0,
    ) -> "QualityModel":
        """Fit the label model on all ``docs`` and train the classifier on a sample.

        Sampling is hash-based, so it is deterministic. The sample has at most ``sample_documents``
        rows, and its rate is chosen so that the expected word count is at most ``sample_words``.
        """
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")
        num_patterns = 3 ** len(labellers)

        def count_patterns_and_words(batch: pa.RecordBatch) -> np.ndarray:
            totals = np.zeros(num_patterns + 1, np.int64)
            for block in iter_text_blocks([batch]):
                stats = WordStats(block["text"])
                np.add.at(totals, encode_vote_patterns(stats, labellers), 1)
                totals[-1] += stats.counts.sum()
            return totals

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                stats = WordStats(block["text"])
                columns = [
                    block["draw"],
                    encode_vote_patterns(stats, labellers),
                    *_extract_features(stats),
                ]
                yield pa.record_batch(
                    columns, ["draw", "pattern", "features", "values"]
                )

        texts = docs.select(xxhash64(lit(seed), doc_id(), "text"), sanitized_text())
        texts = texts.toDF("draw", "text")
        totals = sum_vectors(
            texts.select("text"), count_patterns_and_words, num_patterns + 1
        )
        counts, num_words = totals[:-1], totals[-1]
        observed_patterns = np.flatnonzero(counts)
        label_model = LabelModel.fit(
            decode_vote_patterns(observed_patterns, len(labellers)),
            counts[observed_patterns],
        )

        sample_rate = min(
            sample_documents / max(counts.sum(), 1), sample_words / max(num_words, 1)
        )
        sample = (
            texts.filter(col("draw") / 2.0**64 + 0.5 <= float(sample_rate))
            .mapInArrow(featurize_batches, SAMPLE_SCHEMA)
            .orderBy("draw")
            .limit(sample_documents)
            .toArrow()
        )
        labels = label_model.posterior(
            decode_vote_patterns(sample["pattern"].to_numpy(), len(labellers))
        )
        return QualityModel(label_model, _train_sgd(sample, labels, seed))

    def probability(self) -> Column:
        """Return a column with the predicted probability that ``text`` is high quality."""
        weights = self.weights

        def score(texts: pa.Array) -> pa.Array:
            margins = [np.zeros(0)]
            for block in iter_text_blocks([pa.record_batch({"text": texts})]):
                text_indices, features, values = _features(WordStats(block["text"]))
                margins.append(np.bincount(text_indices, weights[features] * values))
            return pa.array(logistic(np.concatenate(margins)))

        # Marked nondeterministic so the optimizer doesn't copy it into a filter and run it twice.
        return arrow_udf(score, "double").asNondeterministic()(sanitized_text())


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and a ``keep`` flag for each row.

    ``threshold`` is inclusive. Null, empty or blank text scores 0. Null ids and duplicate rows
    pass through, identical texts get the same score, and empty input produces empty output.
    """
    scored = docs.select(doc_id(), _quality_score(model).alias("quality_score"))
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``classify`` keeps, preserving all columns."""
    scored = docs.select(struct("*").alias("row"), _quality_score(model).alias("score"))
    return scored.filter(col("score") >= threshold).select("row.*")


def _quality_score(model: QualityModel) -> Column:
    return when(sanitized_text().rlike(r"\S"), model.probability()).otherwise(0.0)


def _features(stats: WordStats) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, bucket, value) arrays, with duplicates unsummed."""
    word_weight = 1 / (stats.counts + PADDING_WORDS)
    repetition_ratios = (stats.stutter, stats.repeated(3))
    dense_features = [
        np.ones(len(word_weight)),
        *(ratio * stats.counts * word_weight for ratio in repetition_ratios),
    ]
    hashed_features = (
        np.array([stats.spellings(), stats.shapes()]) >> 64 - FEATURE_BITS
    ).view(np.int64)
    text_indices = np.arange(len(word_weight))
    terms = [
        (text_indices, np.full(len(text_indices), bucket), values)
        for bucket, values in enumerate(dense_features)
    ]
    terms += [
        (stats.owner, buckets[stats.codes], word_weight[stats.owner])
        for buckets in hashed_features
    ]
    return tuple(map(np.concatenate, zip(*terms, strict=True)))


def _extract_features(stats: WordStats) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct hash buckets and their summed values."""
    text_indices, features, values = _features(stats)
    keys, inverse = np.unique(
        text_indices << FEATURE_BITS | features, return_inverse=True
    )
    offsets = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(stats.counts) + 1))
    buckets = (keys % (1 << FEATURE_BITS)).astype(np.int32)
    sums = np.bincount(inverse, values).astype(np.float32)
    return to_list_array(buckets, offsets), to_list_array(sums, offsets)


def _train_sgd(sample: pa.Table, labels: np.ndarray, seed: int) -> np.ndarray:
    """Minimise the cross-entropy with the soft ``labels`` by stochastic gradient descent."""
    weights = np.zeros(1 << FEATURE_BITS)
    if not len(sample):
        return weights
    features, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    lengths = pc.list_value_length(sample["features"]).to_numpy()
    starts = lengths_to_offsets(lengths)
    batches = np.random.default_rng(seed).integers(
        len(sample), size=(STEPS, BATCH_ROWS)
    )
    for step, rows in enumerate(batches):
        term_indices = ranges(starts[rows], lengths[rows])
        text_indices = lengths_to_parent_indices(lengths[rows])
        buckets = features[term_indices]
        batch_values = values[term_indices]
        errors = labels[rows] - logistic(
            np.bincount(text_indices, weights[buckets] * batch_values)
        )
        step_size = LEARNING_RATE * (1 - step / STEPS) / BATCH_ROWS
        np.add.at(weights, buckets, step_size * errors[text_indices] * batch_values)
    return weights
