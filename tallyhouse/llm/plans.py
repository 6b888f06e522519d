"""Preconfigured queries that run the corpus operators on a data directory's ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, lit, sha2, size

from tallyhouse.llm import (
    exact_dedup,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    suffix_dedup,
)
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.mixing import DataMixture, round_robin_weights
from tallyhouse.llm.piece_model import read_model
from tallyhouse.llm.token_counts import WordPieceCounter, count_tokens

NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def build_training_mixture() -> DataMixture:
    """Build a mixture 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1."""
    return DataMixture(round_robin_weights([5, 2, 1]), budget=1.5, max_repeats=2)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return sentence_pieces.encode(read_corpus(spark, data_dir), read_model())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Returns each document's removal statistics and a hash of its remaining text.
    """
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        read_corpus(spark, data_dir), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its component at Hamming distance <= 4."""
    near_duplicates = simhash.find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return near_duplicates.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on weak labels from the same corpus."""
    docs = read_corpus(spark, data_dir)
    return quality.classify(docs, quality.QualityModel.fit(docs))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by greedy WordPiece matching with the default vocabulary."""
    counter = WordPieceCounter.from_sentence_pieces(read_model())
    return count_tokens(read_corpus(spark, data_dir), counter)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the row to keep from that group."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and target shards in the training mixture."""
    return build_training_mixture().plan(read_corpus(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, partitioned by language, source and length.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would
    rebuild the partitioning tree.
    """
    assignments = sharding.assign_shards(
        read_corpus(spark, data_dir), SHARD_DIMENSIONS, shards=NUM_SHARDS
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
