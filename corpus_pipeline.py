"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage reads the previous stage's output. Results are materialized as Parquet in the shared
checkpoint directory, so losing an executor recomputes at most part of one stage.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_dedup, quality, sentence_pieces, simhash
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.piece_model import read_model
from tallyhouse.llm.plans import build_training_mixture
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import materialize, release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the weak-label quality classifier on ``docs`` and drop the documents it rejects."""
    return quality.drop_low_quality(docs, quality.QualityModel.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's target proportion."""
    return build_training_mixture().apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, validated by round-trip decoding."""
    return sentence_pieces.encode(docs, read_model())


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, free_shuffles=True)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the pipeline."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit set"
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    options = parser.parse_args(argv)
    spark = build_session("tallyhouse-corpus", options.master)
    run(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
