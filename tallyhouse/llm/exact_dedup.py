"""Exact deduplication that avoids skew by keeping hot-key duplicates out of the shuffle.

Each task builds a Misra-Gries summary of its SHA-256 digests. The summaries are merged as in
Agarwal et al., "Mergeable Summaries" (PODS 2012), and their candidates are counted exactly. The
verified heavy hitters, at most ``counters`` of them, are broadcast with their ``keep_id``, so
their duplicates are resolved map-side. Every other digest accounts for at most 1/``counters`` of
the rows and goes through a regular shuffle.

Texts are duplicates when their bytes match, with null treated as empty. The row with the largest
``doc_id`` is kept; null IDs rank last. Only digests are compared, so text length doesn't matter.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    sha2,
    struct,
    unhex,
)

from tallyhouse.llm.corpus import doc_id, text_as_bytes
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, release

MIN_COUNTERS = 1024
COUNTERS_PER_TASK = 8


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Exactly one row per distinct text is kept, even if several share the largest ID. Empty input
    produces empty output. The default ``counters`` is large enough that no shuffled digest can
    overload a task.
    """
    digests = _materialize_digests(docs)
    joined = digests.join(broadcast(heavy_digests(digests, counters)), "digest", "left")
    digest_window = Window.partitionBy("digest").orderBy(desc("doc_id"))
    full_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = joined.filter(~_is_hot_key_duplicate()).withColumns(
        {
            "keep_id": F.max("doc_id").over(full_window),
            "group_size": coalesce("group_size", count("*").over(full_window)),
            "kept": F.row_number().over(digest_window) == 1,
        }
    )
    hot_key_duplicates = joined.filter(_is_hot_key_duplicate()).withColumn(
        "kept", lit(False)
    )
    return shuffled.unionByName(hot_key_duplicates).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    digests = _materialize_digests(docs)
    heavy_hitters = heavy_digests(digests, counters)
    release(digests)
    hashed = docs.select(struct("*").alias("row"), doc_id(), _text_digest())
    candidates = hashed.join(broadcast(heavy_hitters), "digest", "left").filter(
        ~_is_hot_key_duplicate()
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("doc_id"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def heavy_digests(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the ``digest``, ``keep_id`` and ``group_size`` of each heavy hitter.

    A heavy hitter is a duplicated digest found in more than 1/(counters + 1) of the rows.
    """
    counters = counters or max(
        MIN_COUNTERS, COUNTERS_PER_TASK * get_shuffle_partitions(digests.sparkSession)
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        )
        columns = pa.array(summary, pa.binary()), pa.array(summary.values(), pa.int64())
        yield pa.record_batch(list(columns), ["digest", "at_least"])

    summaries = digests.select("digest").mapInArrow(
        summarise, "digest binary, at_least long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("at_least").alias("at_least"))
    candidates = merged.orderBy(desc("at_least"), "digest").limit(counters)
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    threshold = max(digests.count() // (counters + 1), 1)
    return materialize(
        exact_counts.filter(col("group_size") > threshold), "heavy-digests"
    )


def misra_gries(batches: Iterable[list], counters: int) -> Counter:
    """Build a Misra-Gries frequency summary with at most ``counters`` entries.

    Each count is a lower bound that undercounts by at most 1/(counters + 1) of all items.
    """
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            decrement = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {item: n - decrement for item, n in summary.items() if n > decrement}
            )
    return summary


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select(doc_id(), _text_digest()), "digests")


def _text_digest() -> Column:
    return unhex(sha2(text_as_bytes(), 256)).alias("digest")


def _is_hot_key_duplicate() -> Column:
    """Check whether the row's digest is a heavy hitter and its ``doc_id`` is not ``keep_id``."""
    return col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(col("keep_id"))
