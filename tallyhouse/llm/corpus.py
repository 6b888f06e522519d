"""Corpus table schemas and Spark helpers shared by several operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, shiftright

from tallyhouse.session import get_shuffle_partitions

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus ``table`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_as_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def sum_vectors(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of ``df`` and sum its length-``size`` integer vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(count_fn, batches), np.zeros(size, np.int64))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"position": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "position long, value long")
    vector = np.zeros(size, np.int64)
    for position, value in partial_sums.groupBy("position").sum("value").collect():
        vector[position] = value
    return vector


def with_cumulative_offsets(
    df: DataFrame, group_col: str, order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``offset``, the sum of ``weight`` over preceding rows with the same ``group_col``.

    ``group_col`` must be non-null and ``order_cols`` must start with a 64-bit hash. The hash's
    leading bits split each group into even range buckets that are summed separately, so no task
    has to hold a whole group.
    """
    bucket_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    hash_range = shiftright(order_cols[0], 64 - bucket_bits).alias("_range")

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    buckets = df.groupBy(group_col, hash_range)
    base_offsets = buckets.agg(F.sum(weight).alias("_sum")).select(
        group_col,
        "_range",
        sum_preceding(
            col("_sum"), Window.partitionBy(group_col).orderBy("_range")
        ).alias("_base"),
    )
    local_offset = sum_preceding(
        weight, Window.partitionBy(group_col, "_range").orderBy(*order_cols)
    )
    joined = df.select("*", hash_range).join(base_offsets, [group_col, "_range"])
    return joined.withColumn("offset", col("_base") + local_offset).drop(
        "_range", "_base"
    )
