"""Find and remove near-duplicate documents using SimHash fingerprints.

Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of ``shingle_words``
space-joined words is hashed with XXH64, and a fingerprint bit is set if more than half of the
hashes have it set. Shorter texts form a single shingle. Texts with no words, including nulls, have
fingerprint zero and are matched like any other. Long texts are never truncated.

Fingerprints are deduplicated before the search (see ``pigeonhole``), which has no false negatives.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, struct, xxhash64

from tallyhouse.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    split_words,
    iter_text_blocks,
)
from tallyhouse.llm.corpus import doc_id, text_as_bytes
from tallyhouse.llm.pigeonhole import find_spanning_edges
from tallyhouse.operators.components import component_labels
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` as a long, and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its smallest ``doc_id``, or null if all its IDs are null. Rows with
    null or duplicate IDs are matched normally. Empty input returns an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance, partitions)
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Keep one row with the smallest ID from each ``find_near_duplicates`` component."""
    members = _assign_components(docs, shingle_words, max_distance, partitions)
    min_id_rows = members.filter(col("doc_id").eqNullSafe(col("component_id")))
    keep_keys = min_id_rows.groupBy("component").agg(
        F.min(_row_key(col("version"))).alias("key")
    )
    join_key = _row_key(xxhash64(text_as_bytes())).alias("key")
    rows = docs.select(struct("*").alias("row"), join_key).join(keep_keys, "key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")


def _row_key(text_hash: Column) -> Column:
    """Build a row key from the ID and text hash, since IDs can be null or duplicated."""
    return concat_ws(":", doc_id(), text_hash)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, partitions: int | None
) -> DataFrame:
    """Return each row's fingerprint, its ``component`` and the smallest ID in that component."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            fingerprints = pa.array(_compute_fingerprints(block["text"], shingle_words))
            yield block.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = docs.select(
        doc_id(),
        xxhash64(text_as_bytes()).alias("version"),
        text_as_bytes().cast("string").alias("text"),
    )
    rows = texts.mapInArrow(
        fingerprint_batches, "doc_id long, version long, fingerprint long"
    )
    rows = materialize(rows, "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, partitions
    )
    labels = component_labels(edges).toDF("fingerprint", "component")
    labeled = distinct.join(labels, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    labeled = materialize(labeled, "components")
    component_ids = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(
        labeled.drop("first_id"), component_ids, ["component"]
    )
    return join_lookup(rows, component_lookup, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, n_words = split_words(pc.ascii_lower(texts))
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    data, starts = flatten_bytes(pc.binary_join_element_wise(words, empty, space))
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    text_idx = lengths_to_parent_indices(n_shingles)
    word_idx = ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    slices = map(
        slice,
        starts[word_idx].tolist(),
        (starts[word_idx + widths[text_idx]] - 1).tolist(),
    )
    shingles = map(data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(word_idx)
    )

    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(256 * text_idx + octets, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_bits
        for octets in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
