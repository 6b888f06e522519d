"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

A node covering k shards is split along its widest dimension at the byte-weighted median (for odd
k, at the nearest shard boundary). Each shard therefore covers one range per dimension, so a reader
filtering on one language or source only needs to scan a few shards.

All nodes in a level are split together. Exact medians are computed by iteratively refining
histograms over a narrow table of coordinates, so building the tree does not shuffle documents.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    crc32,
    floor,
    from_json,
    get,
    length,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    timestamp_diff,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallyhouse.llm.corpus import doc_id, text_as_bytes, with_cumulative_offsets
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize, release

# A position along a dimension is the scaled coordinate followed by tie-breaker bits.
COORDINATE_BITS, TIE_BITS = 20, 42
POSITION_UPPER_BOUND = 1 << (COORDINATE_BITS + TIE_BITS)
BIN_BITS = 12
# Duplicate texts stay in the same shard unless they exceed this fraction of the shard size.
MAX_UNSPLIT_GROUP_FRACTION = 0.02


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    Specify either ``target_bytes`` per shard or the number of ``shards``. A row's size is the
    UTF-8 length of its text plus a separator. Its slot is its index within the shard; slots are
    contiguous from 0 and assigned in pseudorandom order.

    Numeric and temporal ``dimensions`` are split by value. Other types are split by hash, which
    keeps equal values together. Nulls sort first. Duplicate texts use the coordinates of one copy
    and share a shard unless a split falls inside a large group. Null text is treated as empty.
    Rows with null IDs and duplicate rows each get their own slot. A text larger than a shard is
    not split and can leave other shards empty. Empty input returns an empty result.
    """
    assignments = _place(docs, dimensions, target_bytes, shards)
    numbered = with_cumulative_offsets(assignments, "shard", ["draw", "doc_id"], lit(1))
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", col("offset").alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> None:
    """Write rows as ``document`` structs to the new directory ``path``, partitioned by ``shard``.

    Reading a shard's Parquet files in filename order gives the slot order of ``assign_shards``.
    """
    assignments = _place(docs, dimensions, target_bytes, shards)
    shard_lookup = assignments.groupBy("draw").agg(F.min("shard").alias("shard"))
    row_hash = xxhash64(doc_id(), xxhash64(text_as_bytes())).alias("draw")
    rows = docs.select(struct("*").alias("document"), row_hash).join(
        shard_lookup, "draw"
    )
    ordered = rows.repartitionByRange("shard", "draw").sortWithinPartitions(
        "shard", "draw"
    )
    ordered.drop("draw").write.partitionBy("shard").parquet(path)


class _KDTree(NamedTuple):
    """The split axis and threshold of each internal node, in breadth-first order."""

    axes: tuple[int, ...]
    cuts: tuple[int, ...]

    def leaf(self) -> Column:
        """Return the left-to-right index of the leaf containing a row's ``positions``."""

        def descend(node: Column, _: Column) -> Column:
            position = col("positions")[_lookup_by_node(self.axes, node).cast("int")]
            return (
                2 * node + 1 + (position > _lookup_by_node(self.cuts, node)).cast("int")
            )

        levels = array_repeat(lit(0), len(self.cuts).bit_length())
        return aggregate(levels, lit(0), descend) - len(self.cuts)


def _place(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None,
    shards: int | None,
) -> DataFrame:
    """Build the k-d tree and assign each row a ``shard`` and a hash sort key (``draw``)."""
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError("give dimensions, and exactly one of target_bytes and shards")
    doc_stats = docs.select(
        doc_id(),
        (length(text_as_bytes()).cast("long") + 1).alias("size"),
        crc32(text_as_bytes()).alias("text_crc32"),
        xxhash64(text_as_bytes()).alias("text_hash"),
        array(*(_to_coordinate(docs, name) for name in dimensions)).alias("point"),
    )
    doc_stats = materialize(doc_stats, "sizes")
    axes = range(len(dimensions))
    bound_exprs = (agg(col("point")[axis]) for axis in axes for agg in (F.min, F.max))
    total, *bounds = (
        value or 0 for value in doc_stats.agg(F.sum("size"), *bound_exprs).first()
    )
    shard_counts = [shards or max(math.ceil(total / target_bytes), 1)]
    points = _with_positions(
        doc_stats, bounds, MAX_UNSPLIT_GROUP_FRACTION * total / shard_counts[0]
    )
    points = materialize(points, "points")
    release(doc_stats)

    tree = _KDTree((), ())
    while max(shard_counts) > 1:
        split_axes, cuts = _split_level(
            points.withColumn("node", tree.leaf()), shard_counts, axes
        )
        tree = _KDTree((*tree.axes, *split_axes), (*tree.cuts, *cuts))
        shard_counts = [
            half for count in shard_counts for half in (count - count // 2, count // 2)
        ]
    shard_offsets = list(accumulate(shard_counts, initial=0))
    shard = _lookup_by_node(shard_offsets, tree.leaf()).cast("int").alias("shard")
    row_hash = xxhash64("doc_id", "text_hash").alias("draw")
    return points.select("doc_id", "size", "text_crc32", shard, row_hash)


def _to_coordinate(docs: DataFrame, column_name: str) -> Column:
    dtype = docs.schema[column_name].dataType
    value = docs[column_name]
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return timestamp_diff("second", lit("1970-01-01").cast(dtype), value).cast(
            "double"
        )
    if isinstance(dtype, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), xxhash64(value.cast("string"))).cast("double")


def _with_positions(
    doc_stats: DataFrame, bounds: list[float], max_group_bytes: float
) -> DataFrame:
    """Add the ``positions`` of each row's text: one integer per dimension, on a common scale."""
    groups = doc_stats.groupBy("text_hash").agg(
        F.min("point").alias("group_point"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("n"),
    )
    rows = join_lookup(doc_stats, groups.filter("n > 1"), ["text_hash"], "left")
    point = coalesce("group_point", "point")
    salt = shiftrightunsigned(xxhash64("doc_id"), 64 - TIE_BITS // 2)
    tie_breaker = shiftrightunsigned("text_hash", 64 - TIE_BITS).bitwiseXOR(
        when(col("bytes") > max_group_bytes, salt).otherwise(0)
    )

    def encode_position(axis: int, low: float, high: float) -> Column:
        scaled = (coalesce(point[axis], lit(low)) / 2 - low / 2) / (
            high / 2 - low / 2 or 1
        )
        return (
            shiftleft(floor(scaled * (2**COORDINATE_BITS - 1)), TIE_BITS) + tie_breaker
        )

    positions = map(encode_position, range(len(bounds)), bounds[::2], bounds[1::2])
    return rows.select(
        *doc_stats.drop("point").columns, array(*positions).alias("positions")
    )


def _split_level(
    points: DataFrame, shard_counts: list[int], axes: range
) -> tuple[list[int], list[int]]:
    """Return the widest axis and the split threshold for each ``node`` in a level.

    ``shard_counts`` holds the number of shards each node must be split into.
    """
    extents = points.groupBy("node").agg(
        F.sum("size"),
        *(
            array(*(agg(col("positions")[axis]) for axis in axes))
            for agg in (F.min, F.max)
        ),
    )
    split_axes, searches = [0] * len(shard_counts), {}
    for node, size, lows, highs in extents.collect():
        if shard_counts[node] > 1:
            widths = [
                (high >> TIE_BITS) - (low >> TIE_BITS) for low, high in zip(lows, highs)
            ]
            axis = split_axes[node] = widths.index(max(widths))
            right_bytes = size * (shard_counts[node] // 2) // shard_counts[node]
            searches[node] = lows[axis], highs[axis], size - right_bytes
    projected = points.withColumn(
        "position", col("positions")[_lookup_by_node(split_axes).cast("int")]
    )
    return split_axes, _find_weighted_medians(projected, searches, len(shard_counts))


def _find_weighted_medians(
    points: DataFrame, searches: dict[int, tuple[int, int, int]], n_nodes: int
) -> list[int]:
    """Return the inclusive upper bound on ``position`` for each node's left child.

    Each search holds the minimum and maximum candidate positions and the number of bytes in that
    range that belong to the left child. Each pass narrows the range to one histogram bin.
    """
    cuts = [POSITION_UPPER_BOUND] * n_nodes
    while searches:
        states = (searches.get(node, (0, -1, 0)) for node in range(n_nodes))
        lows, highs, targets = zip(*states, strict=True)
        shifts = [
            max((b - a).bit_length() - BIN_BITS, 0)
            for a, b in zip(lows, highs, strict=True)
        ]
        offset = col("position") - _lookup_by_node(lows)
        bins = (
            points.filter(
                col("position").between(_lookup_by_node(lows), _lookup_by_node(highs))
            )
            .groupBy(
                "node",
                call_function(
                    "shiftright", offset, _lookup_by_node(shifts).cast("int")
                ),
            )
            .agg(F.min("position"), F.max("position"), F.sum("size"))
            .toDF("node", "bin", "low", "high", "size")
        )
        prior_bytes = F.sum("size").over(
            Window.partitionBy("node").orderBy("bin")
        ) - col("size")
        median_bins = bins.withColumn(
            "goal", _lookup_by_node(targets) - prior_bytes
        ).filter("goal between 1 and size")
        searches = {}
        for node, _, low, high, size, target in median_bins.collect():
            if low < high:
                searches[node] = low, high, target
            else:
                cuts[node] = low if 2 * target >= size else low - 1
    return cuts


def _lookup_by_node(values: Sequence[int], node: Column | str = "node") -> Column:
    """Return the element of ``values`` at the row's ``node`` index."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), node)
