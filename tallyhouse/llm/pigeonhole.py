"""An exact Hamming-distance self-join of 64-bit fingerprints.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018). Split the bits into m
partitions and assign each a threshold of -1 or more. If the thresholds sum to d - m + 1, any two
fingerprints within Hamming distance d are within the threshold on at least one partition.

Correlated bits are grouped into the same partition, which concentrates skew where a low threshold
can avoid it. Thresholds are then chosen per fingerprint by dynamic programming over estimated
candidate counts. Every index cell within those thresholds is probed and its candidates verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import slice_by_size, ranges
from tallyhouse.llm.corpus import sum_vectors
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

BITS = 64
# Candidate counts are estimated from exact histograms over this many bits, assumed independent.
HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
# Number of probes generated, or candidates verified, per chunk.
CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class TileLimits:
    """Approximate upper limits on the indexed fingerprints and probes in one tile."""

    indexed: int = 4_096
    probes: int = 65_536


def find_spanning_edges(
    nodes: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile: TileLimits = TileLimits(),
) -> DataFrame:
    """Return edges ``a``-``b`` with the same components as all pairs within ``max_distance``.

    ``nodes`` must be a materialized table of distinct ``fingerprint`` values. ``num_partitions``
    is the number of bit partitions and defaults to the cheapest estimate. Lowering it produces
    more probes and fewer candidates without changing the connected components.
    Cells are hashed into slots, and each skewed slot is split into a grid of tiles. Each tile
    returns a spanning forest, so a dense cluster is never expanded into all its pairs.
    """
    if max_distance < 0 or num_partitions not in (None, *range(2, BITS + 1)):
        raise ValueError("give 2 to 64 partitions and a distance that is not negative")
    num_nodes = nodes.count()
    num_partitions = num_partitions or choose_partition_count(num_nodes, max_distance)
    index = _Index.fit(nodes, num_nodes, max_distance, num_partitions)
    num_slots = max(
        4 * get_shuffle_partitions(nodes.sparkSession),
        2 * num_nodes * num_partitions // tile.indexed,
        2 * num_nodes * index.usual_probes() // tile.probes,
    )
    entries = nodes.mapInArrow(
        index.entries, "cell long, fingerprint long, is_probe boolean"
    )
    entries = entries.withColumn("slot", pmod(xxhash64("cell"), lit(num_slots)))
    grid_sizes = entries.groupBy("slot").agg(
        ceil(count_if(~col("is_probe")) / tile.indexed).alias("rows"),
        ceil(count_if("is_probe") / tile.probes).alias("columns"),
    )
    skewed_slots = materialize(
        grid_sizes.filter("rows > 1 or columns > 1"), "crowded-slots"
    )

    def explode_grid_axis(size_col: str, is_salted: Column) -> Column:
        axis_size = greatest(col(size_col), lit(1))
        salt = array(pmod(xxhash64("fingerprint", "cell"), axis_size))
        return explode(when(is_salted, salt).otherwise(sequence(lit(0), axis_size - 1)))

    def process_tile(table: pa.Table) -> pa.Table:
        return _find_tile_edges(table, max_distance)

    tiled = (
        join_lookup(entries, skewed_slots, ["slot"], "left")
        .withColumn("row", explode_grid_axis("rows", ~col("is_probe")))
        .withColumn("column", explode_grid_axis("columns", col("is_probe")))
        .withColumn("tile", xxhash64("slot", "row", "column"))
        .select("tile", "cell", "fingerprint", "is_probe")
    )
    return tiled.groupBy("tile").applyInArrow(process_tile, "a long, b long")


def choose_partition_count(num_nodes: int, max_distance: int) -> int:
    """Return the cheapest bit partition count for ``num_nodes`` uniformly distributed fingerprints.

    With a fixed count, the candidates per probe would grow linearly with the corpus.
    """

    def estimate_cost(num_partitions: int) -> float:
        widths = [(BITS + i) // num_partitions for i in range(num_partitions)]
        cost_per_probe = PROBE_COST + num_nodes / np.exp2(widths)
        search_cost = _min_threshold_cost(
            _count_probes(widths, max_distance) * cost_per_probe[:, None]
        )
        return PROBE_COST * num_partitions + search_cost

    return min(range(2, min(max_distance + 2, BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_nodes: int, num_partitions: int
) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    ``cooccurrence[i, j]`` counts the fingerprints, out of ``num_nodes``, that have both bits set.
    """
    frequencies = cooccurrence / max(num_nodes, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(num_partitions, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that satisfy the pigeonhole principle.

    ``costs[p, f, u]`` is the cost of threshold u - 1 on partition p for fingerprint f. The
    units u must sum to the last index, which is the maximum distance plus one. The result is
    indexed by partition and fingerprint.
    """
    budget = costs.shape[2] - 1
    rows = np.arange(costs.shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, spent::-1] + cost[:, : spent + 1]
            for spent in range(budget + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining, units = np.full(len(rows), budget), []
    for choice in reversed(choices):
        units.append(choice[rows, remaining])
        remaining = remaining - units[-1]
    return np.array([remaining, *reversed(units)]) - 1


def _min_threshold_cost(costs: np.ndarray) -> float:
    """Return the minimum total cost, given one fingerprint's costs by partition and unit."""
    units = allocate_thresholds(costs[:, None, :]) + 1
    return np.take_along_axis(costs, units, axis=1).sum()


def _count_probes(widths: list[int], max_distance: int) -> np.ndarray:
    """Count the cells within each threshold, starting at -1, for each partition width."""
    cells_by_distance = [
        [0, *(math.comb(width, d) for d in range(max_distance + 1))] for width in widths
    ]
    return np.cumsum(cells_by_distance, axis=1, dtype=np.float64)


@dataclass(frozen=True)
class _Index:
    """Bit partitions and their histograms. This fixed-size state is all that tasks need."""

    size: int
    max_distance: int
    groups: list[list[int]]
    histograms: np.ndarray

    @staticmethod
    def fit(
        nodes: DataFrame, num_nodes: int, max_distance: int, num_partitions: int
    ) -> "_Index":
        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = _to_bit_matrix(batch).astype(np.float64)
            return (bits.T @ bits).astype(np.int64).ravel()

        cooccurrence = sum_vectors(nodes, count_bit_pairs, BITS * BITS).reshape(
            BITS, BITS
        )
        groups = group_correlated_bits(cooccurrence, num_nodes, num_partitions)
        shape = (
            num_partitions,
            math.ceil(len(groups[-1]) / HISTOGRAM_BITS),
            1 << HISTOGRAM_BITS,
        )

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            digits = (
                _extract_digit(key, n)
                for key in _keys(batch, groups)
                for n in range(shape[1])
            )
            return np.concatenate(
                [np.bincount(digit, minlength=shape[2]) for digit in digits]
            )

        histograms = sum_vectors(nodes, count_values, math.prod(shape)).reshape(shape)
        return _Index(num_nodes, max_distance, groups, histograms / max(num_nodes, 1))

    def usual_probes(self) -> int:
        """Return the probe count for a fingerprint with no expected candidates."""
        return int(_min_threshold_cost(self._probes()))

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entries (one per partition) and probe entries."""
        distributions = self._shares_by_distance()
        for batch in batches:
            keys = _keys(batch, self.groups)
            candidates = np.array(
                [self._candidates(*pair) for pair in zip(keys, distributions)]
            )
            thresholds = allocate_thresholds(
                candidates + PROBE_COST * self._probes()[:, None, :]
            )
            for partition, group in enumerate(self.groups):
                cells = keys[partition] | partition << 32
                yield _build_entry_batch(batch, np.arange(len(batch)), cells, False)
                for distance in range(min(thresholds[partition].max(), len(group)) + 1):
                    powers = [1 << bit for bit in range(len(group))]
                    masks = np.array(
                        [sum(flips) for flips in combinations(powers, distance)]
                    )
                    probe_rows = np.flatnonzero(thresholds[partition] >= distance)
                    for chunk in slice_by_size(
                        np.full(len(probe_rows), len(masks)), CHUNK_SIZE
                    ):
                        probe_cells = (cells[probe_rows[chunk], None] ^ masks).ravel()
                        yield _build_entry_batch(
                            batch,
                            probe_rows[chunk].repeat(len(masks)),
                            probe_cells,
                            True,
                        )

    def _probes(self) -> np.ndarray:
        return _count_probes([len(group) for group in self.groups], self.max_distance)

    def _shares_by_distance(self) -> np.ndarray:
        """Return the fraction of fingerprints at each exact distance, per histogram and value."""
        distributions = np.zeros((*self.histograms.shape, self.max_distance + 1))
        distributions[..., 0] = self.histograms
        values = np.arange(1 << HISTOGRAM_BITS)
        for bit in range(HISTOGRAM_BITS):
            distributions[..., 1:] += distributions[:, :, values ^ 1 << bit, :-1]
        return distributions

    def _candidates(self, key: np.ndarray, distributions: np.ndarray) -> np.ndarray:
        """Estimate the candidates for a partition's keys at each threshold, starting at -1."""
        pmf = distributions[0][_extract_digit(key, 0)]
        for i in range(1, len(distributions)):
            digit_pmf, distances = distributions[i][_extract_digit(key, i)], range(
                self.max_distance + 1
            )
            convolution_terms = (
                pmf[:, d::-1] * digit_pmf[:, : d + 1] for d in distances
            )
            pmf = np.column_stack([terms.sum(axis=1) for terms in convolution_terms])
        return self.size * np.pad(pmf.cumsum(axis=1), ((0, 0), (1, 0)))


def _find_tile_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Verify a tile's candidate pairs and link each node to the smallest node in its component.

    A matching pair is found from both sides, so probes are only compared with greater fingerprints.
    """
    cells = tile["cell"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    probes = np.flatnonzero(is_probe)
    indexed = np.flatnonzero(~is_probe)
    sort_keys = cells * len(nodes) + node_ids
    indexed = indexed[np.argsort(sort_keys[indexed])]
    starts = np.searchsorted(sort_keys[indexed], sort_keys[probes], side="right")
    counts = np.searchsorted(cells[indexed], cells[probes], side="right") - starts
    for chunk in slice_by_size(counts, CHUNK_SIZE):
        left = probes[chunk].repeat(counts[chunk])
        right = indexed[ranges(starts[chunk], counts[chunk])]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _merge_components(
            roots, node_ids[left[is_match]], node_ids[right[is_match]]
        )
    is_non_root = nodes != nodes[roots]
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges and return the smallest node in each node's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    fingerprint_bytes = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
    return np.unpackbits(fingerprint_bytes, axis=1, bitorder="little")


def _keys(batch: pa.RecordBatch, groups: list[list[int]]) -> list[np.ndarray]:
    """Pack each fingerprint's bits into one integer key per partition."""
    bits = _to_bit_matrix(batch)
    return [bits[:, group] @ (1 << np.arange(len(group))) for group in groups]


def _extract_digit(key: np.ndarray, position: int) -> np.ndarray:
    return (key >> position * HISTOGRAM_BITS) & ((1 << HISTOGRAM_BITS) - 1)


def _build_entry_batch(
    batch: pa.RecordBatch, rows: np.ndarray, cells: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    columns = [cells, batch["fingerprint"].take(rows), np.full(len(rows), is_probe)]
    return pa.record_batch(columns, ["cell", "fingerprint", "is_probe"])
