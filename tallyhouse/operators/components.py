"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each step connects nodes to the minimum node in a neighbourhood, and the edge count never grows.
Even a long chain converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``component_size`` for each ``node`` of the edges ``a``-``b``.

    A component's id is its minimum node. A self-loop adds the node without connecting it.
    """
    labels = component_labels(edges)
    sizes = labels.groupBy("component_id").agg(count("*").alias("component_size"))
    return join_lookup(labels, sizes, ["component_id"]).select(
        "node", "component_id", "component_size"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return the same labels as ``connected_components``, without the component sizes."""
    oriented = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("peer")
    )
    distinct_edges = materialize(oriented.distinct(), "links")
    current_edges = distinct_edges.filter(col("node") != col("peer"))
    stale_dfs = []
    while not _is_star_forest(current_edges):
        large_star_edges = materialize(_large_star(current_edges), "links")
        current_edges = materialize(_small_star(large_star_edges), "links")
        release(large_star_edges, *stale_dfs)
        stale_dfs = [current_edges]
    nodes = distinct_edges.select(explode(array("node", "peer")).alias("node"))
    return (
        current_edges.unionByName(nodes.withColumn("peer", col("node")))
        .groupBy("node")
        .agg(F.min("peer").alias("component_id"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood."""
    min_peers = edges.groupBy(col("node").alias("_end")).agg(
        F.min("peer").alias("_next")
    )
    joined = join_lookup(
        edges, min_peers.withColumnRenamed("_end", "peer"), ["peer"], "left"
    )
    return joined.select("node", coalesce("_next", "peer").alias("peer"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_peers = edges.groupBy("node").agg(F.min("peer").alias("_smallest"))
    source = when(col("peer") == col("_smallest"), col("node")).otherwise(col("peer"))
    joined = join_lookup(edges, min_peers, ["node"])
    return joined.select(
        source.alias("node"), col("_smallest").alias("peer")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1, so points at its root."""
    endpoints = edges.select(posexplode(array("node", "peer")).alias("_side", "_end"))
    degrees = endpoints.groupBy("_end").agg(
        bool_or(col("_side") == 0).alias("_links_down"), count("*").alias("_links")
    )
    return degrees.filter(col("_links_down") & (col("_links") > 1)).isEmpty()
