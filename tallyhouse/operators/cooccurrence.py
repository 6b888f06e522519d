"""Co-occurrence graphs, in which members of the same group are connected.

The input is memberships: one row per group and member, both non-null. A group of n members
implies n(n-1)/2 edges, so only ``generate_member_pairs``, which returns them, enumerates them.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.bitmasks import single_bit_mask
from tallyhouse.operators.joins import find_hot_keys, join_lookup, join_salted
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Number of iterations in one query plan before its lineage is truncated.
ITERATIONS_PER_PLAN = 5
# Approximate number of a group's members per window partition when assigning bit positions.
BIT_ASSIGNMENT_SLICE_SIZE = 4_096


def generate_member_pairs(
    memberships: DataFrame, group_col: str, member_col: str, tile_size: int = 512
) -> DataFrame:
    """Return each pair in a group once, as the structs ``left`` (larger member) and ``right``.

    A group larger than ``tile_size`` is hashed into slices of about that size. Each pair of
    slices has its own join key, which distributes the group's self-join across all tasks.
    """
    slice_counts = memberships.groupBy(group_col).agg(
        ceil(count("*") / tile_size).alias("_slices")
    )
    sliced = join_lookup(memberships, slice_counts, [group_col])
    slice_id = pmod(xxhash64(member_col), "_slices")
    all_slice_ids = explode(sequence(lit(0), col("_slices") - 1))
    join_keys = [group_col, "_left_slice", "_right_slice"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = sliced.select(
            group_col,
            slice_id.alias(f"_{side}_slice"),
            all_slice_ids.alias(f"_{other_side}_slice"),
            struct(*memberships.drop(group_col).columns).alias(side),
        )
        # An explicit count stops AQE from coalescing partitions with small input but large output.
        return replicated.repartition(
            get_shuffle_partitions(memberships.sparkSession), *join_keys
        )

    pairs = build_join_side("left", "right").join(
        build_join_side("right", "left").hint("merge"), join_keys
    )
    return pairs.filter(col("left")[member_col] > col("right")[member_col]).select(
        group_col, "left", "right"
    )


def build_spanning_edges(
    memberships: DataFrame, group_cols: list[str], member_col: str
) -> DataFrame:
    """Return edges ``a``-``b`` from each member to its group's minimum, preserving connectivity."""
    min_members = memberships.groupBy(*group_cols).agg(F.min(member_col).alias("b"))
    return join_lookup(memberships, min_members, group_cols).select(
        col(member_col).alias("a"), "b"
    )


def compute_centrality(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the degree (``num_links``) and PageRank ``score`` of each non-isolated member.

    An edge's weight is the number of groups its members share. Both ids must be integers.
    """
    df = memberships.select(
        col(group_col).alias("group"), col(member_col).alias("member")
    )
    group_sizes = (
        df.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    linked = materialize(join_lookup(df, group_sizes, ["group"]), "memberships")
    members = materialize(
        linked.groupBy("member").agg(
            count("*").alias("num_groups"),
            F.sum(col("size") - 1).alias("weight"),
            F.max(struct("size", "group")).alias("largest"),
        ),
        "members",
    )
    degrees, scores = run_concurrently(
        memberships.sparkSession,
        partial(_compute_degrees, linked, members),
        partial(_page_rank, linked, members, iterations, damping),
    )
    return degrees.join(scores, "member").withColumnRenamed("member", member_col)


def _page_rank(
    linked: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Propagate scores from members to groups and back, in time linear in the memberships.

    A member contributes ``score / weight`` to each of its groups and receives each group's sum.
    That includes its own contribution, which a private group with a negative multiplier cancels.
    """
    group_keys = ["group", "private"]
    shared_edges = linked.select("member", "group").withColumns(
        {"private": lit(False), "returned": lit(1)}
    )
    private_edges = members.select(
        "member",
        col("member").alias("group"),
        lit(True).alias("private"),
        (-col("num_groups")).alias("returned"),
        "weight",
    )
    edges = materialize(
        shared_edges.unionByName(private_edges, allowMissingColumns=True), "stakes"
    )
    hot_members = find_hot_keys(edges, ["member"])
    hot_groups = find_hot_keys(edges, group_keys)
    uniform_score = 1 / max(members.count(), 1)

    scores = members.select("member", lit(uniform_score).alias("score"), "weight")
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        contributions = scores.select(
            "member", (col("score") / col("weight")).alias("part")
        )
        group_totals = (
            join_salted(
                edges.select("member", *group_keys),
                contributions,
                ["member"],
                hot_members,
            )
            .groupBy(*group_keys)
            .agg(F.sum("part").alias("total"))
        )
        incoming_score = F.sum(col("total") * col("returned"))
        scores = (
            join_salted(edges, group_totals, group_keys, hot_groups)
            .groupBy("member")
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
                F.max("weight").alias("weight"),
            )
        )
    return scores.select("member", "score")


def _compute_degrees(linked: DataFrame, members: DataFrame) -> DataFrame:
    """Count each member's distinct neighbours exactly.

    A member's largest group is counted from its size, to avoid expanding huge groups into pairs.
    Its other groups add the neighbours outside that group, using bitmaps of 64 members per word.
    """
    bit_positions = materialize(_assign_bit_positions(members), "seats")
    indexed = join_lookup(linked.select("member", "group"), bit_positions, ["member"])
    group_bitmaps = indexed.groupBy("group", "word").agg(bit_or("bit").alias("bits"))
    group_bitmaps = materialize(group_bitmaps, "rosters")
    other_groups = indexed.filter(col("group") != col("largest")).select(
        "member", "largest", "group"
    )
    neighbour_bitmaps = (
        join_lookup(other_groups, group_bitmaps, ["group"], hot_keys_in=linked)
        .groupBy("member", "largest", "word")
        .agg(bit_or("bits").alias("met"))
    )
    largest_bitmaps = group_bitmaps.withColumnRenamed("group", "largest")
    extra_bits = col("met").bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
    extra_degrees = neighbour_bitmaps.join(
        largest_bitmaps, ["largest", "word"], "left"
    ).select("member", bit_count(extra_bits).alias("links"))
    base_degrees = members.select("member", (col("largest.size") - 1).alias("links"))
    return (
        base_degrees.unionByName(extra_degrees)
        .groupBy("member")
        .agg(F.sum("links").alias("num_links"))
    )


def _assign_bit_positions(members: DataFrame) -> DataFrame:
    """Assign each member a ``bit`` in a bitmap ``word``, clustered by its ``largest`` group.

    Members with the same largest group tend to co-occur in other groups too, so a group spans few
    words regardless of the id distribution. Each word is identified by its first member's id.
    """
    slice_id = pmod(
        xxhash64("member"), ceil(col("largest.size") / BIT_ASSIGNMENT_SLICE_SIZE)
    )
    sliced = members.select(
        "member", col("largest.group").alias("largest"), slice_id.alias("slice")
    )
    window = Window.partitionBy("largest", "slice").orderBy("member")
    numbered = sliced.withColumn("seat", (row_number().over(window) - 1) % 64)
    word_id = F.max(when(col("seat") == 0, col("member"))).over(window)
    return numbered.select(
        "member",
        "largest",
        word_id.alias("word"),
        single_bit_mask(col("seat")).alias("bit"),
    )
