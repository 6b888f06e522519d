"""Tests for skewed joins, deduplication and grouping operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, create_map, lit, spark_partition_id

from tallyhouse.operators.dedup import deduplicate_by_max, deduplicate_by_min
from tallyhouse.operators.grouping import aggregate_levels, filter_to_max
from tallyhouse.operators.joins import (
    find_hot_keys,
    join_lookup,
    join_salted,
    merge_by_key,
)
from tallyhouse.session import session_settings
from tests.support import FORCE_SALTED_JOIN_SETTINGS, assert_rows, get_physical_plan


@pytest.fixture
def skewed(frame):
    return frame(
        "k bigint, v int",
        [(1, n) for n in range(600)] + [(2, 0), (3, 0), (None, 0)] * 7,
    )


@pytest.fixture
def lookup(frame):
    return frame(
        "k bigint, name string", [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, as_if_large, how):
    salted_df = join_lookup(skewed, lookup, ["k"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows(salted_df, skewed.join(lookup, "k", how))


def test_hot_key_is_distributed_across_partitions(spark, skewed, lookup, as_if_large):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(skewed, lookup, ["k"])
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(skewed, lookup, ["k"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10b"}):
        assert "Broadcast" not in get_physical_plan(join_lookup(skewed, lookup, ["k"]))


def test_salted_join_rejects_full_outer_join(skewed, lookup, as_if_large):
    hot_keys_df = find_hot_keys(skewed, ["k"])
    with pytest.raises(ValueError, match="full join"):
        join_salted(skewed, lookup, ["k"], hot_keys_df, "full")


@pytest.mark.parametrize("key_type", ["int", "double", "decimal(38,0)", "string"])
def test_broadcast_and_salted_joins_support_mixed_key_types_and_maps(
    spark, skewed, lookup, key_type
):
    left_df = skewed.withColumn("tags", array(create_map(lit("v"), "v")))
    right_df = lookup.withColumn("k", col("k").cast(key_type))
    broadcast_df = join_lookup(left_df, right_df, ["k"], "left")
    expected = broadcast_df.collect()
    with session_settings(spark, FORCE_SALTED_JOIN_SETTINGS):
        salted_df = join_lookup(left_df, right_df, ["k"], "left")
        assert "_salt" in get_physical_plan(salted_df)
        assert salted_df.dtypes == broadcast_df.dtypes
        assert_rows(salted_df, expected)


def test_salting_does_not_limit_number_of_hot_keys(spark, as_if_large):
    df = spark.range(12_000).withColumn("k", col("id") % 1_200)
    names_df = spark.range(1_200).select(
        col("id").alias("k"), F.hex("id").alias("name")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        assert find_hot_keys(df, ["k"]).filter("_salts > 1").count() == 1_200
        assert_rows(join_lookup(df, names_df, ["k"]), df.join(names_df, "k"))


def test_merge_by_key_is_null_safe(frame):
    previous_df = frame("k int, v int", [(None, 1), (1, 2)])
    current_df = frame("k int, v int", [(None, 3), (2, 4)])
    merged_df = merge_by_key(previous_df, current_df, ["k"])
    expected = [(None, 1, 3), (1, 2, None), (2, None, 4)]
    assert_rows(merged_df.select("k", "previous.v", "current.v"), expected)


def test_dedup_keeps_whole_rows_and_orders_nulls_first(frame):
    df = frame(
        "note string, k int, score int",
        [("z", 1, None), ("a", 1, 5), ("b", 1, 5), ("c", None, 1), (None, None, 2)],
    )
    deduped_df = deduplicate_by_max(df, ["k"], by=["score"])
    assert_rows(deduped_df, [("b", 1, 5), (None, None, 2)])
    assert_rows(deduplicate_by_max(deduped_df, ["k"], by=["score"]), deduped_df)
    assert_rows(
        deduplicate_by_min(df, ["k"], by=["score"]), [("z", 1, None), ("c", None, 1)]
    )


def test_filter_to_max_keeps_all_ties(frame):
    totals_df = frame(
        "g string, n int", [("a", 2), ("a", 2), ("a", 1), (None, 1), ("b", 2)]
    )
    assert_rows(filter_to_max(totals_df, "n"), [("a", 2), ("a", 2), ("b", 2)])
    assert_rows(
        filter_to_max(totals_df, "n", within=["g"]),
        [("a", 2), ("a", 2), (None, 1), ("b", 2)],
    )


def test_level_names_distinguish_rolled_up_columns_from_null_values(frame):
    df = frame("a int, b int", [(1, None), (1, 2)])
    totals_df = aggregate_levels(
        df, {"both": ["a", "b"], "a": ["a"]}, count("*").alias("n")
    )
    assert_rows(totals_df, [("both", 1, None, 1), ("both", 1, 2, 1), ("a", 1, None, 2)])
