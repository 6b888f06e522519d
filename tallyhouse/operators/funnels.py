"""Funnel analysis: same-day conversion from one step to another.

Checking for a later hit only requires the latest timestamp, so hits are compared with daily
aggregates instead of being self-joined. Hits have ``user_id``, ``event_time`` and ``url`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date, when

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.joins import find_hot_keys_from_counts, join_salted
from tallyhouse.session import small_tasks
from tallyhouse.sources.scratch import materialize

_USER_DAY = ("user_id", "_day")


def compute_page_conversion(
    hits: DataFrame, goal_url: str, include_exits: bool = False
) -> DataFrame:
    """Return ``num_hits`` per URL and the fraction followed by ``goal_url`` later the same day.

    Duplicate hits count once. Exit hits (a user's last of the day) cannot convert and are counted
    only with ``include_exits``. The task count scales with the input to keep task size bounded.
    """
    with small_tasks(hits.sparkSession, hits.count()) as tasks:
        # Materialize here, since an action outside this block would size its tasks by bytes again.
        return materialize(
            _compute_page_conversion(hits, goal_url, include_exits, tasks), "pages"
        )


def summarize_user_journeys(hits: DataFrame, step_url: str, goal_url: str) -> DataFrame:
    """Return each user's ``first_referrer`` and ``reached_step`` and ``reached_goal`` flags.

    The goal counts only if it occurs strictly after the step on the same day. Timestamp ties for
    the first hit are broken by referrer in ascending order, nulls last.
    """
    sort_key = struct(
        "event_time", col("referrer").isNull().alias("_direct"), "referrer"
    )
    user_days_df = (
        _filter_identified_hits(hits)
        .groupBy(*_USER_DAY)
        .agg(
            F.min(sort_key).alias("_arrival"),
            F.min(_event_time_for_url(step_url)).alias("_first_step"),
            F.max(_event_time_for_url(goal_url)).alias("_last_goal"),
        )
    )
    return user_days_df.groupBy("user_id").agg(
        F.min("_arrival")["referrer"].alias("first_referrer"),
        (count("_first_step") > 0).alias("reached_step"),
        (count_if(col("_first_step") < col("_last_goal")) > 0).alias("reached_goal"),
    )


def _compute_page_conversion(
    hits: DataFrame, goal_url: str, include_exits: bool, tasks: int
) -> DataFrame:
    event_time = col("event_time")
    steps_df = _filter_identified_hits(hits).select(*_USER_DAY, event_time, "url")
    user_days_df = steps_df.groupBy(*_USER_DAY).agg(
        F.max(event_time).alias("_last_hit"),
        F.max(_event_time_for_url(goal_url)).alias("_last_goal"),
        count("*").alias("_rows"),
    )
    user_days_df = materialize(user_days_df, "day-ends")
    hot_keys_df = find_hot_keys_from_counts(user_days_df, _USER_DAY, tasks)
    joined_df = join_salted(steps_df, user_days_df, _USER_DAY, hot_keys_df, tasks=tasks)
    if not include_exits:
        joined_df = joined_df.filter(event_time < col("_last_hit"))
    joined_df = joined_df.select(
        *steps_df.columns, (event_time < col("_last_goal")).alias("_converts")
    )
    if hot_keys_df is not None:
        # Salting can spread duplicate hits across partitions, so co-locate them to deduplicate.
        joined_df = joined_df.repartition(tasks, *steps_df.columns)
    return (
        joined_df.distinct()
        .groupBy("url")
        .agg(
            count("*").alias("num_hits"),
            (count_if("_converts") / count("*")).alias("conversion_rate"),
        )
    )


def _filter_identified_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(all_not_null("user_id", "event_time")).withColumn(
        "_day", to_date("event_time")
    )


def _event_time_for_url(url: str) -> Column:
    return when(col("url") == url, col("event_time"))
