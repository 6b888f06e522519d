"""Experiment treatments and post-exposure outcome metrics."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    pmod,
    to_date,
    when,
)

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.jobs.hits import with_event_date
from tallyhouse.operators.joins import join_lookup


def get_shown_tasks(
    treated_users: DataFrame, task_ids: Sequence[int], even_colors: Collection[str]
) -> DataFrame:
    """Return one row per user and shown ``task_id``: even IDs for ``even_colors``, else odd IDs."""
    parity = when(col("button_color").isin(*even_colors), 0).otherwise(1)
    tasks = lit(list(task_ids)).cast("array<int>")
    shown_tasks = F.filter(tasks, lambda task_id: pmod(task_id, 2) == parity)
    return treated_users.withColumn("task_id", explode(shown_tasks))


def compute_signup_outcomes(
    hits: DataFrame,
    exposure_url: str,
    signup_url: str,
    signup_days: int = 1,
    retention_days: tuple[int, int] = (7, 13),
) -> DataFrame:
    """Compute the ``signed_up`` and ``retained`` flags for each exposed user.

    A sign-up counts if it follows the first exposure by at most ``signup_days`` * 24 hours.
    This attribution window can't lie strictly within one date, so only each date's first and last
    sign-ups need checking. One row per user and date is therefore enough, which avoids a join.
    """

    def event_time_for(url: str) -> Column:
        return when(col("url") == url, col("event_time"))

    def is_in_window(signup_column: str) -> Column:
        window_end = col("exposed_at") + timedelta(days=signup_days)
        return (col(signup_column) > col("exposed_at")) & (
            col(signup_column) <= window_end
        )

    daily_activity = (
        with_event_date(hits, "user_id")
        .groupBy("user_id", "event_date")
        .agg(
            F.min(event_time_for(exposure_url)).alias("first_exposure"),
            F.min(event_time_for(signup_url)).alias("first_signup"),
            F.max(event_time_for(signup_url)).alias("last_signup"),
        )
        .withColumn(
            "exposed_at", F.min("first_exposure").over(Window.partitionBy("user_id"))
        )
    )
    in_retention_window = datediff("event_date", to_date("exposed_at")).between(
        *retention_days
    )
    return (
        daily_activity.filter(all_not_null("exposed_at"))
        .groupBy("user_id")
        .agg(
            (
                count_if(is_in_window("first_signup") | is_in_window("last_signup")) > 0
            ).alias("signed_up"),
            bool_or(in_retention_window).alias("retained"),
        )
    )


def compute_variant_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute the sign-up (leading) and retention (lagging) metrics per experiment cell.

    ``outcomes`` is the output of ``compute_signup_outcomes`` with a ``cell`` assigned to each user.
    """
    num_users = count("*")
    num_signups = count_if("signed_up")
    num_retained = count_if("retained")
    return outcomes.groupBy("cell").agg(
        num_users.alias("num_users"),
        num_signups.alias("signups"),
        (num_signups / num_users).alias("signup_rate"),
        num_retained.alias("retained_users"),
        (num_retained / num_users).alias("retention_rate"),
    )


def compute_revenue_outcomes(
    events: DataFrame, horizon: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Sum each exposed user's purchase ``revenue`` within ``horizon`` after their first view."""
    events = events.filter(all_not_null("user_id", "ts"))
    exposures = (
        events.filter(col("event_type") == "view")
        .groupBy("user_id")
        .agg(F.min("ts").alias("exposed_at"))
    )
    # Spark orders NaN above infinity, so this excludes both.
    is_finite = F.abs("value") < float("inf")
    purchases = events.filter((col("event_type") == "purchase") & is_finite)
    unique_purchases = purchases.distinct().select("user_id", "ts", "value")
    user_revenue = (
        join_lookup(unique_purchases, exposures, ["user_id"], hot_keys_in=purchases)
        .filter(
            (col("ts") > col("exposed_at")) & (col("ts") <= col("exposed_at") + horizon)
        )
        .groupBy("user_id")
        .agg(F.sum("value").alias("revenue"))
    )
    return exposures.join(user_revenue, "user_id", "left").select(
        "user_id", coalesce("revenue", lit(0.0)).alias("revenue")
    )
