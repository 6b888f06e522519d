"""Per-user active dates and hit counts, updated from hits that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    lit,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.arrays import extend
from tallyhouse.jobs.hits import count_daily_hits
from tallyhouse.operators.joins import merge_by_key
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sources.warehouse import Buckets, TableSpec
from tallyhouse.streaming.run import StreamRun

USER_ACTIVITY = TableSpec(
    "user_activity",
    """user_id bigint, first_active_date date, last_active_date date, dates_active array<date>,
    num_hits bigint, last_delivery string""",
    key=("user_id",),
    buckets=Buckets(("user_id",)),
)


def keep_current(
    hits: DataFrame, target: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Merge each micro-batch of ``hits`` into ``target``."""
    merge_batch = partial(merge_delivery, target)
    return run.for_each_delivery(hits.select("user_id", "event_time"), merge_batch)


def merge_delivery(target: VersionedTable, hits: DataFrame, delivery: str) -> None:
    """Upsert the users in ``hits`` without rewriting any others.

    Each row records the delivery ID of its last update, so replaying a micro-batch is idempotent.
    """
    batch_activity = (
        count_daily_hits(hits, "user_id", "hits")
        .groupBy("user_id")
        .agg(
            collect_list("event_date").alias("dates_active"),
            F.sum("hits").alias("num_hits"),
        )
    )
    old, new = col("previous"), col("current")
    added_hits = when(old["last_delivery"].eqNullSafe(delivery), 0).otherwise(
        new["num_hits"]
    )
    dates = sort_array(array_distinct(extend(old["dates_active"], new["dates_active"])))

    def merge_activity(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_by_key(stored_df, updates_df, ["user_id"], null_keys=False).select(
            "user_id",
            array_min(dates).alias("first_active_date"),
            array_max(dates).alias("last_active_date"),
            dates.alias("dates_active"),
            (zeroifnull(old["num_hits"]) + added_hits).alias("num_hits"),
            lit(delivery).alias("last_delivery"),
        )

    target.merge(batch_activity, merge_activity)
