"""Reduced fact tables: a month of daily hit counts in one row per user or host."""

from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    lit,
    size,
    to_date,
    transform,
)

from tallyhouse.jobs.hits import ONE_DAY, count_daily_hits, with_event_date
from tallyhouse.operators.daily_arrays import DailyArrays, sum_leading_days
from tallyhouse.operators.periods import explode_periods
from tallyhouse.session import estimate_num_tasks
from tallyhouse.sources import folders
from tallyhouse.sources.catalog import overwrite_table
from tallyhouse.sources.warehouse import (
    Buckets,
    MissingPartitionError,
    Table,
    TableSpec,
    Warehouse,
)

SITE_HITS = "site_hits"
OPENING_DAY_COLUMNS = (
    "num_hits_first_day",
    "num_hits_second_day",
    "num_hits_third_day",
)

MONTHLY_USER_HITS = TableSpec(
    "monthly_user_site_hits",
    """user_id bigint, hit_array array<bigint>, month_start date, first_found_date date,
    date_partition date""",
    key=("user_id", "month_start", "date_partition"),
    partition_by=("date_partition",),
    buckets=Buckets(("user_id",)),
)
MONTHLY_USER_HITS_SUMMARY = TableSpec(
    "monthly_user_site_hits_agg",
    """month_start date, num_hits_first_day bigint, num_hits_second_day bigint,
    num_hits_third_day bigint""",
    key=("month_start",),
)
ARRAY_METRICS = TableSpec(
    "array_metrics",
    "user_id bigint, month_start date, metric_name string, metric_array array<double>",
    key=("user_id", "month_start", "metric_name"),
    partition_by=("month_start", "metric_name"),
    buckets=Buckets(("user_id",)),
)
HOST_ACTIVITY = TableSpec(
    "host_activity_reduced",
    "month date, host string, hit_array array<bigint>, unique_visitors array<bigint>",
    key=("month", "host"),
    partition_by=("month",),
    buckets=Buckets(("host",)),
)

USER_HIT_ARRAYS = DailyArrays(("user_id",), ("hit_array",), fill=None)
METRIC_ARRAYS = DailyArrays(("user_id",), ("metric_array",))
HOST_ARRAYS = DailyArrays(("host",), ("hit_array", "unique_visitors"), month="month")


@dataclass(frozen=True)
class InPlaceArrayLoader:
    """Updates monthly ``arrays`` in place in ``table``; ``labels`` are the subpartition values.

    A day that was never loaded would look like a day with no traffic, so the last loaded day is
    saved as a watermark after each write, and a merge that would skip a day is rejected.
    """

    table: Table
    arrays: DailyArrays
    labels: tuple[str, ...] = ()

    def seed(self, daily: DataFrame, last_day: date) -> None:
        """Backfill all months through ``last_day``."""
        partition_values = dict(
            zip(self.table.spec.partition_by[1:], map(lit, self.labels), strict=True)
        )
        self.table.backfill(
            daily.filter(col("event_date") <= last_day),
            lambda totals: self.arrays.backfill(totals, last_day).withColumns(
                partition_values
            ),
        )
        self._record(last_day)

    def merge(self, daily: DataFrame, day: date) -> None:
        """Merge the values for ``day``. An unseeded table must start on the first of a month."""
        partition = (day.replace(day=1), *self.labels)
        self.table.recover()
        partition_exists = self.table.has_partition(partition)
        saved_watermark = folders.read_text(self.table.spark, self._record_path)
        watermark = (
            date.fromisoformat(saved_watermark)
            if saved_watermark
            else partition[0] - ONE_DAY
        )
        if day > watermark + ONE_DAY:
            raise MissingPartitionError(
                f"{self.table.spec.name} lacks the day {watermark + ONE_DAY}"
            )
        if partition_exists:
            self.table.advance(
                partition, partition, lambda df: self.arrays.set_day(df, daily, day)
            )
        else:
            initial_arrays = self.arrays.set_day(self.table.no_rows(), daily, day)
            self.table.replace_partition(partition, initial_arrays)
        self._record(max(day, watermark))

    def _record(self, day: date) -> None:
        folders.write_text(self.table.spark, self._record_path, day.isoformat())

    @property
    def _record_path(self) -> str:
        name = quote(".".join((self.table.spec.name, *self.labels)), safe="")
        return f"{self.table.warehouse.root}/_loaded_through/{name}"


def build_user_hit_arrays(hits: DataFrame, last_day: date) -> DataFrame:
    """Build an array of daily hit counts per user and month, through ``last_day``.

    Inactive days are null. Each row also has the user's first active date in that month.
    """
    # Repartition by user first, or each daily row would be expanded to a full month of slots.
    num_partitions = estimate_num_tasks(hits.sparkSession, hits.count())
    daily = count_daily_hits(hits, "user_id", "hit_array").repartition(
        num_partitions, "user_id"
    )
    return _with_first_found_date(USER_HIT_ARRAYS.backfill(daily, last_day))


def seed_user_hits(warehouse: Warehouse, hits: DataFrame, day: date) -> None:
    """Write the month-to-date partition for ``day``."""
    month_hits = hits.filter(to_date("event_time") >= day.replace(day=1))
    warehouse.table(MONTHLY_USER_HITS).replace_partition(
        day, build_user_hit_arrays(month_hits, day)
    )


def advance_user_hits(warehouse: Warehouse, hits: DataFrame, day: date) -> None:
    """Incrementally load the partition for ``day``. Arrays reset on the first of each month."""
    if day.day == 1:
        seed_user_hits(warehouse, hits, day)
        return
    daily = count_daily_hits(hits, "user_id", "hit_array")
    warehouse.table(MONTHLY_USER_HITS).advance(
        day - ONE_DAY,
        day,
        lambda previous: _with_first_found_date(
            USER_HIT_ARRAYS.set_day(previous, daily, day)
        ),
    )


def backfill_user_hits(warehouse: Warehouse, hits: DataFrame, last_day: date) -> None:
    """Backfill every daily partition through ``last_day`` by slicing the monthly arrays."""
    start_date = col("first_found_date")
    end_date = date_add("month_start", size("hit_array") - 1)
    month_to_date = F.slice("hit_array", 1, dayofmonth("date_partition"))

    def build_daily_snapshots(monthly_arrays: DataFrame, num_splits: int) -> DataFrame:
        snapshots = explode_periods(
            monthly_arrays, "date_partition", start_date, end_date, num_splits
        )
        return snapshots.withColumn("hit_array", month_to_date)

    warehouse.table(MONTHLY_USER_HITS).backfill_snapshots(
        build_user_hit_arrays(hits, last_day), build_daily_snapshots
    )


def compute_opening_day_totals(user_hits: DataFrame, partition_date: date) -> DataFrame:
    """Sum hits for each of a month's first three days in one partition; missing days count as 0."""
    # Compare to a string so that this also works on tables with a string partition column.
    partition_df = user_hits.filter(col("date_partition") == partition_date.isoformat())
    totals = sum_leading_days(
        partition_df, ["month_start"], "hit_array", OPENING_DAY_COLUMNS
    )
    return totals.fillna(0, OPENING_DAY_COLUMNS)


def rebuild_opening_day_totals(
    spark: SparkSession, source_table: str, target_table: str, partition_date: date
) -> None:
    """Overwrite a catalog table with ``compute_opening_day_totals`` for one source partition."""
    overwrite_table(
        compute_opening_day_totals(spark.table(source_table), partition_date),
        target_table,
    )


def site_hits(hits: DataFrame) -> DataFrame:
    """Return each user's daily values for the ``SITE_HITS`` metric."""
    return count_daily_hits(hits, "user_id", "value")


def seed_metric(
    warehouse: Warehouse, metric: str, daily: DataFrame, last_day: date
) -> None:
    """Backfill a metric's arrays through ``last_day`` from one ``value`` per user and date."""
    loader = InPlaceArrayLoader(
        warehouse.table(ARRAY_METRICS), METRIC_ARRAYS, (metric,)
    )
    loader.seed(daily.withColumnRenamed("value", "metric_array"), last_day)


def merge_metric(
    warehouse: Warehouse, metric: str, daily: DataFrame, day: date
) -> None:
    """Merge ``day`` into the metric's arrays without reading or writing other months or metrics."""
    loader = InPlaceArrayLoader(
        warehouse.table(ARRAY_METRICS), METRIC_ARRAYS, (metric,)
    )
    loader.merge(daily.withColumnRenamed("value", "metric_array"), day)


def seed_host_activity(warehouse: Warehouse, hits: DataFrame, last_day: date) -> None:
    """Backfill the monthly host activity arrays through ``last_day``."""
    loader = InPlaceArrayLoader(warehouse.table(HOST_ACTIVITY), HOST_ARRAYS)
    loader.seed(_aggregate_daily_host_totals(hits), last_day)


def merge_host_activity(warehouse: Warehouse, hits: DataFrame, day: date) -> None:
    """Merge ``day`` into the host activity arrays without reading or writing other months."""
    InPlaceArrayLoader(warehouse.table(HOST_ACTIVITY), HOST_ARRAYS).merge(
        _aggregate_daily_host_totals(hits), day
    )


def _aggregate_daily_host_totals(hits: DataFrame) -> DataFrame:
    return (
        with_event_date(hits, "host")
        .groupBy("host", "event_date")
        .agg(
            count("*").alias("hit_array"),
            count_distinct("user_id").alias("unique_visitors"),
        )
    )


def _with_first_found_date(df: DataFrame) -> DataFrame:
    position = array_position(
        transform("hit_array", lambda hits: hits.isNotNull()), True
    )
    return df.withColumn(
        "first_found_date", date_add("month_start", position.cast("int") - 1)
    )
