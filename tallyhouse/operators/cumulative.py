"""Cumulative dimensions: one snapshot per period, holding each entity's full history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.arrays import extend
from tallyhouse.operators.joins import merge_by_key
from tallyhouse.operators.periods import explode_periods


@dataclass(frozen=True)
class CumulativeDimension:
    """Builds cumulative snapshots from observations, one per entity and integer ``period``.

    A snapshot has one row for every entity observed so far:

    * ``static`` columns hold their earliest non-null value,
    * ``history`` array columns hold all observed entries, oldest first,
    * ``latest`` columns hold the values of the last observation, including nulls,
    * the ``idle`` column counts the periods since then, and ``is_active`` is true when it is 0.

    Incremental loads produce the same rows as a backfill. Keys must be non-null.
    """

    keys: tuple[str, ...]
    period: str
    static: tuple[str, ...] = ()
    history: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()
    idle: str = "periods_since_last_active"

    def snapshot(self, observations: DataFrame, period: int) -> DataFrame:
        """Build the snapshot for ``period`` from all observations up to and including it."""
        period_col = col(self.period)

        def first_non_null(name: str) -> Column:
            return min_by(name, when(col(name).isNotNull(), period_col))

        def collect_history(name: str) -> Column:
            return flatten(sort_array(collect_list(struct(period_col, name)))[name])

        return (
            observations.filter(period_col <= period)
            .groupBy(*self.keys)
            .agg(
                *(first_non_null(name).alias(name) for name in self.static),
                *(collect_history(name).alias(name) for name in self.history),
                *(max_by(name, period_col).alias(name) for name in self.latest),
                *self._activity(period - F.max(period_col)),
            )
            .withColumn(self.period, lit(period))
        )

    def backfill(
        self, observations: DataFrame, end_period: int, num_splits: int = 1
    ) -> DataFrame:
        """Build the snapshots from each entity's first period through ``end_period``.

        Cumulative values are computed once per observation, then forward-filled until the next
        one. This takes one shuffle, and rows are exploded into snapshots only after it.
        ``num_splits`` is passed to ``explode_periods``.
        """
        entity_window = Window.partitionBy(*self.keys).orderBy(self.period)
        running_window = entity_window.rowsBetween(Window.unboundedPreceding, 0)
        cumulative_df = observations.filter(col(self.period) <= end_period).select(
            *self.keys,
            *(
                first(name, ignorenulls=True).over(running_window).alias(name)
                for name in self.static
            ),
            *(
                flatten(collect_list(name).over(running_window)).alias(name)
                for name in self.history
            ),
            *self.latest,
            col(self.period).alias("_observed"),
            (lead(self.period, 1, end_period + 1).over(entity_window) - 1).alias(
                "_until"
            ),
        )
        bounds = col("_observed"), col("_until")
        return explode_periods(cumulative_df, self.period, *bounds, num_splits).select(
            *self.keys,
            *self.static,
            *self.history,
            *self.latest,
            *self._activity(col(self.period) - col("_observed")),
            self.period,
        )

    def advance(
        self, previous: DataFrame, observations: DataFrame, period: int
    ) -> DataFrame:
        """Build the snapshot for ``period`` by merging its observations into the previous one."""
        updates = observations.filter(col(self.period) == period)
        old, new = col("previous"), col("current")
        has_update = new.isNotNull()
        return merge_by_key(previous, updates, self.keys, null_keys=False).select(
            *self.keys,
            *(coalesce(old[name], new[name]).alias(name) for name in self.static),
            *(extend(old[name], new[name]).alias(name) for name in self.history),
            *(
                when(has_update, new[name]).otherwise(old[name]).alias(name)
                for name in self.latest
            ),
            *self._activity(when(has_update, 0).otherwise(old[self.idle] + 1)),
            lit(period).alias(self.period),
        )

    def _activity(self, idle_periods: Column) -> tuple[Column, Column]:
        return idle_periods.alias(self.idle), (idle_periods == 0).alias("is_active")
