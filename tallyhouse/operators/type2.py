"""SCD Type 2 dimensions: one row per range of periods with unchanged tracked columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyhouse.operators.joins import join_lookup, merge_by_key


@dataclass(frozen=True)
class Type2History:
    """SCD Type 2 history of the ``tracked`` columns, from one row per entity and ``period``.

    ``start`` and ``end`` name the columns for a version's first and last period, both inclusive.
    Comparisons are null-safe, so consecutive nulls form one version. Keys must not be null.
    """

    keys: tuple[str, ...]
    period: str
    tracked: tuple[str, ...]
    start: str = "start_date"
    end: str = "end_date"

    def build(self, states: DataFrame, count_as: str | None = None) -> DataFrame:
        """Build the full history. A missing period does not close a version.

        ``count_as`` names an optional column for the number of input rows in each version.
        """
        entity_window = Window.partitionBy(*self.keys).orderBy(self.period)
        state = struct(*self.tracked)
        version_ends = states.select(
            *self.keys,
            *self.tracked,
            self.period,
            row_number().over(entity_window).alias("_position"),
            first(self.period).over(entity_window).alias("_first_period"),
            lead(self.period).over(entity_window).alias("_next_period"),
            lead(state).over(entity_window).eqNullSafe(state).alias("_continues"),
        ).filter(~col("_continues"))
        row_count = col("_position") - lag("_position", 1, 0).over(entity_window)
        return version_ends.select(
            *self.keys,
            *self.tracked,
            coalesce(lag("_next_period").over(entity_window), "_first_period").alias(
                self.start
            ),
            col(self.period).alias(self.end),
            *([row_count.cast("long").alias(count_as)] if count_as else []),
        )

    def advance(self, history: DataFrame, states: DataFrame, period: int) -> DataFrame:
        """Incrementally merge the states for ``period`` into the previous period's history.

        Only open versions (those ending in the previous period) are joined. If an entity has no
        new state, its version is not extended. Matches ``build`` if no entity skips a period.
        """
        history = history.select(*self.keys, *self.tracked, self.start, self.end)
        is_open = col(self.end) == period - 1
        merged = merge_by_key(
            history.filter(is_open),
            states.filter(col(self.period) == period).select(*self.keys, *self.tracked),
            self.keys,
            null_keys=False,
        )
        old = col("previous")
        new = col("current")
        period_lit = lit(period)
        unchanged = (
            old.isNotNull() & new.isNotNull() & (self._state(old) == self._state(new))
        )
        old_version = self._run(
            old, old[self.start], when(unchanged, period_lit).otherwise(old[self.end])
        )
        versions = array(
            when(old.isNotNull(), old_version),
            when(new.isNotNull() & ~unchanged, self._run(new, period_lit, period_lit)),
        )
        merged_versions = merged.select(*self.keys, inline(array_compact(versions)))
        return history.filter(~is_open).unionByName(merged_versions)

    def look_up(self, facts: DataFrame, history: DataFrame, as_of: Column) -> DataFrame:
        """Add the tracked columns to ``facts`` with a point-in-time lookup.

        Uses the latest version starting in or before period ``as_of``. Values are null before
        an entity's first version. Each fact row is returned exactly once.
        """
        versions_by_key = history.groupBy(*self.keys).agg(
            sort_array(collect_list(struct(self.start, *self.tracked))).alias("_runs")
        )
        started_versions = F.filter(
            "_runs", lambda version: version[self.start] <= as_of
        )
        effective_version = try_element_at(started_versions, lit(-1))
        return join_lookup(facts, versions_by_key, self.keys, "left").select(
            *facts.columns,
            *(effective_version[name].alias(name) for name in self.tracked),
        )

    def _state(self, row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in self.tracked))

    def _run(self, row: Column, start: Column, end: Column) -> Column:
        return self._state(row).withField(self.start, start).withField(self.end, end)
