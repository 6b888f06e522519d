"""Single-pass aggregation with grouping sets, and filtering to the top rows per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit

from tallyhouse.functions.conditions import all_of
from tallyhouse.functions.labels import label_by_condition


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by each grouping set in ``levels``, with its name in ``aggregation_level``.

    Columns outside a row's grouping set are null. The name distinguishes these from source nulls.
    """
    group_cols = list(
        dict.fromkeys(name for level in levels.values() for name in level)
    )

    def is_level(level: Sequence[str]) -> Column:
        return all_of(grouping(name) == int(name not in level) for name in group_cols)

    label = label_by_condition(
        ((is_level(level), name) for name, level in levels.items()), lit(None)
    )
    grouped = df.groupingSets([list(level) for level in levels.values()], *group_cols)
    totals_df = grouped.agg(*measures, label.alias("aggregation_level"))
    return totals_df.select("aggregation_level", *totals_df.columns[:-1])


def filter_to_max(
    totals_df: DataFrame, measure: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return rows with the maximum ``measure``, overall or ``within`` each group, including ties.

    Rows are matched against the aggregated maximum, which avoids sorting or collecting ties.
    """
    if not within:
        return totals_df.filter(col(measure) == totals_df.agg(F.max(measure)).scalar())
    max_df = totals_df.groupBy(*within).agg(F.max(measure).alias(measure))
    join_condition = all_of(
        col(f"totals.{name}").eqNullSafe(col(f"best.{name}"))
        for name in (*within, measure)
    )
    return totals_df.alias("totals").join(
        max_df.alias("best"), join_condition, "left_semi"
    )
