"""Approximate non-additive metrics using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tallyhouse.operators.trends import trailing_days_window

# 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
SKETCH_LOG2_REGISTERS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def distinct_sketch(value_col: str) -> Column:
    """Aggregate a group's distinct values into a HyperLogLog sketch."""
    return hll_sketch_agg(value_col, SKETCH_LOG2_REGISTERS)


def rolling_distinct(sketch_col: str, keys: Sequence[str], num_days: int) -> Column:
    """Estimate the distinct count over the ``num_days`` ending on each row's ``event_date``."""
    return hll_sketch_estimate(
        hll_union_agg(sketch_col).over(trailing_days_window(keys, num_days - 1))
    )


def percentile_summary(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate ``p<N>`` percentiles and exact ``num_values`` and ``max_value`` by key."""
    quantiles = [pct / 100 for pct in percentiles]
    estimates = percentile_approx(value_col, quantiles, PERCENTILE_ACCURACY)
    return df.groupBy(*keys).agg(
        count(value_col).alias("num_values"),
        *(estimates[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)),
        F.max(value_col).alias("max_value"),
    )
