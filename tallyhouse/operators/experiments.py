"""A/B testing: assign units to cells and compare outcomes between cells."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    conv,
    count,
    count_if,
    inline,
    lit,
    md5,
    sqrt,
    struct,
    substring,
    try_divide,
    var_samp,
    when,
)

from tallyhouse.functions import statistics
from tallyhouse.functions.labels import label_by_condition
from tallyhouse.functions.statistics import SampleStats

NUM_BUCKETS = 10_000
# Two-sided critical z-scores at the 5% and 0.1% significance levels, respectively.
CRITICAL_Z = 1.96
SAMPLE_RATIO_MISMATCH_Z = 3.29


@dataclass(frozen=True)
class Experiment:
    """An experiment defined by a ``name`` and relative cell ``weights``, in bucket order.

    Assignment depends only on a hash of the experiment name and unit ID, so it is deterministic
    across runs and systems, and independent between experiments.
    """

    name: str
    weights: Mapping[str, float] = field(
        default_factory=lambda: {"control": 50, "test": 50}
    )

    def __post_init__(self) -> None:
        if sum(self.weights.values()) <= 0 or min(self.weights.values()) < 0:
            raise ValueError(
                "cell weights must not be negative, and one must be positive"
            )

    def assign(self, units_df: DataFrame, unit_id_col: str) -> DataFrame:
        """Add ``experiment``, ``bucket`` and ``cell``. Null IDs get a null bucket and cell."""
        digest = md5(concat(lit(f"{self.name}:"), col(unit_id_col).cast("string")))
        bucket = conv(substring(digest, 1, 8), 16, 10).cast("long") % NUM_BUCKETS
        cum_weights = list(accumulate(self.weights.values()))
        upper_bounds = (
            round(NUM_BUCKETS * weight / cum_weights[-1]) for weight in cum_weights
        )
        cases = (
            (col("bucket") < bound, cell)
            for cell, bound in zip(self.weights, upper_bounds)
        )
        return units_df.withColumns(
            {"experiment": lit(self.name), "bucket": bucket.cast("int")}
        ).withColumn("cell", label_by_condition(cases, lit(None)))

    def check_allocation(self, assignments_df: DataFrame) -> DataFrame:
        """Check for sample ratio mismatch by comparing each cell's actual and expected size.

        A large deviation means exposures were lost unevenly, which invalidates any comparison
        between cells.
        """
        total = count("cell")

        def check_cell(cell: str, weight: float) -> Column:
            share = weight / sum(self.weights.values())
            observed = count_if(col("cell") == cell)
            z_score = try_divide(
                observed - total * share, sqrt(total * share * (1 - share))
            )
            return struct(
                lit(cell).alias("cell"),
                observed.alias("num_users"),
                (total * share).alias("expected_users"),
                z_score.alias("z_score"),
                (F.abs(z_score) > SAMPLE_RATIO_MISMATCH_Z).alias("is_misallocated"),
            )

        results = array(
            *(check_cell(cell, weight) for cell, weight in self.weights.items())
        )
        return assignments_df.agg(results.alias("_findings")).select(
            inline("_findings")
        )

    def compare_rates(
        self,
        outcomes_df: DataFrame,
        success_col: str,
        control: str = "control",
        test: str = "test",
    ) -> DataFrame:
        """Compare two cells' success rates with a two-proportion z-test and return one row."""
        value = col(success_col).cast("double")
        baseline = _cell_sample_stats(value, control)
        variant = _cell_sample_stats(value, test)
        z_score = statistics.two_proportion_z(baseline, variant)
        return outcomes_df.agg(
            *self._overview(baseline, variant, "rate"),
            z_score.alias("z_score"),
            (F.abs(z_score) > CRITICAL_Z).alias("is_significant"),
        )

    def compare_means(
        self,
        outcomes_df: DataFrame,
        value_col: str,
        control: str = "control",
        test: str = "test",
    ) -> DataFrame:
        """Compare two cells' mean ``value_col`` per unit with Welch's t-test and return one row."""
        baseline = _cell_sample_stats(col(value_col), control)
        variant = _cell_sample_stats(col(value_col), test)
        return outcomes_df.agg(
            *self._overview(baseline, variant, "mean"),
            statistics.welch_t(baseline, variant).alias("t_score"),
            statistics.welch_degrees_of_freedom(baseline, variant).alias(
                "degrees_of_freedom"
            ),
        )

    def _overview(
        self, control: SampleStats, test: SampleStats, measure: str
    ) -> list[Column]:
        return [
            lit(self.name).alias("experiment"),
            control.size.alias("control_users"),
            test.size.alias("test_users"),
            control.mean.alias(f"control_{measure}"),
            test.mean.alias(f"test_{measure}"),
            statistics.lift(control, test).alias("lift"),
        ]


def with_parameters(
    assignments_df: DataFrame,
    variants: Mapping[str, Mapping[str, str]],
    defaults: Mapping[str, str],
) -> DataFrame:
    """Add a column per parameter in ``defaults``, using the cell's override if it has one."""

    def resolve(parameter: str) -> Column:
        overrides = (
            (col("cell") == cell, values[parameter])
            for cell, values in variants.items()
            if parameter in values
        )
        return label_by_condition(overrides, lit(defaults[parameter]))

    return assignments_df.withColumns(
        {parameter: resolve(parameter) for parameter in defaults}
    )


def _cell_sample_stats(value: Column, cell: str) -> SampleStats:
    cell_value = when(col("cell") == cell, value)
    return SampleStats(count(cell_value), avg(cell_value), var_samp(cell_value))
