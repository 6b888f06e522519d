"""Two-sample test statistics computed from summary statistics. Undefined results are null."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, sqrt, try_divide


class SampleStats(NamedTuple):
    """Sample size, mean and sample variance for one experiment group."""

    size: Column
    mean: Column
    variance: Column

    @property
    def variance_of_mean(self) -> Column:
        return try_divide(self.variance, self.size)


def lift(control: SampleStats, test: SampleStats) -> Column:
    """Return the relative change from the control mean to the test mean."""
    return try_divide(test.mean, control.mean) - 1


def two_proportion_z(control: SampleStats, test: SampleStats) -> Column:
    """Return the pooled two-proportion z-score for binary (0/1) samples."""
    pooled_rate = try_divide(
        control.mean * control.size + test.mean * test.size, control.size + test.size
    )
    inverse_size_sum = try_divide(lit(1), control.size) + try_divide(lit(1), test.size)
    return try_divide(
        test.mean - control.mean,
        sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum),
    )


def welch_t(control: SampleStats, test: SampleStats) -> Column:
    """Return Welch's t-statistic, which does not assume equal variances."""
    standard_error = sqrt(control.variance_of_mean + test.variance_of_mean)
    return try_divide(test.mean - control.mean, standard_error)


def welch_degrees_of_freedom(control: SampleStats, test: SampleStats) -> Column:
    """Return the Welch-Satterthwaite degrees of freedom for ``welch_t``."""
    control_term, test_term = (
        try_divide(sample.variance_of_mean**2, sample.size - 1)
        for sample in (control, test)
    )
    variance_of_difference = control.variance_of_mean + test.variance_of_mean
    return try_divide(variance_of_difference**2, control_term + test_term)
