"""Integrity constraints that a relational database enforces on write but Parquet does not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.conditions import all_of, all_not_null


class ConstraintViolation(ValueError):
    """Raised when rows violate the target table's constraints."""


@dataclass(frozen=True)
class Constraints:
    """A table's primary ``key`` and the allowed values for each column in ``domains``."""

    key: Sequence[str]
    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def audit(self, df: DataFrame) -> DataFrame:
        """Compute ``rows_checked`` and ``violations`` for each ``rule`` in a single pass.

        ``not_null`` counts rows with a null key column. ``unique`` counts duplicates beyond the
        first row of each non-null key. ``domain``, if configured, counts rows with a disallowed
        value.
        """
        in_domain = all_of(
            col(name).isin(*values) for name, values in self.domains.items()
        )
        key_counts = df.groupBy(*self.key).agg(
            count("*").alias("_rows"), count_if(~in_domain).alias("_outside")
        )
        has_key = all_not_null(*self.key)
        rules = {
            "not_null": when(~has_key, col("_rows")),
            "unique": when(has_key, col("_rows") - 1),
        }
        if self.domains:
            rules["domain"] = col("_outside")
        results = (
            struct(
                lit(rule).alias("rule"),
                _total(col("_rows")).alias("rows_checked"),
                _total(violations).alias("violations"),
            )
            for rule, violations in rules.items()
        )
        return key_counts.agg(array(*results).alias("_findings")).select(
            inline("_findings")
        )

    def enforce(self, df: DataFrame, table: str) -> None:
        """Raise ``ConstraintViolation`` if any row of ``df`` violates a constraint of ``table``."""
        failures = [result for result in self.audit(df).collect() if result.violations]
        if failures:
            details = ", ".join(
                f"{result.violations} break {result.rule}" for result in failures
            )
            raise ConstraintViolation(f"rows refused for {table}: {details}")


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return non-null foreign keys missing from ``dimension``, with their fact ``num_rows``."""
    key_counts = (
        facts.filter(all_not_null(key)).groupBy(key).agg(count("*").alias("num_rows"))
    )
    return key_counts.join(dimension.select(key).distinct(), key, "left_anti")


def _total(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))
