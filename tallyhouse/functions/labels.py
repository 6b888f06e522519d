"""Labels assigned by ordered rules, such as numeric thresholds and substring matches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

Thresholds = Sequence[tuple[float, str]]
SubstringRules = Sequence[tuple[str, str]]


def label_by_condition(
    cases: Iterable[tuple[Column, str]], otherwise: Column
) -> Column:
    """Return the label of the first matching condition, or ``otherwise`` if none matches."""
    return coalesce(*(when(condition, label) for condition, label in cases), otherwise)


def label_by_threshold(value: Column, thresholds: Thresholds, default: str) -> Column:
    """Return the label of the highest threshold that ``value`` exceeds.

    Falls back to ``default`` if ``value`` is null or exceeds no threshold.
    """
    sorted_thresholds = sorted(thresholds, reverse=True)
    return label_by_condition(
        ((value > bound, label) for bound, label in sorted_thresholds), lit(default)
    )


def label_by_substring(
    text: Column, rules: SubstringRules, otherwise: Column
) -> Column:
    """Return the label of the first rule with a literal, case-sensitive match in ``text``."""
    return label_by_condition(
        ((text.contains(substring), label) for substring, label in rules), otherwise
    )
