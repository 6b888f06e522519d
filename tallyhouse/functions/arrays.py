"""Column expressions for history arrays and daily metric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    lit,
    size,
    try_element_at,
    when,
)


def extend(history: Column, entries: Column) -> Column:
    """Append ``entries`` to ``history``, treating null arrays as empty."""
    return concat(coalesce(history, array()), coalesce(entries, array()))


def set_position(
    values: Column, position: int, value: Column, fill_value: Column
) -> Column:
    """Return ``values`` with the element at the 1-based ``position`` set to ``value``.

    Short or null arrays are padded with ``fill_value`` and later elements are preserved, so the
    operation is idempotent.
    """
    existing = coalesce(values, array())
    return concat(
        F.slice(existing, 1, position - 1),
        array_repeat(fill_value, position - 1 - size(existing)),
        array(value),
        F.slice(existing, position + 1, size(existing)),
    )


def latest_to_first_ratio(history: Column, field: str) -> Column:
    """Divide the last entry's ``field`` by the first entry's, treating a zero denominator as 1."""
    first = try_element_at(history, lit(1))[field].cast("double")
    latest = try_element_at(history, lit(-1))[field].cast("double")
    return latest / when(first == 0, 1.0).otherwise(first)
