"""Filter and join conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(col(column).isNotNull() for column in columns)
