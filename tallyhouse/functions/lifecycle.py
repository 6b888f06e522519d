"""Daily and weekly user lifecycle states.

Both states are derived from ``is_active``, whether the user is active on the given day, and
``gap_days``, the number of days since their previous active date (null on their first day).
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

NEW = "New"
RETAINED = "Retained"
RESURRECTED = "Resurrected"
CHURNED = "Churned"
STALE = "Stale"

ACTIVE_DAILY_STATES = (NEW, RETAINED, RESURRECTED)


def daily_state(is_active: Column, gap_days: Column) -> Column:
    """Return the state for a one-day lookback; users churn on their first inactive day."""
    return (
        when(gap_days.isNull(), NEW)
        .when(is_active, when(gap_days == 1, RETAINED).otherwise(RESURRECTED))
        .otherwise(when(gap_days == 1, CHURNED).otherwise(STALE))
    )


def weekly_state(is_active: Column, gap_days: Column) -> Column:
    """Return the state for a seven-day lookback; users churn on their eighth inactive day."""
    return (
        when(gap_days.isNull(), NEW)
        .when(gap_days <= 7, RETAINED)
        .when(is_active, RESURRECTED)
        .when(gap_days == 8, CHURNED)
        .otherwise(STALE)
    )
