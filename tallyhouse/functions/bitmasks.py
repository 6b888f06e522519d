"""Bitmasks that encode 32 days of activity, with the most recent day in the highest bit."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    datediff,
    lit,
    shiftleft,
    when,
)

MASK_DAYS = 32


def dates_to_bitmask(
    dates: Column, as_of: Column, include_today: bool = True
) -> Column:
    """Encode the ``dates`` in the 32-day window ending on ``as_of`` as a non-negative long.

    If ``include_today`` is false, the mask is shifted left by one bit: ``as_of`` is dropped, the
    previous day becomes the highest bit and the lowest bit is zero.
    """
    zero = lit(0).cast("long")

    def set_day_bit(mask: Column, day: Column) -> Column:
        days_ago = datediff(as_of, day)
        bit = when(
            days_ago.between(0, MASK_DAYS - 1),
            single_bit_mask(MASK_DAYS - 1 - days_ago),
        )
        return mask.bitwiseOR(coalesce(bit, zero))

    mask = aggregate(dates, zero, set_day_bit)
    return mask if include_today else shiftleft(mask, 1).bitwiseAND(2**MASK_DAYS - 1)


def single_bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def count_active_days(
    mask: Column, min_days_ago: int = 0, max_days_ago: int = MASK_DAYS - 1
) -> Column:
    """Count the active days between ``min_days_ago`` and ``max_days_ago``, inclusive."""
    window_mask = sum(
        1 << (MASK_DAYS - 1 - days_ago)
        for days_ago in range(min_days_ago, max_days_ago + 1)
    )
    return bit_count(mask.bitwiseAND(window_mask))
