"""Integer bitmaps representing sets of days within a single month.

Counting distinct dates normally shuffles every (user, date) pair. A month's days fit in 31 bits
and merge with bitwise OR, which allows map-side aggregation and keeps streaming state at a
fixed size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    date_add,
    dayofmonth,
    lit,
    sequence,
    size,
    when,
)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def day_bitmap(date_col: Column | str) -> Column:
    """Aggregate a group's dates into a bitmap. All dates must be in the same month."""
    return bit_or(_bit_mask(dayofmonth(date_col) - 1))


def count_distinct_days(date_col: Column | str) -> Column:
    """Count a group's distinct dates. All dates must be in the same month."""
    return day_count(day_bitmap(date_col))


def day_count(bitmap: Column) -> Column:
    """Count the days set in a bitmap, returning 0 for null."""
    return coalesce(bit_count(bitmap), lit(0)).cast("long")


def nth_day(bitmap: Column, month: Column, n: int) -> Column:
    """Return the ``n``-th earliest date in a bitmap for ``month``, or null if it has fewer days."""
    days_before_nth = F.filter(
        sequence(lit(1), lit(31)),
        lambda day: bit_count(bitmap.bitwiseAND(_bit_mask(day) - 1)) < n,
    )
    return when(day_count(bitmap) >= n, date_add(month, size(days_before_nth)))
