"""Ratios, flags and null checks. Division by zero returns null instead of raising an error."""

import operator
from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return try_divide(col(numerator) * 100.0, col(denominator))


def group_total(value_col: Column | str, *group_cols: str) -> Column:
    """Sum ``value_col`` over a window partitioned by ``group_cols``.

    Each group is processed by a single task, so use this on pre-aggregated data, such as one row
    per brand and month.
    """
    return F.sum(value_col).over(Window.partitionBy(*group_cols))


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Return an aggregated row's fraction of its group total; see :func:`group_total`."""
    return try_divide(col(value_col), group_total(value_col, *group_cols))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
