"""Monthly visitor acquisition, retention and churn by brand.

A visitor who does not return is *lapsed* if their device reported on enough days of the month.
Otherwise they are *unobserved*, and may still be visiting the brand.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    transform,
)

from visitlens.defaults import MIN_ACTIVE_DAYS, AS_OF
from visitlens.functions.dates import month_of, month_start
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import join_lookup
from visitlens.sources.tables import read_tables


def count_visitors_by_lifecycle(
    visits: DataFrame,
    user_days: DataFrame,
    cutoff_month: date,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Count visitors by lifecycle stage per brand and month before ``cutoff_month``.

    ``cutoff_month`` must be the first day of a month. A month has a row if it or the previous month
    has a visitor. Retained, lapsed and unobserved visitors sum to the previous month's visitors.
    Months are derived from the visit date, and duplicate rows do not affect the result.

    Visits are partially aggregated to a set of months per user and brand before the shuffle. That
    set is bounded by the number of months, so heavy users and popular brands do not cause skew.
    """
    visited_months = (
        visits.filter(
            all_not_null("user_id", "brand") & (col("visit_date") < cutoff_month)
        )
        .groupBy("user_id", "brand")
        .agg(collect_set(month_of("visit_date")).alias("months"))
    )
    observed_months = (
        user_days.filter(all_not_null("user_id") & (col("days_data") >= min_days))
        .groupBy("user_id")
        .agg(collect_set(month_of("visit_month")).alias("observed"))
    )
    month = col("visit_month")
    next_months = transform("months", lambda m: add_months(m, 1))
    visited, visited_prev_month = (
        array_contains("months", add_months(month, offset)) for offset in (0, -1)
    )
    is_first_month = month == array_min("months")
    is_observed = coalesce(array_contains("observed", month), lit(False))
    return (
        join_lookup(visited_months, observed_months, "user_id")
        .withColumn("visit_month", explode(array_union("months", next_months)))
        .filter(month < cutoff_month)
        .groupBy("brand", "visit_month")
        .agg(
            count_if(visited).alias("visitors"),
            count_if(is_first_month).alias("new_visitors"),
            count_if(visited & visited_prev_month).alias("retained_visitors"),
            count_if(visited & ~visited_prev_month & ~is_first_month).alias(
                "returning_visitors"
            ),
            count_if(~visited & is_observed).alias("lapsed_visitors"),
            count_if(~visited & ~is_observed).alias("unobserved_visitors"),
        )
    )


def brand_visitor_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Count new, retained, returning, lapsed and unobserved visitors per brand and full month."""
    visits, user_days = read_tables(spark, data_dir, "visits", "user_days_per_month")
    return count_visitors_by_lifecycle(visits, user_days, month_start(as_of), min_days)
