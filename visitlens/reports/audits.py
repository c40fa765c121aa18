"""Data quality and reconciliation checks that find rows that distort the reports."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat_ws,
    count,
    count_if,
    dayofmonth,
    last_day,
    lit,
    struct,
    when,
)

from visitlens.functions.dates import month_of, utc_date, whole_seconds_between
from visitlens.functions.daysets import count_distinct_days
from visitlens.functions.measures import all_not_null
from visitlens.functions.text import normalize_name
from visitlens.sources.tables import read_table, read_tables

RUSHED_FRACTION = 0.25


def diff_visits(visits: DataFrame, history: DataFrame) -> DataFrame:
    """Find visit ids whose sets of (user, brand, date) differ between two visit tables.

    The comparison is null-safe and ignores duplicates. The sets are never materialized: they
    differ if and only if some combination appears in just one table.
    """
    compare_cols = ["visit_id", "user_id", "brand", "visit_date"]
    combined = visits.select(*compare_cols, lit(True).alias("is_current")).unionByName(
        history.select(*compare_cols, lit(False).alias("is_current"))
    )
    only_visits = F.col("history_rows") == 0
    only_history = F.col("visits_rows") == 0
    diff_type = (
        when(only_visits, "only_visits")
        .when(only_history, "only_history")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*compare_cols)
        .agg(
            count_if("is_current").alias("visits_rows"),
            count_if(~F.col("is_current")).alias("history_rows"),
        )
        .groupBy("visit_id")
        .agg(
            bool_or(only_visits | only_history).alias("differs"),
            F.sum("visits_rows").alias("visits_rows"),
            F.sum("history_rows").alias("history_rows"),
        )
        .filter("differs")
        .select(
            "visit_id", diff_type.alias("difference"), "visits_rows", "history_rows"
        )
    )


def find_reported_day_issues(visits: DataFrame, user_days: DataFrame) -> DataFrame:
    """Find user months whose reported days are missing, below observed, or above month length."""
    observed = visits.select(
        "user_id", month_of("visit_date").alias("visit_month"), "visit_date"
    )
    reported = user_days.select(
        "user_id", month_of("visit_month").alias("visit_month"), "days_data"
    )
    reported_days = F.col("reported_days")
    issue = (
        when(reported_days.isNull(), "missing")
        .when(reported_days < F.col("observed_days"), "too_low")
        .when(reported_days > dayofmonth(last_day("visit_month")), "too_high")
    )
    return (
        observed.unionByName(reported, allowMissingColumns=True)
        .filter(all_not_null("user_id", "visit_month"))
        .groupBy("user_id", "visit_month")
        .agg(
            count_distinct_days("visit_date").alias("observed_days"),
            F.max("days_data").alias("reported_days"),
        )
        .withColumn("issue", issue)
        .filter(all_not_null("issue"))
    )


def find_unmatched_brands(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Find visited brands missing from the brand table and suggest a match by normalized name."""
    suggestions = (
        brands.withColumn("folded", normalize_name("brand"))
        .groupBy("folded")
        .agg(F.min("brand").alias("suggested_brand"))
    )
    return (
        visits.filter(all_not_null("brand"))
        .groupBy("brand")
        .agg(
            count("*").alias("visits"),
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
        )
        .join(brands, "brand", "left_anti")
        .withColumn("folded", normalize_name("brand"))
        .join(suggestions, "folded", "left")
        .drop("folded")
    )


def find_duplicate_brand_records(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Find brands with duplicate records, along with their conflicting columns and visit counts.

    A report that joins visits to brand records overcounts by up to ``surplus_visits``.
    """
    attributes = [column for column in brands.columns if column != "brand"]
    # Wrap each column in a struct so that nulls are compared like any other value.
    conflicts = (
        when(F.min(struct(col)) != F.max(struct(col)), col) for col in attributes
    )
    duplicates = (
        brands.filter(all_not_null("brand"))
        .groupBy("brand")
        .agg(count("*").alias("records"), concat_ws(",", *conflicts).alias("conflicts"))
        .filter(F.col("records") > 1)
    )
    return (
        duplicates.join(
            visits.groupBy("brand").agg(count("*").alias("visits")), "brand", "left"
        )
        .fillna({"visits": 0})
        .withColumn("surplus_visits", F.col("visits") * (F.col("records") - 1))
    )


def count_survey_timeline_issues(
    surveys: DataFrame, rushed_fraction: float = RUSHED_FRACTION
) -> DataFrame:
    """Count completed surveys and those with suspicious timestamps, per month and app.

    A completion is rushed if it took less than ``rushed_fraction`` of the survey's length. A survey
    can fail several checks, but counts only once in ``doubtful_surveys``.
    """
    completed_at = F.col("completed_timestamp_utc")
    viewed_at = F.col("viewed_timestamp_utc")
    duration_secs = whole_seconds_between(viewed_at, completed_at)
    issue_checks = {
        "also_terminated": all_not_null("terminated_timestamp_utc"),
        "never_viewed": viewed_at.isNull(),
        "before_view": completed_at < viewed_at,
        "after_expiry": utc_date(completed_at) > F.col("expiry_date"),
        "rushed": (duration_secs >= 0)
        & (duration_secs < F.col("loi") * (60 * rushed_fraction)),
    }
    return (
        surveys.filter(completed_at.isNotNull())
        .groupBy("shard_month", "app_id")
        .agg(
            count("*").alias("completed_surveys"),
            count_if(reduce(operator.or_, issue_checks.values())).alias(
                "doubtful_surveys"
            ),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_checks.items()
            ),
        )
    )


def visit_history_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the visits that differ between the two clean visit tables."""
    return diff_visits(*read_tables(spark, data_dir, "visits", "visits_history"))


def reported_days_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reported days of data, which the active cohorts depend on."""
    return find_reported_day_issues(
        *read_tables(spark, data_dir, "visits", "user_days_per_month")
    )


def unmatched_brand_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmatched brand names that category reports drop, with suggested matches."""
    return find_unmatched_brands(*read_tables(spark, data_dir, "visits", "brands"))


def brand_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate brand records and how much they inflate visit counts."""
    return find_duplicate_brand_records(
        *read_tables(spark, data_dir, "visits", "brands")
    )


def survey_timeline_audit(
    spark: SparkSession, data_dir: str, *, rushed_fraction: float = RUSHED_FRACTION
) -> DataFrame:
    """Summarize surveys that are counted as completed and paid despite suspicious timestamps."""
    return count_survey_timeline_issues(
        read_table(spark, data_dir, "surveys"), rushed_fraction
    )
