"""Survey outcome rates and attribution of survey offers to visits.

The denominator of each rate is the number of completed or expired surveys. An open survey that
was terminated or viewed counts only in the numerator, so those two rates can exceed 100%.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from visitlens.defaults import AS_OF, SURVEY_MONTH
from visitlens.functions.dates import follows_within, whole_seconds_between
from visitlens.functions.measures import all_not_null, percentage
from visitlens.operators.timelines import as_of_join
from visitlens.reports.publishers import app_publishers
from visitlens.sources.tables import filter_month_partition, read_table, read_tables

OUTCOMES = ("completed", "terminated", "viewed")


def _outcome_counts(as_of: date) -> list[Column]:
    completed = all_not_null("completed_timestamp_utc")
    terminated = all_not_null("terminated_timestamp_utc")
    viewed_only = all_not_null("viewed_timestamp_utc") & ~completed & ~terminated
    return [
        count_if(completed).alias("completed_surveys"),
        count_if(terminated).alias("terminated_surveys"),
        count_if(viewed_only).alias("viewed_surveys"),
        count_if(completed | (col("expiry_date") <= as_of)).alias("total_surveys"),
    ]


def outcome_rate(
    surveys: DataFrame, outcome: str, month: date, as_of: date
) -> DataFrame:
    """Return one row with a month's count, denominator and rate for one of the ``OUTCOMES``.

    'viewed' excludes completed and terminated surveys. The rate column has a YYYYMM suffix.
    """
    if outcome not in OUTCOMES:
        raise ValueError(f"outcome must be one of {OUTCOMES}, got {outcome!r}")
    count_column = f"{outcome}_surveys"
    rate = percentage(count_column, "total_surveys").alias(
        f"{count_column}_percentage_{month:%Y%m}"
    )
    counts = filter_month_partition(surveys, month).agg(*_outcome_counts(as_of))
    return counts.select(count_column, "total_surveys", rate)


def outcomes_by_publisher(
    surveys: DataFrame, survey_apps: DataFrame, as_of: date
) -> DataFrame:
    """Compute outcome counts and rates per month and publisher (null for unmatched apps)."""
    app_counts = surveys.groupBy("shard_month", "app_id").agg(
        count("*").alias("offered_surveys"), *_outcome_counts(as_of)
    )
    count_columns = [
        column for column in app_counts.columns if column.endswith("_surveys")
    ]
    rates = {
        f"{outcome}_percentage": percentage(f"{outcome}_surveys", "total_surveys")
        for outcome in OUTCOMES
    }
    return (
        app_counts.join(app_publishers(survey_apps), "app_id", "left")
        .groupBy("shard_month", "app_publisher")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .withColumns(rates)
    )


def match_offers_to_visits(
    surveys: DataFrame, raw_visits: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each distinct offer to the user's latest stop received within ``lookback`` before it.

    Ties are broken by greatest visit ID, then brand. Unmatched offers have null visit columns.
    """
    offer_keys = ["survey_id", "user_id", "offered_timestamp_utc"]
    offers = as_of_join(
        surveys.select(*offer_keys).distinct(),
        raw_visits,
        key="user_id",
        event_time="offered_timestamp_utc",
        record_time="received_utc",
        values=["visit_id", "brand"],
        name="stop",
    )
    is_recent = follows_within("stop.received_utc", "offered_timestamp_utc", lookback)
    return offers.withColumn("stop", when(is_recent, col("stop"))).select(
        *offer_keys,
        "stop.visit_id",
        "stop.brand",
        whole_seconds_between("stop.received_utc", "offered_timestamp_utc").alias(
            "lag_seconds"
        ),
    )


def survey_completion_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = SURVEY_MONTH,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report the percentage of a month's surveys that were completed."""
    return outcome_rate(
        read_table(spark, data_dir, "surveys"), "completed", month, as_of
    )


def survey_termination_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = SURVEY_MONTH,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report the percentage of a month's surveys in which the user was screened out."""
    return outcome_rate(
        read_table(spark, data_dir, "surveys"), "terminated", month, as_of
    )


def survey_viewed_only_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = SURVEY_MONTH,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report the percentage of a month's surveys that were viewed and then abandoned."""
    return outcome_rate(read_table(spark, data_dir, "surveys"), "viewed", month, as_of)


def survey_funnel_by_publisher(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report completion, termination and viewed-only rates per publisher and month."""
    return outcomes_by_publisher(
        *read_tables(spark, data_dir, "surveys", "survey_apps"), as_of
    )


def survey_visit_attribution(
    spark: SparkSession, data_dir: str, *, hours: int = 24
) -> DataFrame:
    """Attribute each survey offer to the recorded stop that most likely triggered it."""
    surveys, raw_visits = read_tables(spark, data_dir, "surveys", "raw_visits")
    return match_offers_to_visits(surveys, raw_visits, timedelta(hours=hours))
