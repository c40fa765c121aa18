"""Build one profile per panelist, so cohorts can be selected from a single table.

Each source is reduced to one row per user with map-side partial aggregation, so heavy users do not
cause skew. The results are then merged with one more aggregation instead of a chain of joins.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from visitlens.defaults import (
    MIN_ACTIVE_DAYS,
    MIN_ACTIVE_MONTHS,
    AS_OF,
    GENDER_ANSWERS,
    GENDER_QUESTION,
)
from visitlens.functions.dates import Period, month_of
from visitlens.functions.measures import all_not_null
from visitlens.reports.answers import user_answer_groups
from visitlens.sources.stored import save_snapshot
from visitlens.sources.tables import read_tables

PROFILE_TABLE = "panelist_profiles"

_COUNT_COLUMNS = ("visits", "active_months", "offered_surveys", "completed_surveys")


def _latest_non_null(value_col: str, time_col: str) -> Column:
    """Aggregate to the latest ``(time_col, value_col)`` struct with a non-null value.

    Null times sort earliest, and ties are broken by the greatest value.
    """
    return F.max(when(all_not_null(value_col), struct(time_col, value_col)))


def _summarize_visits(visits: DataFrame) -> DataFrame:
    """Return each user's distinct visit count, date range, top brand and latest SDK version.

    A visit with several brands counts once per brand, but only once in the user's total.
    """
    rollup_aggs = (
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("sdk").alias("sdk"),
    )
    top_brand = F.min(
        when(all_not_null("brand"), struct(-col("brand_visits"), "brand"))
    )["brand"]
    return (
        visits.groupBy("user_id", "visit_id")
        .agg(
            F.min("visit_date").alias("first_date"),
            F.max("visit_date").alias("last_date"),
            _latest_non_null("sdk_version", "visit_date").alias("sdk"),
            collect_set("brand").alias("brands"),
        )
        .select("*", posexplode_outer("brands").alias("place", "brand"))
        .groupBy("user_id", "brand")
        .agg(
            count("*").alias("brand_visits"),
            count_if(zeroifnull("place") == 0).alias("visits"),
            *rollup_aggs,
        )
        .groupBy("user_id")
        .agg(
            F.sum("visits").alias("visits"),
            *rollup_aggs,
            top_brand.alias("favourite_brand"),
        )
        .withColumn("sdk_version", col("sdk.sdk_version"))
        .drop("sdk")
    )


def _count_active_months(
    user_days: DataFrame, period: Period, min_days: int
) -> DataFrame:
    is_active = period.holds("visit_month") & (col("days_data") >= min_days)
    month_count = size(collect_set(when(is_active, month_of("visit_month"))))
    return user_days.groupBy("user_id").agg(
        month_count.cast("long").alias("active_months")
    )


def _get_latest_device_models(devices: DataFrame) -> DataFrame:
    latest_model = _latest_non_null("device_model", "first_seen_utc")["device_model"]
    return devices.groupBy("user_id").agg(latest_model.alias("device_model"))


def _summarize_surveys(surveys: DataFrame) -> DataFrame:
    return (
        surveys.groupBy("user_id", "survey_id")
        .agg(bool_or(all_not_null("completed_timestamp_utc")).alias("done"))
        .groupBy("user_id")
        .agg(
            count("*").alias("offered_surveys"),
            count_if("done").alias("completed_surveys"),
        )
    )


def build_user_profiles(
    visits: DataFrame,
    user_days: DataFrame,
    devices: DataFrame,
    surveys: DataFrame,
    responses: DataFrame,
    period: Period,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Build a profile for every user who appears in any input table.

    ``active_months`` counts months in ``period`` with at least ``min_days`` reported days. Ties are
    broken by the smallest brand, highest SDK version and greatest device model. Missing counts
    default to 0 and other columns to null. Duplicate rows do not affect the result.
    """
    summaries = [
        _summarize_visits(visits),
        _count_active_months(user_days, period, min_days),
        _get_latest_device_models(devices),
        _summarize_surveys(surveys),
        user_answer_groups(responses, GENDER_QUESTION, GENDER_ANSWERS),
        responses.select("user_id").distinct(),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    aggs = (F.max(column).alias(column) for column in combined.columns[1:])
    return (
        combined.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*aggs)
        .fillna(0, _COUNT_COLUMNS)
    )


def panelist_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    months: int = MIN_ACTIVE_MONTHS,
    min_days: int = MIN_ACTIVE_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Save a profile of each user's visits, reporting activity, device, surveys and stated gender.

    Returns the table read back from storage. Rerunning on the same ``out_dir`` overwrites it.
    """
    table_names = (
        "visits",
        "user_days_per_month",
        "user_devices",
        "surveys",
        "survey_responses",
    )
    tables = read_tables(spark, data_dir, *table_names)
    profiles = build_user_profiles(
        *tables, Period.last_full_months(months, as_of), min_days
    )
    return save_snapshot(profiles, PROFILE_TABLE, out_dir).read()
