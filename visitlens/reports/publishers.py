"""Rate card and payout reports for survey app publishers.

Rates are prices per survey minute. Monetary values use exact decimals throughout.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
)

from visitlens.defaults import AS_OF, SURVEY_MINUTES
from visitlens.functions.dates import utc_date
from visitlens.functions.measures import all_not_null, sum_if
from visitlens.sources.tables import read_table, read_tables

MONEY_TYPE = "decimal(38,2)"


def app_publishers(survey_apps: DataFrame) -> DataFrame:
    """Deduplicate to one publisher per app, keeping the name that sorts first."""
    return survey_apps.groupBy("app_id").agg(
        F.min("app_publisher").alias("app_publisher")
    )


def survey_costs(
    rates: DataFrame, minutes: int, as_of: date, *, in_band: bool = False
) -> DataFrame:
    """Compute each publisher's cost for a completed and a terminated survey of a given length.

    Sums the rates that have not expired by ``as_of`` and that price terminations separately.
    A rate must match the length exactly or, with ``in_band``, have a band that contains it.
    """
    if in_band:
        matches_length = lit(minutes).between(col("loi_min"), col("loi_max"))
    else:
        matches_length = (col("loi_min") == minutes) & (col("loi_max") == minutes)
    totals = [
        (F.sum(cost_column) * minutes).cast(MONEY_TYPE).alias(f"total_{cost_column}")
        for cost_column in ("complete_cost", "terminate_cost")
    ]
    is_applicable = (
        matches_length
        & ~col("count_terminate_as_complete")
        & (col("survey_date_til") >= as_of)
    )
    return rates.filter(is_applicable).groupBy("app_publisher").agg(*totals)


def get_costliest_publisher(costs: DataFrame) -> DataFrame:
    """Return the :func:`survey_costs` row with the highest completion cost; break ties by name."""
    return (
        costs.select("app_publisher", "total_complete_cost")
        .orderBy(
            desc_nulls_last("total_complete_cost"), asc_nulls_last("app_publisher")
        )
        .limit(1)
    )


def price_surveys(
    surveys: DataFrame, survey_apps: DataFrame, rates: DataFrame
) -> DataFrame:
    """Group completed and terminated surveys by pricing attributes and look up their ``price``.

    Duplicate survey rows count once. The price is the publisher's lowest rate matching the survey
    length and UTC offer date, or null if none matches. Pre-aggregating to a ``surveys`` count per
    group makes the range join scale with the number of dates rather than the number of surveys.
    """
    is_completed = all_not_null("completed_timestamp_utc")
    survey_counts = (
        surveys.filter(is_completed | all_not_null("terminated_timestamp_utc"))
        .distinct()
        .groupBy(
            "shard_month",
            "app_id",
            "loi",
            utc_date("offered_timestamp_utc").alias("offer_date"),
            is_completed.alias("is_completed"),
        )
        .agg(count("*").alias("surveys"))
        .join(app_publishers(survey_apps), "app_id", "left")
    )
    join_condition = (
        (col("app_publisher") == col("rate_publisher"))
        & col("loi").between(col("loi_min"), col("loi_max"))
        & col("offer_date").between(col("survey_date_from"), col("survey_date_til"))
    )
    uses_complete_cost = col("is_completed") | col("count_terminate_as_complete")
    price = when(uses_complete_cost, col("complete_cost")).otherwise(
        col("terminate_cost")
    )
    return (
        survey_counts.join(
            rates.withColumnRenamed("app_publisher", "rate_publisher"),
            join_condition,
            "left",
        )
        .groupBy(*survey_counts.columns)
        .agg(F.min(price).alias("price"))
    )


def compute_payouts(priced_surveys: DataFrame) -> DataFrame:
    """Compute each publisher's monthly payout from the output of :func:`price_surveys`."""
    payout = F.sum(col("price") * (col("loi") * col("surveys")))
    return priced_surveys.groupBy("shard_month", "app_publisher").agg(
        F.sum("surveys").alias("finished_surveys"),
        sum_if(col("price").isNull(), "surveys").alias("unpriced_surveys"),
        coalesce(payout, lit(0)).cast(MONEY_TYPE).alias("payout"),
    )


def find_missing_rates(priced_surveys: DataFrame) -> DataFrame:
    """Summarize unpriced :func:`price_surveys` rows by publisher and length, with date ranges."""
    return (
        priced_surveys.filter(col("price").isNull())
        .groupBy("app_publisher", "loi")
        .agg(
            F.sum("surveys").alias("unpriced_surveys"),
            F.min("offer_date").alias("first_date"),
            F.max("offer_date").alias("last_date"),
        )
    )


def survey_app_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all survey apps with their platform and publisher."""
    return read_table(spark, data_dir, "survey_apps")


def publisher_cost_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = SURVEY_MINUTES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute survey cost per publisher from unexpired rates that match its length exactly."""
    return survey_costs(read_table(spark, data_dir, "publisher_costs"), minutes, as_of)


def publisher_cost_totals_in_band(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = SURVEY_MINUTES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute survey cost per publisher from unexpired rates whose band contains its length."""
    rates = read_table(spark, data_dir, "publisher_costs")
    return survey_costs(rates, minutes, as_of, in_band=True)


def most_expensive_publisher(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = SURVEY_MINUTES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the publisher with the highest cost for a completed survey of a given length."""
    return get_costliest_publisher(
        publisher_cost_totals(spark, data_dir, minutes=minutes, as_of=as_of)
    )


def publisher_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's monthly payout and the number of surveys with no matching rate."""
    tables = read_tables(spark, data_dir, "surveys", "survey_apps", "publisher_costs")
    return compute_payouts(price_surveys(*tables))


def rate_card_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lengths and dates of surveys not covered by their publisher's rate card."""
    tables = read_tables(spark, data_dir, "surveys", "survey_apps", "publisher_costs")
    return find_missing_rates(price_surveys(*tables))
