"""Brand scorecards built from responses to visit-triggered surveys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnull,
    struct,
    when,
    zeroifnull,
)

from visitlens.defaults import PURCHASE_QUESTION, SCORE_QUESTION
from visitlens.functions.dates import month_of, utc_date
from visitlens.functions.measures import all_not_null
from visitlens.reports.answers import get_latest_answers
from visitlens.reports.surveys import match_offers_to_visits
from visitlens.sources.tables import read_tables


def completed_offers(surveys: DataFrame) -> DataFrame:
    """Return each completed survey's earliest offer; break ties by lowest user id, nulls last."""
    offer = struct("offered_timestamp_utc", isnull("user_id"), "user_id")
    return (
        surveys.filter(all_not_null("completed_timestamp_utc"))
        .groupBy("survey_id")
        .agg(F.min(offer).alias("offer"))
        .select("survey_id", "offer.user_id", "offer.offered_timestamp_utc")
    )


def _extract_purchase_and_score(responses: DataFrame) -> DataFrame:
    """Parse each survey's latest answers into ``bought`` (1/0) and ``score``; null if invalid."""
    answer = col("answer_id")

    def pivot_answer(question: str, parsed_answer: Column) -> Column:
        return F.max(when(col("question") == question, parsed_answer))

    purchase_flag = when(answer == "Yes", 1).when(answer == "No", 0)
    score = when(answer.isin(*"12345"), answer.try_cast("int"))
    scorecard_responses = responses.filter(
        col("question").isin(PURCHASE_QUESTION, SCORE_QUESTION)
    )
    return (
        get_latest_answers(scorecard_responses, ["survey_id", "question"])
        .groupBy("survey_id")
        .agg(
            pivot_answer(PURCHASE_QUESTION, purchase_flag).alias("bought"),
            pivot_answer(SCORE_QUESTION, score).alias("score"),
        )
    )


def build_scorecard(
    surveys: DataFrame, responses: DataFrame, raw_visits: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compute purchase rate, mean score and estimated purchases per brand and UTC offer month.

    The estimate is the purchase rate multiplied by the brand's distinct visits in that month.
    """
    visit_counts = visits.groupBy(
        "brand", month_of("visit_date").alias("survey_month")
    ).agg(count_distinct("visit_id").alias("visits"))
    return (
        match_offers_to_visits(completed_offers(surveys), raw_visits)
        .filter(all_not_null("brand"))
        .join(_extract_purchase_and_score(responses), "survey_id", "left")
        .groupBy(
            "brand", month_of(utc_date("offered_timestamp_utc")).alias("survey_month")
        )
        .agg(
            count("*").alias("surveys"),
            count("bought").alias("purchase_answers"),
            avg("bought").alias("purchase_rate"),
            avg("score").alias("mean_score"),
        )
        .join(visit_counts, ["brand", "survey_month"], "left")
        .withColumn("estimated_purchases", col("purchase_rate") * zeroifnull("visits"))
        .drop("visits")
    )


def brand_survey_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's monthly purchase rate, satisfaction score and estimated purchases."""
    return build_scorecard(
        *read_tables(
            spark, data_dir, "surveys", "survey_responses", "raw_visits", "visits"
        )
    )
