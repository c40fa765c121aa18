"""Survey answer reports. Questions and answers are compared by exact string match."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    row_number,
    struct,
    unix_micros,
    when,
)

from visitlens.defaults import (
    GENDER_ANSWERS,
    GENDER_QUESTION,
    SURVEY_MONTH,
    SURVEY_PLATFORM,
)
from visitlens.functions.measures import all_not_null, share_of_group, group_total
from visitlens.operators.skew import row_salt
from visitlens.sources.tables import filter_month_partition, read_table, read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir


def _answer_group(named_answers: Sequence[str]) -> Column:
    answer = col("answer_id")
    return (
        when(answer.isin(*named_answers), answer)
        .otherwise("Other")
        .alias("answer_group")
    )


def filter_responses(responses: DataFrame, question: str, month: date) -> DataFrame:
    """Filter responses to one question and month, keeping duplicates and amended answers."""
    return filter_month_partition(responses, month).filter(col("question") == question)


def get_latest_answers(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest non-null answer for each key.

    Null timestamps are treated as the earliest, and ties go to the smallest ``answer_id``.
    """
    answered_at = col("answered_timestamp_utc")
    latest_first = struct(answered_at.isNull(), -unix_micros(answered_at), "answer_id")
    return (
        responses.filter(all_not_null("answer_id"))
        .groupBy(*keys)
        .agg(F.min(latest_first)["answer_id"].alias("answer_id"))
    )


def user_answer_groups(
    responses: DataFrame, question: str, named_answers: Sequence[str]
) -> DataFrame:
    """Return each user's latest answer as ``answer_group``, mapping unlisted ones to 'Other'."""
    latest = get_latest_answers(
        responses.filter(col("question") == question), ["user_id"]
    )
    return latest.select("user_id", _answer_group(named_answers))


def respondents_by_group(
    responses: DataFrame, named_answers: Sequence[str]
) -> DataFrame:
    """Count distinct users per named answer, grouping unlisted and skipped answers as 'Other'."""
    return (
        responses.filter(all_not_null("user_id"))
        .groupBy(_answer_group(named_answers))
        .agg(count_distinct("user_id").alias("respondents"))
    )


def final_answer_shares(responses: DataFrame) -> DataFrame:
    """Compute the count and share of surveys by final answer, per month and closed question."""
    valid_responses = responses.filter(all_not_null("survey_id", "question"))
    return (
        get_latest_answers(valid_responses, ["shard_month", "survey_id", "question"])
        .groupBy("shard_month", "question", "answer_id")
        .agg(count("*").alias("final_answers"))
        .withColumn(
            "answer_share", share_of_group("final_answers", "shard_month", "question")
        )
    )


def audience_by_answer(
    visits: DataFrame, responses: DataFrame, question: str, named_answers: Sequence[str]
) -> DataFrame:
    """Segment each brand's visitors by their latest answer to a question.

    ``audience_index`` is 100 when a group's share of the brand's visitors equals its share of all
    visitors who answered.
    """
    groups = user_answer_groups(responses, question, named_answers)
    # Flag one row per user so the same pass can count each group's distinct users.
    is_first_row = (
        row_number().over(Window.partitionBy("user_id").orderBy("brand")) == 1
    )
    audiences = checkpoint_to_shared_dir(
        visits.filter(all_not_null("brand"))
        .groupBy("user_id", "brand")
        .count()
        .join(groups, "user_id")
        .withColumn("is_marked", is_first_row)
        .groupBy("brand", "answer_group")
        .agg(
            F.sum("count").alias("visits"),
            count("*").alias("visitors"),
            count_if("is_marked").alias("marks"),
        )
    )
    baseline_share = (
        group_total("marks", "answer_group") / audiences.agg(F.sum("marks")).scalar()
    )
    return (
        audiences.withColumn("audience_share", share_of_group("visitors", "brand"))
        .withColumn("audience_index", col("audience_share") * 100 / baseline_share)
        .drop("marks")
    )


def question_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = GENDER_QUESTION,
    platform: str = SURVEY_PLATFORM,
    month: date = SURVEY_MONTH,
) -> DataFrame:
    """Return one month's responses to one question on one survey platform, sorted by survey."""
    responses = filter_responses(
        read_table(spark, data_dir, "survey_responses"), question, month
    )
    # A sort sends equal keys to one task, so add a salt to split surveys with many responses.
    return (
        responses.filter(col("survey_platform") == platform)
        .select("survey_id", "user_id", "answer_id", row_salt(responses).alias("salt"))
        .orderBy(asc_nulls_last("survey_id"), "user_id", "answer_id", "salt")
        .drop("salt")
    )


def answer_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = GENDER_QUESTION,
    month: date = SURVEY_MONTH,
) -> DataFrame:
    """Count one month's responses to one question by answer."""
    responses = read_table(spark, data_dir, "survey_responses")
    return filter_responses(responses, question, month).groupBy("answer_id").count()


def answer_bucket_respondents(
    spark: SparkSession, data_dir: str, *, month: date = SURVEY_MONTH
) -> DataFrame:
    """Count one month's distinct respondents by stated gender: female, male or other."""
    responses = read_table(spark, data_dir, "survey_responses")
    return respondents_by_group(
        filter_responses(responses, GENDER_QUESTION, month), GENDER_ANSWERS
    )


def question_answer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly answer shares for every closed question, using each survey's final answer."""
    return final_answer_shares(read_table(spark, data_dir, "survey_responses"))


def brand_audience_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's visitors by stated gender, indexed against all visitors who answered."""
    visits, responses = read_tables(spark, data_dir, "visits", "survey_responses")
    return audience_by_answer(visits, responses, GENDER_QUESTION, GENDER_ANSWERS)
