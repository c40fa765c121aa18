"""Raking weights that make survey respondents representative of the full panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from visitlens.defaults import MIN_ACTIVE_DAYS, SURVEY_MONTH
from visitlens.functions.dates import Period
from visitlens.functions.daysets import count_distinct_days
from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import flag_matching
from visitlens.operators.raking import rake
from visitlens.sources.tables import filter_month_partition, read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir

RAKING_ITERATIONS = 20


def compute_respondent_weights(
    visits: DataFrame,
    responses: DataFrame,
    month: date,
    min_days: int = MIN_ACTIVE_DAYS,
    iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Rake a month's respondents to that month's visiting users, by app and then by activity.

    Each user is assigned their minimum ``app_id`` for the month, and counts as active with at
    least ``min_days`` distinct visit days.
    """
    dims = ["app_id", "is_active"]
    cell_key = struct(*dims).alias("cell")  # a struct key makes the join null-safe
    users = (
        visits.filter(all_not_null("user_id") & Period.month(month).holds("visit_date"))
        .groupBy("user_id")
        .agg(
            F.min("app_id").alias("app_id"),
            (count_distinct_days("visit_date") >= min_days).alias("is_active"),
        )
    )
    panel = checkpoint_to_shared_dir(
        flag_matching(
            users, filter_month_partition(responses, month), "user_id", "responded"
        )
    )
    cells = panel.groupBy(*dims).agg(
        count("*").alias("users"), count_if("responded").alias("respondents")
    )
    weights = rake(
        cells, traits=dims, sampled="respondents", population="users", sweeps=iterations
    )
    return (
        panel.filter("responded")
        .select("user_id", *dims, cell_key)
        .join(
            weights.select(cell_key, col("weight").alias("respondent_weight")), "cell"
        )
        .drop("cell")
    )


def respondent_raking_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = SURVEY_MONTH,
    min_days: int = MIN_ACTIVE_DAYS,
    sweeps: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Weight one month's survey respondents to match that month's panel by app and activity."""
    visits, responses = read_tables(spark, data_dir, "visits", "survey_responses")
    return compute_respondent_weights(visits, responses, month, min_days, sweeps)
