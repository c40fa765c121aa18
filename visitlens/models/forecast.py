"""Forecasts of weekly brand visits.

Weekly visits per brand are noisy, and most of their variation comes from panel growth. The forecast
is therefore top-down: the all-brand total follows a damped trend and is allocated by brand share.

A brand's baseline share comes from its exponentially weighted history, which stabilises small
brands. It is adjusted towards the share of the last four weeks to the extent that the difference
exceeds sampling noise (James-Stein shrinkage), so real changes in large brands are tracked at once.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
)

from visitlens.functions.measures import sum_if
from visitlens.reports.traffic import weekly_counts
from visitlens.sources.tables import read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir

FIRST_FORECAST_WEEK = date(2019, 11, 4)

_BLOCK_WEEKS = 4  # level and trend come from the last three blocks of this many weeks
_TREND_DAMPING = 0.5
_SHARE_HALF_LIFE_WEEKS = 8
_DISPERSION = 2  # variance-to-mean ratio of a count; above 1 because of repeat visits


def forecast_weeks(
    weekly_visits: DataFrame, first_week: date, weeks: int = 4
) -> DataFrame:
    """Forecast ``weeks`` weeks from the Monday ``first_week`` for each brand seen before it.

    ``weekly_visits`` has columns ``(brand, visit_week, visits)``; a missing week counts as 0. Rows
    on or after ``first_week`` are ignored.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"first_week must be a Monday, got {first_week}")
    age_weeks = datediff(lit(first_week), "visit_week") / 7 - 1
    last_block, middle_block, first_block = (
        sum_if(floor(age_weeks / _BLOCK_WEEKS) == n, "visits") for n in range(3)
    )
    history_aggs = [
        F.sum(col("visits") * F.pow(0.5, age_weeks / _SHARE_HALF_LIFE_WEEKS)).alias(
            "weight"
        ),
        last_block.alias("recent"),
    ]
    # Take the median of both block deltas and 0, so only growth common to both is extrapolated.
    growth = sort_array(
        array(last_block - middle_block, middle_block - first_block, lit(0))
    )[1].alias("growth")

    history = weekly_visits.filter(col("visit_week") < first_week)
    totals = history.agg(struct(*history_aggs, growth)).scalar()
    blocks_ahead = (col("ahead") + (_BLOCK_WEEKS + 1) / 2) / _BLOCK_WEEKS
    total_forecast = (
        totals["recent"] + _TREND_DAMPING * totals["growth"] * blocks_ahead
    ) / _BLOCK_WEEKS

    expected = totals["recent"] * try_divide(col("weight"), totals["weight"])
    residual = col("recent") - expected
    noise_variance = _DISPERSION * greatest(expected, lit(1))
    residual_weight = greatest(
        1 - try_divide(noise_variance, residual * residual), lit(0)
    )
    share = try_divide(expected + residual_weight * residual, totals["recent"])
    return (
        history.groupBy("brand")
        .agg(*history_aggs)
        .withColumn("ahead", explode(lit(list(range(weeks)))))
        .select(
            "brand",
            date_add(lit(first_week), col("ahead") * 7).alias("visit_week"),
            greatest(share * total_forecast, lit(0.0)).alias("forecast_visits"),
        )
    )


def brand_weekly_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 4,
) -> DataFrame:
    """Forecast the weekly visits of every curated top brand, alongside the actual visits."""
    history, top_brand_list = read_tables(
        spark, data_dir, "visits_history", "top_brand_list"
    )
    visits = history.filter(col("visit_date") < first_week + timedelta(weeks=weeks))
    weekly_visits = checkpoint_to_shared_dir(
        weekly_counts(visits).join(top_brand_list, "brand", "left_semi")
    )
    return (
        forecast_weeks(weekly_visits, first_week, weeks)
        .join(weekly_visits, ["brand", "visit_week"], "left")
        .select(
            "brand",
            "visit_week",
            coalesce("visits", lit(0)).alias("actual_visits"),
            "forecast_visits",
        )
    )
