"""Bootstrap confidence intervals for brand shares.

Visits from the same user are not independent, so resampling is done at the user level. The Poisson
bootstrap draws each user's weight independently, so all resamples can be computed in a single pass.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    percentile,
    sequence,
    stddev,
    when,
)

from visitlens.defaults import BURGER, SHARE_YEAR
from visitlens.functions.dates import Period
from visitlens.functions.measures import all_not_null, share_of_group
from visitlens.operators.sampling import poisson_draw
from visitlens.reports.shares import filter_by_flavor
from visitlens.sources.tables import read_tables

RESAMPLES = 300


def bootstrap_share_intervals(
    visits: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate each brand's visit share with its standard error and 95% confidence interval.

    Resamples are aggregated map-side as they are generated, so each task shuffles only one row per
    brand and resample. Resample 0 is the original data.
    """
    is_original = col("resample") == 0
    weight = when(is_original, 1).otherwise(
        poisson_draw(lit(seed), "user_id", "resample")
    )
    resampled_share = when(~is_original, col("share"))
    return (
        visits.filter(all_not_null("user_id"))
        .groupBy("user_id", "brand")
        .count()
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .groupBy("brand", "resample")
        .agg(count("*").alias("visitors"), F.sum(col("count") * weight).alias("visits"))
        .withColumn("share", share_of_group("visits", "resample"))
        .groupBy("brand")
        .agg(
            F.max("visitors").alias("visitors"),
            F.max(when(is_original, col("share"))).alias("visit_share"),
            stddev(resampled_share).alias("std_error"),
            percentile(resampled_share, 0.025).alias("share_low"),
            percentile(resampled_share, 0.975).alias("share_high"),
        )
    )


def brand_share_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    flavor: str = BURGER,
    year: int = SHARE_YEAR,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Estimate brand shares within a category for one year, with bootstrap confidence intervals."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    year_visits = visits.filter(Period.year(year).holds("visit_month"))
    category_visits = year_visits.join(
        filter_by_flavor(brands, flavor), "brand", "left_semi"
    )
    return bootstrap_share_intervals(category_visits, resamples, seed)
