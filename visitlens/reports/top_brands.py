"""Weekly brand visits and the three definitions of a top brand.

A brand is top *by volume* if it ranks high in all-time panel visits, *by industry rank* if it
appears in an external ranking, and *by list* if it is on the curated list.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from visitlens.defaults import TOP_BRANDS
from visitlens.functions.measures import flag, all_not_null
from visitlens.operators.joins import flag_matching
from visitlens.operators.ranking import with_count_rank
from visitlens.sources.tables import read_tables


def _has_industry_rank() -> Column:
    return all_not_null("foot_traffic_industry_rank") | all_not_null(
        "transaction_industry_rank"
    )


def visits_per_stored_week(visits: DataFrame, count_column: str) -> DataFrame:
    """Count visit rows per brand and ``visit_week``, including null keys."""
    return visits.groupBy("brand", "visit_week").agg(count("*").alias(count_column))


def volume_ranks(visits: DataFrame) -> DataFrame:
    """Compute each brand's visit count and ``volume_rank``. The null brand is also ranked."""
    brand_counts = visits.groupBy("brand").agg(count("*").alias("visits"))
    return with_count_rank(brand_counts, "visits", "volume_rank")


def weekly_by_volume(
    history: DataFrame, visits: DataFrame, top: int = TOP_BRANDS
) -> DataFrame:
    """Count weekly brand visits in ``history`` and flag top brands by volume rank in ``visits``.

    The flag is null for null or unranked brands.
    """
    is_top = flag(col("volume_rank") <= top)
    brand_flags = volume_ranks(visits).select("brand", is_top.alias("top_brand"))
    return visits_per_stored_week(history, "visits_per_week").join(
        brand_flags, "brand", "left"
    )


def weekly_by_industry_rank(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Count weekly brand visits and flag brand records that have an industry rank.

    Both rows and counts fan out per brand record: a brand with two records gets two rows per
    week, each with double its visits. A brand with no record gets one row, flagged 0.
    """
    brand_records = brands.select(
        "brand", _has_industry_rank().alias("is_ranked")
    ).join(brands.groupBy("brand").agg(count("*").alias("records")), "brand")
    return (
        visits_per_stored_week(visits, "visits")
        .join(brand_records, "brand", "left")
        .select(
            "brand",
            "visit_week",
            (col("visits") * coalesce("records", lit(1))).alias("weekly_visits"),
            flag(col("is_ranked")).alias("top_brands"),
        )
    )


def flag_curated_brands(
    weekly_visits: DataFrame, top_brand_list: DataFrame
) -> DataFrame:
    """Set ``top_brands`` to 1 for the brands on the curated list, and to 0 for all others."""
    flagged_visits = flag_matching(weekly_visits, top_brand_list, "brand", "is_listed")
    return flagged_visits.withColumn("top_brands", flag(col("is_listed"))).drop(
        "is_listed"
    )


def compare_definitions(
    visits: DataFrame,
    brands: DataFrame,
    top_brand_list: DataFrame,
    top: int = TOP_BRANDS,
) -> DataFrame:
    """Return one row per brand in any of the three tables, with a flag for each definition."""
    industry_flags = brands.select("brand", _has_industry_rank().alias("is_ranked"))
    curated_flags = top_brand_list.select("brand", lit(True).alias("is_listed"))
    return (
        volume_ranks(visits)
        .unionByName(industry_flags, allowMissingColumns=True)
        .unionByName(curated_flags, allowMissingColumns=True)
        .filter(all_not_null("brand"))
        .groupBy("brand")
        .agg(
            coalesce(F.max("visits"), lit(0)).alias("visits"),
            F.max("volume_rank").alias("volume_rank"),
            flag(F.max("volume_rank") <= top).alias("by_volume"),
            flag(bool_or("is_ranked")).alias("by_industry_rank"),
            flag(bool_or("is_listed")).alias("by_list"),
        )
    )


def top_brand_definitions(
    spark: SparkSession, data_dir: str, *, top: int = TOP_BRANDS
) -> DataFrame:
    """Report each brand's top-brand status by visit volume, industry rank and curated list."""
    tables = read_tables(spark, data_dir, "visits", "brands", "top_brand_list")
    return compare_definitions(*tables, top)
