"""Brand affinity reports: audience overlap and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    size,
    try_divide,
)

from visitlens.defaults import SHARE_YEAR
from visitlens.functions.dates import Period
from visitlens.functions.measures import all_not_null
from visitlens.operators.itemsets import find_frequent_itemsets, count_pairs
from visitlens.operators.joins import semi_join
from visitlens.sources.tables import read_table, read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir


def brands_per_user(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Collect each user's visited brands into an ``items`` array, bounded by the brand table."""
    return (
        visits.filter(all_not_null("user_id"))
        .join(brands, "brand", "left_semi")
        .groupBy("user_id")
        .agg(collect_set("brand").alias("items"))
    )


def cross_visitation(visits: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute audience sizes, overlap and lift for each pair of known brands sharing a visitor.

    Lift is the observed overlap divided by the overlap expected if the brands were independent.
    """
    baskets = checkpoint_to_shared_dir(brands_per_user(visits, brands).select("items"))
    audiences = baskets.select(explode("items").alias("brand")).groupBy("brand").count()
    total_users = baskets.agg(count("*")).scalar()
    lift = (col("baskets").cast("double") * total_users) / (
        col("visitors_a").cast("double") * col("visitors_b")
    )
    return (
        count_pairs(baskets)
        .withColumns({"brand_a": col("items")[0], "brand_b": col("items")[1]})
        .join(audiences.toDF("brand_a", "visitors_a"), "brand_a")
        .join(audiences.toDF("brand_b", "visitors_b"), "brand_b")
        .select(
            "brand_a",
            "brand_b",
            "visitors_a",
            "visitors_b",
            col("baskets").alias("shared_visitors"),
            lift.alias("lift"),
        )
    )


def find_monthly_brand_sets(
    visits: DataFrame, min_support: float = 0.01, min_baskets: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or more brands.

    A basket contains the brands that one user visited in one ``visit_month``. An itemset must
    appear in at least the fraction ``min_support`` of all baskets, and in at least ``min_baskets``.
    """
    basket_keys = ["user_id", "visit_month"]
    item_keys = [*basket_keys, "brand"]
    items = checkpoint_to_shared_dir(
        visits.filter(all_not_null(*item_keys)).select(*item_keys).distinct()
    )
    total_baskets = items.select(*basket_keys).distinct().count()
    # Use Fraction: in floating point 0.07 * 100 exceeds 7, which would drop sets at the threshold.
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    # Only a limited number of brands can reach minimum support, so pruning bounds the basket size.
    frequent_brands = items.groupBy("brand").count().filter(col("count") >= min_count)
    baskets = (
        semi_join(items, frequent_brands, "brand")
        .groupBy(*basket_keys)
        .agg(collect_list("brand").alias("items"))
        .select("items")
    )
    return find_frequent_itemsets(checkpoint_to_shared_dir(baskets), min_count).select(
        col("items").alias("brand_set"),
        size("items").alias("set_size"),
        "baskets",
        try_divide(col("baskets"), lit(total_baskets)).alias("support"),
    )


def brand_cross_visitation(
    spark: SparkSession, data_dir: str, *, year: int = SHARE_YEAR
) -> DataFrame:
    """Report shared visitors and lift for each pair of brands in one year."""
    visits, brands = read_tables(spark, data_dir, "visits", "brands")
    return cross_visitation(
        visits.filter(Period.year(year).holds("visit_month")), brands
    )


def frequent_brand_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.01,
    min_baskets: int = 10
) -> DataFrame:
    """Report the sets of two or more brands that users frequently visit in the same month."""
    return find_monthly_brand_sets(
        read_table(spark, data_dir, "visits"), min_support, min_baskets
    )
