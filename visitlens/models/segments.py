"""User segmentation by the distribution of visits across markets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import join_lookup
from visitlens.sources.tables import read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir

NUM_SEGMENTS = 6
MIN_VISITS = 10


def market_profiles(
    visits: DataFrame, brands: DataFrame, min_visits: int = MIN_VISITS
) -> DataFrame:
    """Build each user's ``profile``: their fraction of visits per market, ordered by market name.

    Each brand maps to its alphabetically first market. Users need ``min_visits`` mapped visits.
    """
    valid_brands = brands.filter(all_not_null("brand", "market"))
    brand_markets = valid_brands.groupBy("brand").agg(F.min("market").alias("market"))
    markets = brand_markets.agg(sort_array(collect_set("market"))).scalar()
    profile = transform(
        "markets",
        lambda market: coalesce(try_element_at("by_market", market), lit(0))
        / col("visits"),
    )
    return (
        join_lookup(
            visits.filter(all_not_null("user_id")), brand_markets, "brand", "inner"
        )
        .groupBy("user_id", "market")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("visits"),
            map_from_entries(collect_list(struct("market", "count"))).alias(
                "by_market"
            ),
        )
        .filter(col("visits") >= min_visits)
        .withColumn("markets", markets)
        .select("user_id", "visits", profile.alias("profile"))
    )


def segment_users(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Cluster profiles with k-means and compute each one's squared distance to its centroid."""
    features_df = checkpoint_to_shared_dir(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    if features_df.isEmpty():
        assignments = features_df.withColumn("segment", lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=1e-3,
            solver="row",
            predictionCol="segment",
        )
        assignments = kmeans.fit(features_df).transform(features_df)
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return join_lookup(assignments, centroids, "segment", "inner").select(
        "user_id", "visits", "segment", squared_distance.alias("squared_distance")
    )


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = NUM_SEGMENTS,
    min_visits: int = MIN_VISITS,
    seed: int = 0,
) -> DataFrame:
    """Cluster users into segments by the mix of markets that they visit."""
    profiles = market_profiles(
        *read_tables(spark, data_dir, "visits", "brands"), min_visits
    )
    return segment_users(profiles, segments, seed)
