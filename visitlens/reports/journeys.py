"""Brand transition reports, based on each user's consecutive visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from visitlens.defaults import LIMITED_SERVICE
from visitlens.functions.measures import share_of_group
from visitlens.operators.graphs import page_rank
from visitlens.operators.timelines import consecutive_pairs
from visitlens.sources.tables import read_table, read_tables
from visitlens.sources.workspace import materialize_to_parquet


def count_brand_transitions(visits: DataFrame, *, same_day: bool = False) -> DataFrame:
    """Count transitions (``moves``) from a ``source`` brand to the next visit's ``target`` brand.

    Duplicate visits count once. Ties on arrival time are broken by visit id, then brand.
    """
    transitions = consecutive_pairs(
        visits, key="user_id", time="arrival_local", values=["visit_id", "brand"]
    )
    if same_day:
        transitions = transitions.filter(
            to_date("source.arrival_local") == to_date("target.arrival_local")
        )
    brand_columns = (
        col(endpoint)["brand"].alias(endpoint) for endpoint in ("source", "target")
    )
    return transitions.groupBy(*brand_columns).agg(count("*").alias("moves"))


def switching_within_market(
    visits: DataFrame, brands: DataFrame, market: str
) -> DataFrame:
    """Compute brand transition counts and shares in a market, regardless of time between visits."""
    market_visits = visits.join(
        brands.filter(col("market") == market), "brand", "left_semi"
    )
    return (
        count_brand_transitions(market_visits)
        .withColumnsRenamed({"source": "from_brand", "target": "to_brand"})
        .withColumn("move_share", share_of_group("moves", "from_brand"))
    )


def flow_scores(visits: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute inbound counts, outbound counts and PageRank over same-day changes of brand."""
    is_brand_change = col("source") != col("target")
    transitions = materialize_to_parquet(
        count_brand_transitions(visits, same_day=True).filter(is_brand_change)
    )
    scores = page_rank(transitions.withColumnRenamed("moves", "weight"), damping)
    inbound = transitions.select(
        col("target").alias("brand"), col("moves").alias("moves_in")
    )
    outbound = transitions.select(
        col("source").alias("brand"), col("moves").alias("moves_out")
    )
    return (
        inbound.unionByName(outbound, allowMissingColumns=True)
        .fillna(0)
        .groupBy("brand")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
        .join(scores.toDF("brand", "flow_score"), "brand")
    )


def brand_switching(
    spark: SparkSession, data_dir: str, *, market: str = LIMITED_SERVICE
) -> DataFrame:
    """Report how often each brand's visitors return or switch to each competitor in a market."""
    return switching_within_market(
        *read_tables(spark, data_dir, "visits", "brands"), market
    )


def brand_flow_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Score brands by PageRank over same-day foot traffic between them."""
    return flow_scores(read_table(spark, data_dir, "visits"), damping)
