"""Reproducible user-level sampling for analyses that do not need the full panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from visitlens.functions.measures import all_not_null
from visitlens.operators.joins import salted_join
from visitlens.operators.sampling import stratified_sample
from visitlens.sources.stored import save_snapshot
from visitlens.sources.tables import read_table
from visitlens.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

USERS_TABLE = "sampled_users"
VISITS_TABLE = "sampled_visits"


def sample_users(visits: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample one in every ``one_in`` users per app, with their visit count and ``sample_weight``.

    Users are stratified by their minimum app ID. Visit count does not affect selection probability.
    """
    users = (
        visits.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.min("app_id").alias("app_id"), count("*").alias("visits"))
    )
    return stratified_sample(
        checkpoint_to_shared_dir(users),
        key="user_id",
        stratum="app_id",
        one_in=one_in,
        seed=seed,
    )


def panel_user_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    one_in: int = 10,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Sample panel users stratified by app, and save the users and their weighted visits."""
    snapshot_dir = resolve_output_dir(spark, out_dir)
    visits = read_table(spark, data_dir, "visits")
    sampled_users = save_snapshot(
        sample_users(visits, one_in, seed), USERS_TABLE, snapshot_dir
    ).read()
    weighted_visits = salted_join(
        visits, sampled_users.select("user_id", "sample_weight"), "user_id"
    )
    save_snapshot(weighted_visits, VISITS_TABLE, snapshot_dir)
    return sampled_users
