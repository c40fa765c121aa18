"""Device reports: visits and rejection rates by device model, and users who share a device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from visitlens.defaults import PHONE_MODEL
from visitlens.functions.measures import all_not_null, percentage, sum_if
from visitlens.operators.graphs import connected_components
from visitlens.operators.joins import join_lookup, salted_semi_join
from visitlens.operators.timelines import as_of_join
from visitlens.reports.rejections import all_stops
from visitlens.sources.tables import read_table, read_tables

# Device ids with more users than this are treated as placeholders rather than real devices.
MAX_USERS_PER_DEVICE = 10


def visits_of_model_owners(
    visits: DataFrame, user_devices: DataFrame, model: str
) -> DataFrame:
    """Return all visits by users who ever had a device whose model name contains ``model``."""
    matching_devices = user_devices.filter(col("device_model").contains(model))
    return salted_semi_join(visits, matching_devices, "user_id")


def visits_of_one_model_owner(
    visits: DataFrame, user_devices: DataFrame, model: str
) -> DataFrame:
    """Return all visits for the lowest user id with both visits and a device matching ``model``."""
    matching_devices = user_devices.filter(col("device_model").contains(model))
    owners = matching_devices.select("user_id").distinct()
    candidates = visits.select("user_id").distinct().join(owners, "user_id")
    return visits.filter(col("user_id") == candidates.agg(F.min("user_id")).scalar())


def rejection_rates_by_model(
    raw_visits: DataFrame, filtered_visits: DataFrame, user_devices: DataFrame
) -> DataFrame:
    """Count registered and rejected stops by the user's device model as of the time received.

    Stops that have no user or predate the user's first device are grouped under a null model.
    """
    stops_with_device = as_of_join(
        all_stops(raw_visits, filtered_visits).select(
            "user_id", "received_utc", "is_rejected"
        ),
        user_devices,
        key="user_id",
        event_time="received_utc",
        record_time="first_seen_utc",
        values=["device_model"],
        name="phone",
    )
    return (
        stops_with_device.groupBy("phone.device_model")
        .agg(
            F.sum("copies").alias("stops"),
            sum_if(col("is_rejected"), "copies").alias("rejected_visits"),
        )
        .select(
            "device_model",
            (col("stops") - col("rejected_visits")).alias("registered_visits"),
            "rejected_visits",
            percentage("rejected_visits", "stops").alias("rejected_percentage"),
        )
    )


def identity_groups(
    user_devices: DataFrame, max_users_per_device: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Group users linked transitively by shared devices, using the lowest user id as group id."""
    owners = (
        user_devices.filter(all_not_null("user_id"))
        .select("user_id", "device_id")
        .distinct()
    )
    # An edge from each owner to the device's lowest user id connects them without a self-join.
    shared_devices = (
        owners.groupBy("device_id")
        .agg(F.min("user_id").alias("target"), count("*").alias("users"))
        .filter(col("users").between(2, max_users_per_device))
    )
    edges = join_lookup(owners, shared_devices, "device_id", "inner")
    components = connected_components(edges.withColumnRenamed("user_id", "source"))
    return (
        owners.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id",
            coalesce("component", "user_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def device_model_visits(
    spark: SparkSession, data_dir: str, *, model: str = PHONE_MODEL
) -> DataFrame:
    """Return all registered stops for users with the given device model."""
    raw_visits, user_devices = read_tables(
        spark, data_dir, "raw_visits", "user_devices"
    )
    return visits_of_model_owners(raw_visits, user_devices, model)


def single_device_user_visits(
    spark: SparkSession, data_dir: str, *, model: str = PHONE_MODEL
) -> DataFrame:
    """Return all registered stops for one user with the given device model."""
    raw_visits, user_devices = read_tables(
        spark, data_dir, "raw_visits", "user_devices"
    )
    return visits_of_one_model_owner(raw_visits, user_devices, model)


def device_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stop rejection rate by the device model in use at the time."""
    tables = read_tables(
        spark, data_dir, "raw_visits", "filtered_visits", "user_devices"
    )
    return rejection_rates_by_model(*tables)


def panelist_identity_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    max_users_per_device: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Group user ids by shared devices, so reinstalls and additional apps count as one person."""
    return identity_groups(
        read_table(spark, data_dir, "user_devices"), max_users_per_device
    )
