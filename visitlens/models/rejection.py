"""A surrogate model of the visit filter. Disagreements with the filter flag likely filter errors.

The filter applies thresholds to a stop's dwell time, accuracy, distance and hour, which suits a
decision tree. Stops are first aggregated into narrow bins of those four features. The tree is
fitted to the bin counts, so it uses every row at a cost that does not grow with the row count.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    hour,
    lit,
    log2,
    when,
)

from visitlens.functions.measures import flag
from visitlens.models.store import get_or_fit_model
from visitlens.reports.rejections import all_stops
from visitlens.sources.tables import read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

SCORING_START_DATE = date(2019, 10, 1)

_BANDS_PER_DOUBLING = 3
_UNKNOWN_BAND = -1
_MAX_DEPTH = 10
_MIN_LEAF_FRACTION = 0.005  # as a fraction of the training stops


def _feature_bands() -> Column:
    def log_bucketize(col_name: str) -> Column:
        log_value = log2(col(col_name).cast("double") + 1)
        return when(col(col_name) >= 0, floor(log_value * _BANDS_PER_DOUBLING))

    bins = [
        *map(log_bucketize, ("dwell_seconds", "accuracy_m", "distance_m")),
        hour("arrival_local"),
    ]
    return array(*(coalesce(bin_id, lit(_UNKNOWN_BAND)).cast("int") for bin_id in bins))


def labelled_stops(raw_visits: DataFrame, filtered_visits: DataFrame) -> DataFrame:
    """Return the stops from both feeds with a binary ``rejected`` label (1 or 0)."""
    return all_stops(raw_visits, filtered_visits).withColumn(
        "rejected", flag(col("is_rejected"))
    )


def fit_rejection_model(stops: DataFrame, model_path: str) -> None:
    """Fit the model on the output of :func:`labelled_stops` and save it to a new path."""
    # Add one all-null stop per label so that fitting still works when there is no training data.
    placeholders = stops.sparkSession.range(2, numPartitions=1).toDF("rejected")
    binned_stops = (
        stops.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(_feature_bands().alias("bands"))
        .agg(avg("rejected").alias("rate"), count("*").alias("stops"))
        .select(array_to_vector("bands").alias("features"), "rate", "stops")
    )
    tree = DecisionTreeRegressor(
        labelCol="rate",
        weightCol="stops",
        predictionCol="probability",
        maxDepth=_MAX_DEPTH,
        minWeightFractionPerNode=_MIN_LEAF_FRACTION,
        maxBins=128,
        seed=0,
    )
    tree.fit(checkpoint_to_shared_dir(binned_stops)).save(model_path)


def score_stops(stops: DataFrame, model_path: str) -> DataFrame:
    """Add each stop's ``probability`` of rejection."""
    model = DecisionTreeRegressionModel.load(model_path)
    return model.transform(
        stops.withColumn("features", array_to_vector(_feature_bands()))
    ).drop("features")


def visit_rejection_model(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_from: date = SCORING_START_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the rejection probability of recent stops from the filter's past decisions.

    If an earlier run saved a model in ``out_dir`` for the same ``scored_from``, it is reused.
    """
    stops = labelled_stops(
        *read_tables(spark, data_dir, "raw_visits", "filtered_visits")
    )
    is_recent = col("shard_month") >= scored_from
    training_stops = stops.filter(~is_recent)
    model_dir = f"{resolve_output_dir(spark, out_dir)}/visit_rejection_model/before-{scored_from}"
    model_path = get_or_fit_model(
        spark, model_dir, lambda path: fit_rejection_model(training_stops, path)
    )
    scored = score_stops(stops.filter(is_recent), model_path)
    return scored.select("visit_id", "rejected", "probability")
