"""Predict the probability that an offered survey is completed.

A logistic regression uses three signals available at offer time: the survey's length and the
historical completion rates of its user and app. These statistics grow with the panel, so they are
stored as tables alongside the model and joined to the rows being scored.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    when,
)

from visitlens.defaults import SURVEY_MONTH
from visitlens.functions.measures import flag, all_not_null
from visitlens.models.store import get_or_fit_model
from visitlens.sources.tables import read_table
from visitlens.sources.workspace import checkpoint_to_shared_dir, resolve_output_dir

# Target-encoded keys, and the pseudo-count that smooths short histories toward the global rate.
_SMOOTHING_OFFERS = {"user_id": 5, "app_id": 50}
_LOI_CAP_MINUTES = 60  # Longer surveys are all equally unlikely to be completed


def labelled_offers(surveys: DataFrame) -> DataFrame:
    """Deduplicate surveys and select the offer-time columns plus the ``completed`` label."""
    completed = flag(all_not_null("completed_timestamp_utc")).alias("completed")
    return surveys.distinct().select("survey_id", "user_id", "app_id", "loi", completed)


def _with_features(
    offers: DataFrame, model_path: str, *, in_training: bool
) -> DataFrame:
    """Add ``features``, using leave-one-out completion rates during training."""
    minutes = when(col("loi") > 0, least("loi", lit(_LOI_CAP_MINUTES)))
    features: list[Column] = [minutes, flag(minutes.isNull())]
    own_offers, own_completions = (1, col("completed")) if in_training else (0, 0)
    for key, smoothing in _SMOOTHING_OFFERS.items():
        stats_df = offers.sparkSession.read.parquet(f"{model_path}/by_{key}")
        offers = offers.join(
            stats_df.select(key, struct("*").alias(f"by_{key}")), key, "left"
        )
        stats = col(f"by_{key}")
        other_offers = stats["offers"] - own_offers
        residual = (
            stats["completions"] - own_completions - other_offers * stats["usual_rate"]
        )
        features.append(residual / (other_offers + smoothing))
    imputed = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    return offers.withColumn("features", array_to_vector(array(*imputed)))


def fit_completion_model(offers: DataFrame, model_path: str) -> None:
    """Fit a model on the output of :func:`labelled_offers` and save it to a new path."""
    # Add one dummy offer per class so the fit is defined even if the history lacks a class.
    dummy_offers = offers.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("completed")
    )
    history = checkpoint_to_shared_dir(
        offers.unionByName(dummy_offers, allowMissingColumns=True)
    )
    (global_rate,) = history.agg(avg("completed")).first()
    for key in _SMOOTHING_OFFERS:
        stats_df = history.groupBy(key).agg(
            count("*").alias("offers"),
            F.sum("completed").alias("completions"),
            lit(global_rate).alias("usual_rate"),
        )
        stats_df.write.parquet(f"{model_path}/by_{key}")
    training = _with_features(history, model_path, in_training=True).select(
        "features", "completed"
    )
    regression = LogisticRegression(labelCol="completed", regParam=1e-3, tol=1e-4)
    regression.fit(checkpoint_to_shared_dir(training)).save(f"{model_path}/regression")


def score_offers(offers: DataFrame, model_path: str) -> DataFrame:
    """Add the completion ``probability``, based only on ``user_id``, ``app_id`` and ``loi``."""
    regression = LogisticRegressionModel.load(f"{model_path}/regression")
    scored = regression.transform(_with_features(offers, model_path, in_training=False))
    return scored.select(
        *offers.columns, vector_to_array("probability")[1].alias("probability")
    )


def survey_completion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = SURVEY_MONTH,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict completion probabilities for one month's offers, training on earlier months.

    If ``out_dir`` already contains a model for that month, it is reused without retraining.
    """
    surveys = read_table(spark, data_dir, "surveys")
    month = month.replace(day=1)
    history = labelled_offers(surveys.filter(col("shard_month") < month))
    model_dir = (
        f"{resolve_output_dir(spark, out_dir)}/survey_completion_model/before-{month}"
    )
    model_path = get_or_fit_model(
        spark, model_dir, lambda path: fit_completion_model(history, path)
    )
    offers = labelled_offers(surveys.filter(col("shard_month") == month))
    return score_offers(offers, model_path).select(
        "survey_id", "completed", "probability"
    )
