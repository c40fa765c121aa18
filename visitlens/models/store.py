"""Persistence for fitted models, so that new rows can be scored without retraining."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from visitlens.sources import files


def get_or_fit_model(
    spark: SparkSession, model_dir: str, fit: Callable[[str], None]
) -> str:
    """Return the path of the model under ``model_dir``, calling ``fit(path)`` if there is none.

    Each attempt writes to a unique path and publishes a marker file only on completion, so an
    interrupted fit is never loaded and does not block a retry.
    """
    marker_path = f"{model_dir}/fitted"
    if not files.exists(spark, marker_path):
        attempt_id = f"fit-{uuid4().hex}"
        fit(f"{model_dir}/{attempt_id}")
        files.publish_text(spark, marker_path, attempt_id)
    return f"{model_dir}/{files.read_text(spark, marker_path)}"
