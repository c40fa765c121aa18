"""Alerts on users who become frequent visitors of a watched brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from visitlens.defaults import FREQUENT_VISIT_THRESHOLD, WATCHED_BRAND
from visitlens.functions.measures import all_not_null
from visitlens.operators.skew import deduplicate_stream
from visitlens.sources.stored import StoredTable
from visitlens.sources.tables import stream_table
from visitlens.sources.workspace import resolve_output_dir
from visitlens.streaming.runner import (
    run_available_now,
    build_deduplicated_log_writer,
    pin_parameters,
)


def build_alerts_writer(
    visits: DataFrame,
    alert_log: StoredTable,
    brand: str,
    more_than: int = FREQUENT_VISIT_THRESHOLD,
) -> DataStreamWriter:
    """Build a writer that alerts once per user and ``visit_month`` above ``more_than`` distinct visits."""
    pin_parameters(alert_log, brand=brand, more_than=more_than)
    key_columns = ["user_id", "visit_month"]
    brand_visits = visits.filter((col("brand") == brand) & all_not_null(*key_columns))
    frequent_visitors = (
        deduplicate_stream(brand_visits.select(*key_columns, "visit_id"))
        .groupBy(*key_columns)
        .count()
        .filter(col("count") > more_than)
        .select(*key_columns, lit(brand).alias("brand"))
    )
    return build_deduplicated_log_writer(frequent_visitors, alert_log, key_columns)


def stream_frequent_visitor_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    brand: str = WATCHED_BRAND,
    more_than: int = FREQUENT_VISIT_THRESHOLD,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert as soon as a user becomes a frequent visitor of a brand in a month.

    Use a separate ``out_dir`` for each watched brand.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/frequent_visitor_alerts"
    alert_log = StoredTable(spark, path, month_column="visit_month")
    visits = stream_table(spark, data_dir, "visits", files_per_batch)
    run_available_now(spark, build_alerts_writer(visits, alert_log, brand, more_than))
    return alert_log.read()
