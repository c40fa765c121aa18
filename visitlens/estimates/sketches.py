"""Approximate audience sizes and dwell times using fixed-size sketches merged map-side."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    posexplode,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from visitlens.functions.dates import explode_month_offsets, month_of
from visitlens.functions.measures import all_not_null
from visitlens.reports.rejections import all_stops
from visitlens.sources.stored import save_snapshot
from visitlens.sources.tables import read_table, read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir

REACH_TABLE = "brand_month_sketches"

_HLL_BITS = 14  # at most 16 KB per sketch, with a standard error of 0.8%
_THETA_BITS = 13  # at most 64 KB per sketch, with a standard error of 1.1%
_QUANTILE_ACCURACY = 1000  # relative rank error is at most 1 / accuracy


def build_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of visitors per brand and calendar month."""
    return (
        visits.filter(all_not_null("user_id", "brand", "visit_date"))
        .groupBy("brand", month_of("visit_date").alias("visit_month"))
        .agg(hll_sketch_agg("user_id", _HLL_BITS).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame, months: int = 3) -> DataFrame:
    """Estimate monthly and trailing ``months``-month reach from :func:`build_visitor_sketches`."""
    month_sketch = when(col("sketched_month") == col("visit_month"), col("sketch"))
    return (
        sketches.withColumnRenamed("visit_month", "sketched_month")
        .withColumn(
            "visit_month", explode_month_offsets("sketched_month", range(months))
        )
        .groupBy("brand", "visit_month")
        .agg(
            F.max(hll_sketch_estimate(month_sketch)).alias("visitors"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"visitors_{months}_months"
            ),
        )
        .filter(all_not_null("visitors"))
    )


def estimate_audience_overlap(visits: DataFrame, brand_list: DataFrame) -> DataFrame:
    """Estimate combined and shared visitors for each pair of listed brands using Theta sketches.

    Visits are aggregated to one sketch per listed brand before pairing, so there is exactly one
    pair per output row, regardless of the number of visits.
    """
    sketches = checkpoint_to_shared_dir(
        visits.filter(all_not_null("user_id"))
        .join(brand_list, "brand", "left_semi")
        .groupBy("brand")
        .agg(theta_sketch_agg("user_id", _THETA_BITS).alias("sketch"))
    )
    pairs = (
        sketches.agg(sort_array(collect_list("brand")).alias("names"))
        .select("names", posexplode("names").alias("place", "brand_b"))
        .repartition("brand_b")
        .select(explode(F.slice("names", 1, col("place"))).alias("brand_a"), "brand_b")
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", _THETA_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        pairs.join(sketches.toDF("brand_b", "sketch_b"), "brand_b")
        .join(sketches.toDF("brand_a", "sketch_a"), "brand_a")
        .select(
            "brand_a",
            "brand_b",
            union_size.alias("combined_visitors"),
            least(intersection_size, union_size).alias("shared_visitors"),
        )
    )


def estimate_dwell_quantiles(
    raw_visits: DataFrame, filtered_visits: DataFrame
) -> DataFrame:
    """Estimate the 10th, 50th and 95th percentiles of known dwell times per brand and outcome."""
    percentiles = (10, 50, 95)
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("dwell_seconds", fractions, _QUANTILE_ACCURACY)
    return (
        all_stops(raw_visits, filtered_visits)
        .filter(col("dwell_seconds") >= 0)
        .groupBy("brand", "outcome")
        .agg(
            count("*").alias("visits"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def approx_brand_reach(
    spark: SparkSession, data_dir: str, *, months: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Store a visitor sketch per brand and month, and estimate monthly and trailing reach."""
    sketches = build_visitor_sketches(read_table(spark, data_dir, "visits"))
    return estimate_reach(save_snapshot(sketches, REACH_TABLE, out_dir).read(), months)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared audience for each pair of curated top brands."""
    return estimate_audience_overlap(
        *read_tables(spark, data_dir, "visits", "top_brand_list")
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time percentiles per brand, for registered and rejected stops."""
    return estimate_dwell_quantiles(
        *read_tables(spark, data_dir, "raw_visits", "filtered_visits")
    )
