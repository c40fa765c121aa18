"""Detection and attribution of sustained shifts in a brand's traffic.

Traffic is a brand's visits per day of data, so panel growth alone is not a shift. A shift is
sustained if the monthly rates after it are all above, or all below, every monthly rate before it.

Every brand is tested in every month, so the false discovery rate is controlled across all tests.
:mod:`visitlens.models.shift_effects` decomposes each shift into the effects of its possible causes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    exp,
    first,
    floor,
    greatest,
    last,
    last_day,
    least,
    lit,
    signum,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from visitlens.defaults import AS_OF
from visitlens.functions.dates import (
    explode_month_offsets,
    month_number,
    month_of,
    month_start,
)
from visitlens.functions.daysets import count_distinct_days
from visitlens.functions.measures import all_not_null
from visitlens.models.shift_effects import (
    CAUSES,
    SHIFT_KEY,
    SIDES,
    aggregate_side,
    on_side,
    estimate_shift_effects,
)
from visitlens.sources.tables import read_tables
from visitlens.sources.workspace import checkpoint_to_shared_dir

SPAN_MONTHS = 3
MIN_RATIO = 1.25
MIN_Z_SCORE = 2.5
FALSE_DISCOVERY_RATE = 0.1

_MIN_CAUSE_Z_SCORE = 3.0


def user_exposure(visits: DataFrame, user_days: DataFrame) -> DataFrame:
    """Return each user's ``days`` of data per ``month``, with their app and SDK version.

    Reported days are clamped between the observed days and the length of the month. For months
    without visits, the app and version are forward-filled, or else back-filled.
    """
    observed = visits.select(
        "user_id",
        "app_id",
        "sdk_version",
        "visit_date",
        month_of("visit_date").alias("month"),
    )
    reported = user_days.select(
        "user_id", "days_data", month_of("visit_month").alias("month")
    )
    days = greatest(F.max("days_data"), count_distinct_days("visit_date"))
    running_window = Window.partitionBy("user_id").orderBy("month")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_cols = {
        column: coalesce(
            last(column, ignorenulls=True).over(running_window),
            first(column, ignorenulls=True).over(full_window),
        )
        for column in ("app_id", "sdk_version")
    }
    return (
        observed.unionByName(reported, allowMissingColumns=True)
        .filter(all_not_null("user_id", "month"))
        .groupBy("user_id", "month")
        .agg(
            least(days, dayofmonth(last_day("month"))).alias("days"),
            F.min("app_id").alias("app_id"),
            F.max("sdk_version").alias("sdk_version"),
        )
        .filter(col("days") > 0)
        .withColumns(filled_cols)
    )


def _count_user_stops(
    visits: DataFrame, filtered_visits: DataFrame, exposure: DataFrame
) -> DataFrame:
    """Count clean ``visits`` and all detected ``stops`` per brand and observed user-month."""

    def label_feed(df: DataFrame, date_col: Column, is_clean: bool) -> DataFrame:
        month = month_of(date_col).alias("month")
        return df.select("user_id", "brand", month, lit(is_clean).alias("is_clean"))

    return (
        label_feed(visits, col("visit_date"), is_clean=True)
        .unionByName(
            label_feed(filtered_visits, to_date("arrival_local"), is_clean=False)
        )
        .filter(all_not_null("brand"))
        .groupBy("user_id", "month", "brand")
        .agg(count_if("is_clean").alias("visits"), count("*").alias("stops"))
        .join(exposure, ["user_id", "month"], "left_semi")
    )


def _explode_shift_months(monthly: DataFrame, span: int) -> DataFrame:
    """Repeat each month's row for every ``shift_month`` whose two spans include it."""
    return monthly.withColumn(
        "shift_month", explode_month_offsets("month", range(1 - span, span + 1))
    )


def _sums_by_side(*measures: str) -> list[Column]:
    return [
        aggregate_side(col(m), side).alias(f"{m}_{side}")
        for m in measures
        for side in SIDES
    ]


def _compare_spans(stops: DataFrame, exposure: DataFrame, span: int) -> DataFrame:
    """Compare each brand's rate before and after every month with a complete span on both sides.

    ``strength`` is the approximate z-score of the difference. ``lasts`` is true if the monthly
    rates of the two spans do not overlap.
    """
    panel_days = (
        exposure.groupBy("month")
        .agg(F.sum("days").alias("days"))
        .join(stops.filter(col("visits") > 0).select("month").distinct(), "month")
    )
    complete_spans = (
        _explode_shift_months(panel_days, span)
        .groupBy("shift_month")
        .agg(*_sums_by_side("days"), count("*").alias("months"))
        .filter(col("months") == 2 * span)
    )
    # Square each user's monthly visits so that one heavy user raises the variance, not the significance.
    monthly_rates = (
        stops.groupBy("brand", "month")
        .agg(
            F.sum("visits").alias("visits"), F.sum(F.pow("visits", 2)).alias("variance")
        )
        .join(panel_days, "month")
        .withColumn("rate", col("visits") / col("days"))
    )

    def all_rates_above(on_upper_side: Column, on_lower_side: Column) -> Column:
        lower_max = F.max(when(on_lower_side, col("rate")).otherwise(0))
        return (count_if(on_upper_side) == span) & (
            F.min(when(on_upper_side, col("rate"))) > lower_max
        )

    is_before, is_after = map(on_side, SIDES)
    rate = {side: col(f"visits_{side}") / col(f"days_{side}") for side in SIDES}
    variance = sum(col(f"variance_{side}") / F.pow(f"days_{side}", 2) for side in SIDES)
    return (
        _explode_shift_months(monthly_rates, span)
        .groupBy(*SHIFT_KEY)
        .agg(
            *_sums_by_side("visits", "variance"),
            (
                all_rates_above(is_after, is_before)
                | all_rates_above(is_before, is_after)
            ).alias("lasts"),
        )
        .join(complete_spans, "shift_month")
        .select(
            *SHIFT_KEY,
            *(
                (rate[side] * 1000).alias(f"visits_per_1000_days_{side}")
                for side in rate
            ),
            try_divide(rate["after"] - rate["before"], sqrt(variance)).alias(
                "strength"
            ),
            "lasts",
        )
    )


def _select_candidate_shifts(
    comparisons: DataFrame, span: int, min_ratio: float
) -> DataFrame:
    """Select large, sustained changes, keeping a brand's strongest within ``span - 1`` months."""
    rate_cols = [f"visits_per_1000_days_{side}" for side in SIDES]
    is_large = greatest(*rate_cols) >= min_ratio * least(*rate_cols)
    strength = struct(F.abs("strength"), "shift_month")
    brand_window = Window.partitionBy("brand").orderBy(month_number("shift_month"))
    local_max = F.max(strength).over(brand_window.rangeBetween(1 - span, span - 1))
    return (
        comparisons.filter(col("lasts") & is_large)
        .withColumn("is_strongest", strength == local_max)
        .filter("is_strongest")
        .select(*SHIFT_KEY, *rate_cols)
    )


def _with_q_values(estimates: DataFrame, num_tests: int) -> DataFrame:
    """Add the ``q_value`` of each ``z_score``, adjusted for ``num_tests`` comparisons.

    Uses the Benjamini-Hochberg procedure with ``exp(-z * z / 2)`` as a conservative p-value.
    Z-scores are binned to two decimal places, so at most a few thousand rows are sorted.
    """
    z_bin = floor(least(F.abs("z_score"), lit(30.0)) * 100) / 100
    rank = F.sum("count").over(Window.orderBy(desc("level")))
    adjusted_p_value = least(exp(-F.pow("level", 2) / 2) * num_tests / rank, lit(1.0))
    q_values = (
        estimates.groupBy(z_bin.alias("level"))
        .count()
        .select("level", adjusted_p_value.alias("rate"))
        .select("level", F.min("rate").over(Window.orderBy("level")).alias("q_value"))
    )
    return (
        estimates.withColumn("level", z_bin)
        .join(broadcast(q_values), "level")
        .drop("level")
    )


def _primary_cause(false_discovery_rate: float) -> Column:
    """Return the cause with the largest effect in the shift's direction, if both are significant."""

    def build_contribution(cause: str) -> Column:
        effect_size = col(cause)["effect"] * signum("z_score")
        is_significant = effect_size > _MIN_CAUSE_Z_SCORE * col(cause)["error"]
        return struct(
            effect_size.alias("size"),
            is_significant.alias("is_clear"),
            lit(cause).alias("cause"),
        )

    largest = greatest(*map(build_contribution, CAUSES))
    is_attributable = (col("q_value") <= false_discovery_rate) & largest["is_clear"]
    return when(is_attributable, largest["cause"]).otherwise("undetermined")


def explain_shifts(
    visits: DataFrame,
    filtered_visits: DataFrame,
    user_days: DataFrame,
    as_of: date,
    span: int = SPAN_MONTHS,
    min_ratio: float = MIN_RATIO,
    min_z_score: float = MIN_Z_SCORE,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    with_unproven: bool = False,
) -> DataFrame:
    """Return one row per brand and sustained shift, with effects, errors and the primary ``cause``.

    The ``span`` full months starting at ``shift_month`` are compared with those before. A shift is
    reported if the rates differ by a factor of ``min_ratio`` and by ``min_z_score`` standard errors,
    and its ``q_value`` is at most ``false_discovery_rate``; ``with_unproven`` skips the last check.

    A cause is assigned only if the shift is significant and its largest effect exceeds three standard
    errors. Otherwise, such as when no user spans the shift, it is 'undetermined'. ``is_real``
    indicates whether the cause is demand, and is null if the cause is undetermined.
    """
    is_full_month = col("month") < month_start(as_of)
    exposure = checkpoint_to_shared_dir(
        user_exposure(visits, user_days).filter(is_full_month)
    )
    stops = checkpoint_to_shared_dir(
        _count_user_stops(visits, filtered_visits, exposure)
    )
    comparisons = checkpoint_to_shared_dir(_compare_spans(stops, exposure, span))
    shifts = checkpoint_to_shared_dir(
        _select_candidate_shifts(comparisons, span, min_ratio)
    )
    estimates = checkpoint_to_shared_dir(
        shifts.join(estimate_shift_effects(shifts, stops, exposure, span), SHIFT_KEY)
        .withColumn("z_score", col("change.effect") / col("change.error"))
        .filter(F.abs("z_score") >= min_z_score)
    )
    cause = _primary_cause(false_discovery_rate)
    fdr_adjusted = _with_q_values(estimates, comparisons.count())
    return fdr_adjusted.filter(
        (col("q_value") <= false_discovery_rate) | with_unproven
    ).select(
        *shifts.columns,
        "z_score",
        "q_value",
        col("change.effect").alias("log_change"),
        *(
            col(c)[field].alias(f"{c}_{field}")
            for c in CAUSES
            for field in ("effect", "error")
        ),
        cause.alias("cause"),
        when(cause != "undetermined", cause == "demand").alias("is_real"),
    )


def traffic_shift_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    span: int = SPAN_MONTHS,
    min_ratio: float = MIN_RATIO,
    min_z_score: float = MIN_Z_SCORE,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    with_unproven: bool = False,
) -> DataFrame:
    """Decompose sustained shifts in brand traffic into real demand and measurement artefacts."""
    tables = read_tables(
        spark, data_dir, "visits", "filtered_visits", "user_days_per_month"
    )
    thresholds = min_ratio, min_z_score, false_discovery_rate
    return explain_shifts(*tables, as_of, span, *thresholds, with_unproven)


def partner_traffic_shift_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    span: int = SPAN_MONTHS,
    min_ratio: float = MIN_RATIO,
    min_z_score: float = MIN_Z_SCORE,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    with_unproven: bool = False,
) -> DataFrame:
    """Report sustained shifts in brand traffic and their causes for the partner's panel."""
    table_names = "partner_visits", "partner_filtered_visits", "partner_user_days"
    tables = read_tables(spark, data_dir, *table_names)
    thresholds = min_ratio, min_z_score, false_discovery_rate
    return explain_shifts(*tables, as_of, span, *thresholds, with_unproven)
