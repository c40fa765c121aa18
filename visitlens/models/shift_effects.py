"""Decomposition of a change in a brand's traffic into effects, each with a standard error.

The detection rate of an app or SDK version does not depend on the brand. Those effects are therefore
estimated on a *control*, the stops at all other brands, and the brand is compared with that control:

===============  ==========================================================================
``filter``       the difference made by also counting rejected stops
``app_mix``      the change in the control that is removed by stratifying by app
``sdk``          the change among retained users removed by also stratifying by version
``all_brands``   the remaining change in the control, for the same users and versions
``demand``       the within-user change in the brand relative to the control
``panel``        the residual, caused by users joining and leaving the panel
===============  ==========================================================================

Effects are log Mantel-Haenszel ratios, so 0.69 is a doubling, and they sum to the total change.
Standard errors come from a grouped jackknife that leaves out one group of users at a time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from visitlens.functions.dates import explode_month_offsets
from visitlens.functions.measures import group_total
from visitlens.operators.joins import join_lookup
from visitlens.sources.workspace import checkpoint_to_shared_dir

SHIFT_KEY = ["brand", "shift_month"]
SIDES = ("before", "after")
CAUSES = ("filter", "app_mix", "sdk", "all_brands", "demand", "panel")

# Stratification columns for each level of comparison.
_STRATA = {
    "app": ["app_id"],
    "user": ["user_id"],
    "version": ["user_id", "app_id", "sdk_version"],
}
_LEVELS = ("crude", *_STRATA)
_NUM_USER_GROUPS = 64
_CONTINUITY_CORRECTION = 0.5  # keeps the ratio finite for a brand that opens or closes

# With this many stops on versions that span a shift, half of their change is attributed to all_brands.
# If all users upgrade at once there are no such stops, and the whole change is attributed to the SDK.
_SHRINKAGE_STOPS = 5.0


def on_side(side: str) -> Column:
    """Test whether ``month`` is on the given side of ``shift_month``, which itself counts as 'after'."""
    return (col("month") >= col("shift_month")) == (side == "after")


def aggregate_side(value: Column, side: str) -> Column:
    """Sum a value over one side of the shift."""
    return F.sum(when(on_side(side), value).otherwise(0))


def _weighted_months(shifts: DataFrame, activity: DataFrame, span: int) -> DataFrame:
    """Return the user-months around each shift month, with a weight per level of comparison.

    A row's weight is its stratum's share of days on the opposite side, so a stratum observed on
    only one side has zero weight.
    """
    month = explode_month_offsets("shift_month", range(-span, span))
    comparison_months = (
        shifts.select("shift_month").distinct().withColumn("month", month)
    )
    user_months = activity.join(
        broadcast(comparison_months), "month"
    )  # size is bounded by the date range
    days = col("days")
    all_stops = col("all_stops")

    def sum_over_stratum(level: str, value: Column, side: str) -> Column:
        return aggregate_side(value, side).over(
            Window.partitionBy("shift_month", *_STRATA[level])
        )

    def compute_weight(days_before: Column, days_after: Column) -> Column:
        return when(on_side("after"), days_before).otherwise(days_after) / (
            days_before + days_after
        )

    app_days = user_months.groupBy(
        struct("shift_month", "app_id").alias("stratum")
    ).agg(*(aggregate_side(days, side).alias(side) for side in SIDES))
    user_months = join_lookup(
        user_months.withColumn("stratum", struct("shift_month", "app_id")),
        app_days,
        "stratum",
    )
    return user_months.select(
        "shift_month",
        "user_id",
        "month",
        days,
        all_stops,
        pmod(xxhash64("user_id"), lit(_NUM_USER_GROUPS)).alias("group"),
        lit(1.0).alias("crude"),
        compute_weight(*map(col, SIDES)).alias("app"),
        compute_weight(*(sum_over_stratum("user", days, side) for side in SIDES)).alias(
            "user"
        ),
        compute_weight(
            *(sum_over_stratum("version", days, side) for side in SIDES)
        ).alias("version"),
        *(
            sum_over_stratum("user", all_stops, side).alias(f"everywhere_{side}")
            for side in SIDES
        ),
    )


def _weighted_sums(measure: str) -> dict[str, Column]:
    return {
        f"{measure}_{level}_{side}": aggregate_side(col(measure) * col(level), side)
        for level in _LEVELS
        for side in SIDES
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _group_sums(
    shifts: DataFrame, stops: DataFrame, user_months: DataFrame, span: int
) -> DataFrame:
    """Compute the sums needed to estimate the effects, per shift and user group."""
    panel_sums = user_months.groupBy("shift_month", "group").agg(
        *_alias_columns(_weighted_sums("days") | _weighted_sums("all_stops"))
    )

    brand_stops = {side: aggregate_side(col("stops"), side) for side in SIDES}
    all_stops = {side: F.max(f"everywhere_{side}") for side in SIDES}
    user_aggs = _weighted_sums("stops")
    for side, other_side in (SIDES, SIDES[::-1]):
        user_aggs[f"visits_{side}"] = aggregate_side(col("visits"), side)
        control_stops = all_stops[other_side] - brand_stops[other_side]
        user_aggs[f"odds_{side}"] = (
            brand_stops[side]
            * control_stops
            / (all_stops[side] + all_stops[other_side])
        )

    month = explode_month_offsets("shift_month", range(-span, span))
    brand_sums = (
        join_lookup(
            stops,
            shifts.select(*SHIFT_KEY, month.alias("month")),
            ["brand", "month"],
            "inner",
        )
        .join(user_months, ["shift_month", "user_id", "month"])
        .groupBy(*SHIFT_KEY, "group", "user_id")
        .agg(*_alias_columns(user_aggs))
        .groupBy(*SHIFT_KEY, "group")
        .agg(*(F.sum(name).alias(name) for name in user_aggs))
    )
    all_groups = shifts.select(*SHIFT_KEY).join(panel_sums, "shift_month")
    return all_groups.join(brand_sums, [*SHIFT_KEY, "group"], "left").fillna(0)


def _effect_columns() -> dict[str, Column]:
    """Build expressions for the total change and its effects from the :func:`_group_sums` columns."""

    def get_sums(name: str) -> list[Column]:
        return [greatest(col(f"{name}_{side}"), lit(0.0)) for side in SIDES]

    def log_rate_ratio(counts: list[Column], level: str) -> Column:
        days = get_sums(f"days_{level}")
        before, after = (
            coalesce(try_divide(count * (days[0] + days[1]), 2 * side_days), lit(0.0))
            for count, side_days in zip(counts, days)
        )
        return log((after + _CONTINUITY_CORRECTION) / (before + _CONTINUITY_CORRECTION))

    def get_control(level: str) -> list[Column]:
        stop_counts = zip(get_sums(f"all_stops_{level}"), get_sums(f"stops_{level}"))
        return [
            greatest(all_stops - brand_stops, lit(0.0))
            for all_stops, brand_stops in stop_counts
        ]

    total_change = log_rate_ratio(get_sums("visits"), "crude")
    odds = get_sums("odds")
    sample_size = sum(get_control("version"))
    all_brands = (
        log_rate_ratio(get_control("version"), "version")
        * sample_size
        / (sample_size + _SHRINKAGE_STOPS)
    )
    effects = {
        "filter": total_change - log_rate_ratio(get_sums("stops_crude"), "crude"),
        "app_mix": log_rate_ratio(get_control("crude"), "crude")
        - log_rate_ratio(get_control("app"), "app"),
        "sdk": log_rate_ratio(get_control("user"), "user") - all_brands,
        "all_brands": all_brands,
        "demand": log(
            (odds[1] + _CONTINUITY_CORRECTION) / (odds[0] + _CONTINUITY_CORRECTION)
        ),
    }
    return {"change": total_change, **effects}


def estimate_shift_effects(
    shifts: DataFrame, stops: DataFrame, exposure: DataFrame, span: int
) -> DataFrame:
    """Estimate the ``effect`` and standard ``error`` of each shift's ``change`` and its ``CAUSES``.

    ``stops`` has clean ``visits`` and all ``stops`` per user, month and brand. ``exposure`` has
    each user's ``days``, app and version per month.
    """
    stop_totals = stops.groupBy("user_id", "month").agg(
        F.sum("stops").alias("all_stops")
    )
    activity = exposure.join(stop_totals, ["user_id", "month"], "left").fillna(
        {"all_stops": 0}
    )
    user_months = checkpoint_to_shared_dir(_weighted_months(shifts, activity, span))
    group_sums = _group_sums(shifts, stops, user_months, span)

    # Replace each group's sums with leave-one-out sums. An extra null-group row holds the full sample.
    sum_cols = [
        name for name in group_sums.columns if name not in (*SHIFT_KEY, "group")
    ]
    leave_one_out_sums = {
        name: group_total(name, *SHIFT_KEY) - zeroifnull(name) for name in sum_cols
    }
    replicates = (
        group_sums.unionByName(shifts.select(*SHIFT_KEY), allowMissingColumns=True)
        .withColumns(leave_one_out_sums)
        .withColumns(_effect_columns())
        .withColumn("panel", col("change") - sum(map(col, CAUSES[:-1])))
    )

    def from_full_sample(value: Column) -> Column:
        return F.max(when(col("group").isNull(), value))

    def poisson_variance(name: str) -> Column:
        return from_full_sample(
            sum(1 / (col(f"{name}_{side}") + _CONTINUITY_CORRECTION) for side in SIDES)
        )

    # The jackknife variance of a zero count is zero, so use the Poisson variance as a lower bound.
    min_variances = {"change": poisson_variance("visits")}
    min_variances |= dict.fromkeys(("demand", "panel"), poisson_variance("odds"))

    def estimate(name: str) -> Column:
        replicate_variance = var_pop(when(col("group").isNotNull(), col(name)))
        variance = greatest(
            (F.count("group") - 1) * replicate_variance,
            min_variances.get(name, lit(0.0)),
        )
        return struct(
            from_full_sample(col(name)).alias("effect"), sqrt(variance).alias("error")
        )

    return replicates.groupBy(*SHIFT_KEY).agg(
        *(estimate(n).alias(n) for n in ("change", *CAUSES))
    )
