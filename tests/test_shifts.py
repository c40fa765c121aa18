"""Test that shifts injected into a synthetic panel are detected with the right month and cause."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.support import day, input_rows, rows, stop, visit
from visitlens.models.shifts import partner_traffic_shift_causes, traffic_shift_causes

USERS = range(120)
MONTHS = range(1, 12)
SHIFT_MONTH = 6


def more_demand(user: int, after: bool) -> dict:
    return {"visits": 4 if after else 2}


def closing(user: int, after: bool) -> dict:
    return {"visits": 0 if after else 2}


def stricter_filter(user: int, after: bool) -> dict:
    return {"visits": 2, "rejected": 2} if after else {"visits": 4}


def keener_sdk(user: int, after: bool) -> dict:
    return (
        {"visits": 6, "elsewhere": 3, "sdk_version": 2}
        if after and user % 2
        else {"visits": 2}
    )


def keener_sdk_for_everyone(user: int, after: bool) -> dict:
    return {"visits": 4, "elsewhere": 2, "sdk_version": 2} if after else {"visits": 2}


def demand_during_a_harmless_release(user: int, after: bool) -> dict:
    return {"visits": 4, "sdk_version": 2} if after else {"visits": 2}


def everyone_goes_out_more(user: int, after: bool) -> dict:
    return {"visits": 4, "elsewhere": 2} if after else {"visits": 2}


def growing_app(user: int, after: bool) -> dict | None:
    if user % 2:
        return {"visits": 2}
    return {"visits": 6, "elsewhere": 3, "app_id": 2} if after or user < 6 else None


def keener_newcomers(user: int, after: bool) -> dict | None:
    if user % 2:
        return {"visits": 2}
    return {"visits": 6} if after else None


def panel(get_activity) -> dict[str, list[dict]]:
    """Build panel tables from ``get_activity(user, month)``; None omits that user-month."""
    visits, rejected, user_days = [], [], []
    for user in USERS:
        for month in MONTHS:
            if (activity := get_activity(user, month)) is None:
                continue
            month_start = f"2019-{month:02}-01"
            brands = ["A"] * activity.pop("visits") + ["Control"] * activity.pop(
                "elsewhere", 1
            )
            rejected += [
                stop(user, "A", month_start) for _ in range(activity.pop("rejected", 0))
            ]
            visits += [visit(user, brand, month_start, **activity) for brand in brands]
            user_days.append(
                {"user_id": user, "visit_month": day(month_start), "days_data": 20}
            )
    return {
        "visits": visits,
        "filtered_visits": rejected,
        "user_days_per_month": user_days,
    }


@pytest.mark.parametrize(
    ("change", "cause", "ratio"),
    [
        (more_demand, "demand", 2),
        (closing, "demand", 0),
        (stricter_filter, "filter", 0.5),
        (demand_during_a_harmless_release, "demand", 2),
        (keener_sdk, "sdk", 2),
        (keener_sdk_for_everyone, "sdk", 2),
        (growing_app, "app_mix", 1.83),
        (everyone_goes_out_more, "all_brands", 2),
        (keener_newcomers, "panel", 2),
    ],
)
def test_injected_shift_is_attributed_to_expected_cause(
    spark, tables, change, cause, ratio
):
    data_dir = tables(**panel(lambda user, month: change(user, month >= SHIFT_MONTH)))
    shifts = traffic_shift_causes(spark, data_dir).collect()
    affects_all = cause in ("sdk", "app_mix", "all_brands")
    assert sorted(shift.brand for shift in shifts) == (
        ["A", "Control"] if affects_all else ["A"]
    )
    for shift in shifts:
        assert shift.shift_month.month == SHIFT_MONTH
        assert (shift.cause, shift.is_real) == (cause, cause == "demand")
        assert math.exp(shift.log_change) == pytest.approx(ratio, abs=0.1)
        if ratio:
            assert shift[f"{cause}_effect"] == pytest.approx(shift.log_change, abs=0.01)


def test_demand_shift_is_not_attributed_to_neutral_monthly_sdk_releases(spark, tables):
    def get_activity(user: int, month: int) -> dict:
        return more_demand(user, month >= SHIFT_MONTH) | {"sdk_version": month}

    [shift] = traffic_shift_causes(spark, tables(**panel(get_activity))).collect()
    assert shift.is_real and shift.sdk_effect == pytest.approx(0, abs=0.01)


def test_cause_is_undetermined_when_no_user_is_in_both_periods(spark, tables):
    def get_activity(user: int, month: int) -> dict | None:
        after = month >= SHIFT_MONTH
        return more_demand(user, after) if user % 2 == after else None

    [shift] = traffic_shift_causes(spark, tables(**panel(get_activity))).collect()
    assert (shift.cause, shift.is_real) == ("undetermined", None)


def test_permuting_brands_within_users_yields_few_false_positives(
    spark, tables, large_dir
):
    shifts = partner_traffic_shift_causes(spark, large_dir).collect()
    assert max(row.q_value for row in shifts) <= 0.1
    cause_counts = Counter(row.cause for row in shifts)
    assert (
        min(cause_counts[cause] for cause in ("demand", "sdk", "app_mix", "filter"))
        >= 10
    )

    table_names = "partner_visits", "partner_filtered_visits", "partner_user_days"
    visits, rejected, user_days = (input_rows(large_dir, name) for name in table_names)
    histories = defaultdict(list)
    rng = random.Random(0)
    for row in visits + rejected:
        histories[row["user_id"]].append(row)
    for history in histories.values():
        for row, brand in zip(
            history, rng.sample([row["brand"] for row in history], len(history))
        ):
            row["brand"] = brand
    permuted_dir = tables(**dict(zip(table_names, (visits, rejected, user_days))))
    assert (
        partner_traffic_shift_causes(spark, permuted_dir).where("is_real").count() <= 3
    )


def test_spike_outlier_user_and_panel_growth_are_not_flagged_as_shifts(spark, tables):
    def get_activity(user: int, month: int) -> dict | None:
        if user >= 60 and month < SHIFT_MONTH:
            return None
        if user == 0 and month >= SHIFT_MONTH:
            return {"visits": 200}
        return {"visits": 10 if month == 4 else 2}

    assert rows(traffic_shift_causes(spark, tables(**panel(get_activity)))) == []


def test_effects_sum_to_log_change_on_dirty_data(spark, rough_dir):
    shifts = traffic_shift_causes(
        spark, rough_dir, min_z_score=2, with_unproven=True
    ).toPandas()
    assert set(shifts.cause[shifts.q_value > 0.1]) == {"undetermined"}
    assert list(shifts.pop("is_real").isna()) == list(shifts.cause == "undetermined")
    assert not shifts.isna().any(axis=None)
    assert not shifts.duplicated(["brand", "shift_month"]).any()
    assert list(shifts.filter(like="_effect").sum(axis=1)) == pytest.approx(
        list(shifts.log_change)
    )
