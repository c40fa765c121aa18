"""Test reports on small inputs against hand-computed expected results.

These cover sort orders and semantics that a job and its reference SQL could both get wrong.
"""

from collections import Counter
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.support import (
    assert_rows,
    read_non_null_rows,
    day,
    offer,
    ordered_rows,
    exact_page_rank,
    response,
    rows,
    run_sql,
    stop,
    utc,
    visit,
)
from visitlens.catalog import all_jobs, get_sql_definition
from visitlens.plans import user_months, weekly_brands
from visitlens.reports import (
    affinity,
    answers,
    audits,
    cohorts,
    devices,
    extracts,
    journeys,
    loyalty,
    publishers,
    rejections,
    sdk,
    shares,
    surveys,
    traffic,
)
from visitlens.sources.tables import register_views

DINER = {"brand": "Diner", "vertical": "Food Service", "market": "LSR"}
SHOP = {"brand": "Shop", "vertical": "Retail"}


def column(df, name: str) -> list:
    return [value for (value,) in rows(df.select(name))]


def daily_visits(user_id: int, months: range, days: int, **overrides) -> list[dict]:
    dates = (
        f"2019-{month:02}-{date:02}" for month in months for date in range(1, days + 1)
    )
    return [visit(user_id, "Diner", date, **overrides) for date in dates]


def make_activity_rows(
    user_id: int, *months_and_days: tuple[int, int | None]
) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "visit_month": day(f"2019-{month:02}-01"),
            "days_data": days,
        }
        for month, days in months_and_days
    ]


def rate(
    publisher: str | None, cost: str, min_loi: int = 6, max_loi: int = 6, **overrides
):
    return {
        "app_publisher": publisher,
        "complete_cost": Decimal(cost),
        "terminate_cost": Decimal("0.05"),
        "loi_min": min_loi,
        "loi_max": max_loi,
        "count_terminate_as_complete": False,
        "survey_date_from": day("2019-11-01"),
        "survey_date_til": day("2019-12-15"),
        **overrides,
    }


@pytest.mark.parametrize(
    ("name", "sort_columns"),
    [
        ("monthly_platform_visits", ["month", "platform"]),
        ("brand_share", ["visit_month", "monthly_share_of_visit"]),
        ("brand_share_with_counts", ["visit_month", "visits"]),
        ("category_brand_share", ["visit_month", "visits"]),
        ("market_visits_join", ["brand"]),
        ("market_visits_listed", ["brand"]),
        ("frequent_visitor_daily_visits", ["visit_date"]),
        ("frequent_visitor_daily_brand_visits", ["visit_date"]),
        ("filtered_visits_by_rule", ["visit_month", "filtered_rule"]),
        ("question_responses", ["survey_id"]),
    ],
)
def test_report_sort_order_matches_sql(spark, small_dir, name, sort_columns):
    job = all_jobs()[name]
    expected = run_sql(small_dir, get_sql_definition(job)).select(sort_columns)
    actual = job(spark, small_dir).toArrow().select(sort_columns)
    assert ordered_rows(actual) == ordered_rows(expected)


def test_non_repeatable_preview_is_subset_of_extract(spark, tables):
    visits = [
        visit(user, "Diner" if user % 2 else "Shop", "2019-01-01") for user in range(40)
    ]
    data_dir = tables(visits=visits, brands=[DINER, SHOP])
    users = column(
        extracts.vertical_visits(spark, data_dir, repeatable=False), "user_id"
    )
    assert len(set(users)) == 10 and all(user % 2 for user in users)


def test_after_month_filter_excludes_boundary_month(spark, tables):
    visits = [visit(1, "Diner", "2018-01-20"), visit(2, "Diner", "2018-02-01")]
    data_dir = tables(visits=visits, brands=[DINER])
    assert column(extracts.vertical_visits_after(spark, data_dir), "user_id") == [2]
    assert column(extracts.vertical_visits_in_month(spark, data_dir), "user_id") == [1]


def test_latest_sdk_across_all_januaries_differs_from_single_month(
    spark, tables, capsys
):
    visits = [
        visit(1, "Diner", "2018-01-20", sdk_version=5),
        visit(2, "Shop", "2019-01-20", sdk_version=9),
        visit(3, "Diner", "2019-06-20", sdk_version=9, platform=1),
        visit(4, "Diner", "2019-01-20", sdk_version=12, platform=1),
    ]
    data_dir = tables(visits=visits, brands=[DINER | {"date_added": day("2018-01-02")}])
    assert column(extracts.latest_sdk_visits(spark, data_dir), "user_id") == [3]
    assert column(extracts.latest_sdk_visits_in_month(spark, data_dir), "user_id") == [
        1
    ]
    assert "Diner" in capsys.readouterr().out


def test_weekly_average_skips_weeks_without_visits(spark, tables):
    dates = ["2017-01-01", "2017-03-06", "2017-03-20", "2017-03-21"]
    data_dir = tables(visits=[visit(1, "Wendy's", date) for date in dates])
    assert rows(traffic.avg_weekly_volume(spark, data_dir)) == [(1.5,)]
    assert rows(traffic.avg_weekly_volume(spark, data_dir, year=2016)) == [(1.0,)]


def test_app_day_rank_aggregates_across_months_and_average_uses_calendar_days(
    spark, tables
):
    data_dir = tables(visits=daily_visits(1, range(8, 13), 1), brands=[DINER, DINER])
    assert rows(traffic.app_day_rank(spark, data_dir)) == [(1, 1, 6, 1)]
    assert rows(traffic.app_avg_daily_visits(spark, data_dir)) == [(1, 3 / 91, 1)]
    december = traffic.app_avg_daily_visits(
        spark, data_dir, as_of=day("2020-01-09"), months=1
    )
    assert rows(december) == [(1, 1 / 31, 1)]


def test_duplicate_brand_records_double_counts_only_in_fan_out_joins(spark, tables):
    brands = [DINER, DINER | {"transaction_industry_rank": 4}]
    data_dir = tables(visits=[visit(1, "Diner", "2019-01-07")] * 3, brands=brands)
    assert rows(traffic.market_visits_join(spark, data_dir)) == [("Diner", 6)]
    assert rows(traffic.market_visits_listed(spark, data_dir)) == [("Diner", 3)]
    weekly = weekly_brands.brand_weekly_top_by_rank(spark, data_dir)
    assert [row[2:] for row in rows(weekly)] == [(6, 0), (6, 1)]
    assert column(traffic.traffic_rollup(spark, data_dir), "visits") == [3, 3, 3, 3]
    assert rows(audits.brand_record_audit(spark, data_dir)) == [
        ("Diner", 2, "transaction_industry_rank", 3, 3)
    ]


def test_rollup_counts_distinct_visitors_and_keeps_null_groups(spark, tables):
    hierarchy = [
        ("A", "Food", "M"),
        ("B", "Shop", "M"),
        ("C", "Food", "M"),
        ("D", "Food", None),
    ]
    visited = {1: ["A", "A", "B", "C", "D", "X", None], 2: ["C", "X"], None: ["A", "B"]}
    january = [
        visit(user, brand, "2019-01-07") for user in visited for brand in visited[user]
    ]
    data_dir = tables(
        visits=[*january, visit(1, "C", "2019-01-07", visit_month=None)],
        brands=[dict(zip(("brand", "vertical", "market"), row)) for row in hierarchy],
    )
    month = day("2019-01-01")
    assert rows(traffic.traffic_rollup(spark, data_dir)) == [
        (month, "brand", "Food", "M", "A", 3, 1),
        (month, "brand", "Food", "M", "C", 2, 2),
        (month, "brand", "Food", None, "D", 1, 1),
        (month, "brand", "Shop", "M", "B", 2, 1),
        (month, "brand", None, None, "X", 2, 2),
        (month, "brand", None, None, None, 1, 1),
        (month, "market", "Food", "M", None, 5, 2),
        (month, "market", "Food", None, None, 1, 1),
        (month, "market", "Shop", "M", None, 2, 1),
        (month, "market", None, None, None, 3, 2),
        (month, "total", None, None, None, 11, 2),
        (month, "vertical", "Food", None, None, 6, 2),
        (month, "vertical", "Shop", None, None, 2, 1),
        (month, "vertical", None, None, None, 3, 2),
        (None, "brand", "Food", "M", "C", 1, 1),
        (None, "market", "Food", "M", None, 1, 1),
        (None, "total", None, None, None, 1, 1),
        (None, "vertical", "Food", None, None, 1, 1),
    ]


@pytest.mark.parametrize(
    "is_listed",
    [
        "brand in (select brand from brands where market = 'LSR')",
        "exists (select 1 from brands b where b.market = 'LSR' and b.brand = v.brand)",
    ],
)
def test_market_visits_listed_matches_in_and_exists_subqueries(
    spark, rough_dir, is_listed
):
    register_views(spark, rough_dir)
    expected = spark.sql(
        f"select brand, count(*) from visits v where {is_listed} group by all"
    )
    assert rows(traffic.market_visits_listed(spark, rough_dir)) == rows(expected)


def test_volume_flag_keeps_ties_and_is_null_without_a_rank(spark, tables):
    data_dir = tables(
        visits=[visit(1, brand, "2019-01-07") for brand in "AAAAABBBCCCD"],
        visits_history=[visit(1, brand, "2019-01-07") for brand in [*"ABCDE", None]],
    )
    weekly = weekly_brands.brand_weekly_top_by_volume(spark, data_dir, top=2)
    assert [row[-1] for row in rows(weekly)] == [1, 1, 1, 0, None, None]


def test_weekly_trend_fills_gaps_and_flags_a_spike(spark, tables):
    history = [visit(1, "A", "2019-01-13")] * 8 + [visit(1, "A", "2019-01-21")] * 10
    assert rows(
        traffic.brand_weekly_trend(spark, tables(visits_history=history), weeks=2)
    ) == [
        ("A", day("2019-01-07"), 8, None, False),
        ("A", day("2019-01-14"), 0, None, False),
        ("A", day("2019-01-21"), 10, 4.0, True),
    ]


def test_category_share_uses_category_total_as_denominator(spark, tables):
    flavors = {"A": "Burger", "B": "Chicken, Burgers", "C": "veggie burger"}
    data_dir = tables(
        visits=[visit(1, brand, "2019-01-07") for brand in "AAABCCCC"],
        brands=[
            {"brand": brand, "flavor": flavor} for brand, flavor in flavors.items()
        ],
    )
    result = shares.category_brand_share(spark, data_dir)
    assert [row[2:] for row in ordered_rows(result)] == [(3, 4, 0.75), (1, 4, 0.25)]


def test_prior_share_is_zero_for_missing_brand_and_null_for_empty_month(spark, tables):
    events = [
        (None, "2018-02-01"),
        ("A", "2018-02-01"),
        ("A", "2019-01-01"),
        (None, "2019-02-01"),
    ]
    data_dir = tables(visits=[visit(1, brand, date) for brand, date in events])
    assert [row[3:] for row in rows(shares.brand_share_change(spark, data_dir))] == [
        (0.5, None, None, None),
        (1.0, None, None, None),
        (0.5, None, None, None),
        (1.0, 0.0, 0.5, 2.0),
    ]


def test_active_cohorts_count_rows_or_distinct_months(spark, tables):
    data_dir = tables(
        visits=[
            visit(user, name, "2017-01-01")
            for user in range(5)
            for name in ("Diner", "Shop")
        ],
        brands=[DINER, SHOP],
        user_days_per_month=make_activity_rows(1, (9, 15), (10, 15), (11, 15))
        + make_activity_rows(2, (9, 15), (10, 14), (11, 15))
        + make_activity_rows(3, (8, 31), (9, 14), (10, None), (12, 15))
        + make_activity_rows(4, (9, 15), (10, 15), (10, 20)),
    )
    for job, expected_users in {
        cohorts.active_any_month_visits: [1, 1, 2, 2, 4, 4],
        cohorts.active_every_month_visits: [1, 1, 4, 4],
        cohorts.active_any_month_vertical_visits: [1, 2, 4],
        cohorts.active_every_month_vertical_visits: [1],
    }.items():
        assert column(job(spark, data_dir), "user_id") == expected_users


def test_frequent_visitor_must_exceed_threshold_in_a_single_month(spark, tables):
    frequent = [visit(1, "7-Eleven", "2019-01-05")] * 3 + [
        visit(1, "Shop", "2018-01-05")
    ]
    infrequent = [
        visit(2, "7-Eleven", date) for date in ("2019-01-05", "2019-02-05")
    ] * 2
    data_dir = tables(
        visits=frequent + infrequent + [visit(None, "7-Eleven", "2019-01-05")] * 3
    )
    assert (
        column(loyalty.frequent_visitor_visits(spark, data_dir), "user_id") == [1] * 4
    )
    assert [
        n for _, n in rows(loyalty.frequent_visitor_daily_visits(spark, data_dir))
    ] == [1, 3]
    assert [
        n for _, n in rows(loyalty.frequent_visitor_daily_brand_visits(spark, data_dir))
    ] == [3]


def test_sdk_pairs_list_every_version_and_single_sdk_users_have_exactly_one(
    spark, tables
):
    versions = [(1, 1), (1, None), (2, 1), (2, 2), (3, None), (None, 1)]
    data_dir = tables(
        visits=[visit(u, "A", "2019-07-01", sdk_version=v) for u, v in versions]
    )
    assert rows(sdk.user_sdk_pairs(spark, data_dir)) == [
        (1, 1),
        (2, 1),
        (2, 2),
        (None, 1),
    ]
    assert rows(sdk.single_sdk_users(spark, data_dir)) == [(1, 1)]


def test_sdk_rollback_starts_a_new_period(spark, tables):
    history = [("01", 1), ("05", 1), ("06", 1), ("06", 2), ("07", None), ("09", 1)]
    data_dir = tables(
        visits=[visit(1, "A", f"2019-01-{d}", sdk_version=v) for d, v in history]
    )
    assert rows(sdk.user_sdk_periods(spark, data_dir)) == [
        (1, day("2019-01-01"), day("2019-01-05"), 1, 2, "first"),
        (1, day("2019-01-06"), day("2019-01-06"), 2, 1, "upgrade"),
        (1, day("2019-01-09"), day("2019-01-09"), 1, 1, "rollback"),
    ]


def test_stable_users_need_15_days_every_month_and_active_users_16_in_any_month(
    spark, tables
):
    stable = daily_visits(1, range(6, 12), 15)
    active_once = daily_visits(2, range(1, 2), 16) + daily_visits(2, range(7, 8), 1)
    data_dir = tables(visits=stable + active_once)
    assert rows(user_months.stable_active_users(spark, data_dir)) == [(1, 1)]
    assert rows(user_months.active_user_sdk_months(spark, data_dir)) == [
        (2, 1, day("2019-07-01"))
    ]
    sizes = cohorts.cohort_sizes_by_month(spark, data_dir, since=day("2019-11-01"))
    assert rows(sizes) == [
        (day("2019-11-01"), 0, 0, 2, 0),
        (day("2019-12-01"), 0, 0, 2, 1),
    ]


def test_device_extracts_do_not_duplicate_visits(spark, tables):
    models = [
        (0, "SM-G925P"),
        (1, "SM-G925P"),
        (1, "a SM-G925P"),
        (2, "SM-G925P"),
        (3, "sm-g925p"),
    ]
    data_dir = tables(
        raw_visits=[stop(user, "A", "2019-01-01") for user in (1, 2, 3)],
        user_devices=[
            {"user_id": user, "device_model": model} for user, model in models
        ],
    )
    assert column(devices.device_model_visits(spark, data_dir), "user_id") == [1, 2]
    assert column(devices.single_device_user_visits(spark, data_dir), "user_id") == [1]


def test_rejections_are_attributed_to_device_as_of_visit_time(spark, tables):
    device_history = [
        ("old", "2019-02-01"),
        ("new", "2019-03-01"),
        (None, "2019-03-01"),
    ]
    data_dir = tables(
        raw_visits=[
            stop(1, "A", time) for time in ("2019-01-31", "2019-02-01", "2019-03-01")
        ],
        filtered_visits=[stop(1, "A", "2019-02-28T23:59:59")],
        user_devices=[
            {"user_id": 1, "device_model": model, "first_seen_utc": utc(first_seen)}
            for model, first_seen in device_history
        ],
    )
    assert rows(devices.device_rejection_rates(spark, data_dir)) == [
        ("new", 1, 0, 0.0),
        ("old", 1, 1, 50.0),
        (None, 1, 0, 0.0),
    ]


def test_placeholder_and_null_device_ids_do_not_link_users(spark, tables):
    owners = [
        (1, 7),
        (2, 7),
        (2, 8),
        (3, 8),
        (3, 0),
        (4, 0),
        (5, 0),
        (5, None),
        (6, None),
    ]
    data_dir = tables(
        user_devices=[{"user_id": u, "device_id": d} for u, d in owners * 2]
    )
    groups = devices.panelist_identity_groups(spark, data_dir, max_users_per_device=2)
    assert rows(groups) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_funnel_counts_visit_id_in_each_month_it_was_registered(spark, tables):
    resent = [
        stop(1, "A", time, visit_id=1)
        for time in ("2017-05-30", "2017-05-31", "2017-06-01")
    ]
    data_dir = tables(
        raw_visits=[*resent, stop(1, "A", "2017-05-01", visit_id=2)],
        filtered_visits=[stop(1, "A", "2017-05-01", visit_id=1)],
        visits=[visit(1, "A", "2017-05-01", visit_id=2, loaded_utc=utc("2017-05-05"))]
        * 2,
    )
    assert rows(rejections.visit_reconciliation(spark, data_dir)) == [(4, 3)]
    assert rows(rejections.monthly_visit_funnel(spark, data_dir)) == [
        (day("2017-05-01"), 4, 3, 1, 75.0, 2, 1, 1),
        (day("2017-06-01"), 1, 1, 0, 100.0, 1, 1, 0),
    ]
    assert rows(rejections.visit_load_completeness(spark, data_dir)) == [
        (day("2017-05-01"), 1, 0.0, 0.0, 100.0, 100.0, 4)
    ]


def test_funnel_counts_all_rows_and_monthly_distinct_ids_for_hot_key(spark, tables):
    may, june, july = (
        stop(1, "A", f"2017-0{month}-01", visit_id=1) for month in (5, 6, 7)
    )
    data_dir = tables(
        raw_visits=[may] * 14_999 + [june] * 3 + [stop(1, "A", "2017-05-01")],
        filtered_visits=[may] * 5000 + [july] * 2,
        visits=[visit(1, "A", "2017-05-01", visit_id=1)] * 4000,
    )
    assert rows(rejections.monthly_visit_funnel(spark, data_dir)) == [
        (day("2017-05-01"), 20_000, 15_000, 5000, 75.0, 2, 1, 1),
        (day("2017-06-01"), 3, 3, 0, 100.0, 1, 1, 1),
        (day("2017-07-01"), 2, 0, 2, 0.0, 0, 0, 0),
    ]


@pytest.mark.parametrize("data_dir", ["small_dir", "rough_dir", "crowded_dir"])
def test_flow_rank_matches_exact_page_rank(spark, request, data_dir):
    data_dir = request.getfixturevalue(data_dir)
    visits = read_non_null_rows(
        data_dir, "visits", "user_id", "arrival_local", "visit_id", "brand"
    )
    transitions = Counter(
        (prev[3], curr[3])
        for prev, curr in pairwise(sorted(set(visits)))
        if prev[0] == curr[0]
        and prev[1].date() == curr[1].date()
        and prev[3] != curr[3]
    )
    edges = [(*transition, count) for transition, count in transitions.items()]

    result = rows(journeys.brand_flow_rank(spark, data_dir))

    scores = {brand: score for brand, _, _, score in result}
    assert scores == pytest.approx(exact_page_rank(edges), rel=1e-4)
    assert sum(scores.values()) == pytest.approx(1)
    for brand, transitions_in, transitions_out, _ in result:
        assert transitions_in == sum(n for _, target, n in edges if target == brand)
        assert transitions_out == sum(n for source, _, n in edges if source == brand)


def test_frequent_brand_sets_min_support_is_inclusive(spark, tables):
    baskets = ["ABC"] * 7 + ["AD"] * 6 + ["E"] * 87
    data_dir = tables(
        visits=[
            visit(u, name, "2019-01-01")
            for u, basket in enumerate(baskets)
            for name in basket
        ]
    )
    itemsets = affinity.frequent_brand_sets(
        spark, data_dir, min_support=0.07, min_baskets=1
    )
    assert rows(itemsets) == [
        (list(s), len(s), 7, 0.07) for s in ("AB", "ABC", "AC", "BC")
    ]


def test_unexpired_surveys_can_push_rate_above_100_percent(spark, tables):
    unexpired = {"expiry_date": day("2019-12-16")}
    data_dir = tables(
        surveys=[
            offer(1, "2019-11-05", "viewed", "completed"),
            offer(1, "2019-11-05", "viewed"),
        ]
        + [offer(1, "2019-11-05", "viewed", "terminated", **unexpired)] * 2
    )
    assert rows(surveys.survey_completion_rate(spark, data_dir)) == [(1, 1, 100.0)]
    assert rows(surveys.survey_termination_rate(spark, data_dir)) == [(2, 1, 200.0)]
    expired = surveys.survey_viewed_only_rate(spark, data_dir, as_of=day("2019-12-16"))
    assert_rows(expired, [(1, 3, 100 / 3)])
    october = surveys.survey_completion_rate(spark, data_dir, month=day("2019-10-01"))
    assert (october.columns[-1][-6:], rows(october)) == ("201910", [(0, 0, None)])


def test_attribution_lookback_window_is_exactly_24_hours(spark, tables):
    times = [
        "2019-11-02T11:59:59",
        "2019-11-02T12:00",
        "2019-11-03T12:00",
        "2019-11-03T12:00:00.5",
    ]
    data_dir = tables(
        surveys=[offer(1, time) for time in times],
        raw_visits=[stop(1, "A", "2019-11-02T12:00")],
    )
    attributed = rows(surveys.survey_visit_attribution(spark, data_dir))
    assert [row[-1] for row in attributed] == [None, 0, 86_400, None]


def test_responses_are_counted_by_row_respondent_or_final_answer(spark, tables):
    data_dir = tables(
        survey_responses=[
            response(1, 1, "Female", "2019-11-05"),
            response(2, 1, "Female", "2019-11-06", survey_platform="Other"),
            response(2, 1, "Male", "2019-11-06", survey_platform="Other"),
            response(2, 1, None, "2019-11-07", survey_platform="Other"),
        ]
    )
    assert rows(answers.question_responses(spark, data_dir)) == [(1, 1, "Female")]
    assert [n for _, n in rows(answers.answer_distribution(spark, data_dir))] == [
        2,
        1,
        1,
    ]
    respondents = answers.answer_bucket_respondents(spark, data_dir)
    assert rows(respondents) == [("Female", 1), ("Male", 1), ("Other", 1)]
    answer_shares = answers.question_answer_shares(spark, data_dir)
    assert [row[2:] for row in rows(answer_shares)] == [("Female", 2, 1.0)]


def test_publisher_costs_match_survey_length_exactly_or_by_band(spark, tables):
    expired = rate("P", "9.00", survey_date_til=day("2019-12-14"))
    data_dir = tables(
        publisher_costs=[
            rate("P", "0.50"),
            rate("P", "0.25", 5, 7),
            rate(None, "0.50"),
            expired,
        ]
    )
    exact = publishers.publisher_cost_totals(spark, data_dir)
    assert rows(exact)[0] == ("P", Decimal("3.00"), Decimal("0.30"))
    in_band = publishers.publisher_cost_totals_in_band(spark, data_dir)
    assert rows(in_band)[0] == ("P", Decimal("4.50"), Decimal("0.60"))
    assert rows(publishers.most_expensive_publisher(spark, data_dir)) == [
        ("P", Decimal("3.00"))
    ]


def test_payouts_use_lowest_rate_and_unpriced_surveys_are_reported(spark, tables):
    data_dir = tables(
        surveys=[offer(1, "2019-11-01T00:30", "completed")] * 2
        + [
            offer(1, "2019-11-02", "terminated"),
            offer(1, "2019-11-03", "completed", loi=9),
        ],
        survey_apps=[{"app_id": 1, "app_publisher": name} for name in ("Q", "P", None)],
        publisher_costs=[rate("P", "0.50"), rate("P", "0.25", 5, 7)],
    )
    assert rows(publishers.publisher_payouts(spark, data_dir)) == [
        (day("2019-11-01"), "P", 3, 1, Decimal("1.80"))
    ]
    assert rows(publishers.rate_card_gaps(spark, data_dir)) == [
        ("P", 9, 1, day("2019-11-03"), day("2019-11-03"))
    ]


def test_completion_failing_multiple_audit_checks_is_counted_once(spark, tables):
    valid = offer(
        1, "2019-11-05", "viewed", completed_timestamp_utc=utc("2019-11-05T00:01:30")
    )
    invalid = offer(
        1, "2019-11-05", "completed", "terminated", expiry_date=day("2019-11-04")
    )
    data_dir = tables(
        surveys=[valid, invalid, offer(1, "2019-11-05", "viewed", "completed")]
    )
    assert rows(audits.survey_timeline_audit(spark, data_dir)) == [
        (day("2019-11-01"), 1, 3, 2, 1, 1, 0, 1, 1)
    ]
