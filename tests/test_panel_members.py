"""Test visitor lifecycles and panelist profiles against hand-computed results."""

from tests.support import day, executed_plan, offer, response, rows, utc, visit
from visitlens.plans.profiles import PROFILE_TABLE, panelist_profiles
from visitlens.reports.lifecycle import brand_visitor_lifecycle
from visitlens.sources.stored import StoredTable


def make_activity_row(user_id: int | None, month: str, active_days: int | None) -> dict:
    return {"user_id": user_id, "visit_month": day(month), "days_data": active_days}


def test_non_returning_visitors_count_as_lapsed_only_if_active_in_panel(spark, tables):
    dates = {
        1: ["2019-08-31", "2019-09-01", "2019-11-30", "2019-12-01"],
        2: ["2019-08-05"],
        3: ["2019-08-05", "2019-08-06"],
        None: ["2019-07-01"],
    }
    visits = [
        visit(user, "A", date, visit_month=None)
        for user in dates
        for date in dates[user]
    ]
    visits += [visit(2, "a", "2018-12-31"), visit(2, None, "2019-01-01")]
    user_days = [
        make_activity_row(2, "2019-09-20", 15),
        make_activity_row(2, "2019-09-01", 3),
    ]
    user_days += [
        make_activity_row(3, "2019-09-01", 14),
        make_activity_row(1, "2019-10-01", 31),
    ]
    data_dir = tables(visits=visits * 2, user_days_per_month=user_days * 2)
    assert rows(brand_visitor_lifecycle(spark, data_dir)) == [
        ("A", day("2019-08-01"), 3, 3, 0, 0, 0, 0),
        ("A", day("2019-09-01"), 1, 0, 1, 0, 1, 1),
        ("A", day("2019-10-01"), 0, 0, 0, 0, 1, 0),
        ("A", day("2019-11-01"), 1, 0, 0, 1, 0, 0),
        ("a", day("2018-12-01"), 1, 1, 0, 0, 0, 0),
        ("a", day("2019-01-01"), 0, 0, 0, 0, 0, 1),
    ]


def test_lifecycle_scans_each_table_once_without_window_functions(spark, sample_dir):
    plan = executed_plan(brand_visitor_lifecycle(spark, sample_dir))
    assert plan.count("FileScan") == 2 and "Window" not in plan


def test_profiles_cover_all_sources_break_ties_and_overwrite_on_rerun(
    spark, tables, out_dir
):
    visits = [
        visit(1, "B", "2019-01-01", visit_id=1, sdk_version=9),
        visit(1, "B", "2019-01-01", visit_id=1, sdk_version=9),
        visit(1, "A", "2019-03-01", visit_id=1, sdk_version=4),
        visit(1, None, "2019-03-01", visit_id=2, sdk_version=5),
        visit(1, None, "2019-04-01", visit_id=3, sdk_version=None),
        visit(1, "C", "2019-04-01", visit_id=4, sdk_version=99, visit_date=None),
        visit(None, "C", "2019-04-01"),
    ]
    user_days = [
        make_activity_row(1, month, 15)
        for month in ("2019-08-31", "2019-09-01", "2019-09-02")
    ]
    user_days += [
        make_activity_row(1, "2019-10-01", 14),
        make_activity_row(2, "2016-01-01", None),
    ]
    earlier = utc("2019-01-01")
    later = utc("2019-06-01")
    devices = [("Z", None), ("X", earlier), ("Y", earlier), (None, later)]
    surveys = [
        offer(1, "2019-01-01", *outcome, survey_id=7) for outcome in ([], ["completed"])
    ]
    data_dir = tables(
        visits=visits,
        user_days_per_month=user_days,
        user_devices=[
            {"user_id": 1, "device_model": m, "first_seen_utc": t} for m, t in devices
        ],
        surveys=[*surveys * 2, offer(3, "2019-01-01")],
        survey_responses=[
            response(7, 1, "Male", "2019-01-01"),
            response(8, 1, "male", "2019-02-01"),
            response(9, 4, "Male", "2019-02-01", question="Another question?"),
        ],
    )
    expected = [
        (1, 4, day("2019-01-01"), day("2019-04-01"), "A", 5, 1, "Y", 1, 1, "Other"),
        *(
            (n, 0, None, None, None, None, 0, None, int(n == 3), 0, None)
            for n in (2, 3, 4)
        ),
    ]
    for _ in ("first run", "second run"):
        assert rows(panelist_profiles(spark, data_dir, out_dir=out_dir)) == expected
    assert rows(StoredTable(spark, f"{out_dir}/{PROFILE_TABLE}").read()) == expected
