"""Test how skewed and non-skewed hours are shuffled, and that both paths give the same results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    local,
    rows,
    stop,
)
from visitlens.reports import occupancy
from visitlens.reports.occupancy import brand_hourly_occupancy


def stop_with_dwell(
    user, arrival_time, dwell_seconds, brand="A", received="2019-11-05", **overrides
):
    arrival_local = arrival_time and local(f"2019-11-04T{arrival_time}")
    return stop(
        user,
        brand,
        received,
        arrival_local=arrival_local,
        dwell_seconds=dwell_seconds,
        **overrides,
    )


@pytest.fixture(params=["none", "some", "all"])
def crowded_hours(request, monkeypatch):
    """Treat no hours, alternate hours or all hours as hot keys."""

    def fake_hot_keys(df, key):
        key_values = [value for (value,) in rows(df.select(key).distinct())]
        return {"none": [], "some": key_values[::2], "all": key_values}[request.param]

    monkeypatch.setattr(occupancy, "hot_keys", fake_hot_keys)


def test_non_skewed_hours_are_shuffled_once_and_never_by_instant(spark, tables):
    data_dir = tables(
        raw_visits=[stop_with_dwell(user, "10:30", 4000) for user in range(3)]
    )
    plan = executed_plan(brand_hourly_occupancy(spark, data_dir))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert [key for key in shuffle_keys if key.startswith("brand, hour")] == [
        "brand, hour"
    ]
    assert not any("instant" in key for key in shuffle_keys)


def test_handles_overlapping_adjacent_and_invalid_intervals(
    spark, tables, crowded_hours
):
    stops = [
        *[stop_with_dwell(1, "10:00", 1800)] * 2,
        stop_with_dwell(1, "10:00", 60),
        stop_with_dwell(1, "10:05", 60),
        stop_with_dwell(1, "10:20", 1200),
        stop_with_dwell(1, "10:40", 1200),
        stop_with_dwell(2, "10:59", 3720),
        stop_with_dwell(3, "12:01", 60),
        stop_with_dwell(None, "10:00", 60),
        stop_with_dwell(4, None, 60),
        stop_with_dwell(4, "10:00", None),
        stop_with_dwell(4, "10:00", 60, brand=None),
        stop_with_dwell(5, "10:00", 60, visit_id=1),
        stop_with_dwell(None, "10:00", 60, received="2019-11-06", visit_id=1),
    ]
    assert_rows(
        brand_hourly_occupancy(spark, tables(raw_visits=stops)),
        [
            ("A", 1, 10, 2, 3660.0, 2),
            ("A", 1, 11, 1, 3600.0, 1),
            ("A", 1, 12, 2, 120.0, 1),
        ],
    )


def test_result_is_independent_of_hot_key_selection(spark, small_dir, crowded_hours):
    assert_matches_sql(
        brand_hourly_occupancy(spark, small_dir), brand_hourly_occupancy, small_dir
    )


def test_identical_timestamps_are_preaggregated_before_single_task_step(spark):
    intervals_df = spark.range(30_000).selectExpr(
        "'A' brand",
        "if(id % 3 = 0, 0, id) user_id",
        "0L hour",
        "0L start",
        "1 + id % 50 end",
    )
    occupancy_df = occupancy._occupancy_counts(intervals_df)
    assert rows(occupancy_df.agg(count("*"), F.max("level"))) == [(51, 20_001)]
