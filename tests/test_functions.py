"""Test boundary cases of the column expressions."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.support import day, local, ordered_rows, rows, settings, utc
from visitlens.functions.dates import (
    Period,
    follows_within,
    utc_date,
    wall_clock_minute,
    week_of,
    whole_seconds_between,
)
from visitlens.functions.daysets import day_count, day_bitmap, nth_day
from visitlens.functions.measures import flag, percentage, share_of_group
from visitlens.functions.text import normalize_name


def test_last_full_months_excludes_current_month():
    assert Period.last_full_months(3, day("2019-12-15")).days == 91
    assert Period.last_full_months(12, day("2020-01-01")) == Period.year(2019)
    assert Period.last_full_months(1, day("2020-03-31")) == Period.month(
        day("2020-02-29")
    )
    assert Period.last_full_months(14, day("2020-03-31")).months == 14
    with pytest.raises(ValueError, match="at least 1"):
        Period.last_full_months(0, day("2019-12-15"))


def test_period_includes_its_start_and_excludes_its_end(spark):
    times = [
        "2019-08-31T23:59:59",
        "2019-09-01T00:00",
        "2019-11-30T23:59:59",
        "2019-12-01T00:00",
    ]
    df = spark.createDataFrame([(local(time),) for time in times], "time timestamp_ntz")
    period = Period.last_full_months(3, day("2019-12-15"))
    assert rows(df.filter(period.holds("time"))) == [
        (local(time),) for time in times[1:3]
    ]


def test_weeks_start_on_monday(spark):
    df = spark.createDataFrame([(day("2017-01-01"),), (day("2017-01-02"),)], "day date")
    assert rows(df.select(week_of("day"))) == [
        (day("2016-12-26"),),
        (day("2017-01-02"),),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_arithmetic_is_independent_of_session_time_zone(spark, zone):
    # In New York, DST ended on 2019-11-03 and began on 2019-03-10, when 02:30 did not exist.
    df = spark.createDataFrame(
        [
            (
                utc("2019-11-02T23:30"),
                utc("2019-11-03T23:30:00.9"),
                local("2019-03-10T02:30:59"),
            )
        ],
        "earlier timestamp, later timestamp, clock timestamp_ntz",
    )
    epoch_minutes = (local("2019-03-10T02:30") - local("1970-01-01")) // timedelta(
        minutes=1
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result = df.select(
            utc_date("earlier"),
            whole_seconds_between("earlier", "later"),
            follows_within("earlier", "later", timedelta(hours=24)),
            wall_clock_minute("clock"),
        )
        assert rows(result) == [(day("2019-11-02"), 86_400, False, epoch_minutes)]


def test_day_bitmap_counts_and_orders_distinct_days(spark):
    dates = [
        day("2019-01-31"),
        day("2019-01-01"),
        day("2019-01-09"),
        day("2019-01-09"),
        None,
    ]
    bitmap_df = spark.createDataFrame([(date,) for date in dates], "day date").agg(
        day_bitmap("day").alias("days")
    )
    nth_day_cols = [
        nth_day(col("days"), lit(day("2019-01-01")), n) for n in (1, 2, 3, 4)
    ]
    assert rows(bitmap_df.select(day_count(col("days")), *nth_day_cols)) == [
        (3, day("2019-01-01"), day("2019-01-09"), day("2019-01-31"), None)
    ]


def test_ratios_are_null_for_zero_denominator_and_flags_are_never_null(spark):
    df = spark.createDataFrame([(None, 0), ("a", 1), ("a", 3)], "key string, n long")
    measures_df = df.select(
        share_of_group("n", "key"), percentage("n", "n"), flag(col("key") == "a")
    )
    assert rows(measures_df) == [(0.25, 100.0, 1), (0.75, 100.0, 1), (None, None, 0)]


def test_normalize_name_only_unifies_equivalent_spellings(spark):
    # These spelling variants are made up for the test.
    expected = {" WENDY’S ": "wendy's", "Café": "café", "A  B\t": "a  b\t", None: None}
    names_df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert (
        dict(ordered_rows(names_df.select("name", normalize_name("name")))) == expected
    )
