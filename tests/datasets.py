"""Generators for synthetic test tables with dirty data and edge cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import day, local, utc
from visitlens.sources.schemas import SCHEMAS

HOT_USER = 42

# Warehouse-assigned ids and timestamps, which the generators never set to null.
NON_NULLABLE_COLUMNS = {
    "raw_visits": {"visit_id", "received_utc", "shard_month"},
    "filtered_visits": {"visit_id", "received_utc", "shard_month"},
    "visits": {"visit_id", "loaded_utc"},
    "visits_history": {"visit_id"},
    "surveys": {"survey_id", "offered_timestamp_utc", "shard_month"},
    "survey_apps": {"app_id"},
}


def make_dirty_rows(
    table: str, clean_rows: list[dict], rng: random.Random
) -> list[dict]:
    """Return a copy of the clean rows with injected data quality issues.

    Adds nulls, duplicates, values from other rows, month buckets not on the first of the month and
    fractional seconds. Rows are shuffled and skewed so that ``HOT_USER`` has a quarter of them.
    """
    dirty_rows = []
    for row in map(dict, clean_rows):
        if "user_id" in row and rng.random() < 1 / 3:
            dirty_rows.append({**row, "user_id": HOT_USER})
        for column, value in row.items():
            random_draw = rng.random()
            if random_draw < 0.02 and column not in NON_NULLABLE_COLUMNS.get(table, ()):
                row[column] = None
            elif random_draw < 0.04:
                row[column] = rng.choice(clean_rows)[column]
            elif random_draw < 0.06 and isinstance(value, datetime):
                row[column] = value + timedelta(microseconds=rng.randrange(1_000_000))
            elif (
                random_draw < 0.06
                and isinstance(value, date)
                and column != "shard_month"
            ):
                row[column] = value + timedelta(days=rng.randrange(20))
        dirty_rows += [row] * rng.choices([1, 2, 3], [92, 6, 2])[0]
    rng.shuffle(dirty_rows)
    return dirty_rows


# Timestamps that are equal, or exactly or just over an hour or a day apart, around a month
# boundary and both daylight saving transitions.
_TIMES = [
    "1969-12-31T23:59:59.5",
    "2019-03-10T01:30",
    "2019-03-10T02:30",
    "2019-03-10T03:30:00.000001",
    "2019-10-31T23:00",
    "2019-11-01T00:00",
    "2019-11-02T00:00",
    "2019-11-02T07:00",
    "2019-11-03T01:30",
    "2019-11-03T02:30",
    "2019-11-03T07:00",
    "2019-11-03T07:00:00.000001",
    "2019-12-01T00:00",
]
_MONTHS = [
    "2017-05-01",
    "2018-01-01",
    "2018-11-01",
    "2019-09-01",
    "2019-10-01",
    "2019-11-01",
]
_DATES = [
    *_MONTHS,
    "2017-12-31",
    "2019-05-31",
    "2019-06-01",
    "2019-11-30",
    "2019-12-15",
]
_EDGE_VALUES_BY_TYPE = {
    "bigint": [-(2**63), -1, 0, 1, 2, 3, 2**63 - 1],
    "int": [-1, 0, 2, 6, 14, 15, 32, 2**31 - 1],
    "boolean": [False, True],
    "date": [day(text) for text in _DATES],
    "timestamp": [utc(text) for text in _TIMES],
    "timestamp_ntz": [local(text) for text in _TIMES],
    "decimal(12,2)": [
        Decimal("-0.01"),
        Decimal("0.00"),
        Decimal("0.35"),
        Decimal("99999.99"),
    ],
    "string": ["", "a", "A", "a ", "Ａ", "\U0001f354"],
    "visit_id": list(range(150)),
    "shard_month": [day(text) for text in _MONTHS],
    "brand": ["7-Eleven", "Wendy's", "wendy’s ", "", "Ａ", "\U0001f354", "a.`b`", "%"],
    "vertical": ["Food Service", "food service"],
    "market": ["LSR", "lsr", ""],
    "flavor": ["Burgers", "burger"],
    "device_model": ["SM-G925P", "sm-g925p", ""],
    "question": ["What is your gender?", ""],
    "answer_id": ["Female", "Male", "Other", ""],
    "survey_platform": ["Typeform", ""],
    "loi_min": [0, 6],
    "loi_max": [6, 15],
}
_EDGE_CASE_ROW_COUNTS = {
    "brands": 12,
    "top_brand_list": 4,
    "survey_apps": 8,
    "user_devices": 14,
}


def make_edge_case_rows(table: str, rng: random.Random) -> list[dict]:
    """Generate random rows from small value pools so that ties and boundary values are common."""

    def sample_value(column: str, data_type: str) -> object:
        if rng.random() < 0.1 and column not in NON_NULLABLE_COLUMNS.get(table, ()):
            return None
        return rng.choice(
            _EDGE_VALUES_BY_TYPE.get(column) or _EDGE_VALUES_BY_TYPE[data_type]
        )

    return [
        {
            column: sample_value(column, data_type)
            for column, data_type in SCHEMAS[table].items()
        }
        for _ in range(_EDGE_CASE_ROW_COUNTS.get(table, 300))
    ]
