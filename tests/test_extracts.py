"""Test extracts that return an arbitrary sample against SQL that selects all qualifying rows."""

from collections import Counter

import pytest

from tests.support import executed_plan, rows, run_sql
from visitlens.defaults import PREVIEW_ROWS
from visitlens.reports import extracts

_PAIRS_SQL = """
    select v.*, b.* exclude (brand)
    from visits v join brands b on b.brand = v.brand and b.vertical = 'Food Service'
"""
QUALIFYING_PAIRS_SQL = {
    "vertical_visits": _PAIRS_SQL,
    "vertical_visits_after": f"{_PAIRS_SQL} where visit_month > date '2018-01-01'",
    "latest_sdk_visits": f"""{_PAIRS_SQL} where date_added > date '2018-01-01' and sdk_version = (
        select max(sdk_version) from visits where platform = 2 and month(visit_date) = 1
    )""",
}


def assert_valid_sample(result, job_name: str, data_dir: str) -> None:
    """Assert that the result has ten qualifying rows (or all, if fewer), taken without replacement."""
    qualifying = Counter(rows(run_sql(data_dir, QUALIFYING_PAIRS_SQL[job_name])))
    actual = Counter(rows(result))
    assert actual <= qualifying and actual.total() == min(
        PREVIEW_ROWS, qualifying.total()
    )


@pytest.mark.parametrize(
    "inputs", ["sample_dir", "rough_dir", "crowded_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", QUALIFYING_PAIRS_SQL)
def test_sample_is_valid_and_repeatable_mode_returns_first_sorted_rows(
    spark, request, name, inputs
):
    data_dir = request.getfixturevalue(inputs)
    job = getattr(extracts, name)
    assert_valid_sample(job(spark, data_dir), name, data_dir)
    repeatable_df = job(spark, data_dir, repeatable=True)
    qualifying = run_sql(data_dir, QUALIFYING_PAIRS_SQL[name])
    assert (repeatable_df.columns, rows(repeatable_df)) == (
        qualifying.column_names,
        rows(qualifying)[:PREVIEW_ROWS],
    )


@pytest.mark.parametrize("name", QUALIFYING_PAIRS_SQL)
def test_default_sample_uses_limit_without_sorting(spark, small_dir, name):
    plan = executed_plan(getattr(extracts, name)(spark, small_dir))
    assert "CollectLimit" in plan and "TakeOrdered" not in plan
