"""Test that results recompute identically from inputs and shared storage after executor loss."""

import pytest

from tests.support import assert_rows, simulate_executor_loss, rows
from visitlens.catalog import all_jobs


@pytest.mark.parametrize(
    "name",
    [
        "frequent_visitor_visits",
        "survey_visit_attribution",
        "panelist_identity_groups",
        "brand_cross_visitation",
        "brand_share_intervals",
        "brand_recommendations",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, rough_dir, name):
    result = all_jobs()[name](spark, rough_dir)
    expected = rows(result)
    simulate_executor_loss(spark)
    assert_rows(result, expected)
