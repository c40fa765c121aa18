"""Tests that every corpus job has a CLI command and recovers from the loss of all executors."""

import pytest

from tests.llm.support import as_multiset
from tests.support import simulate_executor_loss
from visitlens import llm
from visitlens.catalog import discover_jobs
from visitlens.cli import build_parser

JOBS = discover_jobs(llm)


def test_each_job_has_a_cli_command():
    parse = build_parser(list(JOBS.values())).parse_args
    assert len(JOBS) == 13 and {name: parse([name, "in"]).job for name in JOBS} == JOBS
    assert parse(["nearest_embeddings", "in", "--k", "3"]).k == 3


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unchanged_after_executor_loss(spark, small_dir, name):
    result = JOBS[name](spark, small_dir).selectExpr("to_json(struct(*))")
    rows_before = as_multiset(result)
    simulate_executor_loss(spark)
    assert rows_before and as_multiset(result) == rows_before
