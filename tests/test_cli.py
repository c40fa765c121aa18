"""Test the command-line interface and the job catalog."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import day, rows, utc, visit
from visitlens.catalog import all_jobs
from visitlens.cli import build_parser, main

REPO_ROOT = Path(__file__).parent.parent


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("visitlens.cli.build_session", lambda: spark)
    return lambda *args: main(args)


def test_documented_jobs_match_catalog():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|", (REPO_ROOT / "docs/jobs.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_jobs) == sorted(all_jobs())


def test_every_sql_file_has_a_job_in_the_same_package():
    package_by_job = {
        name: job.__module__.split(".")[1] for name, job in all_jobs().items()
    }
    for package in set(package_by_job.values()):
        for sql_path in (REPO_ROOT / "visitlens" / package).glob("sql/*.sql"):
            assert package_by_job[sql_path.stem] == package


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    book_args = parse(
        ["report_book_run", "in", "--out-dir", "out", "--as-of", "2020-02-03"]
    )
    assert (book_args.data_dir, book_args.out_dir, book_args.as_of) == (
        "in",
        "out",
        day("2020-02-03"),
    )
    assert parse(["vertical_visits", "in", "--repeatable"]).repeatable is True
    refresh_args = parse(
        ["brand_weekly_refresh", "in", "--new-load-from", "2020-02-03T06:00"]
    )
    assert (refresh_args.new_load_from, refresh_args.out_dir) == (
        utc("2020-02-03T06:00"),
        None,
    )


def test_job_runs_with_options_and_exports_its_result(spark, run, tables, out_dir):
    data_dir = tables(visits=[visit(1, "Diner", "2018-03-05")] * 2)
    run(
        "avg_weekly_volume",
        data_dir,
        "--brand",
        "Diner",
        "--year",
        "2018",
        "--export",
        out_dir,
    )
    assert rows(spark.read.parquet(out_dir)) == [(2.0,)]


def test_sql_command_can_query_input_tables(run, tables, capsys):
    run(
        "sql",
        tables(brands=[{"brand": "Diner"}]),
        "--query",
        "select brand from brands",
    )
    assert "|Diner|" in capsys.readouterr().out


def test_invalid_schema_exits_with_clear_message(run, tmp_path):
    pq.write_table(pa.table({"app_id": [1]}), tmp_path / "survey_apps.parquet")
    with pytest.raises(SystemExit, match="app_name is missing"):
        run("survey_app_list", str(tmp_path))
