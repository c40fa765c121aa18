"""Command-line interface: one subcommand per job, with its keyword parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from visitlens.catalog import Job, all_jobs, get_job_summary
from visitlens.session import build_session
from visitlens.sources.sinks import EXPORT_OPTIONS, export
from visitlens.sources.tables import SchemaError, register_views


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": _instant},
}


def sql(spark: SparkSession, data_dir: str, *, query: str) -> DataFrame:
    """Run a Spark SQL query over the input tables."""
    register_views(spark, data_dir)
    return spark.sql(query)


def _add_job_subparser(subparsers: argparse._SubParsersAction, job: Job) -> None:
    parser = subparsers.add_parser(
        job.__name__, help=get_job_summary(job), description=inspect.getdoc(job)
    )
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="folder that holds the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **_ARGPARSE_OPTIONS_BY_TYPE.get(arg_type, {"type": arg_type}),
            default=parameter.default,
            required=required,
            help=None if required else "default: %(default)s",
        )
    parser.add_argument(
        "--export", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument(
        "--format", choices=EXPORT_OPTIONS, default="parquet", help="for --export"
    )


def build_parser(jobs: Sequence[Job] = ()) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, defaulting to all panel jobs plus ``sql``."""
    parser = argparse.ArgumentParser(
        "visitlens", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs or (*all_jobs().values(), sql):
        _add_job_subparser(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = ()) -> None:
    """Run the selected job, then export its result or print its first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, export_dir, file_format = (
        options.pop(name) for name in ("job", "export", "format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("visitlens").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (AnalysisException, SchemaError) as error:
        raise SystemExit(f"visitlens: {error}") from error
    if export_dir:
        export(result, export_dir, file_format)
    else:
        result.show(truncate=40)
