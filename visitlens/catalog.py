"""Job discovery. A job is any public function taking (spark, data_dir) and keyword-only options."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from visitlens import estimates, models, plans, reports, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs that run on the panel tables, keyed by name."""
    return discover_jobs(reports, plans, streaming, estimates, models)


def discover_jobs(*packages: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``packages``, keyed by name, in package and module order."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    )


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_sql_definition(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default parameters, if one exists."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
