"""Discover the built-in jobs and their equivalent SQL statements."""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources warehouse plans upkeep quality analytics learning streaming".split()
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of every package's `jobs` module, keyed by name."""
    jobs = {}
    for package in _PACKAGES:
        module = importlib.import_module(f"skyledger.{package}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs


def get_job_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to make a statement self-contained."""
    cte_file = resources.files("skyledger.warehouse") / "sql" / "shared_relations.sql"
    return f"WITH\n{cte_file.read_text()}SELECT * FROM (\n{statement}\n)"
