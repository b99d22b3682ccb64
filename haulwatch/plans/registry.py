"""Registry of the built-in jobs and their equivalent SQL queries, keyed by job name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from haulwatch.plans import (
    alerting,
    data_quality,
    dispatch,
    layers,
    live_feeds,
    overview,
    predictions,
    service_levels,
    storage,
    vehicles,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    storage,
    layers,
    live_feeds,
    overview,
    service_levels,
    alerting,
    data_quality,
    vehicles,
    dispatch,
    predictions,
)

SQL_FOLDER = resources.files(__package__) / "sql"

# A `{{name}}` placeholder in a query expands to the subquery in `sql/shared/name.sql`.
SQL_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load a DuckDB query over the input tables for each job fully expressible in SQL."""
    return _load_sql_files(SQL_FOLDER)


def load_partial_sql_definitions() -> dict[str, str]:
    """Load queries for jobs with columns SQL cannot reproduce, e.g. wall-clock times, estimates."""
    return _load_sql_files(SQL_FOLDER / "partial")


def _load_sql_files(folder: Traversable) -> dict[str, str]:
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")), key=str
    )
    return {
        file.name.removesuffix(".sql"): _expand_includes(file.read_text("utf-8"))
        for file in files
    }


def _expand_includes(sql: str) -> str:
    def load_subquery(match: re.Match[str]) -> str:
        include_file = SQL_FOLDER / "shared" / f"{match[1]}.sql"
        return "(\n" + _expand_includes(include_file.read_text("utf-8")) + ")"

    return SQL_INCLUDE_PATTERN.sub(load_subquery, sql)
