"""Expose every job as a function of a SparkSession and a data directory, using the settings in ``dates``.

Queries that write tables do so in a new lake under the shared directory, and return the written data.
To use a specific lake or different dates, call the underlying job directly.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
AREAS = (
    "exports",
    "ingest",
    "replication",
    "change_audit",
    "loyalty",
    "marts",
    "quality",
    "insights",
    "predictions",
)

_INCLUDE = re.compile(r"^-- include (\w+)\n", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every module in ``AREAS``, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return a reference DuckDB statement for each query expressible in SQL, keyed by query name.

    They are written for clarity rather than scale, and the tests check query results against them.
    Amounts are cast to decimal via strings because DuckDB's direct cast loses precision on large values.
    """
    files = (resources.files(__name__) / "sql").iterdir()
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE.sub(lambda match: expand_includes(match[1]), sql_by_name[name])

    return {
        name: expand_includes(name)
        for name in sorted(sql_by_name)
        if not name.startswith("_")
    }
