"""Look up jobs and their reference SQL queries by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent
_JOB_PARAMETERS = ["spark", "data_dir", "settings"]


def jobs_by_subject() -> dict[str, dict[str, Callable[..., DataFrame]]]:
    """Discover all jobs and return them keyed by subpackage and name."""
    registry = {}
    for path in sorted(_PLANS_DIR.glob("*/jobs.py")):
        module = import_module(f"{__package__}.{path.parent.name}.jobs")
        registry[path.parent.name] = {
            name: member
            for name, member in vars(module).items()
            if inspect.isfunction(member)
            and list(inspect.signature(member).parameters) == _JOB_PARAMETERS
        }
    return registry


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name."""
    return {
        name: job for jobs in jobs_by_subject().values() for name, job in jobs.items()
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Load every ``.sql`` file, keyed by name. A definition may reference others as tables."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
    }


def with_definitions(query: str) -> str:
    """Build a standalone DuckDB statement by prepending the dependencies of ``query`` as CTEs."""
    definitions = sql_definitions()

    def find_dependencies(sql: str) -> list[str]:
        return [
            name
            for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
            if name in definitions
        ]

    graph, pending = {}, find_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = find_dependencies(definitions[name])
            pending += graph[name]
    ctes = [
        f"{name} AS (\n{definitions[name]})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return (
        "WITH {}\nSELECT * FROM (\n{})".format(",\n".join(ctes), query)
        if ctes
        else query
    )


def statement(name: str) -> str:
    """Return the DuckDB reference query for the named job under the default settings."""
    return with_definitions(sql_definitions()[name])
