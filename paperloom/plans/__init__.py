"""Predefined queries. Each plan takes a SparkSession and a dataset folder and returns a DataFrame.

The dataset is read-only. If a plan's job writes tables, the plan runs it with the offline models in a scratch lake
under the cluster's shared folder and reads the result back. To run a job against an environment with
real models, use ``paperloom.jobs`` or the CLI.

Where a plan can be expressed in SQL, ``sql/<name>.sql`` holds a DuckDB reference query that the tests compare against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession


def available_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public functions in this package whose first two parameters are ``spark`` and ``folder``."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def list_sql_names() -> list[str]:
    """List the names of all SQL statements and shared fragments."""
    return [
        file.name.removesuffix(".sql")
        for file in (files(__package__) / "sql").iterdir()
    ]


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` and expand its placeholders."""
    return expand_sql(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql(statement: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the contents of ``sql/<name>.sql``."""
    template = Template(statement.strip())
    return template.safe_substitute(
        {name: load_sql(name) for name in template.get_identifiers()}
    )
