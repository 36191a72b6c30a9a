"""Discover the named queries and their SQL statements."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        module.name
        for module in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module.ispkg
    )
    modules = (
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by file name without the extension."""
    return {file.stem: file for file in sorted(_PLANS_DIR.glob("*/*.sql"))}


def build_standalone_sql(statement: str) -> str:
    """Build a DuckDB statement that depends only on the input tables.

    SQL files reference each other like views and declare their dependencies in a ``-- uses:`` line. These
    are resolved recursively and prepended to ``statement`` as common table expressions.
    """
    sql_files, definitions = discover_sql_files(), {}

    def add_dependencies(sql: str) -> None:
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in uses_match.group(1).split(", ") if uses_match else ():
            if name not in definitions:
                dependency_sql = sql_files[name].read_text(encoding="utf-8")
                add_dependencies(dependency_sql)
                definitions[name] = dependency_sql

    add_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if definitions else statement


def load_standalone_sql(name: str) -> str:
    """Load the named SQL file with its dependencies inlined."""
    return build_standalone_sql(discover_sql_files()[name].read_text(encoding="utf-8"))
