"""Discover the named queries and the reference SQL that independently defines their expected results.

Each package keeps its named queries in `queries.py` and their reference SQL, in DuckDB's dialect, in `sql/`.
The SQL is written for clarity rather than scale, and the tests validate the Spark jobs against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ingest", "models", "plans", "quality", "analyses", "learning", "streaming")

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name. Each takes a Spark session and a data folder."""
    modules = [import_module(f"wagenpark.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL as a single statement over the input tables."""
    return inline_sql_dependencies(find_sql_files()[name].read_text(encoding="utf-8"))


def inline_sql_dependencies(statement: str) -> str:
    """Recursively resolve the dependencies declared in `-- uses:` lines and prepend them as CTEs."""
    sql_files, dependencies = find_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in dependencies:
                cte_sql = sql_files[name].read_text(encoding="utf-8")
                collect_dependencies(cte_sql)
                dependencies[name] = cte_sql

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement
