"""Discover queries by name and load their SQL definitions."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from tillflow import plans

Query = Callable[..., DataFrame]

_VIEWS_DIR = Path(__file__).with_name("views")


def discover_queries() -> dict[str, Query]:
    """Return every public function in `plans` that takes `(spark, data_dir)`."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            parameters = list(inspect.signature(function).parameters)
            if is_public and parameters[:2] == ["spark", "data_dir"]:
                queries[name] = function
    return dict(sorted(queries.items()))


def sql_path(query: Query) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_sql(query: Query) -> str:
    """Return a query's SQL as one DuckDB statement, inlining referenced shared views as CTEs."""
    views = {
        path.stem: path.read_text("utf-8") for path in sorted(_VIEWS_DIR.glob("*.sql"))
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in ctes:
                collect_ctes(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    sql = sql_path(query).read_text("utf-8")
    collect_ctes(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql
