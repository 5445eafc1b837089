"""Discovery of queries and jobs by name, and lookup of their equivalent SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame

from depotcast import jobs, plans, streaming

_PACKAGES = (plans, jobs, streaming)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``(spark, input_dir, ...) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
            queries |= {
                name: query
                for name, query in members
                if query.__module__ == module.name
            }
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params == ["spark", "input_dir"]
        and signature.return_annotation is DataFrame
    )


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def get_equivalent_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the input tables, or ``None`` if it has none.

    SQL files may reference each other by name. Dependencies are prepended as CTEs.
    """
    statements = _load_sql_statements()
    if name not in statements:
        return None
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[current])
        dependencies[current] = [source for source in sources if source in statements]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ordered_names = TopologicalSorter(dependencies).static_order()
    ctes = (f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in ordered_names)
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
