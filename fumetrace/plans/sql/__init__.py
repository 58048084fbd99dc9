"""Reference implementations of the queries in plain DuckDB SQL, used to cross-check the Spark plans.

The statements favour simplicity over scalability. A statement can select from another by its file
name, and `${name}` inlines a complete statement so that it can run against substituted tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _texts() -> dict[str, str]:
    sql_files = (
        file for file in files(__package__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _find_dependencies(name: str) -> list[str]:
    return [
        source
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _texts()[name])
        if source in _texts()
    ]


def has_statement(name: str) -> bool:
    """Return whether the named query has a SQL implementation."""
    return name in _texts()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs.

    The archive's tables must be registered under their own names.
    """
    dependencies, unvisited = {}, [name]
    while unvisited:
        if (cte_name := unvisited.pop()) not in dependencies:
            dependencies[cte_name] = _find_dependencies(cte_name)
            unvisited += dependencies[cte_name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: build_statement(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
