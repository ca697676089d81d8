"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

The statements live in the ``sql`` folders next to the jobs, are written for clarity rather than scale,
and serve as an independent implementation for the tests. A ``-- uses: a, b`` line declares the other
statements that a statement depends on and reads as tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    folders = (
        files("tripwise") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def _dependency_graph(name: str) -> dict[str, list[str]]:
    lines = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    graph = {name: [dependency for line in lines for dependency in line.split(", ")]}
    for dependency in graph[name]:
        graph |= _dependency_graph(dependency)
    return graph


def has_sql(name: str) -> bool:
    """Return whether the named SQL definition exists. Random samples, fitted models and estimates have none."""
    return name in _load_statements()


def sql_for(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    cte_names = TopologicalSorter(_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
