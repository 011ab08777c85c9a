"""Independent DuckDB SQL reference implementations of the queries, for the default run date.

The tests compare each query with its reference SQL. Each file is one ``SELECT`` over the input
tables and any other files it declares as dependencies after ``-- uses:``. A file may also inline
a full statement with ``${name}``, or with ``${name -2}`` to run it two months earlier.
"""

import re
from datetime import date
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

from demandlens.functions.months import month_start


@cache
def names() -> frozenset[str]:
    """Return the names of the available SQL statements."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return frozenset(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _parse_dependencies(current)
        pending += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    ctes = (
        f"{cte} AS (\n{_read_sql_file(cte)})"
        for cte in TopologicalSorter(graph).static_order()
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\$\{(\w+) ?(-\d+)?\}", _expand_placeholder, statement)


def _expand_placeholder(placeholder: re.Match) -> str:
    name, month_offset = placeholder.groups(default="0")
    return re.sub(
        r"(?<=DATE ')\d{4}-\d\d-01",
        lambda match: str(month_start(date.fromisoformat(match[0]), int(month_offset))),
        build_statement(name),
    )


@cache
def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _parse_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses:(.*)$", _read_sql_file(name), re.MULTILINE)
    return re.findall(r"\w+", " ".join(lines))
