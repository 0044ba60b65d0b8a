"""DuckDB queries for the exact reports, written independently to cross-check the Spark jobs.

Each ``name.sql`` file in this directory contains one SELECT over the source tables. Other files in
the directory can reference it as a table called ``name``.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> set[str]:
    """Return the names of all available queries."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def load_statement(name: str) -> str:
    """Load the query ``name`` with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(query: str) -> str:
    """Make ``query`` self-contained by inlining the SQL files it depends on as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_dependencies(_read_sql_file(name))
            pending.extend(dependencies[name])
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _find_dependencies(query: str) -> list[str]:
    return sorted(names() & set(re.findall(r"\b(?:FROM|JOIN) (\w+)", query)))
