"""Reference SQL definitions of the exact (non-approximate) jobs, in DuckDB's dialect.

A ``.sql`` file next to each job defines its expected result, favouring clarity over scalability.
Tests validate the Spark jobs against these definitions. One file may select from another by name.
"""

from __future__ import annotations

import re
from functools import cache
from html.entities import entitydefs
from pathlib import Path


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def get_definition_sql(name: str) -> str:
    """Build a self-contained query that computes ``name`` from the tables in a data directory."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})" for step in _steps(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    statements = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    entities = [f"&{name};" for name in sorted(entitydefs)]
    return {**statements, "html_entities": f"SELECT {entities} AS entities\n"}


def _steps(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
    dependencies = [
        step
        for source in sources
        if source in _load_statements()
        for step in _steps(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
