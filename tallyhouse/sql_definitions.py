"""Reference SQL definitions for validating query results in DuckDB.

Each package stores them in its ``sql`` folder, one file per result. They are written for clarity,
not speed, and reference each other by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_definitions())


def build_sql_definition(name: str) -> str:
    """Return one self-contained statement that computes ``name`` from the source tables."""
    ctes = (
        f"{dep} AS (\n{_load_definitions()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the dependencies of ``name`` in topological order, followed by ``name`` itself."""
    refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_definitions()[name])
    deps = [
        dep
        for ref in refs
        if ref in _load_definitions()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*deps, name]))
