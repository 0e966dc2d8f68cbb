"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each ``sql/NAME.sql`` in this package defines one result as simply as possible, without optimizing for
scale, so that the Spark jobs can be validated against an independent engine. A file declares its
dependencies in a ``-- uses:`` comment.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the statement ``name`` as a self-contained query over the input tables."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{dependency_sql})"
        for name, dependency_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for names in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for name in names.split(", "):
            if name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(dependency_sql, dependencies)
                dependencies[name] = dependency_sql
