"""Reference DuckDB SQL that defines each query's expected result over the raw tables.

The statements live in each package's ``sql`` directory and favour clarity over speed. Tests compare
the Spark results against them. A statement declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists. Approximate and model-based queries have none."""
    return name in _SQL_FILES


def get_definition(name: str) -> str:
    """Return the named definition as standalone SQL, including its dependencies."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies = {}
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
