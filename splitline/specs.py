"""Reference SQL queries that specify each job's expected output, in DuckDB's dialect.

Each query is in a `sql` directory next to its job and is written for clarity rather than scale. The
tests compare job output against these queries. Dependencies are declared in a `-- uses:` line.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("splitline.plans", "splitline.streaming")


def spec_sql(name: str) -> str:
    """Build the query `name` with its dependencies as CTEs. It expects views named after the input tables."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_spec(name: str) -> bool:
    return _find_spec_file(name) is not None


def _find_spec_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    return next((file for file in candidates if file.is_file()), None)


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    spec_file = _find_spec_file(name)
    if spec_file is None:
        raise KeyError(f"No SQL statement is named {name}")
    sql = spec_file.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            if dependency not in statements:
                _collect_statements(dependency, statements)
    statements[name] = sql
