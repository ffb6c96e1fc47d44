"""Reference SQL (DuckDB dialect) that defines the expected result of each query.

Each package keeps these statements in its ``sql`` directory. Spark never runs them: they are an independent
implementation that the tests compare the jobs against. A file that starts with ``-- uses: a, b`` can
reference the results of ``a.sql`` and ``b.sql`` as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Build a self-contained query over the input tables from ``name.sql``, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_with_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add the SQL for ``name`` and its transitive dependencies to ``ctes``, dependencies first."""
    if name in ctes:
        return
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for dependencies in _DEPENDENCY_PATTERN.findall(sql):
        for dependency in dependencies.split(","):
            _collect_with_dependencies(dependency.strip(), ctes)
    ctes[name] = sql.strip()
