"""Unoptimized DuckDB reference queries that define the expected output of the jobs.

The queries live in the ``sql`` directories next to the jobs, and the tests compare their results
with the job output. A query can declare dependencies on others with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = (files("mintlake.plans") / "sql", files("mintlake.streaming") / "sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_query_names() -> set[str]:
    """Return the names of all reference queries."""
    return {
        path.name.removesuffix(".sql")
        for sql_dir in _SQL_DIRS
        for path in sql_dir.iterdir()
    }


def build_query(name: str) -> str:
    """Build a query with its dependencies as CTEs. It reads views named after the stored tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_list = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_list}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    (path,) = (
        path for sql_dir in _SQL_DIRS if (path := sql_dir / f"{name}.sql").is_file()
    )
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
