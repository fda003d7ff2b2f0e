"""Reference DuckDB queries for validating the Spark jobs. They are not optimized for scale.

Each ``<package>/sql/<name>.sql`` file contains one SELECT. A ``-- uses: a, b`` directive declares
the other SQL files that it references as tables.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [
        package / "sql"
        for package in files("keelstar").iterdir()
        if (package / "sql").is_dir()
    ]
    paths = [path for sql_dir in sql_dirs for path in sql_dir.iterdir()]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_DIRECTIVE.findall(_load_sql_files()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            query for dep in direct_deps for query in [*_resolve_dependencies(dep), dep]
        )
    )
