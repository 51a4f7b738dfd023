"""Reference implementations of the queries in plain DuckDB SQL, not optimised for scale.

Each ``sql/<name>.sql`` file in the package is a single SELECT over the archive's tables and other
specifications. The tests compare the Spark results against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def load_specification(name: str) -> str:
    """Return ``<name>.sql`` as a self-contained query, including its dependencies."""
    return prepend_sql_dependencies(f"SELECT * FROM {name}")


def list_specifications() -> list[str]:
    """Return the names of all specifications, including those used only as dependencies."""
    return sorted(_find_sql_files())


def prepend_sql_dependencies(sql: str) -> str:
    """Prefix ``sql`` with a CTE for every specification it depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if name in _find_sql_files() and name not in ctes:
                definition = _find_sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(sql)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({sql})"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
