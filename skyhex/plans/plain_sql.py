"""Reference SQL queries for the plans, written for DuckDB over the same tables.

The queries use naive approaches (band joins, whole-table windows and recursion), so they are
independent of the plan implementations they verify.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIR = files("skyhex.plans") / "sql"


def plan_names() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(_load_statements("."))


def plain_sql(plan_name: str) -> str:
    """Return the self-contained reference query for a plan."""
    return with_shared_ctes(_load_statements(".")[plan_name])


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that a statement uses, in dependency order."""
    shared_sql, ctes = _load_statements("shared"), {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_sql and name not in ctes:
                collect_ctes(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


@cache
def _load_statements(subfolder: str) -> dict[str, str]:
    sql_files = (
        entry
        for entry in (_SQL_DIR / subfolder).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
