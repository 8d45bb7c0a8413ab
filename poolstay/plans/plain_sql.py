"""Reference DuckDB SQL that the tests use to verify query results.

The statements in ``sql/`` are written for clarity rather than scalability. They read the exported
tables as views of the same names. A ``-- uses: a, b`` header on the first line declares a
statement's dependencies.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def has_plain_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``; ML and approximate queries have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_plain_sql(name: str) -> str:
    """Load the named statement as a self-contained query, with its dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    header = sql.partition("\n")[0]
    if header.startswith(_DEPENDENCY_PREFIX):
        for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
            _collect_statements(dependency.strip(), statements)
    statements[name] = sql
