"""Scalar SQL expression builders.

Functions in this package take and return Spark SQL expression strings, so they work with
``selectExpr``, ``where``, ``expr`` and ``spark.sql``. All expressions are evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def sql_literal(value: str | int) -> str:
    """Format a Python string or integer as a SQL literal, also escaping Spark's ``${...}`` variable substitution."""
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
    return f"'{escaped}'"


def sql_literal_list(*values: str | int) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)


def sort_key(*columns: str) -> str:
    """Build a struct that sorts like ``ORDER BY ... NULLS LAST``, preserving column names as field names."""
    fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in columns
    )
    return f"struct({fields})"
