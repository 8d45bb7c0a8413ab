"""Sinks that write any DataFrame to the raw layer or to a SQL database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from poolstay.sources.tables import Table

_ROWS_PER_INSERT = 1_000


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Lowercase the column names and cast every column to string. Null and NaN both become null."""
    cast_exprs = []
    for field in df.schema:
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        value_expr = (
            f"if(isnan({quoted_name}), NULL, {quoted_name})"
            if isinstance(field.dataType, (FloatType, DoubleType))
            else quoted_name
        )
        cast_exprs.append(f"string({value_expr}) AS {quoted_name.lower()}")
    return df.selectExpr(*cast_exprs)


def write_text(table: Table, df: DataFrame, replace: bool = False) -> None:
    """Cast ``df`` to strings and append to or overwrite the table. An empty DataFrame still creates the table."""
    (table.replace if replace else table.append)(cast_to_strings(df))


def write_jdbc(
    df: DataFrame,
    url: str,
    table_name: str,
    replace: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df``, such as a dashboard's mart, to a database. The JDBC driver must be on the classpath."""
    properties = {"batchsize": str(_ROWS_PER_INSERT), **(options or {})}
    df.write.jdbc(
        url,
        table_name,
        mode="overwrite" if replace else "append",
        properties=properties,
    )
