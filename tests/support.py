"""Test helpers for building exports from Python rows and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from threading import Lock
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from poolstay.events import SIGNATURES
from poolstay.operators.scans import MAX_GROUP_ROWS
from poolstay.plans.plain_sql import load_plain_sql
from poolstay.sources.schemas import EXPORTS

_STDOUT_LOCK = Lock()
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table with a flat DDL schema from dicts (missing columns are null) or tuples."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (field.split() for field in schema.split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame; ``schema`` is either a DDL string or the name of an exported table."""
    return spark.createDataFrame(arrow_table(rows, EXPORTS.get(schema, schema)))


def write_exports(export_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a complete export directory; omitted tables are written empty."""
    for name in EXPORTS:
        append_export_file(export_dir, name, tables.get(name, ()))
    return str(export_dir)


def append_export_file(
    export_dir: Path | str, table_name: str, rows: Sequence[Mapping]
) -> None:
    """Append a Parquet file to an exported table, with a later modification time than its existing files."""
    table_dir = Path(export_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:04d}.parquet"
    pq.write_table(arrow_table(rows, EXPORTS[table_name]), path)
    os.utime(path, (path.stat().st_mtime + part_number,) * 2)


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the exported tables registered as views."""
    connection = duckdb.connect()
    for name in EXPORTS:
        path = Path(export_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_sql(query_name: str, export_dir: str) -> pa.Table:
    """Run the named reference SQL query against the exports in DuckDB."""
    with connect_duckdb(export_dir) as connection:
        return pa.table(connection.sql(load_plain_sql(query_name)))


def to_sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
):
    """Assert that rows match in any order: doubles within a relative tolerance, everything else exactly."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.columns == expected.schema.names
        expected = to_sorted_tuples(expected)
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual.columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan; after a collect, this is the final executed plan."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Collect the DataFrame and sum the row counts of its shuffle stages, each to three significant digits."""
    df.collect()
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", physical_plan(df))
    assert counts
    return sum(map(float, counts))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: str, times: int = 1, after: int = 0) -> Iterator[list[str]]:
    """Allow ``after`` writes to a table, then fail the next ``times`` with their files written but not committed.

    Yields the list of uncommitted output directories.
    """
    original_write = DataFrameWriter.parquet
    attempts = count()
    uncommitted_paths = []

    def write_then_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if Path(path).parent.name == table and after <= next(attempts) < after + times:
            uncommitted_paths.append(path)
            raise SimulatedJobFailure(path)

    with patch.object(DataFrameWriter, "parquet", write_then_fail):
        yield uncommitted_paths


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def override_large_group_threshold(spark: SparkSession, max_rows: int):
    """Temporarily treat groups of more than ``max_rows`` rows as too large for one task."""
    return settings(spark, {MAX_GROUP_ROWS: str(max_rows)})


def word(value: int) -> str:
    """Encode an integer as a 64-digit hex ABI word, using two's complement for negative values."""
    return f"{value % 2**256:064x}"


def address(number: int) -> str:
    """Build a synthetic address from an integer."""
    return f"0x{number:040x}"


def make_raw_log(
    event: str,
    block: int,
    index: int,
    topics: Sequence[int] = (),
    data: Sequence[int] = (),
    **overrides,
) -> dict:
    """Build a synthetic raw log record for pool 1 on the chain "north"."""
    return {
        "block_number": str(block),
        "transaction_hash": f"0x{word(block * 1000 + index)}",
        "transaction_index": str(index // 2),
        "log_index": str(index),
        "address": address(1),
        "topic0": SIGNATURES[event],
        **{
            f"topic{topic_index}": f"0x{word(value)}"
            for topic_index, value in enumerate(topics, 1)
        },
        "data": "0x" + "".join(map(word, data)),
        "chain_name": "north",
        **overrides,
    }


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [
        (
            (False, value)
            if value is not None and not isinstance(value, float)
            else (True, 0)
        )
        for value in row
    ]
    float_keys = [
        (False, float(f"{value:.9e}")) if isinstance(value, float) else (True, 0)
        for value in row
    ]
    return (*exact_keys, *float_keys)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance) or (
            0 in (a, b) and abs(a - b) < 1e-12
        )
    return a == b
