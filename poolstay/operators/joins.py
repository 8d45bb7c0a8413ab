"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from poolstay.functions import alias_exprs
from poolstay.operators.scans import max_of, running
from poolstay.session import materialise_as_parquet


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits the skewed partitions of
    ``df``. It can split only when both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A plain join with an aggregate on the same keys breaks both
    conditions; null-safe keys are partitioned differently, which preserves them.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    key_condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases),
        expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined_df.drop(*aliases.values())


def prefilter_by_key_hash(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` to rows whose key hash also occurs in ``other_df``, ahead of an exact join.

    Every matching row is kept, along with rare false positives from hash collisions. When two large
    inputs share few keys, only the key hashes are shuffled. The keys must have the same types on
    both sides, and ``df`` is read twice.
    """
    hash_cols = alias_exprs(_hash=f"xxhash64({', '.join(keys)})")
    common_hashes = materialise_as_parquet(
        df.select(*hash_cols).intersect(other_df.select(*hash_cols).hint("merge"))
    )
    return (
        df.select("*", *hash_cols)
        .join(common_hashes, "_hash", "left_semi")
        .drop("_hash")
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add ``value_col`` from the latest preceding right row with the same keys, or null if there is none.

    Both sides must have the ``keys`` and ``order_by`` columns, and ``right_df`` must have no nulls in
    ``order_by``. A right row with equal ``order_by`` values matches unless ``strict``; ties between
    right rows resolve to the largest value. Uses a union and a running maximum to avoid join fan-out.
    """
    value_struct = f"struct({', '.join(order_by)}, {value_col})"
    right_df = right_df.select(
        *keys,
        *order_by,
        *alias_exprs(_mark=value_struct, _turn="1" if strict else "-1"),
    )
    combined_df = left_df.select("*", *alias_exprs(_turn="0")).unionByName(
        right_df, allowMissingColumns=True
    )
    filled_df = running(
        combined_df, keys, [*order_by, "_turn"], {"_latest": max_of("_mark")}
    )
    return filled_df.filter("_turn = 0").select(
        *left_df.columns, f"_latest.{value_col}"
    )


def add_summary_columns(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery."""
    summary_struct = summary_df.selectExpr("struct(*)").scalar()
    return df.withColumn("_summary", summary_struct).selectExpr(
        "* EXCEPT (_summary)", "_summary.*"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
