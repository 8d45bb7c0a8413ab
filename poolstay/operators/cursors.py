"""Block cursors for incremental processing: track each job's progress per pool and select unprocessed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from poolstay.domain import POOL_KEY
from poolstay.functions import sql_literal, alias_exprs
from poolstay.operators.joins import lookup_join

FETCH = "fetch"
DECODE = "decode"
NOT_STARTED = -1


@dataclass(frozen=True)
class Pool:
    """A single pool to restrict a job to. The address is case-insensitive; the chain name is case-sensitive."""

    chain_name: str
    address: str


def filter_by_pool(df: DataFrame, pool: Pool | None) -> DataFrame:
    """Keep one pool's rows, or all rows if no pool is given."""
    if pool is None:
        return df
    return df.filter(
        f"chain_name = {sql_literal(pool.chain_name)} AND pool_address = {sql_literal(pool.address.lower())}"
    )


def distinct_pools(tracked_pools: DataFrame) -> DataFrame:
    """Return the distinct tracked pools, with lowercase addresses."""
    return tracked_pools.selectExpr(
        "chain_name", "lower(pool_address) AS pool_address"
    ).distinct()


def fetchable_pools(tracked_pools: DataFrame, chain_heads: DataFrame) -> DataFrame:
    """Return the tracked pools whose chain has a known block height."""
    return lookup_join(
        distinct_pools(tracked_pools), chain_heads, ["chain_name"], "left_semi"
    )


def with_cursor(
    df: DataFrame, cursors: DataFrame, job: str, output_col: str = "old_cursor"
) -> DataFrame:
    """Add the last block that ``job`` has processed for each row's pool, or -1 if it has never run for that pool."""
    job_cursors = cursors.filter(f"job_name = {sql_literal(job)}").select(
        *POOL_KEY, *alias_exprs(**{output_col: "last_block"})
    )
    return lookup_join(df, job_cursors, POOL_KEY, "left").fillna(
        {output_col: NOT_STARTED}
    )


def filter_after_cursor(
    df: DataFrame, cursors: DataFrame, job: str, block_col: str = "block_height"
) -> DataFrame:
    """Return the rows that ``job`` has not processed yet."""
    return (
        with_cursor(df, cursors, job, "_cursor")
        .filter(f"{block_col} > _cursor")
        .drop("_cursor")
    )


def filter_up_to_cursor(df: DataFrame, cursors: DataFrame, job: str) -> DataFrame:
    """Return the rows in blocks at or below the cursor of ``job``."""
    job_cursors = cursors.filter(f"job_name = {sql_literal(job)}").select(
        *POOL_KEY, "last_block"
    )
    return lookup_join(
        df, job_cursors, POOL_KEY, "left_semi", where="block_height <= last_block"
    )


def compute_fetch_ranges(
    tracked_pools: DataFrame, chain_heads: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return the block range ``(old_cursor, new_cursor]`` to fetch for each tracked pool on a known chain."""
    pools = with_cursor(
        lookup_join(distinct_pools(tracked_pools), chain_heads, ["chain_name"]),
        cursors,
        FETCH,
    )
    return pools.select(
        *POOL_KEY, "old_cursor", *alias_exprs(new_cursor="greatest(old_cursor, height)")
    )


def filter_in_ranges(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the logs, of any signature, within their pool's block range from :func:`compute_fetch_ranges`."""
    return lookup_join(
        logs,
        ranges,
        POOL_KEY,
        "left_semi",
        where="block_height > old_cursor AND block_height <= new_cursor",
    )


def to_cursor_rows(
    progress: DataFrame, job: str, block_col: str = "new_cursor"
) -> DataFrame:
    """Convert per-pool progress to the cursor table schema, setting ``updated_at`` to the current time."""
    return progress.select(
        *alias_exprs(job_name=sql_literal(job)),
        *POOL_KEY,
        *alias_exprs(last_block=block_col, updated_at="now()"),
    )
