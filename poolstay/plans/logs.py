"""Queries on exported logs and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay import events
from poolstay.domain import BLOCK_KEY, POOL_KEY
from poolstay.functions import alias_exprs
from poolstay.operators import cursors, decoding, logs
from poolstay.operators.joins import union_by_name
from poolstay.plans.inputs import Inputs, create_scratch_warehouse


def scan_logs_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and block range of the exported logs and blocks, per chain."""
    inputs = Inputs(spark, folder)
    tables = {"logs": inputs.logs(), "blocks": inputs.blocks()}
    block_keys = union_by_name(
        df.select(*alias_exprs(source=f"'{name}'"), *BLOCK_KEY)
        for name, df in tables.items()
    )
    return block_keys.groupBy("source", "chain_name").agg(
        *alias_exprs(
            n_rows="count(*)",
            first_block="min(block_height)",
            last_block="max(block_height)",
        )
    )


def select_pool_range(spark: SparkSession, folder: str) -> DataFrame:
    """Filter exported logs to each tracked pool's fetch range, from its cursor to the chain head."""
    inputs = Inputs(spark, folder)
    ranges = cursors.compute_fetch_ranges(
        *map(inputs.read, ("tracked_pools", "chain_heads", "block_cursors"))
    )
    return cursors.filter_in_ranges(inputs.logs(), ranges)


def bronze_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise all exported logs to the raw layer's storage format."""
    return logs.normalise_logs(Inputs(spark, folder).logs())


def rows_after_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of logs after the decode cursor; a pool without a cursor starts from block 0."""
    inputs = Inputs(spark, folder)
    return cursors.filter_after_cursor(
        logs.select_log_locations(inputs.logs()),
        inputs.read("block_cursors"),
        cursors.DECODE,
    )


def attach_block_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated logs with their block timestamps."""
    inputs = Inputs(spark, folder)
    return logs.attach_block_time(inputs.logs(), inputs.blocks())


def chain_order(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequence numbers to each pool's logs in replay order."""
    return logs.add_log_sequence(Inputs(spark, folder).logs())


def classify_events(spark: SparkSession, folder: str) -> DataFrame:
    """Count logs per pool and signature, adding the event name for known signatures."""
    return logs.classify_events(Inputs(spark, folder).logs())


def decode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each payload word as an unsigned integer, a signed integer and an address."""
    return decoding.decode_words(Inputs(spark, folder).logs())


def decode_mints(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Mint events (liquidity additions) at full precision."""
    return _decode(spark, folder, events.MINT)


def decode_burns(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Burn events (liquidity removals) at full precision."""
    return _decode(spark, folder, events.BURN)


def decode_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Swap events at full precision, including signed amounts and post-swap pool state."""
    return _decode(spark, folder, events.SWAP)


def decode_initializes(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Initialize events, which record each pool's initial price and tick."""
    return _decode(spark, folder, events.INITIALIZE)


def decode_collects(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Collect events, which record the tokens paid out to each position."""
    return _decode(spark, folder, events.COLLECT)


def rejected_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine logs that cannot be timestamped or decoded, and return them with the rejection reason."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    rejected = decoding.get_rejected_logs(
        decoding.validate_logs(logs.normalise_nulls(inputs.logs()), inputs.blocks())
    )
    return warehouse.quarantine.append(rejected.distinct()).selectExpr(
        *POOL_KEY,
        "block_height AS block_number",
        "transaction_hash",
        "bigint(log_index) AS log_index",
        "reason",
    )


def _decode(spark: SparkSession, folder: str, layout: events.EventLayout) -> DataFrame:
    inputs = Inputs(spark, folder)
    return decoding.decode_events(inputs.logs(), inputs.blocks(), layout)
