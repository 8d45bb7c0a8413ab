"""Queries that stream all available files into a scratch warehouse and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.domain import POOL_KEY
from poolstay.plans.inputs import create_scratch_warehouse
from poolstay.streaming import campaigns, events, logs


def stream_ingest_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and decode the tracked pools' log files, and return the stored events of all four types."""
    metadata_columns = (
        "event_name",
        "block_number",
        "transaction_hash",
        "log_index",
        "timestamp",
        *POOL_KEY,
    )
    stored_events = logs.stream_ingest_decode(*create_scratch_warehouse(spark, folder))
    return stored_events.select(
        *metadata_columns, "owner", "amount", "amount0", "amount1", "sqrt_price_x96"
    )


def stream_block_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the log and block streams; a log whose block has not arrived has a null timestamp."""
    return logs.stream_block_time_join(*create_scratch_warehouse(spark, folder))


def stream_position_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each position's exact net liquidity from the raw log stream."""
    return logs.stream_position_balances(*create_scratch_warehouse(spark, folder))


def stream_campaign_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new campaigns from the stream of API responses and return the inserted rows."""
    return campaigns.stream_campaign_inserts(
        *create_scratch_warehouse(spark, folder, "raw_campaigns")
    )


def stream_lp_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the LP mart from the Mint and Burn streams."""
    return events.stream_lp_positions(*create_scratch_warehouse(spark, folder))


def stream_hourly_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each pool's hourly trading activity and price range from the Swap stream."""
    return events.stream_hourly_swaps(*create_scratch_warehouse(spark, folder))


def stream_wallet_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally sessionise each wallet's liquidity events from the Mint and Burn streams."""
    return events.stream_wallet_sessions(*create_scratch_warehouse(spark, folder))
