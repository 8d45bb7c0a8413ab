"""Queries on prices, trading activity and pool liquidity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.operators import depth, market, time_in_range
from poolstay.operators.ledger import open_positions
from poolstay.plans.inputs import Inputs, create_scratch_warehouse
from poolstay.sources.warehouse import MARTS


def daily_price_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices and trading volume per pool."""
    return market.daily_price_candles(Inputs(spark, folder).swaps())


def lp_events_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Value each liquidity addition and removal at the pool's latest price before the event."""
    inputs = Inputs(spark, folder)
    return market.lp_events_priced(inputs.events(), inputs.swaps())


def pool_tvl_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each pool's end-of-day total value locked (TVL)."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    return warehouse.table(MARTS, "pool_tvl_daily").replace(
        market.pool_tvl_daily(inputs.events(), inputs.swaps())
    )


def tick_liquidity_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pool's liquidity depth by tick from its open positions."""
    return depth.tick_liquidity_depth(open_positions(Inputs(spark, folder).events()))


def top_lps_per_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's ten largest active LPs and their share of its liquidity."""
    return depth.top_lps_per_pool(open_positions(Inputs(spark, folder).events()))


def position_time_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each position's open time spent in range, where it can earn fees."""
    inputs = Inputs(spark, folder)
    return time_in_range.position_time_in_range(inputs.events(), inputs.swaps())


def just_in_time_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Detect just-in-time (JIT) liquidity, added before a swap and removed after it in the same block."""
    inputs = Inputs(spark, folder)
    return market.just_in_time_liquidity(inputs.events(), inputs.swaps())
