"""Queries that value fees, returns and total value locked (TVL) in USD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.operators import dollars, incentives, market, staging
from poolstay.plans.inputs import Inputs
from poolstay.session import materialise_as_parquet


def pool_prices_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Resample irregular price quotes into daily USD prices for both tokens of each pool."""
    inputs = Inputs(spark, folder)
    return dollars.pool_prices_usd(
        inputs.read("pool_tokens"), inputs.read("token_prices")
    )


def position_fee_income(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fees earned by each position, in tokens and in USD."""
    return _compute_fee_income(Inputs(spark, folder), pool_prices_usd(spark, folder))


def lp_realised_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each exited LP's realised return with holding the tokens, with and without rewards."""
    inputs = Inputs(spark, folder)
    prices = materialise_as_parquet(
        pool_prices_usd(spark, folder).select(*dollars.UNIT_PRICE_COLUMNS)
    )
    lps, periods = inputs.lps_and_periods()
    rewards = incentives.reward_shares(inputs.events(), periods)
    return dollars.lp_realised_returns(
        lps, inputs.events(), prices, _compute_fee_income(inputs, prices), rewards
    )


def incentive_tvl_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the TVL attracted and retained per USD of rewards."""
    inputs = Inputs(spark, folder)
    daily_tvl = market.pool_tvl_daily(inputs.events(), inputs.swaps())
    return dollars.incentive_tvl_lift(
        inputs.periods(), daily_tvl, pool_prices_usd(spark, folder)
    )


def _compute_fee_income(inputs: Inputs, prices: DataFrame) -> DataFrame:
    collects = staging.stage_collects(inputs.read("lp_collect_events"))
    return dollars.position_fee_income(
        collects, staging.stage_burns(inputs.read("lp_burn_events")), prices
    )
