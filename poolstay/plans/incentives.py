"""Queries that evaluate each pool against its own reward campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.operators import incentives
from poolstay.plans.inputs import Inputs


def incentive_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's contiguous incentive periods, with their campaigns and budget."""
    inputs = Inputs(spark, folder)
    return incentives.incentive_periods(inputs.campaigns(), inputs.resolved_pools())


def own_campaign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each LP to a cohort based on their own pool's campaigns."""
    return incentives.own_campaign_cohorts(*Inputs(spark, folder).lps_and_periods())


def mercenary_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the LPs acquired during each incentive period that exited soon after its rewards ended."""
    return incentives.mercenary_exits(*Inputs(spark, folder).lps_and_periods())


def cost_per_retained_lp(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pool's reward spend per LP acquired and per LP retained for 30 days."""
    return incentives.cost_per_retained_lp(*Inputs(spark, folder).lps_and_periods())


def retention_diff_in_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference-in-differences in 30-day retention between pools with and without a campaign."""
    return incentives.retention_diff_in_diff(*Inputs(spark, folder).lps_and_periods())


def campaign_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate liquidity additions and removals by day relative to the start and end of incentive periods."""
    inputs = Inputs(spark, folder)
    return incentives.campaign_event_study(inputs.events(), inputs.periods())


def reward_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each incentive period's budget to LPs by time-weighted liquidity."""
    inputs = Inputs(spark, folder)
    return incentives.reward_shares(inputs.events(), inputs.periods())
