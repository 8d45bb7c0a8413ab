"""Queries on the staging layer and its upstream campaign sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.domain import POSITION
from poolstay.functions import alias_exprs
from poolstay.operators import campaigns, staging
from poolstay.plans.inputs import Inputs
from poolstay.sources.schemas import CAMPAIGN_COLUMNS


def stage_mints(spark: SparkSession, folder: str) -> DataFrame:
    """Stage Mint events as typed ledger entries."""
    return staging.stage_mints(Inputs(spark, folder).read("lp_mint_events"))


def stage_burns(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the Burn events that remove liquidity as typed ledger entries."""
    return staging.stage_burns(Inputs(spark, folder).read("lp_burn_events"))


def stage_lp_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage Mint and Burn events as a typed ledger of signed liquidity changes."""
    return Inputs(spark, folder).events()


def position_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lookup table from each position's surrogate key to its pool, owner and tick range."""
    positions = Inputs(spark, folder).events().select(*POSITION).distinct()
    return positions.select("*", *alias_exprs(position_key=staging.POSITION_KEY))


def stage_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stage Swap events with typed columns."""
    return Inputs(spark, folder).swaps()


def stage_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Stage campaigns with typed columns and their duration in days."""
    return Inputs(spark, folder).campaigns()


def flatten_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each saved API response into one row of string columns per campaign."""
    return campaigns.flatten_campaigns(
        Inputs(spark, folder).read("campaign_payloads")
    ).drop("fetched_at")


def new_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest version of each campaign in the API responses that is not yet in the campaign table."""
    inputs = Inputs(spark, folder)
    candidates = campaigns.deduplicate_campaigns(
        campaigns.flatten_campaigns(inputs.read("campaign_payloads"))
    )
    return campaigns.filter_new_campaigns(
        candidates, inputs.read("raw_campaigns")
    ).select(*CAMPAIGN_COLUMNS)


def resolve_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each tracked pool's URL to its reward opportunity."""
    return Inputs(spark, folder).resolved_pools()
