"""Queries on positions and their balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.operators import ledger, spells
from poolstay.plans.inputs import Inputs


def event_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequence numbers to each position's events in on-chain order."""
    return running_liquidity(spark, folder).drop("cumulative_liquidity")


def running_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each position's exact running balance after every event, in on-chain order."""
    return ledger.running_liquidity(Inputs(spark, folder).events())


def latest_position_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest balance and event for each position."""
    return ledger.latest_position_state(Inputs(spark, folder).events())


def ledger_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find positions whose event history violates on-chain invariants."""
    return ledger.ledger_anomalies(Inputs(spark, folder).events())


def liquidity_fifo_hold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute FIFO holding time per unit of liquidity, so that dust balances do not inflate retention."""
    return ledger.liquidity_fifo_hold(Inputs(spark, folder).events())


def lp_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each LP's spells (continuous periods of providing liquidity) in a pool."""
    return spells.lp_spells(Inputs(spark, folder).events()).drop("entry_timestamp")


def daily_active_lps(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active LPs, entries, re-entries and exits per pool."""
    return spells.daily_active_lps(lp_spells(spark, folder))


def monthly_cohort_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly cohort of new LPs that is active at each subsequent month end."""
    events = Inputs(spark, folder).events()
    return spells.monthly_cohort_triangle(spells.lp_spells(events), events)
