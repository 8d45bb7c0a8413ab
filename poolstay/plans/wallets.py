"""Queries on wallets and their migration between pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.operators import migration, wallets
from poolstay.operators.staging import stage_mints
from poolstay.plans.inputs import Inputs
from poolstay.survival import curves


def pool_migration_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pool-to-pool migration flows for LPs that enter another pool within a week of exiting."""
    return migration.pool_migration_flows(Inputs(spark, folder).lps())


def pool_migration_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pools by their long-run share of LPs over repeated migrations."""
    return migration.pool_migration_rank(Inputs(spark, folder).lps())


def competing_exit_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each cohort's cumulative incidence by exit cause: reward-driven migration, other migration or churn."""
    (lps, periods), group_columns = Inputs(spark, folder).lps_and_periods(), [
        "lp_cohort"
    ]
    exits = migration.classify_exit_causes(lps, periods, group_columns)
    return curves.cumulative_incidence(
        curves.kaplan_meier(lps, group_columns), exits, group_columns
    )


def entrant_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each incentive period's entrants by whether they are new LPs or migrated from other pools."""
    return migration.entrant_origins(*Inputs(spark, folder).lps_and_periods())


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wallets that are linked by one adding liquidity on behalf of another."""
    return wallets.wallet_clusters(
        stage_mints(Inputs(spark, folder).read("lp_mint_events"))
    )


def approx_distinct_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of LP wallets per chain and month, with totals."""
    return wallets.approx_distinct_wallets(Inputs(spark, folder).events())


def heavy_swap_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Find senders that account for at least 1% of a chain's swaps."""
    return wallets.heavy_swap_senders(Inputs(spark, folder).swaps())
