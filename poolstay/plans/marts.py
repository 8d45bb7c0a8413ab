"""Queries that build the LP mart, the retention mart and their intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.domain import LP_KEY
from poolstay.events import BURN, MINT
from poolstay.functions import alias_exprs
from poolstay.jobs import analysis, marts, publish
from poolstay.operators import lifetimes, retention, staging
from poolstay.operators.cursors import DECODE, filter_after_cursor
from poolstay.operators.decoding import decode_events
from poolstay.plans.inputs import Inputs, create_scratch_warehouse
from poolstay.session import new_scratch_path


def lp_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the LP mart: one row per LP and pool, with its censored lifetime and campaign cohort."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    return warehouse.lp_positions.replace(inputs.lazy_lps())


def campaign_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the retention mart: 7-day and 30-day retention and median holding time per pool and cohort."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    return warehouse.campaign_retention.replace(
        retention.campaign_retention(inputs.pool_lifetimes())
    )


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three staging views and write both marts, then read back and summarise all five."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    return marts.build_warehouse(warehouse, inputs.raw_tables())


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging models and both marts as plain Parquet, and list the columns of the published files."""
    return publish.publish_warehouse(
        spark, Inputs(spark, folder).models(), new_scratch_path(spark, "published")
    )


def merge_lp_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the Mint and Burn events after the decode cursors into a stored LP mart and return the changed rows."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    campaigns = inputs.campaigns()
    marts.init_lp_mart(warehouse, inputs.events(), campaigns)
    new_logs = filter_after_cursor(inputs.logs(), inputs.read("block_cursors"), DECODE)
    batch = staging.stage_lp_events(
        *(decode_events(new_logs, inputs.blocks(), layout) for layout in (MINT, BURN))
    )
    return marts.merge_lp_positions(warehouse, batch, campaigns)


def load_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the LP mart and read it back through the analysis loader, with durations in days."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    warehouse.lp_positions.replace(inputs.lazy_lps())
    return analysis.load_positions(warehouse)


def position_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and active positions per owner and pool."""
    totals = lifetimes.aggregate_lp_totals(
        lifetimes.aggregate_position_totals(Inputs(spark, folder).events())
    )
    return totals.select(*LP_KEY, "total_positions", "active_positions")


def first_mints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest Mint timestamp per owner and pool."""
    mints = staging.stage_mints(Inputs(spark, folder).read(MINT.table))
    return mints.groupBy(*LP_KEY).agg(
        *alias_exprs(first_mint_timestamp="min(block_timestamp)")
    )


def last_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest liquidity event timestamp per owner and pool."""
    return (
        Inputs(spark, folder)
        .events()
        .groupBy(*LP_KEY)
        .agg(*alias_exprs(last_event_timestamp="max(block_timestamp)"))
    )


def pool_horizons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pool's latest ledger timestamp, which is the censoring time for its active LPs."""
    return lifetimes.pool_horizons(Inputs(spark, folder).events())


def campaign_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the global campaign window (earliest start to latest end) that defines the cohorts."""
    return lifetimes.campaign_window(Inputs(spark, folder).campaigns())


def assemble_lps(spark: SparkSession, folder: str) -> DataFrame:
    """Join each LP's position counts, first Mint and last event with the pool's observation horizon."""
    events = Inputs(spark, folder).events()
    return lifetimes.assemble_lps(
        lifetimes.aggregate_position_totals(events), lifetimes.pool_horizons(events)
    )


def lp_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each LP's status and lifetime, without assigning campaign cohorts."""
    return lifetimes.lp_lifetimes(Inputs(spark, folder).events())


def assign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each LP a cohort by whether its first Mint was before, during or after the campaign window."""
    lps = first_mints(spark, folder).filter("owner IS NOT NULL")
    return lifetimes.assign_cohorts(lps, Inputs(spark, folder).campaigns())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the LP count and 7-day and 30-day retention, with one row per pool and cohort."""
    return retention.cohort_retention(Inputs(spark, folder).pool_lifetimes()).drop(
        "median_hold_s"
    )


def median_hold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median holding time of exited LPs, per pool and cohort."""
    return retention.cohort_retention(
        Inputs(spark, folder).pool_lifetimes(), horizon_days=()
    ).drop("n_lps")
