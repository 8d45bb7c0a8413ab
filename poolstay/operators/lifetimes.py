"""Derive one censored lifetime and campaign cohort per provider and pool from the liquidity ledger.

A position's final balance is the sum of its deltas, so events do not need to be sorted: the whole
derivation is two levels of aggregation, both combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import (
    DURING_CAMPAIGN,
    LP_KEY,
    POOL_KEY,
    POSITION,
    POST_CAMPAIGN,
    PRE_CAMPAIGN,
)
from poolstay.functions import alias_exprs, wide
from poolstay.operators.joins import lookup_join, add_summary_columns

POSITION_TOTALS_SCHEMA = f"""
    chain_name string, pool_address string, owner string, tick_lower bigint, tick_upper bigint,
    balance {wide.LIMBS_TYPE}, has_mint boolean, first_mint_timestamp bigint, last_event_timestamp bigint
"""


def lp_positions(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build the LP mart from the staged ledger and the staged campaigns."""
    return assign_cohorts(lp_lifetimes(events), campaigns)


def lp_lifetimes(events: DataFrame) -> DataFrame:
    """Compute one lifetime per provider and pool. Exiting and re-entering counts as one lifetime, including the gap."""
    return apply_censoring(
        assemble_lps(aggregate_position_totals(events), pool_horizons(events))
    )


def aggregate_position_totals(events: DataFrame) -> DataFrame:
    """Aggregate events into the mergeable per-position totals needed to compute lifetimes."""
    return merge_position_totals(
        events.select(
            *POSITION,
            *alias_exprs(
                balance=wide.to_limbs("liquidity_delta"),
                has_mint="event_type = 'Mint'",
                first_mint_timestamp="if(event_type = 'Mint', block_timestamp, NULL)",
                last_event_timestamp="block_timestamp",
            ),
        )
    )


def merge_position_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_position_totals` results per position, such as stored totals and a new batch."""
    return partial_totals.groupBy(*POSITION).agg(
        *alias_exprs(balance=wide.total("balance")), *_activity_aggregates()
    )


def aggregate_lp_totals(positions: DataFrame) -> DataFrame:
    """Aggregate position counts and first and last activity per owner and pool. A negative balance counts as closed."""
    flagged_positions = positions.select(
        "*", *alias_exprs(is_active=wide.is_positive("balance"))
    )
    count_aggs = alias_exprs(
        total_positions="count(*)", active_positions="count_if(is_active)"
    )
    return flagged_positions.groupBy(*LP_KEY).agg(*count_aggs, *_activity_aggregates())


def pool_horizons(events: DataFrame, time_col: str = "block_timestamp") -> DataFrame:
    """Return each pool's observation horizon: the timestamp of its latest ledger entry."""
    return events.groupBy(*POOL_KEY).agg(
        *alias_exprs(horizon_timestamp=f"max({time_col})")
    )


def assemble_lps(positions: DataFrame, horizons: DataFrame) -> DataFrame:
    """Return :func:`aggregate_lp_totals` for non-null owners with a Mint, joined to their pool's horizon."""
    providers = (
        aggregate_lp_totals(positions.filter("owner IS NOT NULL"))
        .filter("has_mint")
        .drop("has_mint")
    )
    return lookup_join(providers, horizons, POOL_KEY)


def apply_censoring(providers: DataFrame) -> DataFrame:
    """End each lifetime at its last event if all positions are closed (status 1), or censor it at the horizon (0)."""
    end_time = "if(active_positions = 0, last_event_timestamp, horizon_timestamp)"
    return providers.selectExpr(
        *LP_KEY,
        "total_positions",
        "active_positions",
        "total_positions - active_positions AS closed_positions",
        "int(active_positions = 0) AS status",
        "first_mint_timestamp",
        f"{end_time} AS exit_timestamp",
        f"{end_time} - first_mint_timestamp AS duration_seconds",
    )


def campaign_window(campaigns: DataFrame) -> DataFrame:
    """Return one row with the earliest start and latest end of all campaigns, or nulls if there are none."""
    return campaigns.agg(
        *alias_exprs(
            window_start="min(start_timestamp)", window_end="max(end_timestamp)"
        )
    )


def assign_cohorts(
    lifetimes: DataFrame, campaigns: DataFrame, entry_col: str = "first_mint_timestamp"
) -> DataFrame:
    """Add ``lp_cohort``, indicating whether the entry time is before, during or after the campaign window.

    Both window bounds are inclusive. Entries that cannot be classified because of a null default to post-campaign.
    """
    cohort_expr = f"""CASE
        WHEN {entry_col} < window_start THEN '{PRE_CAMPAIGN}'
        WHEN {entry_col} >= window_start AND {entry_col} <= window_end THEN '{DURING_CAMPAIGN}'
        ELSE '{POST_CAMPAIGN}'
    END"""
    return add_summary_columns(lifetimes, campaign_window(campaigns)).select(
        *lifetimes.columns, *alias_exprs(lp_cohort=cohort_expr)
    )


def activity_lifetimes(
    activity: DataFrame, subject_col: str, date_col: str, idle_days: int
) -> DataFrame:
    """Infer lifetimes from dated activity for subjects with no explicit exit event, such as customers.

    A subject has churned (status 1) at their last activity if it is more than ``idle_days`` before
    the latest activity in the dataset. All other subjects are censored at that horizon.
    """
    dated_activity = activity.select(subject_col, *alias_exprs(_day=date_col)).filter(
        "_day IS NOT NULL"
    )
    date_ranges = dated_activity.groupBy(subject_col).agg(
        *alias_exprs(first_day="min(_day)", last_day="max(_day)")
    )
    has_churned = f"datediff(horizon, last_day) > {idle_days}"
    return add_summary_columns(
        date_ranges, dated_activity.agg(*alias_exprs(horizon="max(_day)"))
    ).select(
        subject_col,
        *alias_exprs(
            status=f"int({has_churned})",
            duration_days=f"datediff(if({has_churned}, last_day, horizon), first_day)",
        ),
    )


def _activity_aggregates() -> list:
    return alias_exprs(
        has_mint="bool_or(has_mint)",
        first_mint_timestamp="min(first_mint_timestamp)",
        last_event_timestamp="max(last_event_timestamp)",
    )
