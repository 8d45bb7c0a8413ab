"""Per-pool incentive periods and provider behaviour before, during and after them.

Functions that take ``periods`` read it more than once, so pass a stored or checkpointed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import (
    DAY,
    DURING_CAMPAIGN,
    LP_KEY,
    POOL_KEY,
    POST_CAMPAIGN,
    PRE_CAMPAIGN,
)
from poolstay.functions import alias_exprs
from poolstay.functions.dates import seconds_to_days
from poolstay.functions.statistics import zero_below
from poolstay.operators.intervals import (
    label_interval_islands,
    overlap_join,
    point_in_interval_join,
)
from poolstay.operators.joins import as_of_join, lookup_join
from poolstay.operators.ledger import holdings, get_timed_deltas
from poolstay.operators.retention import is_retained
from poolstay.operators.scans import Scan, apply_per_group
from poolstay.session import checkpoint

PERIOD_KEY = (*POOL_KEY, "period_start")
PERIOD_SPAN = ("period_start", "period_end")


def incentive_periods(campaigns: DataFrame, resolved_pools: DataFrame) -> DataFrame:
    """Join staged campaigns to their pools and merge overlapping ones (bounds inclusive) into periods with a budget."""
    pool_opportunities = (
        resolved_pools.filter("opportunity_id IS NOT NULL")
        .select(*POOL_KEY, "opportunity_id")
        .distinct()
    )
    pool_campaigns = lookup_join(
        campaigns.filter("start_timestamp <= end_timestamp"),
        pool_opportunities,
        ["opportunity_id"],
    )
    campaign_intervals = pool_campaigns.groupBy(*POOL_KEY, "campaign_id").agg(
        *alias_exprs(
            starts="min(start_timestamp)",
            ends="max(end_timestamp)",
            daily_usd="max(daily_rewards_usd)",
        )
    )
    budget = (
        f"coalesce(double(daily_usd), 0) * {seconds_to_days('(double(ends) - starts)')}"
    )

    def merge_intervals(df: DataFrame, scan: Scan) -> DataFrame:
        islands = label_interval_islands(
            df, scan, POOL_KEY, ("starts", "ends"), "period_start"
        ).groupBy(*PERIOD_KEY)
        return islands.agg(
            *alias_exprs(
                period_end="max(ends)",
                n_campaigns="count(*)",
                budget_usd=f"sum({budget})",
            )
        )

    return apply_per_group(checkpoint(campaign_intervals), POOL_KEY, merge_intervals)


def own_campaign_cohorts(lps: DataFrame, periods: DataFrame) -> DataFrame:
    """Assign each LP a cohort based on their own pool's periods, alongside the cohort from the global window."""
    entries = lps.filter("first_mint_timestamp IS NOT NULL").select(
        *LP_KEY, "first_mint_timestamp", "lp_cohort"
    )
    period_starts = periods.select(
        *POOL_KEY,
        *alias_exprs(
            first_mint_timestamp="period_start",
            latest="struct(period_start, period_end)",
        ),
    )
    last_ends = periods.groupBy(*POOL_KEY).agg(*alias_exprs(last_end="max(period_end)"))
    joined_df = lookup_join(
        as_of_join(
            entries, period_starts, POOL_KEY, ["first_mint_timestamp"], "latest"
        ),
        last_ends,
        POOL_KEY,
        "left",
    )
    cohort_expr = f"""CASE
        WHEN last_end IS NULL THEN 'no_campaign'
        WHEN latest IS NULL THEN '{PRE_CAMPAIGN}'
        WHEN first_mint_timestamp <= latest.period_end THEN '{DURING_CAMPAIGN}'
        WHEN first_mint_timestamp > last_end THEN '{POST_CAMPAIGN}'
        ELSE 'between_campaigns'
    END"""
    return joined_df.select(
        *entries.columns, *alias_exprs(own_cohort=cohort_expr), "latest.period_start"
    )


def mercenary_exits(lps: DataFrame, periods: DataFrame) -> DataFrame:
    """Count each period's entrants, those still active at its end, and those who exited within 7 and 30 days after it."""

    def exited_within(days: int) -> str:
        return f"status = 1 AND exit_timestamp > period_end AND exit_timestamp - {days * DAY} <= period_end"

    counts = count_entrants(
        lps,
        periods,
        n_at_end="status = 0 OR exit_timestamp > period_end",
        n_left_7d=exited_within(7),
        n_left_30d=exited_within(30),
    )
    shares = counts.select(
        "*", *alias_exprs(mercenary_share="try_divide(n_left_7d, n_at_end)")
    )
    return shares.drop("n_campaigns", "budget_usd")


def cost_per_retained_lp(
    lps: DataFrame, periods: DataFrame, retention_days: int = 30
) -> DataFrame:
    """Compute each rewarded pool's spend per acquired provider and per retained provider."""
    sum_exprs = {
        name: f"sum({name})"
        for name in ("n_campaigns", "budget_usd", "n_entrants", "n_retained")
    }
    pool_totals = (
        count_entrants(lps, periods, n_retained=is_retained(retention_days))
        .groupBy(*POOL_KEY)
        .agg(*alias_exprs(**sum_exprs))
    )
    return pool_totals.selectExpr(
        "*",
        "try_divide(budget_usd, n_entrants) AS usd_per_entrant",
        "try_divide(budget_usd, n_retained) AS usd_per_retained",
    )


def campaign_event_study(
    events: DataFrame, periods: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count daily Mints, Burns and active providers for ``window_days`` days before and after period starts and ends."""
    anchors = periods.selectExpr(
        *POOL_KEY,
        "stack(2, 'start', period_start, 'end', period_end) AS (anchor, anchor_time)",
    )
    windows = anchors.select(
        "*",
        *alias_exprs(
            opens=f"try_subtract(anchor_time, {window_days * DAY})",
            closes=f"try_add(anchor_time, {window_days * DAY - 1})",
        ),
    )
    window_events = point_in_interval_join(
        events, "block_timestamp", windows, ("opens", "closes"), POOL_KEY
    )
    group_cols = ["anchor", "day_offset"]
    lp_counts = window_events.groupBy(
        *LP_KEY,
        "anchor",
        *alias_exprs(
            day_offset=f"int((block_timestamp - opens) div {DAY}) - {window_days}"
        ),
    ).agg(
        *alias_exprs(
            n_mints="count_if(event_type = 'Mint')",
            n_burns="count_if(event_type = 'Burn')",
        )
    )
    counts = lp_counts.groupBy(*group_cols).agg(
        *alias_exprs(
            n_mints="sum(n_mints)", n_burns="sum(n_burns)", n_lps="count(owner)"
        )
    )
    offsets = events.sparkSession.range(-window_days, window_days, numPartitions=1)
    grid = offsets.select(
        *alias_exprs(anchor="explode(array('start', 'end'))", day_offset="int(id)")
    )
    return grid.join(counts, group_cols, "left").fillna(0)


def reward_shares(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Allocate each period's budget to owners in proportion to their time-weighted liquidity."""
    holding_intervals = apply_per_group(
        get_timed_deltas(events).filter("owner IS NOT NULL"), LP_KEY, holdings
    )
    reward_intervals = periods.select(
        *PERIOD_KEY, *alias_exprs(last_second="try_subtract(period_end, 1)")
    )
    overlaps = overlap_join(
        holding_intervals,
        ("held_from", "held_to"),
        reward_intervals,
        ("period_start", "last_second"),
        POOL_KEY,
    )
    overlap_seconds = (
        "least(held_to, last_second) - greatest(held_from, period_start) + 1"
    )
    weight_columns = alias_exprs(
        liquidity_seconds=f"sum(liquidity * ({overlap_seconds}))"
    )
    owner_weights = checkpoint(
        overlaps.groupBy(*PERIOD_KEY, "owner").agg(*weight_columns)
    )
    period_totals = (
        owner_weights.groupBy(*PERIOD_KEY)
        .agg(*alias_exprs(period_total="sum(liquidity_seconds)"))
        .join(periods, list(PERIOD_KEY))
    )
    share = "liquidity_seconds / period_total"
    return lookup_join(owner_weights, period_totals, PERIOD_KEY).select(
        *owner_weights.columns,
        *alias_exprs(reward_share=share, reward_usd=f"{share} * budget_usd"),
    )


def retention_diff_in_diff(
    lps: DataFrame, periods: DataFrame, retention_days: int = 30
) -> DataFrame:
    """Compute, per chain and cohort, the change from baseline in the retention gap between rewarded and other pools."""
    rewarded_pools = periods.select(*POOL_KEY, *alias_exprs(treated="true")).distinct()
    treated_filter = "FILTER (WHERE treated)"
    control_filter = "FILTER (WHERE treated IS NULL)"
    retention_rate = f"avg(int({is_retained(retention_days)}))"
    rates = (
        lookup_join(lps, rewarded_pools, POOL_KEY, "left")
        .groupBy("chain_name", "lp_cohort")
        .agg(
            *alias_exprs(
                n_treated=f"count(*) {treated_filter}",
                n_control=f"count(*) {control_filter}",
                treated_rate=f"{retention_rate} {treated_filter}",
                control_rate=f"{retention_rate} {control_filter}",
            ),
        )
    )
    gap = "treated_rate - control_rate"
    is_baseline = f"lp_cohort = '{PRE_CAMPAIGN}'"
    baseline_gap = f"max(if({is_baseline}, {gap}, NULL)) OVER (PARTITION BY chain_name)"
    gap_changes = rates.select("*", *alias_exprs(shift=f"{gap} - {baseline_gap}"))
    return gap_changes.select(
        *rates.columns,
        *alias_exprs(effect=f"if({is_baseline}, NULL, {zero_below('shift', 1e-12)})"),
    )


def count_entrants(lps: DataFrame, periods: DataFrame, **conditions: str) -> DataFrame:
    """Return every period with the number of LPs who entered during it and how many of them meet each condition."""
    count_exprs = {
        "n_entrants": "count(*)",
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    }
    entrants = point_in_interval_join(
        lps, "first_mint_timestamp", periods, PERIOD_SPAN, POOL_KEY
    )
    return periods.join(
        entrants.groupBy(*PERIOD_KEY).agg(*alias_exprs(**count_exprs)),
        list(PERIOD_KEY),
        "left",
    ).fillna(0, list(count_exprs))
