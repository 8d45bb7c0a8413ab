"""Exact running balances, final balances and anomaly checks for positions in the staged liquidity ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import CHAIN_ORDER, LP_KEY, POOL_KEY, POSITION
from poolstay.functions import alias_exprs, sort_key, wide
from poolstay.operators.scans import (
    WindowFrame,
    Scan,
    max_of,
    min_of,
    apply_per_group,
    sum_of,
    wide_sum_of,
)
from poolstay.operators.staging import POSITION_KEY

# Sentinel end time for holding intervals that are still open.
MAX_TIMESTAMP = 2**63 - 1

_DELTA_LIMBS = wide.to_limbs("liquidity_delta")


def running_liquidity(events: DataFrame) -> DataFrame:
    """Number each position's events in chain order and compute the exact balance after each event."""
    entries = events.select(*POSITION, *CHAIN_ORDER, "liquidity_delta")
    return apply_per_group(entries, LP_KEY, _add_running_balance).selectExpr(
        *POOL_KEY,
        f"{POSITION_KEY} AS position_key",
        "event_seq",
        *CHAIN_ORDER,
        "liquidity_delta",
        f"{wide.to_text('balance')} AS cumulative_liquidity",
    )


def latest_position_state(events: DataFrame) -> DataFrame:
    """Return each position's final balance and the timestamp of its last event in chain order."""
    entries = events.select(
        *POSITION,
        *alias_exprs(
            delta=_DELTA_LIMBS, place=sort_key(*CHAIN_ORDER, "block_timestamp")
        ),
    )
    totals = entries.groupBy(*POSITION).agg(
        *alias_exprs(
            n_events="count(*)", balance=wide.total("delta"), last="max(place)"
        )
    )
    return totals.selectExpr(
        *POOL_KEY,
        f"{POSITION_KEY} AS position_key",
        "owner",
        "tick_lower",
        "tick_upper",
        "n_events",
        f"{wide.to_text('balance')} AS cumulative_liquidity",
        f"{wide.is_positive('balance')} AS is_active",
        "last.block_timestamp",
    )


def open_positions(events: DataFrame) -> DataFrame:
    """Return the positions that still hold liquidity, with ``balance`` as wide-integer limbs."""
    entries = events.select(*POSITION, *alias_exprs(delta=_DELTA_LIMBS))
    return (
        entries.groupBy(*POSITION)
        .agg(*alias_exprs(balance=wide.total("delta")))
        .filter(wide.is_positive("balance"))
    )


def ledger_anomalies(events: DataFrame) -> DataFrame:
    """Return positions whose history is impossible on chain, indicating missing, duplicate or corrupt events."""

    def summarise_history(entries: DataFrame, scan: Scan) -> DataFrame:
        history = _add_running_balance(entries, scan).select(
            "*", *alias_exprs(level=wide.normalize("balance"))
        )
        return history.groupBy(*POSITION).agg(
            *alias_exprs(
                no_mint="bool_and(event_type != 'Mint')",
                lowest="min(level)",
                first_overdrawn_block="min_by(block_number, if(level.high < 0, event_seq, NULL))",
            )
        )

    entries = events.select(*POSITION, *CHAIN_ORDER, "event_type", "liquidity_delta")
    flagged_positions = apply_per_group(entries, LP_KEY, summarise_history).selectExpr(
        *POOL_KEY,
        f"{POSITION_KEY} AS position_key",
        "no_mint",
        "coalesce(lowest.high < 0, false) AS overdrawn",
        "coalesce(tick_lower >= tick_upper, true) AS bad_range",
        "owner IS NULL AS no_owner",
        f"{wide.to_text('lowest')} AS lowest_liquidity",
        "first_overdrawn_block",
    )
    return flagged_positions.filter("no_mint OR overdrawn OR bad_range OR no_owner")


def liquidity_fifo_hold(events: DataFrame) -> DataFrame:
    """Compute each position's removed liquidity, its mean FIFO holding time, and the liquidity still held.

    Mints are not joined to Burns. Burn amounts that exceed the balance are ignored, so the held amount
    equals the running net amount minus its lowest negative value so far. Between two events, the
    held liquidity that will eventually be removed is the lesser of the held amount and the remaining
    removals. Integrating that amount over time gives the total holding time.
    """

    def compute_hold_times(entries: DataFrame, scan: Scan) -> DataFrame:
        amounts = entries.select("*", *alias_exprs(delta=_DELTA_LIMBS)).select(
            "*", *alias_exprs(burn="if(is_burn, delta, NULL)")
        )
        history = scan(
            amounts,
            POSITION,
            ["block_timestamp", *CHAIN_ORDER, "is_burn"],
            {
                "net": wide_sum_of("delta"),
                "burns_before": wide_sum_of("burn", WindowFrame.BEFORE),
                "burns_in_all": wide_sum_of("burn", WindowFrame.WHOLE),
                "previous_time": max_of("block_timestamp", WindowFrame.BEFORE),
            },
            {
                "low_before": min_of(_normalise_if_negative("net"), WindowFrame.BEFORE),
                "low_in_all": min_of(_normalise_if_negative("net"), WindowFrame.WHOLE),
            },
        )
        balances = history.select(
            "*",
            *alias_exprs(
                net_before=wide.subtract("net", "delta"),
                removed_before=wide.subtract("low_before", "burns_before"),
                removed=wide.subtract("low_in_all", "burns_in_all"),
            ),
        ).select(
            "*",
            *alias_exprs(
                held=wide.subtract("net_before", "low_before"),
                to_go=wide.subtract("removed", "removed_before"),
            ),
        )
        pending_removal = f"least({wide.to_double('held')}, {wide.to_double('to_go')})"
        weighted_durations = balances.select(
            "*",
            *alias_exprs(
                unit_seconds=f"{pending_removal} * (block_timestamp - previous_time)"
            ),
        )
        return weighted_durations.groupBy(*POSITION).agg(
            *alias_exprs(
                has_mint="bool_or(NOT is_burn)",
                net=wide.total("delta"),
                low="first(low_in_all)",
                removed="first(removed)",
                unit_seconds="sum(unit_seconds)",
            )
        )

    entries = events.filter(
        "block_timestamp IS NOT NULL AND double(liquidity_raw) > 0"
    ).select(
        *POSITION,
        "block_timestamp",
        *CHAIN_ORDER,
        "liquidity_delta",
        *alias_exprs(is_burn="event_type = 'Burn'"),
    )
    totals = (
        apply_per_group(entries, LP_KEY, compute_hold_times)
        .filter("has_mint")
        .select("*", *alias_exprs(held=wide.subtract("net", "low")))
    )
    return totals.select(
        *POOL_KEY,
        *alias_exprs(
            position_key=POSITION_KEY,
            removed_liquidity=f"coalesce({wide.to_text('removed')}, '0')",
            held_liquidity=wide.to_text("held"),
            mean_hold_seconds=f"try_divide(unit_seconds, {wide.to_double('removed')})",
        ),
    )


def get_timed_deltas(events: DataFrame, resolution: int = 1) -> DataFrame:
    """Return ledger entries with a timestamp and a delta, with ``event_time`` truncated to ``resolution`` seconds."""
    valid_events = events.filter(
        "block_timestamp IS NOT NULL AND liquidity_delta IS NOT NULL"
    )
    event_time = f"block_timestamp div {resolution} * {resolution}"
    return valid_events.select(
        *POSITION, "liquidity_delta", *alias_exprs(event_time=event_time)
    )


def toggles(deltas: DataFrame, scan: Scan) -> DataFrame:
    """Return the times at which each position in :func:`get_timed_deltas` opened (``change`` 1) and closed (-1).

    Positions that are still open close at ``MAX_TIMESTAMP``. When a position has several changes at
    the same timestamp, only their sum is meaningful.
    """
    changes_expr = f"""stack(2,
        event_time, level - coalesce(previous.level, 0),
        {MAX_TIMESTAMP}, if(is_last, -level, 0)) AS (event_time, change)"""
    transitions = _compute_balance_transitions(
        deltas, scan, level=f"int({wide.is_positive('balance')})"
    )
    return transitions.selectExpr(*POSITION, changes_expr).filter("change != 0")


def holdings(deltas: DataFrame, scan: Scan) -> DataFrame:
    """Return the closed intervals, ``held_from`` to ``held_to``, in which a position had constant positive ``liquidity``."""
    intervals_expr = f"""stack(2,
        previous.event_time, event_time - 1, previous.level,
        event_time, {MAX_TIMESTAMP}, if(is_last, level, 0)) AS (held_from, held_to, liquidity)"""
    transitions = _compute_balance_transitions(
        deltas, scan, level=wide.to_double("balance")
    )
    return transitions.selectExpr(*POSITION, intervals_expr).filter(
        "liquidity > 0 AND held_from <= held_to"
    )


def _compute_balance_transitions(
    deltas: DataFrame, scan: Scan, level: str
) -> DataFrame:
    """Evaluate ``level`` on the exact running ``balance`` in time order, and attach each entry's ``previous`` state."""
    history = scan(
        deltas,
        POSITION,
        ["event_time"],
        {
            "balance": wide_sum_of(_DELTA_LIMBS),
            "step": sum_of("1"),
            "n_steps": sum_of("1", WindowFrame.WHOLE),
        },
        {
            "previous": max_of(
                f"struct(step, event_time, {level} AS level)", WindowFrame.BEFORE
            )
        },
    )
    return history.select(
        *POSITION,
        "event_time",
        "previous",
        *alias_exprs(level=level, is_last="step = n_steps"),
    )


def _add_running_balance(entries: DataFrame, scan: Scan) -> DataFrame:
    """Add ``event_seq`` and ``balance``. Additions sort first on ties to avoid a spurious negative balance."""
    deltas = entries.select("*", *alias_exprs(delta=_DELTA_LIMBS)).select(
        "*", *alias_exprs(size=wide.term_sort_key("delta"))
    )
    running_aggs = {"event_seq": sum_of("1"), "balance": wide_sum_of("delta")}
    return scan(deltas, POSITION, [*CHAIN_ORDER, "size DESC"], running_aggs)


def _normalise_if_negative(limbs: str) -> str:
    return f"if({wide.to_double(limbs)} < 0, {wide.normalize(limbs)}, NULL)"
