"""LP spells (continuous periods in which an LP has liquidity in a pool) and the active LP counts derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import LP_KEY, POOL_KEY
from poolstay.functions import alias_exprs
from poolstay.functions.dates import day_number, month_number, month_start
from poolstay.operators.joins import add_summary_columns
from poolstay.operators.ledger import MAX_TIMESTAMP, get_timed_deltas, toggles
from poolstay.operators.scans import Scan, max_of, min_of, apply_per_group, sum_of
from poolstay.operators.series import series_window, fill_gaps


def lp_spells(events: DataFrame) -> DataFrame:
    """Return one row per LP, pool and spell, with the gap since the previous spell and the LP's first entry time.

    Changes within the same second are netted, so rebalancing between ranges in one transaction does not end a spell.
    """
    return apply_per_group(
        get_timed_deltas(events).filter("owner IS NOT NULL"), LP_KEY, _build_spells
    )


def daily_active_lps(spells: DataFrame) -> DataFrame:
    """Count new, returning and exiting LPs per pool and UTC day, and the LPs active at the end of each day."""
    transitions = spells.selectExpr(
        *POOL_KEY,
        """inline(array(
            struct(start_timestamp AS event_time, if(spell_no = 1, 'new', 'returned') AS move),
            struct(end_timestamp AS event_time, 'left' AS move)))""",
    ).filter("event_time IS NOT NULL")
    count_exprs = {
        f"n_{transition}": f"count_if(move = '{transition}')"
        for transition in ("new", "returned", "left")
    }
    daily_counts = transitions.groupBy(
        *POOL_KEY, *alias_exprs(day=day_number("event_time"))
    ).agg(*alias_exprs(**count_exprs))
    return fill_gaps(daily_counts, POOL_KEY, "day", list(count_exprs)).selectExpr(
        *POOL_KEY,
        "date_from_unix_date(day) AS event_date",
        *count_exprs,
        f"sum(n_new + n_returned - n_left) {series_window(POOL_KEY, 'day')} AS n_active",
    )


def monthly_cohort_triangle(spells: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of new LPs that is active at every subsequent month end.

    The triangle extends to the month of the last ledger event. Returning LPs count as active again.
    """
    transitions = spells.selectExpr(
        "entry_timestamp",
        """inline(array(
            struct(start_timestamp AS event_time, 1 AS change, spell_no = 1 AS is_new),
            struct(end_timestamp AS event_time, -1 AS change, false AS is_new)))""",
    ).filter("event_time IS NOT NULL")
    monthly_counts = transitions.groupBy(
        *alias_exprs(
            cohort=month_number("entry_timestamp"), month=month_number("event_time")
        )
    ).agg(*alias_exprs(n_new="count_if(is_new)", change="sum(change)"))
    monthly_counts = add_summary_columns(
        monthly_counts,
        events.agg(*alias_exprs(last_month=month_number("max(block_timestamp)"))),
    )
    cohort_window = series_window(["cohort"], "month")
    triangle = fill_gaps(
        monthly_counts, ["cohort"], "month", ["n_new", "change"], last="last_month"
    ).select(
        *alias_exprs(
            entry_month=month_start("cohort"),
            months_since="month - cohort",
            n_lps=f"sum(n_new) {cohort_window}",
            n_present=f"sum(change) {cohort_window}",
        )
    )
    return triangle.select("*", *alias_exprs(present_rate="n_present / n_lps"))


def _build_spells(deltas: DataFrame, scan: Scan) -> DataFrame:
    changes = toggles(deltas, scan).filter(f"event_time < {MAX_TIMESTAMP}")
    net_changes = (
        changes.groupBy(*LP_KEY, "event_time")
        .agg(*alias_exprs(change="sum(change)"))
        .filter("change != 0")
    )
    is_entry = "n_open = change"
    is_exit = "n_open = 0"
    with_spell_no = scan(
        net_changes,
        LP_KEY,
        ["event_time"],
        {"n_open": sum_of("change"), "entry_timestamp": min_of("event_time")},
        {
            "spell_no": sum_of(f"int({is_entry})"),
            "last_left": max_of(f"if({is_exit}, event_time, NULL)"),
        },
    )
    return with_spell_no.groupBy(*LP_KEY, "spell_no").agg(
        *alias_exprs(
            start_timestamp="min(event_time)",
            end_timestamp=f"max(event_time) FILTER (WHERE {is_exit})",
            gap_seconds=f"max(event_time - last_left) FILTER (WHERE {is_entry})",
            entry_timestamp="min(entry_timestamp)",
        )
    )
