"""Provider migration between pools: entrant origins and exit destinations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from poolstay.domain import POOL_KEY, WEEK
from poolstay.functions import alias_exprs
from poolstay.operators.graphs import page_rank
from poolstay.operators.incentives import PERIOD_KEY, PERIOD_SPAN, count_entrants
from poolstay.operators.intervals import point_in_interval_join
from poolstay.operators.joins import union_by_name
from poolstay.operators.ledger import MAX_TIMESTAMP
from poolstay.operators.scans import (
    WindowFrame,
    Scan,
    max_of,
    min_of,
    apply_per_group,
    running,
)
from poolstay.session import checkpoint


def find_exit_destinations(
    lps: DataFrame, within_seconds: int = WEEK, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each exit's ``pool``, the wallet's ``next`` entry into another pool, and the ``gap`` between them.

    ``next`` and ``gap`` are null unless that entry occurs within ``within_seconds``. Each wallet's
    entries and exits are scanned in reverse time order, which finds the nearest entry without a
    self-join. The following entry is tracked too, because a zero-length lifetime matches its own
    entry first.
    """

    def find_next_entries(df: DataFrame, scan: Scan) -> DataFrame:
        entry_struct = "struct(first_mint_timestamp AS entered, pool)"
        timeline = df.selectExpr(
            "owner",
            "pool",
            *carried,
            f"stack(2, first_mint_timestamp, {entry_struct}, exited, NULL) AS (event_time, entry)",
        )
        scanned_df = scan(
            timeline.filter("event_time IS NOT NULL"),
            ["owner"],
            ["event_time DESC", "entry DESC"],
            {"following": min_of("entry", WindowFrame.BEFORE)},
            {"nearest": min_of("if(entry IS NULL, NULL, struct(entry, following))")},
        )
        next_entry = "if(nearest.entry.pool = pool, nearest.following, nearest.entry)"
        return scanned_df.filter("entry IS NULL").select(
            "pool", "event_time", *carried, *alias_exprs(next=next_entry)
        )

    exit_cols = alias_exprs(
        pool=_pool_struct(*POOL_KEY), exited="if(status = 1, exit_timestamp, NULL)"
    )
    lifetimes = lps.select("owner", "first_mint_timestamp", *carried, *exit_cols)
    exits = apply_per_group(lifetimes, ["owner"], find_next_entries).select(
        "*", *alias_exprs(gap="next.entered - event_time")
    )
    destination_exprs = {
        name: f"if(gap <= {within_seconds}, {name}, NULL)" for name in ("next", "gap")
    }
    return exits.select("pool", *carried, *alias_exprs(**destination_exprs))


def pool_migration_flows(lps: DataFrame, within_seconds: int = WEEK) -> DataFrame:
    """Count migrations between pools: an exit followed by the wallet's next entry elsewhere within ``within_seconds``."""
    return (
        find_exit_destinations(lps, within_seconds)
        .filter("gap IS NOT NULL")
        .groupBy(
            *alias_exprs(
                from_chain="pool.chain_name",
                from_pool="pool.pool_address",
                to_chain="next.pool.chain_name",
                to_pool="next.pool.pool_address",
            ),
        )
        .agg(*alias_exprs(n_moves="count(*)", mean_gap_seconds="avg(gap)"))
    )


def pool_migration_rank(lps: DataFrame) -> DataFrame:
    """Score all pools by PageRank on the migration graph, reflecting where providers end up over repeated moves."""
    edges = checkpoint(
        pool_migration_flows(lps).select(
            *alias_exprs(
                source=_pool_struct("from_chain", "from_pool"),
                target=_pool_struct("to_chain", "to_pool"),
                weight="n_moves",
            )
        )
    )
    node_metrics = [
        page_rank(
            lps.select(*POOL_KEY)
            .distinct()
            .select(*alias_exprs(node=_pool_struct(*POOL_KEY))),
            edges,
        ),
        edges.select(*alias_exprs(node="target", moves_in="weight")),
        edges.select(*alias_exprs(node="source", moves_out="weight")),
    ]
    sum_aggs = {
        name: f"coalesce(sum({name}), 0)" for name in ("moves_in", "moves_out", "score")
    }
    return (
        union_by_name(node_metrics)
        .groupBy("node.chain_name", "node.pool_address")
        .agg(*alias_exprs(**sum_aggs))
    )


def classify_exit_causes(
    lps: DataFrame, periods: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each exit's duration and ``cause``: ``to_rewards`` or ``to_other`` based on the next pool, else ``gone``."""
    passthrough_cols = [*group_cols, "duration_seconds"]
    exits = find_exit_destinations(lps, carried=passthrough_cols).select(
        *passthrough_cols, "next.entered", "next.pool.*"
    )
    migrations = point_in_interval_join(
        exits.filter("entered IS NOT NULL"),
        "entered",
        periods,
        PERIOD_SPAN,
        POOL_KEY,
        "left",
    )
    classified_df = migrations.select(
        *passthrough_cols,
        *alias_exprs(cause="if(period_start IS NULL, 'to_other', 'to_rewards')"),
    )
    return classified_df.unionByName(
        exits.filter("entered IS NULL").select(
            *passthrough_cols, *alias_exprs(cause="'gone'")
        )
    )


def entrant_origins(
    lps: DataFrame, periods: DataFrame, within_seconds: int = WEEK
) -> DataFrame:
    """Count each period's entrants by their prior activity in other pools.

    The first matching category applies: *new* if they have no prior activity, *moved* if they exited
    a pool within ``within_seconds``, *expanded* if they are still in one, and *returned* otherwise.
    Each wallet's lifetimes are scanned in time order to avoid a self-join. A lifetime counts as prior
    activity from one second after its entry.
    """
    events_expr = f"""stack(3,
        first_mint_timestamp + 1, if(status = 0, {MAX_TIMESTAMP}, exit_timestamp), NULL, NULL,
        greatest(first_mint_timestamp + 1, exit_timestamp), NULL, if(status = 1, exit_timestamp, NULL), NULL,
        first_mint_timestamp, NULL, NULL, {_pool_struct(*POOL_KEY)}) AS (at, stays_until, left_at, entering)"""
    timeline = lps.filter("first_mint_timestamp IS NOT NULL").selectExpr(
        "owner", events_expr
    )
    timeline = timeline.select("*", *alias_exprs(is_entry="entering IS NOT NULL"))
    running_aggs = {"in_until": max_of("stays_until"), "last_left": max_of("left_at")}
    origin_expr = f"""CASE
        WHEN in_until IS NULL THEN 'new'
        WHEN at - last_left <= {within_seconds} THEN 'moved'
        WHEN in_until > at THEN 'expanded'
        ELSE 'returned'
    END"""
    entries = running(timeline, ["owner"], ["at", "is_entry"], running_aggs).filter(
        "is_entry"
    )
    origin_conditions = {
        f"n_{name}": f"origin = '{name}'"
        for name in ("new", "moved", "expanded", "returned")
    }
    entrants = entries.select(
        "entering.*", *alias_exprs(first_mint_timestamp="at", origin=origin_expr)
    )
    counts = count_entrants(entrants, periods, **origin_conditions).select(
        *PERIOD_KEY, "period_end", "n_entrants", *origin_conditions
    )
    return counts.select(
        "*", *alias_exprs(moved_share="try_divide(n_moved, n_entrants)")
    )


def _pool_struct(chain_col: str, address_col: str) -> str:
    return f"struct({chain_col} AS chain_name, {address_col} AS pool_address)"
