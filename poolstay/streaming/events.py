"""Streaming jobs over decoded Mint, Burn and Swap events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import POOL_KEY
from poolstay.functions import alias_exprs
from poolstay.jobs.lp_mart import LpMart
from poolstay.operators.intervals import label_interval_islands
from poolstay.operators.joins import lookup_join
from poolstay.operators.lifetimes import aggregate_position_totals
from poolstay.operators.market import POOL_HOUR, merge_hourly_swaps, hourly_swaps
from poolstay.operators.scans import Scan, apply_per_group
from poolstay.operators.staging import stage_campaigns, stage_lp_events, stage_swaps
from poolstay.session import checkpoint, materialise_as_parquet
from poolstay.sources.exports import Exports
from poolstay.sources.pruning import bucket_by_key, bucket_by_time
from poolstay.sources.schemas import string_schema
from poolstay.sources.warehouse import MARTS, STATE, Warehouse
from poolstay.streaming.runner import run_available_now

SESSION_GAP_SECONDS = 1_800

_HOURLY_SWAPS_SCHEMA = f"""{string_schema(*POOL_KEY)}, hour_start bigint,
    n_swaps bigint, n_token0_in bigint, volume1 double, low_price double, high_price double"""

_WALLET = ("chain_name", "owner")
# Session state is stored as one row per session and pool.
_SESSION_POOL_KEY = (*_WALLET, "session_start", "pool_address")
_SESSION_POOL_SCHEMA = f"""{string_schema(*_WALLET)}, session_start bigint, pool_address string,
    last_action bigint, n_mints bigint, n_burns bigint"""
_SESSION_POOL_AGGREGATES = {
    "last_action": "max(last_action)",
    "n_mints": "sum(n_mints)",
    "n_burns": "sum(n_burns)",
}


def stream_lp_positions(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Update the ``streamed_lp_positions`` mart from Mints and Burns arriving in any order, and return it.

    This mart covers only exported events. The batch mart is built from the warehouse's event tables,
    which may contain more, so the stream does not modify it. A stateful aggregation keeps one row of
    totals per position and emits the rows changed by each micro-batch. If the campaign window has
    changed, all cohorts are reassigned, even when there are no new events.
    """
    mart = LpMart(warehouse, "streamed_lp_positions")
    campaigns = stage_campaigns(exports.read("raw_campaigns"))

    def process_batch(changed_positions: DataFrame, tag: str) -> None:
        if tag in mart.totals.tags():
            # A replayed batch is not rewritten, but it must still be evaluated for Spark to commit its state store.
            changed_positions.write.format("noop").mode("append").save()
        mart.update(changed_positions, campaigns, tag)

    run_available_now(
        aggregate_position_totals(_read_ledger_stream(exports)),
        warehouse,
        mart.name,
        process_batch,
        mode="update",
    )
    mart.relabel(campaigns)
    return mart.rows.read()


def stream_hourly_swaps(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Incrementally update each pool's hourly trading activity and price range, and return the full table."""
    swaps = stage_swaps(exports.stream("lp_swap_events")).filter(
        "block_timestamp IS NOT NULL"
    )
    # Store only a hash of each processed swap, which is enough to detect duplicates.
    schema = "chain_name string, block_timestamp bigint, digest binary"
    bucketing = bucket_by_time("block_timestamp")
    digests_table = warehouse.table(STATE, "counted_swap_digests", schema, bucketing)
    hourly_table = warehouse.keyed_table(
        MARTS,
        "hourly_swaps",
        _HOURLY_SWAPS_SCHEMA,
        POOL_HOUR,
        bucket_by_time("hour_start"),
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        batch_df = materialise_as_parquet(
            batch_df.distinct().select(
                "*", *alias_exprs(digest="unhex(md5(to_json(struct(*))))")
            )
        )
        new_digests = digests_table.insert_missing(
            batch_df, ["digest"], bucketing.reach(batch_df), tag
        )
        hourly_deltas = checkpoint(
            hourly_swaps(
                batch_df.join(new_digests.select("digest"), "digest", "left_semi")
            )
        )
        hourly_table.upsert(
            merge_hourly_swaps(
                hourly_deltas.unionByName(
                    hourly_table.matching(hourly_deltas.select(*POOL_HOUR))
                )
            ),
            tag,
        )

    run_available_now(swaps, warehouse, "hourly_swaps", process_batch)
    return hourly_table.read()


def stream_wallet_sessions(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Incrementally sessionise liquidity actions per wallet and chain, and return all sessions.

    Actions less than ``SESSION_GAP_SECONDS`` apart belong to the same session, so a late action can
    merge two stored sessions into one that replaces both.
    """
    session_pools_table = warehouse.keyed_table(
        MARTS,
        "session_visits",
        _SESSION_POOL_SCHEMA,
        _SESSION_POOL_KEY,
        bucket_by_key(*_WALLET),
    )

    def merge_sessions(partial_sessions: DataFrame, scan: Scan) -> DataFrame:
        interval_cols = ("first_action", "last_action")
        labelled_df = label_interval_islands(
            partial_sessions,
            scan,
            _WALLET,
            interval_cols,
            "session_start",
            reach=SESSION_GAP_SECONDS - 1,
        )
        return labelled_df.groupBy(*_SESSION_POOL_KEY).agg(
            *alias_exprs(**_SESSION_POOL_AGGREGATES)
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Pre-aggregate by tumbling windows the length of the session gap; actions in one window always share a session.
        windows = batch_df.groupBy(
            *_WALLET,
            "pool_address",
            *alias_exprs(slot=f"block_timestamp div {SESSION_GAP_SECONDS}"),
        )
        partial_sessions = checkpoint(
            windows.agg(
                *alias_exprs(
                    first_action="min(block_timestamp)", **_SESSION_POOL_AGGREGATES
                )
            ).drop("slot")
        )
        if not session_pools_table.exists():
            session_pools_table.upsert(
                apply_per_group(partial_sessions, _WALLET, merge_sessions), tag
            )
            return
        reopened_sessions = checkpoint(
            _get_unexpired_sessions(
                session_pools_table.matching(partial_sessions.select(*_WALLET)),
                partial_sessions,
            )
        )
        partial_sessions = partial_sessions.unionByName(
            reopened_sessions.withColumnRenamed("session_start", "first_action")
        )
        merged_sessions = checkpoint(
            apply_per_group(partial_sessions, _WALLET, merge_sessions)
        )
        session_pools_table.upsert(
            merged_sessions,
            tag,
            delete=reopened_sessions.join(
                merged_sessions, list(_SESSION_POOL_KEY), "left_anti"
            ),
        )

    actions = (
        _read_ledger_stream(exports)
        .filter("owner IS NOT NULL AND block_timestamp IS NOT NULL")
        .select(
            *POOL_KEY,
            "owner",
            "block_timestamp",
            *alias_exprs(
                last_action="block_timestamp",
                n_mints="int(event_type = 'Mint')",
                n_burns="int(event_type = 'Burn')",
            ),
        )
    )
    run_available_now(actions, warehouse, "wallet_sessions", process_batch)
    sessions = (
        session_pools_table.read()
        .groupBy(*_WALLET, "session_start")
        .agg(*alias_exprs(**_SESSION_POOL_AGGREGATES, n_pools="count(*)"))
    )
    return sessions.withColumnRenamed("last_action", "session_end")


def _read_ledger_stream(exports: Exports) -> DataFrame:
    return stage_lp_events(
        exports.stream("lp_mint_events"), exports.stream("lp_burn_events")
    )


def _get_unexpired_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return all stored rows of the sessions that had not expired by their wallet's earliest new action."""
    earliest_actions = partial_sessions.groupBy(*_WALLET).agg(
        *alias_exprs(earliest="min(first_action)")
    )
    unexpired_df = lookup_join(
        stored_sessions,
        earliest_actions,
        _WALLET,
        "left_semi",
        where=f"earliest - last_action < {SESSION_GAP_SECONDS}",
    )
    session_key = (*_WALLET, "session_start")
    return lookup_join(
        stored_sessions,
        unexpired_df.select(*session_key).distinct(),
        session_key,
        "left_semi",
    )
