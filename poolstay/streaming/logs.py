"""Streaming jobs over raw log files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from poolstay.domain import BLOCK_KEY, LOG_KEY, POOL_KEY, POSITION
from poolstay.events import BURN, MINT, STORED_EVENTS
from poolstay.functions import sql_literal, sql_literal_list, alias_exprs, wide
from poolstay.jobs.ingest import land
from poolstay.jobs.routing import route_logs
from poolstay.operators.cursors import distinct_pools
from poolstay.operators.decoding import NO_BLOCK_TIME, decode_valid_logs, validate_logs
from poolstay.operators.joins import lookup_join, union_by_name
from poolstay.operators.logs import (
    get_block_times,
    select_log_locations,
    normalise_logs,
    add_block_height,
    add_log_keys,
)
from poolstay.session import checkpoint, materialise_as_parquet, run_concurrently
from poolstay.sources.exports import Exports
from poolstay.sources.pruning import bucket_by_block, bucket_by_key
from poolstay.sources.schemas import LANDED_BLOCKS, REJECTED_LOGS, string_schema
from poolstay.sources.tables import Table
from poolstay.sources.warehouse import MARTS, RAW, STATE, Warehouse
from poolstay.streaming.runner import run_available_now

_TIMED_LOGS_SCHEMA = f"""{string_schema(*POOL_KEY)},
    block_height bigint, transaction_hash string, log_index bigint, block_timestamp bigint"""
_BLOCK_TIMES_SCHEMA = "chain_name string, block_height bigint, block_timestamp bigint"
_BALANCES_SCHEMA = f"{string_schema(*POSITION)}, n_mints bigint, n_burns bigint, net_liquidity string, last_block bigint"
_COUNTED_EVENTS_SCHEMA = f"{_BALANCES_SCHEMA}, transaction_hash string, log_index string, block_height bigint"


def stream_ingest_decode(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Ingest new logs for tracked pools, decode them into the event tables and quarantine invalid ones.

    Every log whose event is not already stored is decoded, regardless of which job ingested it. Logs
    quarantined for a missing block timestamp are retried first. Returns all stored events, with an
    ``event_name`` column and nulls for fields that do not apply to the event type.
    """
    blocks_table = _sync_exported_blocks(exports, warehouse, "ingest_decode")
    if (
        resolved_logs := _retry_pending_logs(warehouse.quarantine, blocks_table)
    ) is not None:
        route_logs(warehouse, resolved_logs, check_history=True)

    def process_batch(batch_df: DataFrame, _tag: str) -> None:
        logs = materialise_as_parquet(
            normalise_logs(
                lookup_join(
                    batch_df,
                    distinct_pools(exports.read("tracked_pools")),
                    POOL_KEY,
                    "left_semi",
                )
            )
        )
        blocks = blocks_table.read(bucket_by_block().reach(logs))
        run_concurrently(
            warehouse.spark,
            lambda: land(warehouse, logs, blocks),
            lambda: route_logs(
                warehouse, validate_logs(logs, blocks), check_history=True
            ),
        )

    run_available_now(
        add_log_keys(exports.stream("raw_logs")),
        warehouse,
        "ingest_decode",
        process_batch,
    )
    return union_by_name(
        warehouse.events(layout)
        .read()
        .select(*alias_exprs(event_name=sql_literal(layout.name)), "*")
        for layout in STORED_EVENTS
    )


def stream_block_time_join(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Join the log and block streams, regardless of arrival order, and return all logs seen so far.

    A log is stored with a null timestamp until its block arrives. Each block uses its minimum
    timestamp, so a smaller value that arrives later also updates logs that were already matched.
    """
    # Reads are pruned by bucket, so these large tables need compaction only to limit the file count.
    table_options = {"bucketing": bucket_by_block(), "max_increments": 512}
    timed_logs_table = warehouse.keyed_table(
        RAW,
        "timed_logs",
        _TIMED_LOGS_SCHEMA,
        (*LOG_KEY, "block_height"),
        **table_options,
    )
    block_times_table = warehouse.keyed_table(
        STATE, "block_times", _BLOCK_TIMES_SCHEMA, BLOCK_KEY, **table_options
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        logs = (
            select_log_locations(add_log_keys(batch_df.filter("number IS NULL")))
            .drop("transaction_index")
            .distinct()
        )
        blocks = get_block_times(add_block_height(batch_df)).filter(
            "block_timestamp IS NOT NULL"
        )
        incoming_df = checkpoint(union_by_name([logs, blocks]))
        bounds = bucket_by_block().reach(incoming_df)
        logs = incoming_df.filter("block_timestamp IS NULL")
        blocks = incoming_df.filter("block_timestamp IS NOT NULL").select(
            *blocks.columns
        )

        existing_blocks = block_times_table.read(bounds).withColumnRenamed(
            "block_timestamp", "known"
        )
        block_times_table.upsert(
            lookup_join(
                blocks,
                existing_blocks,
                BLOCK_KEY,
                "left_anti",
                where="known <= block_timestamp",
            ),
            tag,
        )

        existing_logs = timed_logs_table.read(bounds)
        candidate_logs = union_by_name(
            [
                logs.join(existing_logs, list(LOG_KEY), "left_anti"),
                existing_logs.select("*", *alias_exprs(is_stored="true")),
            ]
        )
        block_times = block_times_table.read(bounds)
        joined_df = lookup_join(
            candidate_logs.withColumnRenamed("block_timestamp", "before"),
            block_times,
            BLOCK_KEY,
            "left",
        )
        timed_logs_table.upsert(
            joined_df.filter("is_stored IS NULL OR NOT before <=> block_timestamp"), tag
        )

    logs = exports.stream("raw_logs").drop(
        "topic0", "topic1", "topic2", "topic3", "data"
    )
    run_available_now(
        union_by_name([logs, exports.stream("raw_blocks")]),
        warehouse,
        "block_time_join",
        process_batch,
    )
    return timed_logs_table.read().withColumnRenamed("block_height", "block_number")


def stream_position_balances(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Incrementally update each position's exact net liquidity from raw logs, and return all balances.

    Balances start at zero, so they can be negative when liquidity added before the stream began is removed.
    A log whose block has not been exported yet is deferred to the first run after the block is available.
    """
    processed_events_table = warehouse.table(
        STATE, "counted_liquidity_events", _COUNTED_EVENTS_SCHEMA, bucket_by_block()
    )
    pending_table = warehouse.keyed_table(
        STATE, "untimed_liquidity_logs", REJECTED_LOGS, LOG_KEY
    )
    balances_table = warehouse.keyed_table(
        MARTS, "position_balances", _BALANCES_SCHEMA, POSITION, bucket_by_key(*POSITION)
    )
    blocks_table = _sync_exported_blocks(exports, warehouse, "position_balances")

    def update_balances() -> None:
        applied_tags = set(balances_table.tags())
        for tag in processed_events_table.tags():
            if tag not in applied_tags:
                new_events = processed_events_table.written(tag)
                balances_table.upsert(
                    _merge_balances(
                        union_by_name(
                            [
                                new_events,
                                balances_table.matching(new_events.select(*POSITION)),
                            ]
                        )
                    ),
                    tag,
                )

    def apply_liquidity_events(validated_logs: DataFrame, tag: str) -> None:
        mints = _to_balance_rows(
            decode_valid_logs(validated_logs, MINT),
            n_mints="1",
            n_burns="0",
            net_liquidity="amount",
        )
        nonzero_burns = decode_valid_logs(validated_logs, BURN).filter("amount != '0'")
        burns = _to_balance_rows(
            nonzero_burns, n_mints="0", n_burns="1", net_liquidity="concat('-', amount)"
        )
        processed_events_table.insert_missing(
            mints.unionByName(burns),
            LOG_KEY,
            bucket_by_block().reach(validated_logs),
            tag,
        )
        update_balances()

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        validated_logs = materialise_as_parquet(
            validate_logs(
                normalise_logs(batch_df),
                blocks_table.read(bucket_by_block().reach(batch_df)),
            )
        )
        pending_logs = validated_logs.filter("block_timestamp IS NULL")
        if not pending_logs.isEmpty():
            pending_table.upsert(pending_logs, tag)
        apply_liquidity_events(validated_logs, tag)

    update_balances()
    if (resolved_logs := _retry_pending_logs(pending_table, blocks_table)) is not None:
        apply_liquidity_events(resolved_logs, f"late-{uuid.uuid4().hex}")
        pending_table.upsert(resolved_logs.filter("false"), delete=resolved_logs)
    logs = add_log_keys(exports.stream("raw_logs")).filter(
        f"topic0 IN ({sql_literal_list(MINT.signature, BURN.signature)})"
    )
    run_available_now(logs, warehouse, "position_balances", process_batch)
    return balances_table.read()


def _sync_exported_blocks(
    exports: Exports, warehouse: Warehouse, stream_name: str
) -> Table:
    """Copy newly exported blocks to a per-stream table, bucketed for pruned reads, and return the table."""
    blocks_table = warehouse.table(
        STATE, f"{stream_name}_blocks", LANDED_BLOCKS, bucket_by_block()
    )
    run_available_now(
        add_block_height(exports.stream("raw_blocks")),
        warehouse,
        f"{stream_name}_blocks",
        blocks_table.append,
    )
    return blocks_table


def _retry_pending_logs(pending_table: Table, blocks_table: Table) -> DataFrame | None:
    """Revalidate logs that lacked a block timestamp and return those that now have one, or None if none do."""
    if not pending_table.exists():
        return None
    pending_logs = (
        pending_table.read().filter(f"reason = '{NO_BLOCK_TIME}'").drop("reason")
    )
    resolved_logs = materialise_as_parquet(
        validate_logs(
            pending_logs, blocks_table.read(bucket_by_block().reach(pending_logs))
        ).filter("block_timestamp IS NOT NULL")
    )
    return None if resolved_logs.isEmpty() else resolved_logs


def _to_balance_rows(events: DataFrame, **delta_exprs: str) -> DataFrame:
    """Convert each decoded event to a balance row holding only that event's delta."""
    return events.select(
        *LOG_KEY,
        "pool_address",
        "tick_lower",
        "tick_upper",
        *alias_exprs(
            owner="lower(owner)",
            block_height="bigint(block_number)",
            last_block="bigint(block_number)",
            **delta_exprs,
        ),
    )


def _merge_balances(partial_balances: DataFrame) -> DataFrame:
    """Aggregate balance rows by position without loss of precision."""
    agg_exprs = alias_exprs(
        n_mints="sum(n_mints)",
        n_burns="sum(n_burns)",
        last_block="max(last_block)",
        net=wide.total("net"),
    )
    totals_df = (
        partial_balances.select("*", *alias_exprs(net=wide.to_limbs("net_liquidity")))
        .groupBy(*POSITION)
        .agg(*agg_exprs)
    )
    return totals_df.select("*", *alias_exprs(net_liquidity=wide.to_text("net")))
