"""Bootstrap a warehouse from data already fetched and decoded by a previous deployment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from poolstay.domain import POOL_KEY
from poolstay.events import STAGED_EVENTS
from poolstay.jobs.ingest import land
from poolstay.jobs.routing import index_imported_events
from poolstay.operators.cursors import FETCH, fetchable_pools, filter_up_to_cursor
from poolstay.operators.joins import lookup_join
from poolstay.operators.logs import normalise_logs, add_block_height, add_log_keys
from poolstay.session import materialise_as_parquet, run_concurrently
from poolstay.sources.exports import Exports
from poolstay.sources.warehouse import Warehouse

EVENT_TABLES = tuple(layout.table for layout in STAGED_EVENTS)
HISTORY_TABLES = ("block_cursors", "raw_campaigns", *EVENT_TABLES)


def take_over(
    exports: Exports, warehouse: Warehouse, tables: Sequence[str] = HISTORY_TABLES
) -> None:
    """Import the exported tables and previously fetched logs, so the daily jobs resume from the existing cursors."""
    run_concurrently(
        warehouse.spark,
        lambda: import_tables(exports, warehouse, tables),
        lambda: import_fetched_logs(exports, warehouse),
    )


def import_tables(
    exports: Exports, warehouse: Warehouse, tables: Sequence[str] = HISTORY_TABLES
) -> None:
    """Copy exported cursors, campaigns or decoded events unchanged. Existing tables are not overwritten."""
    layouts = {layout.table: layout for layout in STAGED_EVENTS}
    targets = {"block_cursors": warehouse.cursors, "raw_campaigns": warehouse.campaigns}
    targets |= {name: warehouse.events(layout) for name, layout in layouts.items()}

    def import_table(name: str) -> None:
        if not targets[name].exists():
            targets[name].replace(exports.read(name), gather=False)
        if name in layouts:
            index_imported_events(warehouse, layouts[name])

    run_concurrently(warehouse.spark, *(partial(import_table, name) for name in tables))


def import_fetched_logs(exports: Exports, warehouse: Warehouse) -> None:
    """Ingest the tracked pools' logs at or below the exported fetch cursors.

    Later runs never refetch these logs, but some of them may not have been decoded yet.
    """
    pools_df = fetchable_pools(
        exports.read("tracked_pools"), exports.read("chain_heads")
    )
    cursors_df = lookup_join(
        exports.read("block_cursors"), pools_df, POOL_KEY, "left_semi"
    )
    fetched_df = filter_up_to_cursor(
        add_log_keys(exports.read("raw_logs")), cursors_df, FETCH
    )
    land(
        warehouse,
        materialise_as_parquet(normalise_logs(fetched_df)),
        add_block_height(exports.read("raw_blocks")),
    )
