"""Route validated logs to the event tables or the quarantine. Shared by all batch and streaming decode jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from poolstay.events import STORED_EVENTS, EventLayout
from poolstay.functions import sql_literal, sql_literal_list, alias_exprs
from poolstay.operators.decoding import NO_BLOCK_TIME, decode_valid_logs, validate_logs
from poolstay.operators.joins import prefilter_by_key_hash, union_by_name
from poolstay.operators.quality import EVENT_KEY
from poolstay.session import materialise_as_parquet, run_concurrently
from poolstay.sources.pruning import bucket_by_block
from poolstay.sources.warehouse import Warehouse

_REJECTED = "rejected"
_DEDUP_KEY = ["chain_name", "transaction_hash", "log_number"]
_DEDUP_KEY_TO_EVENT_KEY = dict(zip(_DEDUP_KEY, EVENT_KEY))


def route_logs(
    warehouse: Warehouse, validated_df: DataFrame, check_history: bool = False
) -> DataFrame:
    """Write each validated log to its event table or the quarantine, skipping existing rows and other event types.

    A quarantined log that now has a block timestamp is deleted from the quarantine after its event is written.
    The lookup of existing events is pruned by block; ``check_history`` also checks the keys of imported events,
    whose block numbers may be wrong. Returns the logs with an ``is_new`` flag for rows inserted by this call.

    The batch is materialized once, partitioned by route, so each table's write reads only its own partition.
    """
    stored_event_names = sql_literal_list(*(layout.name for layout in STORED_EVENTS))
    route = f"if(reason IS NOT NULL, '{_REJECTED}', if(event_name IN ({stored_event_names}), event_name, 'other'))"
    batch_df = materialise_as_parquet(
        validated_df.select("*", *alias_exprs(log_number=EVENT_KEY[-1], route=route)),
        "route",
    )
    is_new = f"route != 'other' AND is_stored IS NULL AND (route != '{_REJECTED}' OR old_reason IS NULL)"
    flagged_df = batch_df.join(
        _find_existing_keys(warehouse, batch_df, check_history), _DEDUP_KEY, "left"
    ).select("*", *alias_exprs(is_new=is_new))

    new_reason = "if(is_stored, NULL, reason)"
    changes_quarantine = f"NOT old_reason <=> {new_reason}"
    route_flags = (
        flagged_df.select(
            "route", "is_new", *alias_exprs(changes_quarantine=changes_quarantine)
        )
        .distinct()
        .collect()
    )

    def append_new_events(layout: EventLayout) -> None:
        if any(row.is_new and row.route == layout.name for row in route_flags):
            new_logs_df = flagged_df.filter(
                f"is_new AND route = {sql_literal(layout.name)}"
            )
            warehouse.events(layout).append(
                decode_valid_logs(new_logs_df, layout), gather=False
            )
        warehouse.events(layout).create()

    run_concurrently(
        warehouse.spark,
        *(partial(append_new_events, layout) for layout in STORED_EVENTS),
    )
    if any(row.changes_quarantine for row in route_flags):
        changed_routes = sql_literal_list(
            *{row.route for row in route_flags if row.changes_quarantine}
        )
        changed_df = flagged_df.filter(
            f"route IN ({changed_routes}) AND {changes_quarantine}"
        )
        warehouse.quarantine.upsert(
            changed_df.filter(f"{new_reason} IS NOT NULL"),
            delete=changed_df.filter(f"{new_reason} IS NULL"),
        )
    warehouse.quarantine.create()
    return flagged_df


def retry_quarantined_logs(warehouse: Warehouse, blocks_df: DataFrame) -> DataFrame:
    """Reprocess logs quarantined for a missing block timestamp against ``blocks_df``, ignoring the cursors.

    Returns every previously quarantined log with its ``first_reason``, block timestamp and ``outcome``: the
    rejection reason if it remains quarantined, ``decoded``, or ``released`` if its event type is not stored.
    """
    revalidated_df = materialise_as_parquet(
        validate_logs(
            warehouse.quarantine.read().withColumnRenamed("reason", "first_reason"),
            blocks_df,
        )
    )
    retryable_df = revalidated_df.filter(
        f"first_reason = '{NO_BLOCK_TIME}' AND block_timestamp IS NOT NULL"
    )
    if not retryable_df.isEmpty():
        route_logs(warehouse, retryable_df, check_history=True)
    stored_event_names = sql_literal_list(*(layout.name for layout in STORED_EVENTS))
    return revalidated_df.selectExpr(
        "chain_name",
        "pool_address",
        "block_height AS block_number",
        "transaction_hash",
        "bigint(log_index) AS log_index",
        "first_reason",
        f"coalesce(reason, if(event_name IN ({stored_event_names}), 'decoded', 'released')) AS outcome",
        "block_timestamp",
    )


def index_imported_events(warehouse: Warehouse, layout: EventLayout) -> None:
    """Build the deduplication key index for an imported event table, unless it already exists."""
    index = warehouse.imported_keys(layout)
    if not index.exists():
        index.replace(
            warehouse.events(layout)
            .read()
            .select(*alias_exprs(**_DEDUP_KEY_TO_EVENT_KEY))
            .dropna(),
            gather=False,
        )


def _find_existing_keys(
    warehouse: Warehouse, batch_df: DataFrame, check_history: bool
) -> DataFrame:
    """Return existing keys that may match the batch, with ``is_stored`` for events and ``old_reason`` if quarantined."""
    keys_df = batch_df.select(*_DEDUP_KEY)
    null_columns = alias_exprs(is_stored="boolean(NULL)", old_reason="string(NULL)")
    event_tables = [
        table for table in map(warehouse.events, STORED_EVENTS) if table.exists()
    ]
    if not event_tables and not warehouse.quarantine.exists():
        return keys_df.select("*", *null_columns).filter("false")
    bucket_filter = bucket_by_block().reach(batch_df)
    existing_dfs = [
        table.read(bucket_filter).select(
            *alias_exprs(**_DEDUP_KEY_TO_EVENT_KEY, is_stored="true")
        )
        for table in event_tables
    ]
    existing_dfs.append(
        warehouse.quarantine.read().select(
            *alias_exprs(**_DEDUP_KEY_TO_EVENT_KEY, old_reason="reason"),
            null_columns[0],
        )
    )
    if indexes := [
        index
        for index in map(warehouse.imported_keys, STORED_EVENTS)
        if check_history and index.exists()
    ]:
        bucket_filter = indexes[0].bucketing.reach(keys_df)
        existing_dfs += [
            index.read(bucket_filter).select("*", *alias_exprs(is_stored="true"))
            for index in indexes
        ]
    grouped_matches = prefilter_by_key_hash(
        union_by_name(existing_dfs), keys_df, _DEDUP_KEY
    ).groupBy(*_DEDUP_KEY)
    return materialise_as_parquet(
        grouped_matches.agg(
            *alias_exprs(is_stored="max(is_stored)", old_reason="max(old_reason)")
        )
    )
