"""Test that streams match the batch result regardless of micro-batch boundaries and restarts."""

import pytest

from poolstay.domain import LOG_KEY
from poolstay.events import MINT, STAGED_EVENTS
from poolstay.jobs.history import import_tables, take_over
from poolstay.jobs.marts import build_warehouse
from poolstay.sources.exports import Exports
from poolstay.streaming import campaigns, events, logs
from tests.support import (
    address,
    assert_same_rows,
    run_reference_sql,
    append_export_file,
    frame,
    make_raw_log,
    to_sorted_tuples,
    write_exports,
)

LP_EVENT_TABLES = ("lp_mint_events", "lp_burn_events")
# Each entry is (stream, source tables, a table written late in a micro-batch or run).
STREAMS = [
    (logs.stream_ingest_decode, ("raw_logs",), "lp_burn_events"),
    (logs.stream_block_time_join, ("raw_logs", "raw_blocks"), "timed_logs"),
    (logs.stream_position_balances, ("raw_logs",), "position_balances"),
    (campaigns.stream_campaign_inserts, ("campaign_payloads",), "campaigns"),
    (events.stream_lp_positions, LP_EVENT_TABLES, "streamed_lp_positions"),
    (events.stream_hourly_swaps, ("lp_swap_events",), "hourly_swaps"),
    (events.stream_wallet_sessions, LP_EVENT_TABLES, "session_visits"),
]


def test_block_time_join_uses_min_timestamp_of_late_blocks(spark, tmp_path, warehouse):
    exports = Exports(
        spark,
        write_exports(tmp_path / "exports", raw_logs=[make_raw_log("Flash", 31, 0)]),
    )
    timestamps = []
    for block in (
        ("31", "nan", "north"),
        ("0x1f", "500", "north"),
        ("31", "400", "north"),
        ("31", "450", "north"),
    ):
        append_export_file(exports.folder, "raw_blocks", [block])
        timestamps += [
            row.block_timestamp
            for row in logs.stream_block_time_join(exports, warehouse).collect()
        ]
    assert timestamps == [None, 500, 400, 400]


def test_late_event_merges_two_sessions(spark, tmp_path, warehouse):
    def make_event(timestamp, pool):
        return {
            "chain_name": "north",
            "pool_address": pool,
            "owner": "0x7",
            "timestamp": str(timestamp),
            "amount": "1",
        }

    mints = [
        make_event(0, "0xa"),
        make_event(1000, "0xb"),
        make_event(2800, "0xb"),
        make_event(9000, "0xa"),
    ]
    exports = Exports(spark, write_exports(tmp_path / "exports", lp_mint_events=mints))

    def run_session_stream():
        return to_sorted_tuples(
            events.stream_wallet_sessions(exports, warehouse).drop(
                "chain_name", "owner"
            )
        )

    assert run_session_stream() == [
        (0, 1000, 2, 0, 2),
        (2800, 2800, 1, 0, 1),
        (9000, 9000, 1, 0, 1),
    ]
    append_export_file(exports.folder, "lp_burn_events", [make_event(2799, "0xc")])
    assert run_session_stream() == [(0, 2800, 3, 1, 3), (9000, 9000, 1, 0, 1)]


def test_stream_decodes_logs_imported_by_another_job_without_duplicates(
    spark, sample, warehouse
):
    exports = Exports(spark, sample)
    take_over(exports, warehouse)
    imported_keys = [
        key
        for layout in STAGED_EVENTS
        for key in to_sorted_tuples(exports.read(layout.table).select(*LOG_KEY))
    ]
    decodable_keys = set(
        to_sorted_tuples(
            run_reference_sql("stream_ingest_decode", sample).select(LOG_KEY)
        )
    )
    stored_keys = logs.stream_ingest_decode(exports, warehouse).select(*LOG_KEY)
    assert_same_rows(
        stored_keys, [*imported_keys, *decodable_keys - set(imported_keys)]
    )


def test_quarantined_log_is_reprocessed_when_its_block_arrives(
    spark, tmp_path, warehouse
):
    mints = [
        make_raw_log("Mint", block, 0, [7, -60, 60], [7, 100, 2, 3]) for block in (1, 2)
    ]
    exports = Exports(
        spark,
        write_exports(
            tmp_path / "exports", raw_logs=mints, tracked_pools=[("north", address(1))]
        ),
    )
    run_results = []
    for block in ("1", "2"):
        append_export_file(exports.folder, "raw_blocks", [(block, "500", "north")])
        decoded_df = logs.stream_ingest_decode(exports, warehouse)
        (position,) = logs.stream_position_balances(exports, warehouse).collect()
        run_results.append(
            (
                decoded_df.count(),
                warehouse.quarantine.read().count(),
                position.net_liquidity,
            )
        )
    assert run_results == [(1, 1, "100"), (2, 0, "200")]


def test_new_campaign_updates_cohorts_of_unchanged_pools_without_modifying_batch_mart(
    spark, tmp_path, warehouse
):
    def make_mint(timestamp):
        return {
            "chain_name": "north",
            "pool_address": "0xa",
            "owner": "0x7",
            "timestamp": str(timestamp),
            "amount": "1",
        }

    tables = {
        "lp_mint_events": [make_mint(50)],
        "raw_campaigns": [("1", "1", "0", "10")],
    }
    exports = Exports(spark, write_exports(tmp_path / "exports", **tables))
    warehouse.events(MINT).append(
        frame(spark, [make_mint(50), make_mint(90)], MINT.table)
    )
    build_warehouse(warehouse)
    assert (
        events.stream_lp_positions(exports, warehouse).first().lp_cohort
        == "post_campaign"
    )
    append_export_file(exports.folder, "raw_campaigns", [("2", "1", "40", "60")])
    assert (
        events.stream_lp_positions(exports, warehouse).first().lp_cohort
        == "during_campaign"
    )
    assert warehouse.lp_positions.read().first().exit_timestamp == 90


def test_campaign_deduplication_keeps_lowest_response_id_from_newer_file(
    spark, tmp_path, warehouse
):
    exports_dir = write_exports(
        tmp_path / "exports",
        campaign_payloads=[(2, "1", None, '[{"id": 9, "amount": 20}]')],
    )
    append_export_file(
        exports_dir, "campaign_payloads", [(1, "1", None, '[{"id": 9, "amount": 10}]')]
    )
    inserted_df = campaigns.stream_campaign_inserts(
        Exports(spark, exports_dir, files_per_batch=1), warehouse
    )
    assert to_sorted_tuples(
        inserted_df.select("campaign_id", "amount", "response_id")
    ) == [("9", "10", 1)]
