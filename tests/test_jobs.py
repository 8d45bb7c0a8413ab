"""Tests for batch job outputs and their idempotency across reruns and restarts."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from poolstay.events import BURN, MINT, STORED_EVENTS
from poolstay.jobs import history, marts, publish, routing
from poolstay.operators.cursors import DECODE
from poolstay.operators.decoding import validate_logs
from poolstay.operators.lifetimes import lp_positions
from poolstay.operators.logs import normalise_logs
from poolstay.operators.staging import stage_lp_events
from poolstay.plans import marts as mart_queries
from poolstay.plans.inputs import Inputs
from poolstay.sources.warehouse import Warehouse
from tests.support import (
    SimulatedJobFailure,
    address,
    assert_same_rows,
    run_reference_sql,
    frame,
    make_raw_log,
    stopping_at,
    to_sorted_tuples,
    write_exports,
)


def make_mint_log(block, index, **overrides):
    return make_raw_log("Mint", block, index, [7, -60, 60], [7, 100, 2, 3], **overrides)


@pytest.fixture
def small(spark, tmp_path):
    """Two tracked pools with logs in block 9 and the chain head at block 11. One log is intentionally truncated."""
    logs = [
        make_mint_log(9, 0),
        make_mint_log(9, 0),
        make_mint_log(9, 1, address=address(0xB)),
        {**make_mint_log(10, 0), "data": "0x12", "topic3": "None"},
        make_raw_log("Collect", 11, 0, [7, -60, 60], [7, 1, 1]),
        make_mint_log(12, 0),
    ]
    export_dir = write_exports(
        tmp_path / "exports",
        raw_logs=logs,
        raw_blocks=[
            (number, "1000", "north") for number in ("9", "0x9", "10", "11", "12")
        ],
        tracked_pools=[
            ("north", address(1)),
            ("north", address(0xB).replace("b", "B")),
        ],
        chain_heads=[("north", 11)],
    )
    return Inputs(spark, export_dir)


def cursors(warehouse):
    return {
        (job, int(pool, 16)): block
        for job, _, pool, block, _ in warehouse.cursors.read().collect()
    }


def get_raw_layer_state(warehouse):
    """Return the raw layer's table row counts and cursors."""
    tables = (
        warehouse.logs,
        warehouse.blocks,
        warehouse.events(MINT),
        warehouse.quarantine,
    )
    return [table.read().count() for table in tables], cursors(warehouse)


EXPECTED_STATE_AFTER_ONE_DAY = [4, 3, 2, 1], {
    ("fetch", 1): 11,
    ("fetch", 0xB): 11,
    ("decode", 1): 11,
    ("decode", 0xB): 9,
}


@pytest.mark.parametrize("table", [BURN.table, "rejected_logs"])
def test_quarantine_retry_matches_decoding_with_all_blocks(
    spark, awkward, warehouse, table
):
    inputs = Inputs(spark, awkward)
    early_blocks = inputs.blocks().filter("block_height < 50")
    routing.route_logs(
        warehouse, validate_logs(normalise_logs(inputs.logs()), early_blocks)
    )
    with stopping_at(table), pytest.raises(SimulatedJobFailure):
        routing.retry_quarantined_logs(warehouse, inputs.blocks())
    routing.retry_quarantined_logs(warehouse, inputs.blocks())
    assert (
        routing.retry_quarantined_logs(warehouse, inputs.blocks())
        .filter("outcome != first_reason")
        .isEmpty()
    )
    for layout in STORED_EVENTS:
        assert_same_rows(
            warehouse.events(layout).read(),
            run_reference_sql(f"decode_{layout.name.lower()}s", awkward),
        )
    columns = ["transaction_hash", "reason"]
    assert_same_rows(
        warehouse.quarantine.read().select(columns),
        run_reference_sql("rejected_logs", awkward).select(columns),
    )


def extend_exports(source_dir, target_dir, is_new, all_campaigns):
    """Write exports whose Mint and Burn tables also include the decoded logs matching ``is_new(row, existing_rows)``."""
    tables = {"raw_campaigns": all_campaigns}
    for layout in (MINT, BURN):
        existing_rows = pq.read_table(
            f"{source_dir}/{layout.table}.parquet"
        ).to_pylist()
        decoded_rows = run_reference_sql(
            f"decode_{layout.name.lower()}s", source_dir
        ).to_pylist()
        tables[layout.table] = existing_rows + [
            row for row in decoded_rows if is_new(row, existing_rows)
        ]
    return write_exports(target_dir, **tables)


def get_sql_results_by_pool(query_name, export_dir):
    return {
        (row["chain_name"], row["pool_address"]): row
        for row in run_reference_sql(query_name, export_dir).to_pylist()
    }


@pytest.mark.parametrize("exports", ["sample", "awkward"])
def test_merge_emits_exactly_the_rows_changed_by_full_rebuild(
    spark, request, tmp_path, exports
):
    export_dir = request.getfixturevalue(exports)
    pool_cursors = get_sql_results_by_pool("pool_cursors", export_dir)
    last_decoded_blocks = {
        pool: row["decoded"]
        for pool, row in pool_cursors.items()
        if row["decoded"] is not None
    }

    def is_new(row, _):
        return int(row["block_number"]) > last_decoded_blocks.get(
            (row["chain_name"], row["pool_address"]), -1
        )

    extended_dir = extend_exports(
        export_dir,
        tmp_path,
        is_new,
        pq.read_table(f"{export_dir}/raw_campaigns.parquet").to_pylist(),
    )
    old_rows_by_key = {
        row[:3]: row
        for row in to_sorted_tuples(run_reference_sql("lp_positions", export_dir))
    }
    expected = [
        (
            (*row, "update", old_row[6], old_row[9])
            if old_row
            else (*row, "insert", None, None)
        )
        for row in to_sorted_tuples(run_reference_sql("lp_positions", extended_dir))
        if (old_row := old_rows_by_key.get(row[:3])) != row
    ]
    assert_same_rows(mart_queries.merge_lp_positions(spark, export_dir), expected)


@pytest.mark.parametrize("table", ["lp_position_changes", "lp_positions"])
def test_merge_is_idempotent_for_redelivered_batch(spark, awkward, warehouse, table):
    inputs = Inputs(spark, awkward)
    mints = inputs.read(MINT.table)
    burns = inputs.read(BURN.table)
    marts.init_lp_mart(
        warehouse, stage_lp_events(mints.limit(0), burns), inputs.campaigns()
    )
    batch = stage_lp_events(mints, burns.limit(0))
    with stopping_at(table), pytest.raises(SimulatedJobFailure):
        marts.merge_lp_positions(warehouse, batch, inputs.campaigns())
    for redelivered_batch in (batch, batch.repartition(3)):
        marts.merge_lp_positions(warehouse, redelivered_batch, inputs.campaigns())
    assert_same_rows(
        warehouse.lp_positions.read(), run_reference_sql("lp_positions", awkward)
    )


def test_interleaved_merges_and_rebuilds_count_each_event_once(spark, warehouse):
    def make_events(table, *block_owner_pairs):
        defaults = {
            "chain_name": "north",
            "pool_address": "0xa",
            "log_index": "0",
            "amount": "100",
        }
        sequence_columns = ("block_number", "transaction_hash", "timestamp")
        return frame(
            spark,
            [
                {**defaults, "owner": owner, **dict.fromkeys(sequence_columns, str(n))}
                for n, owner in block_owner_pairs
            ],
            table,
        )

    def make_raw_tables(mints, burns, window=("0", "1")):
        campaigns = frame(spark, [("1", "1", *window)], "raw_campaigns")
        return marts.RawTables(
            make_events(MINT.table, *mints),
            make_events(BURN.table, *burns),
            make_events("lp_swap_events"),
            campaigns,
        )

    def assert_merge_matches_rebuild(batch, full_history):
        events, campaigns = (
            full_history.staged()[name]
            for name in ("stage_lp_events", "stage_campaigns")
        )
        marts.merge_lp_positions(
            warehouse, batch.staged()["stage_lp_events"], campaigns
        )
        assert_same_rows(warehouse.lp_positions.read(), lp_positions(events, campaigns))

    x_mint = (1, "x")
    y_mint = (2, "y")
    z_mint = (5, "z")
    x_burn = (3, "x")
    y_burn = (4, "y")
    marts.build_warehouse(warehouse, make_raw_tables([y_mint], []))
    assert_merge_matches_rebuild(
        make_raw_tables([x_mint], []), make_raw_tables([x_mint, y_mint], [])
    )
    assert_merge_matches_rebuild(
        make_raw_tables([x_mint], [x_burn]), make_raw_tables([x_mint, y_mint], [x_burn])
    )
    marts.build_warehouse(
        warehouse, make_raw_tables([x_mint, y_mint], [x_burn, y_burn])
    )
    assert_merge_matches_rebuild(
        make_raw_tables([y_mint, z_mint], []),
        make_raw_tables([x_mint, y_mint, z_mint], [x_burn, y_burn], window=("2", "4")),
    )
    assert to_sorted_tuples(
        warehouse.lp_positions.read().select("owner", "status", "lp_cohort")
    ) == [
        ("x", 1, "pre_campaign"),
        ("y", 1, "during_campaign"),
        ("z", 0, "post_campaign"),
    ]


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    history.import_tables(Inputs(spark, awkward), warehouse)
    marts.build_warehouse(warehouse)
    return warehouse


def test_rebuild_overwrites_marts_and_registers_sql_views(spark, built, awkward):
    assert_same_rows(
        marts.build_warehouse(built), run_reference_sql("build_warehouse", awkward)
    )
    assert_same_rows(
        spark.sql("SELECT * FROM marts_campaign_retention"),
        run_reference_sql("campaign_retention", awkward),
    )
    assert_same_rows(
        spark.sql("SELECT * FROM staging_stage_swaps"),
        run_reference_sql("stage_swaps", awkward),
    )


def test_merge_fails_when_position_totals_are_missing(spark, warehouse, awkward):
    inputs = Inputs(spark, awkward)
    warehouse.lp_positions.replace(inputs.lazy_lps())
    with pytest.raises(FileNotFoundError):
        marts.merge_lp_positions(warehouse, inputs.events(), inputs.campaigns())
    with stopping_at("counted_events"), pytest.raises(SimulatedJobFailure):
        marts.build_warehouse(warehouse, inputs.raw_tables())
    with pytest.raises(FileNotFoundError):
        marts.merge_lp_positions(warehouse, inputs.events(), inputs.campaigns())


def test_duckdb_reads_latest_successful_publish(spark, built, awkward, tmp_path):
    models = marts.publish_views(built)
    publish.publish_warehouse(
        spark, {name: df.limit(1) for name, df in models.items()}, str(tmp_path)
    )
    catalogue = publish.publish_warehouse(spark, models, str(tmp_path))
    expected = []
    with stopping_at("marts"), pytest.raises(SimulatedJobFailure):
        publish.publish_warehouse(
            spark, {name: df.limit(0) for name, df in models.items()}, str(tmp_path)
        )
    for name in models:
        layer = "staging" if name.startswith("stage_") else "marts"
        reference_table = run_reference_sql(name, awkward)
        assert to_sorted_tuples(
            pa.table(duckdb.sql(f"FROM '{tmp_path}/{layer}/{name}/*.parquet'"))
        ) == to_sorted_tuples(models[name])
        for column, dtype in models[name].dtypes:
            expected.append(
                (
                    layer,
                    name,
                    column,
                    dtype,
                    len(reference_table),
                    reference_table[column].null_count,
                )
            )
    assert_same_rows(catalogue, expected)


def test_quality_checks_return_overall_status(spark, built, awkward):
    result = marts.run_checks(built)
    assert not result.passed
    assert_same_rows(result.report, run_reference_sql("quality_report", awkward))
    assert marts.run_checks(
        built, {"campaign_retention": built.campaign_retention.read()}
    ).passed


def test_quality_checks_detect_injected_errors(built):
    valid_df = built.lp_positions.read().dropna().limit(1)
    invalid_df = valid_df.union(valid_df).selectExpr(
        "* EXCEPT (status, lp_cohort)", "2 AS status", "string(NULL) AS lp_cohort"
    )
    failed_checks = marts.run_checks(built, {"lp_positions": invalid_df}).report.filter(
        "NOT passed"
    )
    assert to_sorted_tuples(
        failed_checks.select("check_name", "column_name", "n_failures")
    ) == [
        ("accepted_values", "status", 1),
        ("not_null", "lp_cohort", 2),
        ("unique", "owner", 1),
    ]
    failures = marts.store_failures(built, {"lp_positions": invalid_df})
    owner = failures.filter("check_name = 'not_null'").first().owner
    assert to_sorted_tuples(
        failures.select("column_name", "owner", "failing_value", "n_rows")
    ) == [
        ("lp_cohort", owner, None, 1),
        ("lp_cohort", owner, None, 1),
        ("owner", owner, owner, 2),
        ("status", None, "2", 2),
    ]
