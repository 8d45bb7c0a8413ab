"""Compare catalog queries with their reference SQL on sample, edge-case and empty exports."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from poolstay.domain import LP_KEY
from poolstay.events import SWAP
from poolstay.operators.cursors import Pool
from poolstay.operators.decoding import decode_events, validate_logs
from poolstay.operators.logs import normalise_logs
from poolstay.operators.market import pool_tvl_daily
from poolstay.operators.retention import campaign_retention
from poolstay.plans.catalog import all_queries
from poolstay.plans.inputs import Inputs
from poolstay.plans.plain_sql import has_plain_sql
from tests.awkward import POOLS, START_TIMESTAMP, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    override_large_group_threshold,
    physical_plan,
    settings,
    write_exports,
)

QUERIES = all_queries()
PLAIN_SQL_QUERIES = [name for name in QUERIES if has_plain_sql(name)]


def compare_with_sql(spark, folder, name):
    """Check the query's physical plan, assert its result matches the reference SQL, and return the row count."""
    actual_df = QUERIES[name](spark, folder)
    expected = run_reference_sql(name, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(actual_df)
    )
    assert_same_rows(actual_df, expected)
    return expected.num_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def exports(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, exports):
    """Run the selected comparisons concurrently, since one query on small data leaves most cores idle.

    The large-group threshold is lowered for the edge-case exports, so both the regular and
    large-group scans are exercised.
    """
    folder = request.getfixturevalue(exports)
    test_items = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    query_names = [
        item.callspec.params["name"]
        for item in test_items
        if item.callspec.params["exports"] == exports
    ]
    with override_large_group_threshold(
        spark, 100 if exports == "awkward" else 100_000
    ), ThreadPoolExecutor(4) as executor:
        return {
            name: executor.submit(compare_with_sql, spark, folder, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", PLAIN_SQL_QUERIES)
def test_query_matches_its_statement(comparisons, exports, name):
    assert comparisons[name].result() > 0 or exports == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in PLAIN_SQL_QUERIES]
)
def test_queries_without_reference_sql_handle_empty_exports(spark, empty, name):
    rows = QUERIES[name](spark, empty).collect()
    if name.startswith("cox_"):
        assert [(row.n_exits, row.hazard_ratio, row.std_error) for row in rows] == [
            (0, None, None)
        ] * 2
    elif name == "publish_warehouse":
        assert {(row.n_rows, row.n_nulls) for row in rows} == {(0, 0)}
    else:
        assert rows == []


@pytest.mark.parametrize(
    "name",
    [
        "stage_campaigns",
        "own_campaign_cohorts",
        "mercenary_exits",
        "campaign_event_study",
        "reward_shares",
    ]
    + ["incentive_tvl_lift", "entrant_origins"],
)
def test_campaign_queries_handle_int64_boundary_timestamps(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=3)
    max_long = 2**63 - 1
    intervals = [
        ("1", -max_long - 1, -5),
        ("1", START_TIMESTAMP, max_long),
        ("10", max_long, max_long),
        ("3", -max_long - 1, -max_long - 1),
    ]
    tables["raw_campaigns"] += [
        (f"9{i}", pool, str(start), str(end))
        for i, (pool, start, end) in enumerate(intervals)
    ]
    assert compare_with_sql(spark, write_exports(tmp_path, **tables), name) > 0


def test_decoding_pushes_down_signature_filter(spark, sample):
    plan = physical_plan(QUERIES["decode_initializes"](spark, sample))
    assert "EqualTo(topic0," in plan
    assert "topic1" not in plan


def test_lp_lifetimes_prunes_columns_and_avoids_sorting_events(spark, sample):
    plan = physical_plan(QUERIES["lp_lifetimes"](spark, sample))
    assert not re.search("transaction_hash|amount0|sender|Window|SortAggregate", plan)


def test_lp_spells_shuffles_once_without_large_groups(spark, sample):
    assert (
        len(
            re.findall(
                r"\) Exchange", physical_plan(QUERIES["lp_spells"](spark, sample))
            )
        )
        == 1
    )


def test_logs_and_blocks_are_each_shuffled_once(spark, sample):
    inputs = Inputs(spark, sample)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        validated_df = validate_logs(normalise_logs(inputs.logs()), inputs.blocks())
        for df in (
            QUERIES["attach_block_time"](spark, sample),
            QUERIES["decode_swaps"](spark, sample),
            validated_df,
        ):
            assert len(re.findall(r"\) Exchange", physical_plan(df))) == 2


def test_single_pool_decoding_pushes_down_chain_filter_to_both_scans(spark, awkward):
    inputs, (chain, address) = Inputs(spark, awkward), POOLS[0]
    swaps_df = decode_events(
        inputs.logs(), inputs.blocks(), SWAP, Pool(chain, address), range(20, 90)
    )
    assert physical_plan(swaps_df).count(f"EqualTo(chain_name,{chain})") == 2
    predicate = f"chain_name = '{chain}' AND pool_address = '{address}' AND int(block_number) BETWEEN 20 AND 89"
    assert_same_rows(
        swaps_df, QUERIES["decode_swaps"](spark, awkward).filter(predicate)
    )


def test_materialized_mart_plans_use_equi_joins(spark, sample):
    inputs = Inputs(spark, sample)
    for df in (
        campaign_retention(inputs.lazy_lps()),
        pool_tvl_daily(inputs.events(), inputs.swaps()),
    ):
        assert "lp_mint_events" in physical_plan(df)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(df)
        )


def test_cohort_keys_match_lp_positions_mart(spark, awkward):
    assert_same_rows(
        QUERIES["assign_cohorts"](spark, awkward).select(*LP_KEY),
        run_reference_sql("lp_positions", awkward).select(LP_KEY),
    )
