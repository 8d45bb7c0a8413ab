"""Tests for market operators, focused on where the scalable implementation differs most from the reference SQL."""

import pytest

from poolstay.domain import DAY
from poolstay.operators.depth import top_lps_per_pool
from poolstay.operators.ledger import open_positions
from poolstay.operators.market import pool_tvl_daily
from poolstay.operators.staging import stage_lp_events, stage_swaps
from poolstay.operators.time_in_range import position_time_in_range
from poolstay.plans.inputs import Inputs
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    frame,
    override_large_group_threshold,
    physical_plan,
    settings,
    count_shuffled_rows,
    to_sorted_tuples,
)

POOL = {"chain_name": "north", "pool_address": "0xa1"}


def make_staged_events(spark, mints, burns=()):
    """Build staged events from ``(owner, day, amount)`` triples, all in the same tick range."""

    def make_table(table_name, triples):
        defaults = {**POOL, "tick_lower": "-100", "tick_upper": "100"}
        rows = [
            {
                **defaults,
                "owner": owner,
                "timestamp": str(day * DAY),
                "amount": str(amount),
            }
            for owner, day, amount in triples
        ]
        return frame(spark, rows, table_name)

    return stage_lp_events(
        make_table("lp_mint_events", mints), make_table("lp_burn_events", burns)
    )


@pytest.mark.parametrize("leaf_size", [1, 4, 7])
def test_time_in_range_is_independent_of_tree_depth(spark, awkward, leaf_size):
    inputs = Inputs(spark, awkward)
    with override_large_group_threshold(spark, 100):
        result = position_time_in_range(inputs.events(), inputs.swaps(), leaf_size)
        assert_same_rows(result, run_reference_sql("position_time_in_range", awkward))


def test_tvl_has_no_rounding_error_after_large_position_closes(spark):
    events = make_staged_events(
        spark, [("whale", 0, 2**127), ("minnow", 0, 1)], [("whale", 1, 2**127)]
    )
    swaps_at_parity = [
        {**POOL, "timestamp": str(day * DAY), "sqrt_price_x96": str(2**96)}
        for day in (0, 2)
    ]
    daily_tvl = pool_tvl_daily(
        events, stage_swaps(frame(spark, swaps_at_parity, "lp_swap_events"))
    )
    unit_value = 2 * (1 - 1.0001**-50)
    assert_same_rows(
        daily_tvl.select("n_open_positions", "tvl_token1"),
        [(2, 2**127 * unit_value), (1, unit_value), (1, unit_value)],
    )


def test_tvl_shuffles_each_pool_day_once(spark):
    mints = [
        {
            **POOL,
            "timestamp": "0",
            "amount": "1",
            "tick_lower": "0",
            "tick_upper": str(n),
        }
        for n in range(1, 41)
    ]
    swaps_at_parity = [
        {**POOL, "timestamp": str(day * DAY), "sqrt_price_x96": str(2**96)}
        for day in (0, 2999)
    ]
    events = stage_lp_events(
        frame(spark, mints, "lp_mint_events"), frame(spark, [], "lp_burn_events")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        daily_tvl = pool_tvl_daily(
            events, stage_swaps(frame(spark, swaps_at_parity, "lp_swap_events"))
        )
        assert count_shuffled_rows(daily_tvl) < 3000 + 10 * len(mints)
        assert [row.n_open_positions for row in daily_tvl.collect()] == [40] * 3000


def test_tvl_is_independent_of_salt_bucket_count(spark, awkward):
    inputs = Inputs(spark, awkward)
    daily_tvl = pool_tvl_daily(inputs.events(), inputs.swaps(), events_per_lane=3)
    assert_same_rows(daily_tvl, run_reference_sql("pool_tvl_daily", awkward))


def test_top_lps_ranks_with_full_precision_and_limits_before_shuffle(spark):
    top_lps = top_lps_per_pool(
        open_positions(
            make_staged_events(
                spark, [("a", 0, 2**128 - 2), ("b", 0, 2**128 - 1), ("c", 0, 9)]
            )
        ),
        2,
    )
    assert "Partial" in physical_plan(top_lps) and "WindowGroupLimit" in physical_plan(
        top_lps
    )
    assert to_sorted_tuples(top_lps.select("lp_rank", "owner", "liquidity")) == [
        (1, "b", str(2**128 - 1)),
        (2, "a", str(2**128 - 2)),
    ]
