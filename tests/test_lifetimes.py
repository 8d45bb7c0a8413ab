"""Tests for LP lifetimes, retention and holding times on ledgers small enough to verify by hand."""

from collections import defaultdict, deque
from decimal import Decimal

import pytest

from poolstay.domain import DAY, POOL_KEY
from poolstay.operators.ledger import running_liquidity
from poolstay.operators.lifetimes import lp_positions
from poolstay.operators.retention import campaign_retention, cohort_retention
from poolstay.operators.staging import stage_campaigns, stage_lp_events
from poolstay.plans.positions import liquidity_fifo_hold
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    frame,
    override_large_group_threshold,
    to_sorted_tuples,
)

MAX_UINT128 = 2**128 - 1
# Events per owner, as (day, liquidity delta, upper tick).
POSITION_HISTORIES = {
    "stays exactly a week": [(0, 100, 60), (7, -100, 60)],
    "removes a part": [(1, 100, 60), (3, -40, 60)],
    "keeps a second range": [(10, 50, 60), (11, 70, 120), (12, -50, 60)],
    "enters between campaigns": [(25, 10, 60), (26, -10, 60), (90, 0, 60)],
    "returns": [(40, 5, 60), (41, -5, 60), (50, 5, 60), (70, -5, 60)],
    "leaves at once": [(41, 9, 60), (41, -9, 60)],
    "only burns": [(80, -8, 60)],
    "overdraws": [(45, 10, 60), (48, -15, 60)],
    "leaves one unit": [(78, MAX_UINT128, 60), (79, 1 - MAX_UINT128, 60)],
}


@pytest.fixture(scope="module")
def events(spark):
    def make_table(table_name, predicate):
        defaults = {"chain_name": "north", "pool_address": "0xa1", "tick_lower": "0"}
        rows = [
            {
                **defaults,
                "owner": owner,
                "timestamp": str(day * DAY),
                "amount": str(abs(delta)),
                "tick_upper": str(tick_upper),
            }
            for owner, history in POSITION_HISTORIES.items()
            for day, delta, tick_upper in history
            if predicate(delta)
        ]
        return frame(spark, rows, table_name)

    return stage_lp_events(
        make_table("lp_mint_events", lambda d: d > 0),
        make_table("lp_burn_events", lambda d: d <= 0),
    )


def campaigns(spark, *spans):
    rows = [
        (str(start_day), "1", str(start_day * DAY), str(end_day * DAY))
        for start_day, end_day in spans
    ]
    return stage_campaigns(frame(spark, rows, "raw_campaigns"))


def test_lifetimes_and_cohorts(spark, events):
    lps = lp_positions(events, campaigns(spark, (10, 20), (30, 40)))
    assert_same_rows(
        lps.selectExpr(
            "owner",
            "total_positions",
            "active_positions",
            "status",
            f"duration_seconds div {DAY}",
            "lp_cohort",
        ),
        [
            ("stays exactly a week", 1, 0, 1, 7, "pre_campaign"),
            ("removes a part", 1, 1, 0, 79, "pre_campaign"),
            ("keeps a second range", 2, 1, 0, 70, "during_campaign"),
            ("enters between campaigns", 1, 0, 1, 1, "during_campaign"),
            ("returns", 1, 0, 1, 30, "during_campaign"),
            ("leaves at once", 1, 0, 1, 0, "post_campaign"),
            ("overdraws", 1, 0, 1, 3, "post_campaign"),
            ("leaves one unit", 1, 1, 0, 2, "post_campaign"),
        ],
    )
    assert to_sorted_tuples(cohort_retention(lps).drop(*POOL_KEY)) == [
        ("during_campaign", 3, Decimal("66.67"), Decimal("66.67"), 15.5 * DAY),
        ("post_campaign", 3, Decimal("33.33"), Decimal("33.33"), 1.5 * DAY),
        ("pre_campaign", 2, Decimal("100.00"), Decimal("50.00"), 7.0 * DAY),
    ]


def test_cohort_defaults_to_post_campaign_without_campaigns(spark, events):
    (row,) = campaign_retention(lp_positions(events, campaigns(spark))).collect()
    assert (row.n_lps_total, row.n_lps_post_campaign) == (8, 8)
    assert (
        row.n_lps_pre_campaign
        is row.retention_7d_during
        is row.median_hold_s_pre
        is None
    )


def test_percentages_round_half_up(spark):
    lps = spark.range(20_000).selectExpr(
        "'north' AS chain_name",
        "'0xa1' AS pool_address",
        "'pre_campaign' AS lp_cohort",
        "int(id >= 201) AS status",
        "0L AS duration_seconds",
    )
    assert cohort_retention(lps).first().retention_7d == Decimal("1.01")


def test_tied_events_sort_by_delta_descending_with_nulls_last(spark):
    def make_table(table_name, *amounts):
        return frame(
            spark,
            [
                {"chain_name": "north", "block_number": "1", "amount": amount}
                for amount in amounts
            ],
            table_name,
        )

    large_amounts = [str(MAX_UINT128), str(MAX_UINT128 - 1)]
    ledger = stage_lp_events(
        make_table("lp_mint_events", "nan", "0", "9", *large_amounts),
        make_table("lp_burn_events", "5", *large_amounts),
    )
    deltas = [
        delta
        for _, delta in to_sorted_tuples(
            running_liquidity(ledger).select("event_seq", "liquidity_delta")
        )
    ]
    assert deltas == [
        *large_amounts,
        "9",
        "0",
        "-5",
        f"-{large_amounts[1]}",
        f"-{large_amounts[0]}",
        None,
    ]


def match_fifo_with_queue(events):
    """Compute reference FIFO holding times by matching each Burn against a queue of the position's Mints."""

    def sort_key(event):
        order_values = [
            event[column]
            for column in (
                "block_timestamp",
                "block_number",
                "transaction_index",
                "log_index",
            )
        ]
        return [(value is None, value) for value in order_values], event[
            "event_type"
        ] == "Burn"

    histories = defaultdict(list)
    for event in events:
        if (
            event["block_timestamp"] is not None
            and int(event["liquidity_raw"] or 0) > 0
        ):
            histories[
                event["chain_name"], event["pool_address"], event["position_key"]
            ].append(event)
    for position, history in histories.items():
        lots, removed, liquidity_seconds = deque(), 0, 0
        for event in sorted(history, key=sort_key):
            amount = int(event["liquidity_raw"])
            timestamp = event["block_timestamp"]
            if event["event_type"] == "Mint":
                lots.append((amount, timestamp))
                continue
            while amount and lots:
                lot_size, minted_at = lots.popleft()
                matched = min(lot_size, amount)
                amount = amount - matched
                removed = removed + matched
                liquidity_seconds = liquidity_seconds + matched * (
                    timestamp - minted_at
                )
                if lot_size > matched:
                    lots.appendleft((lot_size - matched, minted_at))
        if any(event["event_type"] == "Mint" for event in history):
            remaining = sum(lot_size for lot_size, _ in lots)
            yield *position, str(removed), str(remaining), (
                liquidity_seconds / removed if removed else None
            )


@pytest.mark.parametrize("exports", ["sample", "awkward"])
def test_fifo_holding_time_matches_reference_implementation(spark, request, exports):
    export_dir = request.getfixturevalue(exports)
    with override_large_group_threshold(spark, 40):
        events = run_reference_sql("stage_lp_events", export_dir).to_pylist()
        assert_same_rows(
            liquidity_fifo_hold(spark, export_dir), match_fifo_with_queue(events)
        )
