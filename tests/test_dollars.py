"""Tests for USD prices: correctness, shuffle volume and broadcast behaviour."""

import re

from poolstay.domain import DAY
from poolstay.operators.dollars import pool_prices_usd
from poolstay.plans.dollars import lp_realised_returns
from tests.support import (
    assert_same_rows,
    frame,
    physical_plan,
    settings,
    count_shuffled_rows,
)


def test_daily_pool_price_rows_are_not_shuffled(spark):
    token_pairs = [
        ("0xa1", "0xA", "0xb"),
        ("0xa1", "0xa", "0xb"),
        ("0xa2", "0xc", "0xb"),
        ("0xa3", "0xc", "0xd"),
    ]
    pools = frame(
        spark,
        [
            ("north", pool, token0, "", 1, token1, "", 0)
            for pool, token0, token1 in token_pairs
        ],
        "pool_tokens",
    )
    closing_prices = [("0xa", 0, 20.0), ("0xb", 1000, 3.0), ("0xe", 2999, 1.0)]
    quotes = frame(
        spark,
        [("north", token, day * DAY, price) for token, day, price in closing_prices],
        "token_prices",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prices = pool_prices_usd(pools, quotes)
        assert count_shuffled_rows(prices) < 50
    expected = [("0xa1", day, 2.0, None, None) for day in range(1000)]
    for age in range(2000):
        expected += [
            ("0xa1", age + 1000, 2.0, age, 3.0),
            ("0xa2", None, None, age, 3.0),
        ]
    assert_same_rows(
        prices.select(
            "pool_address", "age0_days", "unit0_usd", "age1_days", "unit1_usd"
        ),
        expected,
    )


def test_realised_returns_materialise_only_unit_prices_and_never_broadcast_them(
    spark, awkward
):
    returns = lp_realised_returns(spark, awkward)
    materialised_columns = {
        column
        for file in returns.inputFiles()
        for column in spark.read.parquet(file).columns
    }
    assert "unit0_usd" in materialised_columns and not materialised_columns & {
        "price0_usd",
        "age0_days",
    }
    assert not re.search(
        r"\) BroadcastExchange\nInput .*unit0_usd", physical_plan(returns)
    )
