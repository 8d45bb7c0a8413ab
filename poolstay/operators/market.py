"""Price, trading activity and liquidity valuation metrics derived from staged swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import CHAIN_ORDER, DAY, HOUR, POOL_KEY, POSITION
from poolstay.functions import alias_exprs, sort_key, wide
from poolstay.functions.dates import day_number
from poolstay.functions.prices import (
    MAX_TICK,
    position_value,
    spot_price,
    sqrt_price_at,
)
from poolstay.operators.joins import as_of_join, lookup_join, union_by_name
from poolstay.operators.ledger import MAX_TIMESTAMP, get_timed_deltas
from poolstay.operators.scans import Scan, apply_per_group, sum_of
from poolstay.operators.series import (
    series_window,
    forward_fill_days,
    pack_daily_series,
)
from poolstay.operators.staging import POSITION_KEY
from poolstay.session import checkpoint, materialise_as_parquet

POOL_HOUR = (*POOL_KEY, "hour_start")

_RANGE = (*POOL_KEY, "tick_lower", "tick_upper")
_EVENTS_PER_SALT = 4096
_HAS_PRICE = "double(sqrt_price_x96) > 0"
_PRICE = spot_price("sqrt_price_x96")
_HAS_CHAIN_ORDER = " AND ".join(f"{column} IS NOT NULL" for column in CHAIN_ORDER)


def daily_price_candles(swaps: DataFrame) -> DataFrame:
    """Compute OHLC prices and exact traded volume per pool and UTC day. Duplicate swaps count once."""
    abs_amounts = {
        f"size{token}": f"coalesce(replace(amount{token}, '-'), '0')"
        for token in (0, 1)
    }
    trades = _prepare_daily_swaps(swaps.distinct()).select(
        "*", *alias_exprs(**abs_amounts)
    )
    trades = trades.select(
        "*", *alias_exprs(limbs0=wide.to_limbs("size0"), limbs1=wide.to_limbs("size1"))
    )
    candle_aggs = {
        "open_price": "min(turn).price",
        "high_price": "max(price)",
        "low_price": "min(price)",
        "close_price": "max(turn).price",
        "n_swaps": "count(*)",
    }
    candles = trades.groupBy(*POOL_KEY, "day").agg(
        *alias_exprs(
            **candle_aggs, limbs0=wide.total("limbs0"), limbs1=wide.total("limbs1")
        )
    )
    return candles.select(
        *POOL_KEY,
        *alias_exprs(event_date="date_from_unix_date(day)"),
        *candle_aggs,
        *alias_exprs(volume0=wide.to_text("limbs0"), volume1=wide.to_text("limbs1")),
    )


def hourly_swaps(swaps: DataFrame) -> DataFrame:
    """Compute mergeable trading totals and price ranges per pool and UTC hour. Expects distinct, timestamped swaps."""
    price = f"if({_HAS_PRICE}, {_PRICE}, NULL)"
    return merge_hourly_swaps(
        swaps.select(
            *POOL_KEY,
            *alias_exprs(
                hour_start=f"block_timestamp div {HOUR} * {HOUR}",
                n_swaps="1",
                n_token0_in="if(double(amount0) > 0, 1, 0)",
                volume1="coalesce(abs(double(amount1)), 0)",
                low_price=price,
                high_price=price,
            ),
        )
    )


def merge_hourly_swaps(partial_totals: DataFrame) -> DataFrame:
    """Merge partial :func:`hourly_swaps` results per pool and hour, such as stored totals and a new batch."""
    sum_aggs = {name: f"sum({name})" for name in ("n_swaps", "n_token0_in", "volume1")}
    price_aggs = {"low_price": "min(low_price)", "high_price": "max(high_price)"}
    return partial_totals.groupBy(*POOL_HOUR).agg(
        *alias_exprs(**sum_aggs, **price_aggs)
    )


def lp_events_priced(events: DataFrame, swaps: DataFrame) -> DataFrame:
    """Value every Mint and Burn in token1 at the price set by the pool's latest preceding swap."""
    prices = swaps.filter(f"{_HAS_CHAIN_ORDER} AND {_HAS_PRICE}").select(
        *POOL_KEY, *CHAIN_ORDER, *alias_exprs(last_price=_PRICE)
    )
    event_cols = (*POOL_KEY, "position_key", "event_type", *CHAIN_ORDER)
    amounts = events.select(
        *event_cols,
        *alias_exprs(amount0="double(amount0_raw)", amount1="double(amount1_raw)"),
    )
    price = f"if({_HAS_CHAIN_ORDER}, last_price, NULL)"
    return as_of_join(
        amounts, prices, POOL_KEY, CHAIN_ORDER, "last_price", strict=True
    ).select(
        *event_cols,
        *alias_exprs(price=price, value_token1=f"amount0 * {price} + amount1"),
    )


def pool_tvl_daily(
    events: DataFrame, swaps: DataFrame, events_per_lane: int = _EVENTS_PER_SALT
) -> DataFrame:
    """Compute total value locked (TVL) per pool and day, valuing open positions at the latest closing price.

    Value is linear in liquidity, so open positions are first summed exactly per tick range, and each
    range is valued once per day. Each range is joined to its pool's closing prices as a single array,
    bounded by the number of days, which is exploded directly into a partial aggregation. Spark cannot
    detect skew in this post-join work, so hot pools are salted with one bucket (``lane``) per
    ``events_per_lane`` events.
    """
    closes = (
        _prepare_daily_swaps(swaps)
        .groupBy(*POOL_KEY, "day")
        .agg(*alias_exprs(price="max(turn).price"))
    )
    closes = materialise_as_parquet(
        pack_daily_series(closes, POOL_KEY, "price", "closes")
    ).select(
        "*",
        *alias_exprs(first_day="element_at(closes, -1).day", last_day="closes[0].day"),
    )
    is_valid_range = f"-{MAX_TICK} <= tick_lower AND tick_lower < tick_upper AND tick_upper <= {MAX_TICK}"
    deltas = (
        get_timed_deltas(events, resolution=DAY)
        .filter(is_valid_range)
        .dropna(subset=POOL_KEY)
    )
    salt_counts = events.groupBy(*POOL_KEY).agg(
        *alias_exprs(lanes=f"ceil(count(*) / {events_per_lane})")
    )
    hot_pools = materialise_as_parquet(salt_counts.filter("lanes > 1"))
    n_salts = "coalesce(lanes, 1)"
    salted_intervals = lookup_join(
        _compute_range_liquidity_intervals(deltas), hot_pools, POOL_KEY, "left"
    ).select(
        *_RANGE,
        "n_open",
        "liquidity",
        *alias_exprs(
            from_day=f"held_from div {DAY}",
            to_day=f"(held_to - pmod(held_to, {DAY})) div {DAY}",
        ),
        *alias_exprs(
            lane=f"pmod(xxhash64(tick_lower, tick_upper, held_from), {n_salts})"
        ),
    )
    # An unbounded placeholder interval ensures every day has a row, even when no position is open.
    placeholders = closes.select(*POOL_KEY, *alias_exprs(n_open="0L", lane="0L"))
    salted_prices = lookup_join(closes, hot_pools, POOL_KEY, "left").select(
        *POOL_KEY,
        "first_day",
        "last_day",
        *alias_exprs(
            prices=f"{forward_fill_days('closes', 'last_day')}.price",
            lane=f"explode(sequence(0, {n_salts} - 1))",
        ),
    )
    priced_intervals = lookup_join(
        union_by_name([salted_intervals, placeholders]),
        salted_prices.hint("merge"),
        [*POOL_KEY, "lane"],
    ).select(
        "*",
        *alias_exprs(
            oldest="greatest(from_day, first_day)", newest="least(to_day, last_day)"
        ),
        *alias_exprs(
            sqrt_lower=sqrt_price_at("tick_lower"),
            sqrt_upper=sqrt_price_at("tick_upper"),
        ),
    )
    price_slice = "slice(prices, int(last_day - newest + 1), int(newest - oldest + 1))"
    value_expr = position_value("liquidity", "sqrt_lower", "sqrt_upper", "price")
    daily_aggs = alias_exprs(
        close_price="max(price)",
        n_open_positions="sum(n_open)",
        tvl_token1=f"coalesce(sum({value_expr}), 0)",
    )
    return (
        priced_intervals.filter("oldest <= newest")
        .selectExpr("*", f"posexplode({price_slice}) AS (back, price)")
        .groupBy(
            *POOL_KEY,
            *alias_exprs(event_date="date_from_unix_date(int(newest - back))"),
        )
        .agg(*daily_aggs)
    )


def just_in_time_liquidity(events: DataFrame, swaps: DataFrame) -> DataFrame:
    """Find positions that were minted and burned within one block, with at least one swap in between.

    The swap count is the difference of two running counts, which avoids joining each position to each swap.
    """
    block_key = (*POOL_KEY, "block_number")
    log_order = "struct(transaction_index, log_index)"
    mint_burn_pairs = (
        events.filter(_HAS_CHAIN_ORDER)
        .groupBy(*POSITION, "block_number")
        .agg(
            *alias_exprs(
                mint=f"min({log_order}) FILTER (WHERE event_type = 'Mint')",
                burn=f"max({log_order}) FILTER (WHERE event_type = 'Burn')",
            )
        )
    )
    mint_burn_pairs = materialise_as_parquet(mint_burn_pairs.filter("mint < burn"))
    trades = swaps.filter(_HAS_CHAIN_ORDER).select(
        *block_key, *alias_exprs(place=log_order, turn="0")
    )
    trades = lookup_join(
        trades, mint_burn_pairs.select(*block_key).distinct(), block_key, "left_semi"
    )
    # Bounds are exclusive: a swap with the same transaction and log index as the Mint or Burn is not counted.
    endpoints = mint_burn_pairs.selectExpr(
        "*", "stack(2, mint, 1, burn, -1) AS (place, turn)"
    )

    def count_swaps_between(df: DataFrame, scan: Scan) -> DataFrame:
        running_counts = scan(
            df.distinct(),
            block_key,
            ["place", "turn"],
            {"swaps_so_far": sum_of("int(turn = 0)")},
        )
        by_pair = running_counts.filter("turn != 0").groupBy(*mint_burn_pairs.columns)
        return by_pair.agg(*alias_exprs(n_swaps="sum(-turn * swaps_so_far)"))

    return (
        apply_per_group(
            checkpoint(union_by_name([endpoints, trades])),
            block_key,
            count_swaps_between,
        )
        .filter("n_swaps > 0")
        .selectExpr(
            *POOL_KEY,
            f"{POSITION_KEY} AS position_key",
            "block_number",
            "owner",
            "mint.log_index AS mint_log_index",
            "burn.log_index AS burn_log_index",
            "n_swaps",
        )
    )


def _compute_range_liquidity_intervals(deltas: DataFrame) -> DataFrame:
    """Return the intervals in which a tick range had ``n_open`` open positions and constant total ``liquidity``.

    The deltas have daily resolution, so each window partition has at most one row per day.
    """
    by_position_day = deltas.select(
        "*", *alias_exprs(delta=wide.to_limbs("liquidity_delta"))
    ).groupBy(*POSITION, "event_time")
    balances = by_position_day.agg(*alias_exprs(delta=wide.total("delta")))
    for column_exprs in (
        {"balance": wide.total("delta", series_window(POSITION, "event_time"))},
        {"held": f"if({wide.is_positive('balance')}, balance, NULL)"},
        {"before": f"lag(held) {series_window(POSITION, 'event_time')}"},
        {
            "change": wide.subtract("held", "before"),
            "opened": "int(held IS NOT NULL) - int(before IS NOT NULL)",
        },
    ):
        balances = balances.select("*", *alias_exprs(**column_exprs))
    changes = balances.groupBy(*_RANGE, "event_time").agg(
        *alias_exprs(change=wide.total("change"), opened="sum(opened)")
    )
    window = series_window(_RANGE, "event_time")
    interval_cols = alias_exprs(
        held_from="event_time",
        held_to=f"coalesce(lead(event_time) {window} - 1, {MAX_TIMESTAMP})",
    )
    totals = changes.select(
        *_RANGE,
        *interval_cols,
        *alias_exprs(
            n_open=f"sum(opened) {window}", total=wide.total("change", window)
        ),
    )
    return (
        totals.filter("n_open > 0")
        .select("*", *alias_exprs(liquidity=wide.to_double("total")))
        .drop("total")
    )


def _prepare_daily_swaps(swaps: DataFrame) -> DataFrame:
    """Filter to swaps with a timestamp and a price, and add their UTC ``day`` and intraday sort key (``turn``)."""
    priced_swaps = swaps.filter(f"block_timestamp IS NOT NULL AND {_HAS_PRICE}").select(
        "*", *alias_exprs(price=_PRICE)
    )
    swap_order = sort_key("block_timestamp", *CHAIN_ORDER, "price")
    return priced_swaps.select(
        "*", *alias_exprs(day=day_number("block_timestamp"), turn=swap_order)
    )
