"""Staging models that cast the raw string tables to typed columns. They are stateless, so they work in batch and streaming.

Unparseable numbers become null and duplicate rows are kept; the data quality checks report both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import DAY, POOL_KEY, POSITION
from poolstay.functions import alias_exprs
from poolstay.functions.parsing import (
    parse_decimal,
    parse_long,
    parse_wide_int,
    is_positive_wide_int,
)

# Placeholder for nulls in surrogate keys. Existing keys depend on this exact value.
_NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

POSITION_KEY = "md5(concat_ws('-', {}))".format(
    ", ".join(
        f"coalesce(string({column}), '{_NULL_KEY_PLACEHOLDER}')" for column in POSITION
    )
)

_TYPED_LOCATION_COLUMNS = (
    f"{parse_long('block_number')} AS block_number",
    "transaction_hash",
    f"{parse_long('transaction_index')} AS transaction_index",
    f"{parse_long('log_index')} AS log_index",
    f"{parse_long('`timestamp`')} AS block_timestamp",
    *POOL_KEY,
)


def stage_mints(mints: DataFrame) -> DataFrame:
    """Stage Mint events as ledger entries that add liquidity. Rows with zero or unparseable amounts are kept."""
    return _to_ledger_entries(
        mints, "Mint", sender="lower(sender)", delta=parse_wide_int("amount")
    )


def stage_burns(burns: DataFrame) -> DataFrame:
    """Stage Burn events as ledger entries that remove liquidity. Zero-amount Burns only settle fees and are dropped."""
    positive_burns = burns.filter(is_positive_wide_int("amount"))
    return _to_ledger_entries(
        positive_burns,
        "Burn",
        sender="string(NULL)",
        delta=f"concat('-', {parse_wide_int('amount')})",
    )


def stage_lp_events(mints: DataFrame, burns: DataFrame) -> DataFrame:
    """Union Mints and Burns into the signed liquidity ledger and add the position's surrogate key."""
    return (
        stage_mints(mints)
        .unionByName(stage_burns(burns))
        .select("*", *alias_exprs(position_key=POSITION_KEY))
    )


def stage_collects(collects: DataFrame) -> DataFrame:
    """Stage Collect events (position payouts) with the same column types as the ledger."""
    return collects.selectExpr(
        *_TYPED_LOCATION_COLUMNS,
        "lower(owner) AS owner",
        "lower(recipient) AS recipient",
        *(
            f"{parse_long(column)} AS {column}"
            for column in ("tick_lower", "tick_upper")
        ),
        *(
            f"{parse_wide_int(column)} AS {column}_raw"
            for column in ("amount0", "amount1")
        ),
    )


def stage_swaps(swaps: DataFrame) -> DataFrame:
    """Stage Swap events, preserving the full precision of amounts, price and liquidity."""
    return swaps.selectExpr(
        *_TYPED_LOCATION_COLUMNS,
        "lower(sender) AS sender",
        "lower(recipient) AS recipient",
        *(
            f"{parse_wide_int(column)} AS {column}"
            for column in ("amount0", "amount1", "sqrt_price_x96", "liquidity")
        ),
        f"{parse_long('tick')} AS tick",
    )


def stage_campaigns(campaigns: DataFrame) -> DataFrame:
    """Stage campaigns with a non-null ID and add their duration in whole days, rounded half away from zero."""
    typed = campaigns.filter("campaign_id IS NOT NULL").selectExpr(
        "campaign_id",
        "opportunity_id",
        f"{parse_long('start_timestamp')} AS start_timestamp",
        f"{parse_long('end_timestamp')} AS end_timestamp",
        f"{parse_wide_int('amount')} AS total_reward_amount",
        "symbol_reward_token",
        f"try_cast({parse_long('decimals_reward_token')} AS INT) AS decimals_reward_token",
        f"{parse_decimal('daily_rewards_value', 20, 6)} AS daily_rewards_usd",
        "daily_rewards_token_symbol",
    )
    duration_days = f"(CAST(end_timestamp AS DECIMAL(20, 0)) - start_timestamp) / {DAY}"
    return typed.select(
        "*",
        *alias_exprs(campaign_duration_days=f"try_cast(round({duration_days}) AS INT)"),
    )


def _to_ledger_entries(
    events: DataFrame, event_type: str, sender: str, delta: str
) -> DataFrame:
    return events.selectExpr(
        *_TYPED_LOCATION_COLUMNS,
        f"'{event_type}' AS event_type",
        "lower(owner) AS owner",
        f"{sender} AS sender",
        f"{parse_long('tick_lower')} AS tick_lower",
        f"{parse_long('tick_upper')} AS tick_upper",
        f"{parse_wide_int('amount')} AS liquidity_raw",
        f"{delta} AS liquidity_delta",
        f"{parse_wide_int('amount0')} AS amount0_raw",
        f"{parse_wide_int('amount1')} AS amount1_raw",
    )
