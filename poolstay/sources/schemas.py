"""Declared schemas, as DDL, of the exported inputs and of the tables the warehouse keeps.

Chain data stays text until staging, because its amounts fit no numeric type.
"""

from poolstay.events import BURN, COLLECT, MINT, SWAP


def string_schema(*names: str) -> str:
    """The schema of a table that holds only text."""
    return ", ".join(f"{name} string" for name in names)


LOG_COLUMNS = (
    "block_number",
    "transaction_hash",
    "transaction_index",
    "log_index",
    "address",
    "topic0",
    "topic1",
    "topic2",
    "topic3",
    "data",
    "chain_name",
)
CAMPAIGN_COLUMNS = (
    "campaign_id",
    "opportunity_id",
    "start_timestamp",
    "end_timestamp",
    "amount",
    "symbol_reward_token",
    "decimals_reward_token",
    "daily_rewards_value",
    "daily_rewards_token_symbol",
)

LOGS = string_schema(*LOG_COLUMNS)
BLOCKS = string_schema("number", "timestamp", "chain_name")
# block_height is the block's number as a number.
LANDED_LOGS = f"{LOGS}, pool_address string, block_height bigint"
LANDED_BLOCKS = f"{BLOCKS}, block_height bigint"
REJECTED_LOGS = f"{LANDED_LOGS}, reason string"
CAMPAIGNS = string_schema(*CAMPAIGN_COLUMNS)
CURSORS = "job_name string, chain_name string, pool_address string, last_block bigint, updated_at timestamp"

LP_POSITIONS = """
    chain_name string, pool_address string, owner string,
    total_positions bigint, active_positions bigint, closed_positions bigint, status int,
    first_mint_timestamp bigint, exit_timestamp bigint, duration_seconds bigint, lp_cohort string
"""

# The fields of a campaign service response that are read.
CAMPAIGN_RESPONSE = """array<struct<
    id: string, startTimestamp: string, endTimestamp: string, amount: string,
    params: struct<symbolRewardToken: string, decimalsRewardToken: string>,
    dailyRewardsBreakdown: array<string>
>>"""
DAILY_REWARD = "value string, token struct<symbol: string>"

EXPORTS = {
    "raw_logs": LOGS,
    "raw_blocks": BLOCKS,
    "lp_mint_events": string_schema(*MINT.columns),
    "lp_burn_events": string_schema(*BURN.columns),
    "lp_swap_events": string_schema(*SWAP.columns),
    "lp_collect_events": string_schema(*COLLECT.columns),
    "pool_tokens": """chain_name string, pool_address string,
        token0 string, symbol0 string, decimals0 int, token1 string, symbol1 string, decimals1 int""",
    "token_prices": "chain_name string, token_address string, quote_timestamp bigint, price_usd double",
    "raw_campaigns": CAMPAIGNS,
    "campaign_payloads": "response_id bigint, opportunity_id string, fetched_at timestamp, body string",
    "opportunities": "chain_name string, type string, explorer_address string, id string, pos int",
    "tracked_pools": string_schema("chain_name", "pool_address", "opportunity_url"),
    "block_cursors": CURSORS,
    "chain_heads": "chain_name string, height bigint",
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_mktsegment string",
}
