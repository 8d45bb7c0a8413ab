"""Randomly generated exports that cover many edge cases in a few hundred rows.

All chains, addresses and campaigns are synthetic, and the malformed values are deliberate.
Values are drawn from small sets, so ties, exact boundaries and balances of zero or one are common.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

from poolstay.domain import DAY
from tests.support import address, make_raw_log, word

START_TIMESTAMP = 1_704_067_200
POOLS = [
    ("north", address(0xA1)),
    ("north", address(0xB2)),
    ("North", address(0xA1)),
    ("south", address(0xC3)),
]
AMOUNTS = [
    1,
    1,
    5,
    5,
    5,
    10**26 - 1,
    10**26,
    2**128 - 1,
    2**128 - 2,
    10**52,
    2**256 - 1,
]
TICK_RANGES = [
    (-60, 60),
    (-60, 60),
    (0, 10),
    (-887272, 887272),
    (-200, 0),
    (10, 10),
    (887000, 887273),
]
MALFORMED_NUMBERS = [
    None,
    "",
    "None",
    "nan",
    "18.0",
    " 7",
    "7\n",
    "+7",
    "0X1f",
    "0x",
    "1e3",
    "9" * 79,
    "٣",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate one set of export tables, keyed by table name."""
    rng = Random(seed)
    mints, burns = _make_liquidity_events(rng)
    campaigns = [_make_campaign(rng, index) for index in range(24)]
    return {
        "raw_logs": _with_duplicates(
            rng, [_make_raw_log(rng, index) for index in range(320)]
        ),
        "raw_blocks": _make_blocks(rng),
        "lp_mint_events": mints,
        "lp_burn_events": burns,
        "lp_swap_events": _with_duplicates(rng, [_make_swap(rng) for _ in range(420)]),
        "raw_campaigns": _with_duplicates(rng, campaigns),
        "campaign_payloads": [_make_response(rng, index) for index in range(40)],
        "opportunities": _make_opportunities(),
        "tracked_pools": _make_tracked_pools(),
        "block_cursors": _make_cursors(),
        "chain_heads": [
            {"chain_name": "north", "height": 100},
            {"chain_name": "North", "height": 30},
        ],
        "orders": [
            {
                "o_custkey": rng.choice([None, *range(40)]),
                "o_orderdate": _maybe_replace(
                    rng,
                    datetime(2020, 1, 1, 23) + timedelta(30 * rng.randrange(20)),
                    None,
                ),
            }
            for _ in range(120)
        ],
        "customer": [
            {"c_custkey": key, "c_mktsegment": rng.choice([None, "A", "a"])}
            for key in range(5, 50)
        ],
        "lp_collect_events": _with_duplicates(
            rng, [_make_collect(rng, burn) for burn in rng.choices(burns, k=300)]
        ),
        "pool_tokens": [
            (
                *pool,
                address(0xF0).upper(),
                "A",
                rng.choice([0, 6, 18]),
                address(0xF1 + index),
                None,
                decimals,
            )
            for index, (pool, decimals) in enumerate(zip(POOLS, (6, 36, None)))
        ],
        "token_prices": _with_duplicates(rng, [_make_quote(rng) for _ in range(300)]),
    }


def _maybe_replace(rng: Random, value, *replacements, chance: float = 0.04):
    return rng.choice(replacements) if rng.random() < chance else value


def _random_int_format(rng: Random, value: int) -> str:
    return (
        _maybe_replace(rng, str(value), hex(value), f"00{value}", chance=0.2)
        if value >= 0
        else str(value)
    )


def _fuzz_integer(rng: Random, value: int) -> str | None:
    return _maybe_replace(
        rng, _random_int_format(rng, value), *MALFORMED_NUMBERS, str(2**63), hex(2**63)
    )


def _fuzz_wide_integer(rng: Random, value: int) -> str | None:
    return _maybe_replace(
        rng, str(value), *MALFORMED_NUMBERS, "-0", "0", "007", "-5", "0x10", chance=0.08
    )


def _fuzz_address(rng: Random, wallet: str) -> str | None:
    return _maybe_replace(rng, wallet, None, "0x" + wallet[2:].upper(), chance=0.08)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 12)
    rng.shuffle(rows)
    return rows


def _make_event_location(rng: Random, pool: tuple[str, str], day: int) -> dict:
    return {
        "block_number": _fuzz_integer(rng, day + 5) or "nan",
        "transaction_hash": _maybe_replace(rng, f"0x{word(rng.randrange(400))}", None),
        "transaction_index": _fuzz_integer(rng, rng.randrange(8, 12)),
        "log_index": _fuzz_integer(rng, rng.randrange(8, 12)),
        "timestamp": _fuzz_integer(
            rng,
            START_TIMESTAMP
            + day * DAY
            + rng.choice([0, 0, 0, 0, -1, 1799, 1800, 3599]),
        ),
        "chain_name": pool[0],
        "pool_address": pool[1],
    }


def _make_liquidity_events(rng: Random) -> tuple[list[dict], list[dict]]:
    mints, burns = [], []
    for _ in range(330):
        is_hot_key = rng.random() < 0.3
        pool = POOLS[0] if is_hot_key else rng.choice(POOLS)
        owner = address(0xAB00 + (0 if is_hot_key else rng.randrange(70)))
        tick_lower, tick_upper = rng.choice(
            TICK_RANGES[:3] if is_hot_key else TICK_RANGES
        )
        day = rng.randrange(60)
        amount = rng.choice(AMOUNTS)

        def make_event(event_day: int, liquidity: int) -> dict:
            return {
                **_make_event_location(rng, pool, event_day),
                "owner": _fuzz_address(rng, owner),
                "tick_lower": _fuzz_integer(rng, tick_lower),
                "tick_upper": _fuzz_integer(rng, tick_upper),
                "amount": _fuzz_wide_integer(rng, liquidity),
                "amount0": _fuzz_wide_integer(rng, rng.choice(AMOUNTS)),
                "amount1": _fuzz_wide_integer(rng, rng.choice(AMOUNTS)),
            }

        other_sender = rng.choice([address(0xEE), address(0xAB00 + rng.randrange(90))])
        if rng.random() < 0.95:
            mints.append(
                {
                    **make_event(day, amount),
                    "sender": _fuzz_address(
                        rng, _maybe_replace(rng, owner, other_sender, chance=0.25)
                    ),
                }
            )
        if rng.random() < 0.85:
            duration_days = rng.choice([0, 0, 1, 3, 7, 12, 30, 45])
            burns.append(
                make_event(
                    day + duration_days,
                    _maybe_replace(rng, amount, amount - 1, amount + 1, chance=0.15),
                )
            )
    return _with_duplicates(rng, mints), _with_duplicates(rng, burns)


def _make_swap(rng: Random) -> dict:
    tick = rng.choice([-300, -200, -60, -1, 0, 5, 10, 59, 60, 400])
    return {
        **_make_event_location(rng, rng.choice(POOLS[:3]), rng.randrange(4, 70)),
        "sender": _fuzz_address(
            rng, address(0xCD00 + rng.randrange(rng.choice([2, 300])))
        ),
        "recipient": _fuzz_address(rng, address(0xEF)),
        "amount0": _fuzz_wide_integer(rng, rng.choice([1, -1]) * rng.choice(AMOUNTS)),
        "amount1": _fuzz_wide_integer(rng, rng.choice([1, -1]) * rng.choice(AMOUNTS)),
        "sqrt_price_x96": _fuzz_wide_integer(
            rng, int(1.0001 ** (tick / 2 + 0.25) * 2**96)
        ),
        "liquidity": _fuzz_wide_integer(rng, rng.choice(AMOUNTS)),
        "tick": _fuzz_integer(rng, tick),
    }


def _make_collect(rng: Random, burn: dict) -> dict:
    amounts = {
        name: _maybe_replace(
            rng, burn[name], _fuzz_wide_integer(rng, 2**255), chance=0.6
        )
        for name in ("amount0", "amount1")
    }
    return {**burn, **amounts, "recipient": _fuzz_address(rng, address(0xEF))}


def _make_quote(rng: Random) -> dict:
    return {
        "chain_name": rng.choice(POOLS)[0],
        "token_address": _fuzz_address(rng, address(0xF0 + rng.randrange(5))) or "0x",
        "quote_timestamp": _maybe_replace(
            rng,
            START_TIMESTAMP + rng.randrange(8, 90, 3) * DAY + rng.choice([0, 0, -1]),
            None,
        ),
        "price_usd": _maybe_replace(
            rng,
            rng.uniform(0.5, 9),
            None,
            0.0,
            -1.0,
            float("nan"),
            float("inf"),
            chance=0.2,
        ),
    }


def _make_raw_log(rng: Random, index: int) -> dict:
    position = [0xAB00 + rng.randrange(4), *rng.choice(TICK_RANGES)]
    amounts = [rng.choice([0, *AMOUNTS]) for _ in range(3)]
    event, topics, data = rng.choice(
        [
            *[("Mint", position, [0xEE, *amounts]), ("Burn", position, amounts)] * 2,
            (
                "Swap",
                [0xCD, 0xEF],
                [amounts[0], -amounts[1], 2**160 - 1, amounts[2], -887272],
            ),
            ("Swap", [0xCD, 0xEF], [2**255, -(2**200), 2**64, 0, -(2**63) - 1]),
            ("Initialize", [], [2**96, -1]),
            ("Collect", position, [0xEF, *amounts[:2]]),
            ("Flash", [0xCD, 0xEF], [*amounts, 0]),
        ]
    )
    (chain, pool), block = rng.choice(POOLS), rng.randrange(120)
    row = make_raw_log(
        event,
        block,
        index,
        topics,
        data,
        chain_name=chain,
        address=_fuzz_address(rng, pool) or pool,
    )
    row["block_number"] = _random_int_format(rng, block)
    for column in ("topic0", "topic1", "topic2", "topic3", "data"):
        text = row.get(column, "None")
        uppercase_hex = "0x" + text[2:].upper()
        malformed_values = [
            None,
            "None",
            "",
            "0x",
            text[:-1],
            text[:-1] + "g",
            text + "\n",
            text + "é0",
            uppercase_hex,
        ]
        row[column] = _maybe_replace(rng, text, *malformed_values, chance=0.07)
    return row


def _make_blocks(rng: Random) -> list[dict]:
    return [
        {
            "chain_name": rng.choice(POOLS)[0],
            "number": _fuzz_integer(rng, block_number) or "nan",
            "timestamp": _fuzz_integer(
                rng, START_TIMESTAMP + block_number * DAY + rng.randrange(3)
            ),
        }
        for block_number in rng.choices(range(125), k=1100)
    ]


def _make_campaign(rng: Random, index: int) -> dict:
    start = START_TIMESTAMP + rng.randrange(15, 40) * DAY + rng.choice([0, 0, 1])
    reward_values = [
        "12.5",
        "0.0000005",
        "-0.0000005",
        "8.2e-05",
        "1E3",
        ".5",
        "5.",
        "1e14",
        "1e-400",
        "NaN",
        " 1",
        None,
    ]
    return {
        "campaign_id": _maybe_replace(rng, str(index), None, "0", "00", chance=0.15),
        "opportunity_id": rng.choice(["1", "10", "3", "77"]),
        "start_timestamp": _fuzz_integer(rng, start),
        "end_timestamp": _fuzz_integer(
            rng, start + rng.choice([-DAY // 2, 0, DAY // 2, DAY - 1, DAY, 3 * DAY])
        ),
        "amount": _fuzz_wide_integer(rng, 10**44),
        "symbol_reward_token": rng.choice(["TOK", "tök ", None]),
        "decimals_reward_token": rng.choice(["18", "0x12", "18.0", str(2**31)]),
        "daily_rewards_value": rng.choice(reward_values),
        "daily_rewards_token_symbol": "TOK",
    }


def _make_response(rng: Random, index: int) -> dict:
    def make_campaign_item() -> dict:
        campaign_id = rng.randrange(15, 45)
        reward = {
            "value": rng.choice([1.5, 8.2e-05, "7.10"]),
            "token": rng.choice([None, {"symbol": 'T"1,2'}]),
        }
        return {
            "id": rng.choice([campaign_id, str(campaign_id), None]),
            "startTimestamp": START_TIMESTAMP + rng.randrange(10, 30) * DAY,
            "endTimestamp": str(START_TIMESTAMP + rng.randrange(30, 50) * DAY),
            "amount": rng.choice([10**44 + index, str(index)]),
            "params": rng.choice(
                [None, {}, {"symbolRewardToken": "tök ", "decimalsRewardToken": 18}]
            ),
            "dailyRewardsBreakdown": rng.choice(
                [None, [], [reward], [reward, {"value": 9}]]
            ),
        }

    body = json.dumps(
        [make_campaign_item() for _ in range(rng.randrange(4))],
        indent=rng.choice([None, 1]),
    )
    malformed_bodies = [
        None,
        "",
        "busy",
        '{"error": 429}',
        body[:-1],
        body + " x",
        '[1, {"id": "98"}]',
        '[null, {"id": "99"}]',
    ]
    return {
        "response_id": index,
        "opportunity_id": rng.choice(["1", "10", "3", "77"]),
        "fetched_at": datetime(2025, 1, 1 + rng.randrange(5), tzinfo=UTC),
        "body": _maybe_replace(rng, body, *malformed_bodies, chance=0.25),
    }


def _make_opportunities() -> list[dict]:
    opportunities = [
        (POOLS[0], "1", 0),
        (POOLS[0], "0", 1),
        (POOLS[1], "2", 0),
        (POOLS[1], "10", 0),
        (POOLS[2], "3", 2),
    ]
    rows = [
        {
            "chain_name": chain,
            "type": "RANGE",
            "explorer_address": pool.upper(),
            "id": opportunity_id,
            "pos": pos,
        }
        for (chain, pool), opportunity_id, pos in opportunities
    ]
    return [*rows, rows[0], {**rows[0], "explorer_address": None, "id": "5"}]


def _make_tracked_pools() -> list[dict]:
    urls = [f"https://rewards.example/{chain}/RANGE/{pool}" for chain, pool in POOLS]
    pool_urls = zip(
        (0, 0, 0, 1, 1, 2, 2, 3),
        (urls[0], urls[0], urls[1], urls[1], "none", urls[2], None, urls[3] + "/"),
    )
    return [
        {
            "chain_name": POOLS[pool_index][0],
            "pool_address": "0x" + POOLS[pool_index][1][2:].upper(),
            "opportunity_url": url,
        }
        for pool_index, url in pool_urls
    ]


def _make_cursors() -> list[dict]:
    cursors = [
        ("fetch", 0, 60),
        ("decode", 0, 40),
        ("fetch", 2, 50),
        ("decode", 3, 500),
        ("audit", 1, 7),
    ]
    return [
        {
            "job_name": job,
            "chain_name": POOLS[pool_index][0],
            "pool_address": POOLS[pool_index][1],
            "last_block": block,
            "updated_at": datetime(2025, 1, 1, tzinfo=UTC),
        }
        for job, pool_index, block in cursors
    ]
