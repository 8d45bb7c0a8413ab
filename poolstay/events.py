"""Pool event definitions: event signatures and the location of each field in a raw log."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from poolstay.functions.words import address, signed, unsigned

# topic0 of each pool event: the Keccak-256 hash of its Solidity signature.
SIGNATURES = {
    "Mint": "0x7a53080ba414158be7ec69b987b5fb7d07dee101fe85488f0853ae16239d0bde",
    "Burn": "0x0c396cd989a39f4459b5fa1aed6a9a8dcdbc45908acfd67e028cd568da98982c",
    "Swap": "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67",
    "Initialize": "0x98636036cb66a9c19a37435efc1e90142190214e8abeb821bdba3f2990dd4c95",
    "Collect": "0x70935338e69775456a85ddef226c395fb668b63fa0115f5f20610b388e6ca9c0",
    "Flash": "0xbdbdb71d7860376ba52b25a5028beea23581364a40522f6bcfb86bb1f2dca633",
    "IncreaseObservationCardinalityNext": "0xac49e518f90a358f652e4400164f05a5d8f7e35e7747279bc3a93dbf584e125a",
}

# Leading columns common to all decoded event tables.
LOG_METADATA_COLUMNS = (
    "block_number",
    "transaction_hash",
    "transaction_index",
    "log_index",
    "timestamp",
    "chain_name",
    "pool_address",
)


@dataclass(frozen=True)
class Field:
    """An event field, defined by its decoder, its source log column and its word index within that column."""

    read: Callable[[str], str]
    source: str
    word: int = 0


@dataclass(frozen=True)
class EventLayout:
    """Declarative event definition from which validation, decoding and table schemas are derived."""

    name: str
    fields: Mapping[str, Field]

    @property
    def signature(self) -> str:
        return SIGNATURES[self.name]

    @property
    def table(self) -> str:
        return f"lp_{self.name.lower()}_events"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*LOG_METADATA_COLUMNS, *self.fields)

    @property
    def topics(self) -> list[str]:
        """The topic columns required to decode the event."""
        return [
            field.source for field in self.fields.values() if field.source != "data"
        ]

    @property
    def payload_words(self) -> int:
        """The number of ``data`` words required to decode the event."""
        return max(
            (
                field.word + 1
                for field in self.fields.values()
                if field.source == "data"
            ),
            default=0,
        )


_OWNER = Field(address, "topic1")
_TICK_RANGE = {
    "tick_lower": Field(signed, "topic2"),
    "tick_upper": Field(signed, "topic3"),
}

MINT = EventLayout(
    "Mint",
    {
        "sender": Field(address, "data", 0),
        "owner": _OWNER,
        **_TICK_RANGE,
        "amount": Field(unsigned, "data", 1),
        "amount0": Field(unsigned, "data", 2),
        "amount1": Field(unsigned, "data", 3),
    },
)
BURN = EventLayout(
    "Burn",
    {
        "owner": _OWNER,
        **_TICK_RANGE,
        "amount": Field(unsigned, "data", 0),
        "amount0": Field(unsigned, "data", 1),
        "amount1": Field(unsigned, "data", 2),
    },
)
SWAP = EventLayout(
    "Swap",
    {
        "sender": Field(address, "topic1"),
        "recipient": Field(address, "topic2"),
        "amount0": Field(signed, "data", 0),
        "amount1": Field(signed, "data", 1),
        "sqrt_price_x96": Field(unsigned, "data", 2),
        "liquidity": Field(unsigned, "data", 3),
        "tick": Field(signed, "data", 4),
    },
)
INITIALIZE = EventLayout(
    "Initialize",
    {"sqrt_price_x96": Field(unsigned, "data", 0), "tick": Field(signed, "data", 1)},
)
COLLECT = EventLayout(
    "Collect",
    {
        "owner": _OWNER,
        "recipient": Field(address, "data", 0),
        **_TICK_RANGE,
        "amount0": Field(unsigned, "data", 1),
        "amount1": Field(unsigned, "data", 2),
    },
)

# Event types persisted by the decode jobs, and the subset read by the staging layer.
STORED_EVENTS = (MINT, BURN, SWAP, INITIALIZE)
STAGED_EVENTS = (MINT, BURN, SWAP)
