"""Decode tagged logs into full-precision event rows and reject logs that cannot be decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import LOG_KEY, POOL_KEY
from poolstay.events import STORED_EVENTS, EventLayout
from poolstay.functions import sql_literal, alias_exprs, words
from poolstay.functions.parsing import parse_long
from poolstay.operators.cursors import Pool, filter_by_pool
from poolstay.operators.logs import EVENT_NAME, deduplicate_by_block, with_block_time

NO_BLOCK_TIME = "no_block_time"
BAD_TOPIC = "bad_topic"
BAD_DATA = "bad_data"

_LOG_METADATA_COLUMNS = (
    *POOL_KEY,
    "block_height",
    "transaction_hash",
    "transaction_index",
    "log_index",
)


def decode_events(
    logs: DataFrame,
    blocks: DataFrame,
    layout: EventLayout,
    pool: Pool | None = None,
    heights: range | None = None,
) -> DataFrame:
    """Decode the distinct, well-formed logs of one event type that have a block timestamp into string columns.

    Decoding runs first, so the single shuffle that deduplicates and joins timestamps moves short numbers
    instead of padded hex. Spark cannot push downstream filters below the decoding of wide integers, so
    pass ``pool`` and the block ``heights`` here to filter early.
    """
    logs = filter_by_pool(logs, pool)
    if heights is not None:
        logs = logs.filter(
            f"block_height >= {heights.start} AND block_height < {heights.stop}"
        )
    if pool is not None:
        blocks = blocks.filter(f"chain_name = {sql_literal(pool.chain_name)}")
    valid_logs = logs.filter(
        f"topic0 = '{layout.signature}' AND {_has_topics(layout)} AND {_has_payload(layout)}"
    )
    decoded_df = deduplicate_by_block(
        _decode_fields(valid_logs, layout, *_LOG_METADATA_COLUMNS)
    )
    return _to_event_rows(with_block_time(decoded_df, blocks), layout)


def validate_logs(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``block_timestamp``, ``event_name`` and a rejection ``reason``, which is null for valid logs.

    A truncated payload would decode to a plausible but incorrect number, so it is rejected instead.
    """
    validation_cases = " ".join(f"""WHEN topic0 = '{layout.signature}' THEN
            CASE
                WHEN NOT {_has_topics(layout)} THEN '{BAD_TOPIC}'
                WHEN NOT {_has_payload(layout)} THEN '{BAD_DATA}'
            END""" for layout in STORED_EVENTS)
    reason = f"CASE WHEN block_timestamp IS NULL THEN '{NO_BLOCK_TIME}' {validation_cases} END"
    return with_block_time(logs, blocks, "left").select(
        "*", *alias_exprs(event_name=EVENT_NAME, reason=reason)
    )


def decode_valid_logs(validated_logs: DataFrame, layout: EventLayout) -> DataFrame:
    """Decode the logs of one stored event type that passed :func:`validate_logs`."""
    valid_logs = validated_logs.filter(
        f"reason IS NULL AND event_name = '{layout.name}'"
    )
    return _to_event_rows(
        _decode_fields(valid_logs, layout, *_LOG_METADATA_COLUMNS, "block_timestamp"),
        layout,
    )


def get_rejected_logs(validated_logs: DataFrame) -> DataFrame:
    """Return the logs that failed :func:`validate_logs`, with their original columns and rejection reason."""
    return validated_logs.filter("reason IS NOT NULL").drop(
        "block_timestamp", "event_name"
    )


def decode_words(logs: DataFrame) -> DataFrame:
    """Decode each payload word of each distinct log as an unsigned integer, a signed integer and an address.

    Useful for exploring events with an unknown layout. Non-hex words decode to null; a truncated
    last word is decoded but flagged as incomplete.
    """
    payloads = logs.filter("startswith(data, '0x')").select(*LOG_KEY, "data").distinct()
    words_df = payloads.selectExpr(
        "chain_name",
        "transaction_hash",
        f"{parse_long('log_index')} AS log_index",
        "data",
    ).selectExpr(
        *LOG_KEY, f"posexplode({words.split_words('data')}) AS (word_index, word)"
    )
    return words_df.select("*", *alias_exprs(is_hex=words.is_hex("word"))).select(
        *LOG_KEY,
        "word_index",
        *alias_exprs(
            is_complete=f"length(word) = {words.WORD_LENGTH}",
            unsigned_value=f"if(is_hex, {words.unsigned('word')}, NULL)",
            signed_value=f"if(is_hex, {words.signed('word')}, NULL)",
            address_value=f"if(is_hex AND word != '', {words.address('word')}, NULL)",
        ),
    )


def _has_topics(layout: EventLayout) -> str:
    return f"({' AND '.join(map(words.is_topic, layout.topics)) or 'true'})"


def _has_payload(layout: EventLayout) -> str:
    return words.has_words("data", layout.payload_words)


def _decode_fields(
    logs: DataFrame, layout: EventLayout, *passthrough_cols: str
) -> DataFrame:
    fields = layout.fields.items()
    words_df = logs.select(
        *passthrough_cols,
        *alias_exprs(
            **{name: words.word_at(field.source, field.word) for name, field in fields}
        ),
    )
    return words_df.select(
        *passthrough_cols,
        *alias_exprs(**{name: field.read(name) for name, field in fields}),
    )


def _to_event_rows(decoded_df: DataFrame, layout: EventLayout) -> DataFrame:
    string_casts = {
        "block_number": "string(block_height)",
        "timestamp": "string(block_timestamp)",
    }
    return decoded_df.selectExpr(
        *(
            f"{string_casts.get(column, column)} AS `{column}`"
            for column in layout.columns
        )
    )
