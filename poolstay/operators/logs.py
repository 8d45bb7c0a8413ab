"""Normalise, timestamp, order and classify exported logs and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import BLOCK_KEY, CHAIN_ORDER, POOL_KEY
from poolstay.events import SIGNATURES
from poolstay.functions import alias_exprs
from poolstay.functions.parsing import parse_long, none_to_null
from poolstay.operators.scans import Scan, apply_per_group, sum_of
from poolstay.sources.schemas import LOG_COLUMNS

PAYLOAD_COLUMNS = ("topic0", "topic1", "topic2", "topic3", "data")

EVENT_NAME = "CASE topic0 {} END".format(
    " ".join(
        f"WHEN '{signature}' THEN '{name}'" for name, signature in SIGNATURES.items()
    )
)


def add_log_keys(exported_logs: DataFrame) -> DataFrame:
    """Add each log's ``pool_address`` and numeric ``block_height``. The other operators expect both."""
    return exported_logs.select(
        "*",
        *alias_exprs(
            pool_address="lower(address)", block_height=parse_long("block_number")
        ),
    )


def normalise_nulls(logs: DataFrame) -> DataFrame:
    """Replace placeholder strings for missing topics and data with nulls. Expects :func:`add_log_keys` output."""
    column_exprs = (
        f"{none_to_null(column)} AS {column}" if column in PAYLOAD_COLUMNS else column
        for column in LOG_COLUMNS
    )
    return logs.selectExpr(*column_exprs, "pool_address", "block_height")


def normalise_logs(logs: DataFrame) -> DataFrame:
    """Normalise nulls and deduplicate keyed logs for the raw layer, keeping the exported columns as strings."""
    return deduplicate_by_block(normalise_nulls(logs))


def deduplicate_by_block(logs: DataFrame) -> DataFrame:
    """Deduplicate rows, partitioning by block so a later join to blocks reuses the shuffle. Block size bounds the skew."""
    return logs.repartition(*BLOCK_KEY).distinct()


def add_block_height(exported_blocks: DataFrame) -> DataFrame:
    """Add each block row's numeric ``block_height``, which the other operators expect."""
    return exported_blocks.select("*", *alias_exprs(block_height=parse_long("number")))


def get_block_times(blocks: DataFrame) -> DataFrame:
    """Return one row per chain and block with its earliest parseable timestamp, or null if it has none."""
    block_times = blocks.groupBy(*BLOCK_KEY).agg(
        *alias_exprs(block_timestamp=f"min({parse_long('`timestamp`')})")
    )
    return block_times.filter("block_height IS NOT NULL")


def get_referenced_blocks(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the blocks referenced by ``logs`` in raw-layer format: deduplicated, with decimal string values."""
    referenced_blocks = get_block_times(
        blocks.join(logs.select(*BLOCK_KEY).distinct(), list(BLOCK_KEY), "left_semi")
    )
    return referenced_blocks.selectExpr(
        "string(block_height) AS number",
        "string(block_timestamp) AS `timestamp`",
        *BLOCK_KEY,
    )


def with_block_time(
    logs: DataFrame, blocks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``block_timestamp``. Duplicate blocks cause no fan-out; ``how="left"`` keeps logs without a timestamp."""
    joined_df = logs.join(
        get_block_times(blocks).filter("block_timestamp IS NOT NULL"),
        list(BLOCK_KEY),
        how,
    )
    return joined_df.select(*logs.columns, *joined_df.columns[len(logs.columns) :])


def select_log_locations(logs: DataFrame) -> DataFrame:
    """Select the columns that locate each log on chain, parsing the indexes as numbers."""
    index_cols = alias_exprs(
        transaction_index=parse_long("transaction_index"),
        log_index=parse_long("log_index"),
    )
    return logs.select(*POOL_KEY, "block_height", "transaction_hash", *index_cols)


def attach_block_time(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the location and timestamp of every distinct log whose block has a timestamp."""
    return with_block_time(
        deduplicate_by_block(select_log_locations(logs)), blocks
    ).withColumnRenamed("block_height", "block_number")


def add_log_sequence(logs: DataFrame) -> DataFrame:
    """Number each pool's distinct logs from 1 in on-chain execution order."""
    order_by = [*CHAIN_ORDER, "transaction_hash"]

    def add_row_number(locations: DataFrame, scan: Scan) -> DataFrame:
        return scan(locations.distinct(), POOL_KEY, order_by, {"log_seq": sum_of("1")})

    locations = select_log_locations(logs).withColumnRenamed(
        "block_height", "block_number"
    )
    return apply_per_group(locations, POOL_KEY, add_row_number).select(
        *POOL_KEY, "log_seq", *order_by
    )


def classify_events(logs: DataFrame) -> DataFrame:
    """Count each pool's distinct logs by event signature. Unknown signatures have a null ``event_name``."""
    distinct_logs = logs.select(
        *POOL_KEY,
        "transaction_hash",
        "log_index",
        *alias_exprs(topic0=none_to_null("topic0")),
    ).distinct()
    return distinct_logs.groupBy(*POOL_KEY, "topic0").agg(
        *alias_exprs(event_name=EVENT_NAME, n_logs="count(*)")
    )
