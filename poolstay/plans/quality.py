"""Queries that run data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.domain import POOL_KEY
from poolstay.events import SIGNATURES
from poolstay.functions import sql_literal, alias_exprs
from poolstay.jobs import marts
from poolstay.jobs.history import EVENT_TABLES
from poolstay.operators import quality
from poolstay.operators.joins import union_by_name
from poolstay.operators.logs import normalise_nulls
from poolstay.plans.inputs import Inputs, create_scratch_warehouse


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 28 declared checks on the staging views and marts, and report their failures."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    return marts.run_checks(warehouse, inputs.models()).report


def quality_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every row or value that fails one of the 28 declared checks."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    return marts.store_failures(warehouse, inputs.models())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged events that fail not-null checks, so that they can be traced and repaired."""
    inputs = Inputs(spark, folder)
    output_columns = (
        "column_name",
        *POOL_KEY,
        "block_number",
        "transaction_hash",
        "transaction_index",
        "log_index",
    )
    return union_by_name(
        quality.find_null_rows(df, quality.MODEL_CHECKS[model].not_null).select(
            *alias_exprs(model=sql_literal(model)), *output_columns
        )
        for model, df in (
            ("stage_lp_events", inputs.events()),
            ("stage_swaps", inputs.swaps()),
        )
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate events in each decoded table."""
    inputs = Inputs(spark, folder)
    return union_by_name(
        quality.find_duplicate_events(inputs.read(table)).select(
            *alias_exprs(source_table=sql_literal(table)), "*"
        )
        for table in EVENT_TABLES
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the signatures in the exported logs that match no known pool event, with their row counts."""
    return quality.unaccepted_values(
        normalise_nulls(Inputs(spark, folder).logs()),
        "topic0",
        list(SIGNATURES.values()),
    )


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report fetch and decode lag behind the chain head for each tracked pool."""
    inputs = Inputs(spark, folder)
    return quality.source_freshness(
        inputs.read("tracked_pools"),
        inputs.read("chain_heads"),
        inputs.read("block_cursors"),
        inputs.logs(),
        inputs.blocks(),
        map(inputs.read, EVENT_TABLES),
    )
