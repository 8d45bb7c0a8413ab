"""Data quality checks: declarative model tests, duplicate event detection and per-pool source freshness."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from poolstay.domain import COHORTS, POOL_KEY
from poolstay.functions import sql_literal, sql_literal_list, alias_exprs
from poolstay.functions.parsing import parse_long
from poolstay.operators.cursors import (
    DECODE,
    FETCH,
    filter_after_cursor,
    distinct_pools,
    with_cursor,
)
from poolstay.operators.joins import lookup_join, union_by_name

# Unique key of an event in a decoded table. The log index is parsed because it may be decimal or hex.
EVENT_KEY = ("chain_name", "transaction_hash", parse_long("log_index"))

# Names and types of the columns that identify a failing row. Not every model has all of them.
_IDENTIFIER_COLUMN_TYPES = {
    "chain_name": "string",
    "pool_address": "string",
    "owner": "string",
    "campaign_id": "string",
    "block_number": "bigint",
    "transaction_hash": "string",
    "log_index": "bigint",
}


@dataclass(frozen=True)
class Checks:
    """Data quality checks for one model. ``unique`` maps a column to the grouping columns it must be unique within."""

    not_null: Sequence[str] = ()
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)
    accepted_values: Mapping[str, Sequence[str | int]] = field(default_factory=dict)


MODEL_CHECKS = {
    "stage_lp_events": Checks(
        not_null=(
            "transaction_hash",
            "log_index",
            "block_timestamp",
            "event_type",
            "owner",
            "position_key",
            "liquidity_delta",
        ),
        accepted_values={"event_type": ("Mint", "Burn")},
    ),
    "stage_swaps": Checks(not_null=("transaction_hash", "sqrt_price_x96")),
    "stage_campaigns": Checks(
        not_null=(
            "campaign_id",
            "start_timestamp",
            "end_timestamp",
            "campaign_duration_days",
        ),
        unique={"campaign_id": ()},
    ),
    "lp_positions": Checks(
        not_null=(
            "owner",
            "status",
            "total_positions",
            "first_mint_timestamp",
            "exit_timestamp",
            "duration_seconds",
            "lp_cohort",
        ),
        unique={"owner": POOL_KEY},
        accepted_values={"status": (0, 1), "lp_cohort": COHORTS},
    ),
    "campaign_retention": Checks(
        not_null=("pool_address", "n_lps_total"),
        unique={"pool_address": ("chain_name",)},
    ),
}


def find_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column's name in ``column_name``."""
    null_checks = ", ".join(
        f"{sql_literal(column)}, {column} IS NULL" for column in columns
    )
    unpivoted = rows.selectExpr(
        "*", f"stack({len(columns)}, {null_checks}) AS (column_name, _is_null)"
    )
    return unpivoted.filter("_is_null").drop("_is_null")


def repeated_values(
    rows: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicated non-null values of a column, with their row count in ``n_rows``."""
    counts = (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(*within, column)
        .agg(*alias_exprs(n_rows="count(*)"))
    )
    return counts.filter("n_rows > 1")


def unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str | int]
) -> DataFrame:
    """Return the non-null values of a column that are not in ``accepted``, with their row count in ``n_rows``."""
    return (
        rows.filter(f"{column} NOT IN ({sql_literal_list(*accepted)})")
        .groupBy(column)
        .agg(*alias_exprs(n_rows="count(*)"))
    )


def quality_report(
    models: Mapping[str, DataFrame], checks: Mapping[str, Checks] = MODEL_CHECKS
) -> DataFrame:
    """Count the failures of every check on the given models. All checks run, even if some fail."""
    results = union_by_name(
        result
        for model, rows in models.items()
        for result in _count_failures(model, rows, checks[model])
    )
    return results.select("*", *alias_exprs(passed="n_failures = 0"))


def quality_failures(
    models: Mapping[str, DataFrame], checks: Mapping[str, Checks] = MODEL_CHECKS
) -> DataFrame:
    """Return one row per failure counted by :func:`quality_report`, with its identifier columns.

    A failure is either a row with a null, or a ``failing_value`` that occurs in ``n_rows`` rows.
    """

    def format_failures(
        model: str, check: str, failures: DataFrame, **overrides: str
    ) -> DataFrame:
        id_exprs = {
            name: name if name in failures.columns else f"{dtype}(NULL)"
            for name, dtype in _IDENTIFIER_COLUMN_TYPES.items()
        }
        columns = {
            "model": sql_literal(model),
            "check_name": sql_literal(check),
            "column_name": "column_name",
            **id_exprs,
        }
        return failures.select(*alias_exprs(**columns | overrides))

    def find_model_failures(
        model: str, rows: DataFrame, model_checks: Checks
    ) -> Iterator[DataFrame]:
        if model_checks.not_null:
            rows_with_nulls = rows.filter(
                " OR ".join(f"{column} IS NULL" for column in model_checks.not_null)
            )
            failures = find_null_rows(rows_with_nulls, model_checks.not_null)
            yield format_failures(
                model, "not_null", failures, failing_value="string(NULL)", n_rows="1L"
            )
        for check, check_fn in (
            ("unique", repeated_values),
            ("accepted_values", unaccepted_values),
        ):
            for column, check_arg in getattr(model_checks, check).items():
                value_exprs = {
                    "column_name": sql_literal(column),
                    "failing_value": f"string({column})",
                    "n_rows": "n_rows",
                }
                yield format_failures(
                    model, check, check_fn(rows, column, check_arg), **value_exprs
                )

    return union_by_name(
        failures
        for model, rows in models.items()
        for failures in find_model_failures(model, rows, checks[model])
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return the duplicate event keys in a decoded table. ``n_variants`` is 1 for exact duplicates.

    The first shuffle carries only the keys. Full rows are compared only for duplicate keys.
    """
    key = ("chain_name", "transaction_hash", "log_number")
    keyed_events = events.select("*", *alias_exprs(log_number=EVENT_KEY[-1])).dropna(
        subset=key
    )
    duplicate_keys = repeated_values(keyed_events, key[-1], within=key[:-1])
    variants = (
        lookup_join(keyed_events, duplicate_keys, key)
        .distinct()
        .groupBy(*key, "n_rows")
        .agg(*alias_exprs(n_variants="count(*)"))
    )
    return variants.withColumnRenamed("log_number", "log_index")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a decoded table by event key, keeping the first row ordered by all columns for determinism.

    Rows with a null in the key are deduplicated only against identical rows. Spark applies the window
    group limit in each task before the shuffle, so heavily duplicated events do not cause skew.
    """
    columns = ", ".join(f"`{column}`" for column in events.columns)
    has_null_key = " OR ".join(f"{key_expr} IS NULL" for key_expr in EVENT_KEY)
    dedup_key = f"{', '.join(EVENT_KEY)}, if({has_null_key}, struct({columns}), NULL)"
    ordering = ", ".join(f"`{column}` NULLS LAST" for column in events.columns)
    ranked = events.select(
        "*",
        *alias_exprs(
            _copy=f"row_number() OVER (PARTITION BY {dedup_key} ORDER BY {ordering})"
        ),
    )
    return ranked.filter("_copy = 1").drop("_copy")


def source_freshness(
    tracked_pools: DataFrame,
    chain_heads: DataFrame,
    cursors: DataFrame,
    logs: DataFrame,
    blocks: DataFrame,
    decoded_tables: Iterable[DataFrame],
) -> DataFrame:
    """Report each tracked pool's fetch lag, decode backlog and latest decoded event's lag behind the chain head."""
    max_timestamp = f"max({parse_long('`timestamp`')})"
    pending_logs = (
        filter_after_cursor(logs, cursors, DECODE)
        .select(*POOL_KEY, "transaction_hash", "log_index")
        .distinct()
    )
    events = union_by_name(
        table.select(*POOL_KEY, "timestamp") for table in decoded_tables
    )
    pools = (
        distinct_pools(tracked_pools)
        .join(
            pending_logs.groupBy(*POOL_KEY).agg(
                *alias_exprs(n_pending_logs="count(*)")
            ),
            list(POOL_KEY),
            "left",
        )
        .join(
            events.groupBy(*POOL_KEY).agg(
                *alias_exprs(last_event_timestamp=max_timestamp)
            ),
            list(POOL_KEY),
            "left",
        )
    )
    chains = (
        union_by_name([chain_heads, blocks])
        .groupBy("chain_name")
        .agg(*alias_exprs(height="max(height)", chain_time=max_timestamp))
    )
    return lookup_join(
        with_cursor(pools, cursors, FETCH, "fetched"), chains, ["chain_name"], "left"
    ).selectExpr(
        *POOL_KEY,
        "height - least(fetched, height) AS blocks_behind",
        "coalesce(n_pending_logs, 0) AS n_pending_logs",
        "last_event_timestamp",
        "chain_time - last_event_timestamp AS lag_seconds",
    )


def _count_failures(model: str, rows: DataFrame, checks: Checks) -> Iterator[DataFrame]:
    def summarize_check(
        failures: DataFrame, check: str, count_exprs: Mapping[str, str]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"{sql_literal(column)}, {column}" for column in count_exprs
        )
        return failures.agg(*alias_exprs(**count_exprs)).selectExpr(
            f"{sql_literal(model)} AS model",
            f"'{check}' AS check_name",
            f"stack({len(count_exprs)}, {stack_args}) AS (column_name, n_failures)",
        )

    if checks.not_null:
        yield summarize_check(
            rows,
            "not_null",
            {column: f"count_if({column} IS NULL)" for column in checks.not_null},
        )
    for column, within in checks.unique.items():
        yield summarize_check(
            repeated_values(rows, column, within), "unique", {column: "count(*)"}
        )
    for column, accepted in checks.accepted_values.items():
        yield summarize_check(
            unaccepted_values(rows, column, accepted),
            "accepted_values",
            {column: "count(*)"},
        )
