"""Skew-aware running aggregates (prefix scans) over ordered groups of any size.

A window function sorts each group in a single task, which fails when one pool, wallet or cohort holds
a third of the data. :func:`apply_per_group` therefore counts rows first and picks a strategy per group:

* Non-skewed groups are shuffled once and use plain window functions (:func:`scan_whole`).
* Skewed groups are range-partitioned into ordered slices. Each slice is scanned independently,
  starting from an offset that aggregates all preceding slices (:func:`scan_sliced`).

Both scans take the same arguments and return the same rows, so operators need only one implementation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    expr,
    spark_partition_id,
)

from poolstay.functions import alias_exprs, wide
from poolstay.session import checkpoint

# Session config key: groups with at most this many rows are small enough for a single task.
MAX_GROUP_ROWS = "spark.poolstay.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000
_HASH_BUCKETS_PER_PARTITION = 128
_MAX_HASH_BUCKETS = 65_536


class WindowFrame(Enum):
    """The window frame over which an aggregate is computed."""

    THROUGH = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    WHOLE = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate of ``value`` that ignores nulls and can merge its own partial results."""

    fold: Callable[[str, str], str]
    value: str
    frame: WindowFrame


def sum_of(value: str, frame: WindowFrame = WindowFrame.THROUGH) -> WindowAggregate:
    return WindowAggregate("sum({}) {}".format, value, frame)


def wide_sum_of(
    limbs: str, frame: WindowFrame = WindowFrame.THROUGH
) -> WindowAggregate:
    return WindowAggregate(wide.total, limbs, frame)


def min_of(value: str, frame: WindowFrame = WindowFrame.THROUGH) -> WindowAggregate:
    return WindowAggregate("min({}) {}".format, value, frame)


def max_of(value: str, frame: WindowFrame = WindowFrame.THROUGH) -> WindowAggregate:
    return WindowAggregate("max({}) {}".format, value, frame)


WindowAggregates = Mapping[str, WindowAggregate]


class Scan(Protocol):
    """A callable that adds one column per named window aggregate.

    ``order`` lists column names, each optionally followed by ``DESC``; nulls sort last. A later
    pass may reference the columns added by an earlier one.
    """

    def __call__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *passes: WindowAggregates,
    ) -> DataFrame: ...


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: WindowAggregates,
) -> DataFrame:
    """Compute running aggregates, choosing the :class:`Scan` implementation for each group by its size."""
    return apply_per_group(rows, keys, lambda df, scan: scan(df, keys, order, *passes))


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to skewed and non-skewed groups separately, passing it the appropriate scan.

    ``transform`` must not combine rows from different groups. It receives non-skewed groups already
    partitioned by ``keys``, so all its scans and aggregations on those or finer keys share one shuffle.
    ``rows`` is evaluated more than once: checkpoint it if it is expensive to compute.
    """
    is_skewed = _build_skew_predicate(rows, keys)
    if is_skewed is None:
        return transform(rows.repartition(*keys), scan_whole)
    non_skewed = transform(
        rows.filter(f"NOT ({is_skewed})").repartition(*keys), scan_whole
    )
    return non_skewed.unionByName(transform(rows.filter(is_skewed), scan_sliced))


def scan_whole(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: WindowAggregates,
) -> DataFrame:
    """Run a :class:`Scan` that processes each group in a single task. Use only for groups known to be small."""
    # Lead with a hash: Spark sorts faster when the 8-byte prefix of the first sort key distinguishes rows.
    rows = rows.select("*", *alias_exprs(_group=f"xxhash64({', '.join(keys)})"))
    for aggregates in passes:
        rows = _apply_window_aggregates(
            _add_aggregate_inputs(rows, aggregates),
            ["_group", *keys],
            order,
            aggregates,
        )
    return rows.drop("_group")


def scan_sliced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: WindowAggregates,
) -> DataFrame:
    """Run a :class:`Scan` that range-partitions each group across as many tasks as its size requires."""
    num_slices = _get_shuffle_partitions(rows)
    # Include the source partition ID in the range key so that even large runs of identical rows are split.
    rows = (
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(num_slices, *keys, *map(_sort_column, order), "_source")
        .select(
            "*",
            *alias_exprs(
                _slice="spark_partition_id()", _tiebreak="monotonically_increasing_id()"
            ),
        )
        .drop("_source")
    )
    for aggregates in passes:
        # Checkpoint so that both reads below see the same slice assignment, even if tasks are retried.
        rows = checkpoint(_add_aggregate_inputs(rows, aggregates))
        whole_group_cols = [
            name for name, agg in aggregates.items() if agg.frame is WindowFrame.WHOLE
        ]
        with_offsets = rows.drop(*whole_group_cols).unionByName(
            _compute_slice_offsets(rows, keys, aggregates), allowMissingColumns=True
        )
        scanned = _apply_window_aggregates(
            with_offsets.repartitionById(num_slices, "_slice"),
            [*keys, "_slice"],
            ["_opening", *order, "_tiebreak"],
            aggregates,
        )
        rows = scanned.filter("_opening IS NULL").drop("_opening")
    return rows.drop("_slice", "_tiebreak")


def _build_skew_predicate(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching all rows of skewed groups, or None if no group is skewed.

    Rows are counted per hash bucket, so the driver collects at most ``_MAX_HASH_BUCKETS`` counts regardless
    of key cardinality. A small group that shares a bucket with a skewed one just takes the slower path.
    """
    max_group_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    num_buckets = min(
        _HASH_BUCKETS_PER_PARTITION * _get_shuffle_partitions(rows), _MAX_HASH_BUCKETS
    )
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"
    bucket_sizes = dict(rows.groupBy(*alias_exprs(slot=bucket_expr)).count().collect())
    # On large inputs every bucket exceeds the limit, so only buckets well above the mean indicate skew.
    threshold = max(max_group_rows, 2 * sum(bucket_sizes.values()) / num_buckets)
    skewed_buckets = [
        str(bucket_id)
        for bucket_id, size in sorted(bucket_sizes.items())
        if size > threshold
    ]
    return f"{bucket_expr} IN ({', '.join(skewed_buckets)})" if skewed_buckets else None


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_slice_offsets(
    rows: DataFrame, keys: Sequence[str], aggregates: WindowAggregates
) -> DataFrame:
    """Return one row per group and slice, aggregating the preceding slices (or all slices for whole-group frames)."""
    partial_exprs = {name: agg.fold(name, "") for name, agg in aggregates.items()}
    offset_exprs = {
        name: agg.fold(
            name,
            _over_clause(
                keys,
                ["_slice"],
                (
                    WindowFrame.WHOLE
                    if agg.frame is WindowFrame.WHOLE
                    else WindowFrame.BEFORE
                ),
            ),
        )
        for name, agg in aggregates.items()
    }
    per_slice = rows.groupBy(*keys, "_slice").agg(*alias_exprs(**partial_exprs))
    return per_slice.select(
        *keys, "_slice", *alias_exprs(**offset_exprs, _opening="true")
    )


def _add_aggregate_inputs(rows: DataFrame, aggregates: WindowAggregates) -> DataFrame:
    return rows.select(
        "*", *alias_exprs(**{name: agg.value for name, agg in aggregates.items()})
    )


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: WindowAggregates,
) -> DataFrame:
    return rows.withColumns(
        {
            name: expr(agg.fold(name, _over_clause(keys, order, agg.frame)))
            for name, agg in aggregates.items()
        }
    )


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: WindowFrame) -> str:
    ordering = ", ".join(f"{item} NULLS LAST" for item in order)
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering} {frame.value})"


def _sort_column(item: str) -> Column:
    name = item.removesuffix(" DESC")
    return asc_nulls_last(name) if name == item else desc_nulls_last(name)
