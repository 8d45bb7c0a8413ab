"""Bucketing and scan pruning for large tables, so that a batch reads only the data it can affect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from poolstay.domain import DAY
from poolstay.functions import alias_exprs

# These determine the storage layout, so they must not change for an existing warehouse.
BLOCKS_PER_BUCKET = 1 << 23
_SECONDS_PER_BUCKET = 64 * DAY
_RANGE_BUCKETS = 4096
_KEY_BUCKET_BITS = 3
_SLICES_PER_BUCKET = 64


@dataclass(frozen=True)
class PruningBounds:
    """The bucket IDs that a batch affects and the inclusive ranges that cover its position values."""

    buckets: Sequence[int]
    ranges: Sequence[tuple[int, int]]

    def covers(self, column: str) -> str:
        """Build a range predicate on ``column``, using literals so that Parquet scans can skip pages."""
        return (
            " OR ".join(
                f"{column} >= {low}L AND {column} <= {high}L"
                for low, high in self.ranges
            )
            or "false"
        )


@dataclass(frozen=True)
class Bucketing:
    """Range bucketing on the numeric ``position`` expression, with bucket width ``span`` and ID offset ``track``.

    Bucket IDs are taken modulo a constant, so the number of buckets is bounded regardless of the data.
    """

    position: str
    span: int
    track: str = "0"

    @property
    def bucket(self) -> str:
        return f"coalesce(pmod({self.track} + ({self.position}) div {self.span}, {_RANGE_BUCKETS}), -1)"

    def reach(self, batch: DataFrame, upper_bound: str | None = None) -> PruningBounds:
        """Compute a batch's pruning bounds. If given, ``upper_bound`` extends each row's range within its bucket.

        Ranges are computed per bucket slice, so a single late-arriving row adds only a narrow range.
        """
        slice_width = self.span // _SLICES_PER_BUCKET
        slice_keys = alias_exprs(
            bucket=self.bucket,
            slice=f"pmod(({self.position}) div {slice_width}, {_SLICES_PER_BUCKET})",
        )
        slice_bounds = batch.groupBy(*slice_keys).agg(
            *alias_exprs(
                low=f"min({self.position})", high=f"max({upper_bound or self.position})"
            )
        )
        rows, ranges = slice_bounds.dropna().collect(), []
        for low, high in sorted((row.low, row.high) for row in rows):
            if ranges and low <= ranges[-1][1] + slice_width:
                low = ranges[-1][0]
                high = max(high, ranges.pop()[1])
            ranges.append((low, high))
        return PruningBounds(sorted({row.bucket for row in rows}), ranges)


def bucket_by_block(height_expr: str = "block_height") -> Bucketing:
    """Bucket rows by chain and block range."""
    return Bucketing(height_expr, BLOCKS_PER_BUCKET, track="crc32(chain_name)")


def bucket_by_time(seconds_expr: str) -> Bucketing:
    """Bucket rows by chain and time range."""
    return Bucketing(seconds_expr, _SECONDS_PER_BUCKET, track="crc32(chain_name)")


def bucket_by_key(*key_columns: str) -> Bucketing:
    """Bucket rows by the hash of the key columns."""
    return Bucketing(
        f"shiftrightunsigned(xxhash64({', '.join(key_columns)}), 32)",
        1 << 32 - _KEY_BUCKET_BITS,
    )
