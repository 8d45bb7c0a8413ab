"""Joining and merging closed intervals of Unix seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from poolstay.domain import DAY, MAX_TIMESTAMP
from poolstay.functions import alias_exprs
from poolstay.operators.joins import lookup_join
from poolstay.operators.scans import WindowFrame, Scan, max_of

# Names of an interval's start and end columns. Both bounds are inclusive.
Span = tuple[str, str]

BIN_SECONDS = 32 * DAY


def point_in_interval_join(
    df: DataFrame,
    time_col: str,
    periods: DataFrame,
    period_cols: Span,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join each row to the periods that have the same keys and contain its ``time_col`` timestamp.

    The join key includes a 32-day time bin, so each row is compared only with nearby periods.
    """
    binned_df = df.select("*", *alias_exprs(_stretch=_time_bin(time_col)))
    in_period = f"{time_col} >= {period_cols[0]} AND {time_col} <= {period_cols[1]}"
    return lookup_join(
        binned_df,
        _explode_time_bins(periods, *period_cols),
        [*keys, "_stretch"],
        how,
        in_period,
    ).drop("_stretch")


def overlap_join(
    df: DataFrame,
    span_cols: Span,
    periods: DataFrame,
    period_cols: Span,
    keys: Sequence[str],
) -> DataFrame:
    """Join each row to the periods that have the same keys and overlap its ``span_cols`` interval.

    As in :func:`point_in_interval_join`, the join key includes a time bin. To avoid duplicates, a
    pair is kept only in the bin where its overlap begins. Intervals are clipped to the time range
    of their group's periods before binning, so they may be open-ended.
    """
    bounds = periods.groupBy(*keys).agg(
        *alias_exprs(_first=f"min({period_cols[0]})", _last=f"max({period_cols[1]})")
    )
    binned_df = _explode_time_bins(
        lookup_join(df, bounds, keys),
        f"greatest({span_cols[0]}, _first)",
        f"least({span_cols[1]}, _last)",
    )
    overlap_start = f"greatest({span_cols[0]}, {period_cols[0]})"
    join_condition = f"{span_cols[0]} <= {period_cols[1]} AND {period_cols[0]} <= {span_cols[1]} AND _stretch = {_time_bin(overlap_start)}"
    joined_df = lookup_join(
        binned_df,
        _explode_time_bins(periods, *period_cols),
        [*keys, "_stretch"],
        where=join_condition,
    )
    return joined_df.drop("_first", "_last", "_stretch")


def label_interval_islands(
    df: DataFrame,
    scan: Scan,
    keys: Sequence[str],
    span_cols: Span,
    label_col: str,
    reach: int = 0,
) -> DataFrame:
    """Group intervals into islands (gaps and islands) and add each island's start time as ``label_col``.

    An interval extends an island if it starts at most ``reach`` seconds after the island's running maximum end time.
    """
    start, end = span_cols
    labelled_df = scan(
        df,
        keys,
        [start],
        {"_covered": max_of(end, WindowFrame.BEFORE)},
        {label_col: max_of(f"if({start} - {reach} <= _covered, NULL, {start})")},
    )
    return labelled_df.drop("_covered")


def _time_bin(time_expr: str) -> str:
    return f"(least(greatest({time_expr}, 0), {MAX_TIMESTAMP}) div {BIN_SECONDS})"


def _explode_time_bins(df: DataFrame, start: str, end: str) -> DataFrame:
    bins_expr = f"explode(sequence({_time_bin(start)}, {_time_bin(end)}))"
    return df.filter(f"{start} <= {end}").select("*", *alias_exprs(_stretch=bins_expr))
