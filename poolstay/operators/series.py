"""Regular time series, such as one row per pool and day. Their length is bounded by the date range, so plain windows are safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    index_col: str,
    count_cols: Sequence[str] = (),
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Add missing rows so that each group has every integer ``index_col`` value from ``first`` to ``last``.

    The bounds default to the group's minimum and maximum index. In added rows, ``count_cols`` are
    zero and the other columns are forward-filled, or backfilled from the first row for leading gaps.
    """
    window = series_window(keys, index_col)
    with_bounds = series.select(
        "*",
        *alias_exprs(
            _from=f"if(lag({index_col}) {window} IS NULL, {first or index_col}, {index_col})",
            _to=f"coalesce(lead({index_col}) {window} - 1, {last or index_col})",
        ),
    )
    fill_exprs = {
        index_col: "_index",
        **{
            count_col: f"if(_index = {index_col}, {count_col}, 0)"
            for count_col in count_cols
        },
    }
    return with_bounds.select(
        "*", *alias_exprs(_index="explode(sequence(_from, _to))")
    ).selectExpr(
        *(f"{fill_exprs.get(column, column)} AS {column}" for column in series.columns)
    )


def pack_daily_series(
    series: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each group's series into one array of ``(day, value)`` structs, sorted by day descending.

    This sparse form can be joined and shuffled without materialising gaps or repeating the keys.
    """
    return series.groupBy(*keys).agg(
        *alias_exprs(
            **{output_col: f"sort_array(collect_list(struct(day, {value_col})), false)"}
        )
    )


def forward_fill_days(packed_col: str, last_day: str) -> str:
    """Forward-fill a :func:`pack_daily_series` array, so that element n is the entry as of n days before ``last_day``."""
    repeat_count = (
        f"coalesce(get({packed_col}, place - 1).day - 1, {last_day}) - entry.day + 1"
    )
    return f"coalesce(flatten(transform({packed_col}, (entry, place) -> array_repeat(entry, {repeat_count}))), array())"


def series_window(keys: Sequence[str], index_col: str) -> str:
    """Return an ``OVER`` clause partitioned by ``keys`` and ordered by ``index_col``."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {index_col})"
