"""Time in range: the share of a position's open time during which the pool price was within its tick range.

Swaps split a pool's timeline into *segments* of constant tick. Let ``inside(t)`` be the seconds before
``t`` during which the tick was within a position's range. The position's in-range time is then the sum
of ``inside`` at its close events minus the sum at its open events.

Joining positions to all segments would be quadratic in a busy pool. Instead, segments are grouped into
*leaves* (256 each by default), and each open or close event scans only its own leaf. Earlier leaves are
covered by a Fenwick tree, which decomposes any prefix of leaves into O(log n) nodes. One running sum
per node, ordered by tick, answers all queries against that node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import CHAIN_ORDER, LP_KEY, POOL_KEY
from poolstay.functions import alias_exprs, sort_key
from poolstay.operators.joins import lookup_join, union_by_name
from poolstay.operators.ledger import get_timed_deltas, toggles
from poolstay.operators.scans import (
    WindowFrame,
    max_of,
    min_of,
    apply_per_group,
    running,
    sum_of,
)
from poolstay.operators.staging import POSITION_KEY
from poolstay.session import checkpoint

_POSITION = (*POOL_KEY, "position_key")


def position_time_in_range(
    events: DataFrame, swaps: DataFrame, leaf_size: int = 256
) -> DataFrame:
    """Compute each position's open and in-range seconds between its pool's first and last swap."""
    timeline = checkpoint(_build_timeline(events, swaps, leaf_size))
    transitions = timeline.filter("change IS NOT NULL")
    valid_transitions = transitions.filter("tick_lower < tick_upper")
    segments = timeline.filter("change IS NULL").select(
        *POOL_KEY,
        "leaf",
        "last_leaf",
        "previous.tick",
        *alias_exprs(starts="previous.event_time", ends="event_time"),
    )
    contributions = [
        events.select(*_POSITION),
        transitions.select(
            *_POSITION,
            *alias_exprs(
                open_seconds="-change * (least(event_time, last_swap) - first_swap)"
            ),
        ),
        _in_range_seconds_within_leaf(valid_transitions, segments),
        _in_range_seconds_before_leaf(valid_transitions, segments),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("open_seconds", "in_range_seconds")
    }
    positions = (
        union_by_name(contributions).groupBy(*_POSITION).agg(*alias_exprs(**sum_exprs))
    )
    return positions.select(
        "*", *alias_exprs(in_range_share="try_divide(in_range_seconds, open_seconds)")
    )


def _build_timeline(events: DataFrame, swaps: DataFrame, leaf_size: int) -> DataFrame:
    """Build each pool's timeline of position opens, closes and swaps (one per second) after its first swap.

    Each row includes the ``previous`` swap and that swap's leaf index.
    """
    ticks = (
        swaps.filter("block_timestamp IS NOT NULL AND tick IS NOT NULL")
        .groupBy(*POOL_KEY, *alias_exprs(event_time="block_timestamp"))
        .agg(*alias_exprs(tick=f"max({sort_key(*CHAIN_ORDER, 'tick')}).tick"))
    )
    transitions = (
        apply_per_group(get_timed_deltas(events), LP_KEY, toggles)
        .select("*", *alias_exprs(position_key=POSITION_KEY))
        .drop("owner")
    )
    aggregates = {
        "previous": max_of(
            "if(tick IS NULL, NULL, struct(event_time, tick))", WindowFrame.BEFORE
        ),
        "swaps_before": sum_of("int(tick IS NOT NULL)", WindowFrame.BEFORE),
        "swaps_in_all": sum_of("int(tick IS NOT NULL)", WindowFrame.WHOLE),
        "first_swap": min_of("if(tick IS NULL, NULL, event_time)"),
        "last_swap": max_of("if(tick IS NULL, NULL, event_time)", WindowFrame.WHOLE),
    }
    scanned = running(
        checkpoint(union_by_name([transitions, ticks])),
        POOL_KEY,
        ["event_time"],
        aggregates,
    )
    leaf_cols = alias_exprs(
        leaf=f"(swaps_before - 1) div {leaf_size}",
        last_leaf=f"(swaps_in_all - 1) div {leaf_size}",
    )
    return (
        scanned.filter("previous IS NOT NULL")
        .select("*", *leaf_cols)
        .drop("tick", "swaps_before", "swaps_in_all")
    )


def _in_range_seconds_within_leaf(
    transitions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the signed in-range seconds from the start of its leaf to each open or close event."""
    leaves = segments.groupBy(*POOL_KEY, "leaf").agg(
        *alias_exprs(segments="collect_list(struct(starts, ends, tick))")
    )
    segment_filter = (
        "s.starts < event_time AND s.tick >= tick_lower AND s.tick < tick_upper"
    )
    seconds_expr = f"aggregate(segments, 0L, (total, s) -> if({segment_filter}, total + least(s.ends, event_time) - s.starts, total))"
    return lookup_join(transitions, leaves, [*POOL_KEY, "leaf"]).select(
        *_POSITION, *alias_exprs(in_range_seconds=f"-change * {seconds_expr}")
    )


def _in_range_seconds_before_leaf(
    transitions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the signed in-range seconds in all leaves preceding each open or close event's leaf.

    This is the time below the upper tick minus the time below the lower tick. Leaves are zero-indexed,
    and Fenwick node ``n`` covers the ``2^level`` leaves before leaf ``n``, where ``level`` is the
    position of the lowest set bit of ``n``.
    """

    def explode_levels(rows: DataFrame) -> DataFrame:
        level_cols = alias_exprs(
            level="explode(sequence(0, length(bin(last_leaf)) - 1))"
        )
        bit_cols = alias_exprs(
            prefix="shiftright(leaf, level)", bit_is_set="getbit(leaf, level) = 1"
        )
        return (
            rows.filter("last_leaf > 0").select("*", *level_cols).select("*", *bit_cols)
        )

    node_segments = (
        explode_levels(segments)
        .filter("NOT bit_is_set AND shiftleft(prefix + 1, level) <= last_leaf")
        .select(
            *POOL_KEY,
            "tick",
            *alias_exprs(node="shiftleft(prefix + 1, level)", seconds="ends - starts"),
        )
    )
    tick_bounds = "stack(2, tick_upper, -change, tick_lower, change) AS (tick, sign)"
    queries = (
        explode_levels(transitions)
        .filter("bit_is_set")
        .selectExpr(*_POSITION, "shiftleft(prefix, level) AS node", tick_bounds)
    )
    # Segment rows have a null sign and sort after queries at the same tick, so "below" excludes that tick.
    prefix_sums = running(
        union_by_name([queries, node_segments]),
        [*POOL_KEY, "node"],
        ["tick", "sign"],
        {"below": sum_of("seconds")},
    )
    return prefix_sums.filter("sign IS NOT NULL AND below > 0").select(
        *_POSITION, *alias_exprs(in_range_seconds="sign * below")
    )
