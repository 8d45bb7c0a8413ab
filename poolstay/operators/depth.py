"""Distribution of each pool's open liquidity across price ticks and providers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import LP_KEY, POOL_KEY
from poolstay.functions import alias_exprs, wide
from poolstay.operators.joins import lookup_join
from poolstay.operators.scans import (
    WindowFrame,
    Scan,
    max_of,
    apply_per_group,
    sum_of,
    wide_sum_of,
)
from poolstay.operators.series import series_window
from poolstay.session import checkpoint


def tick_liquidity_depth(positions: DataFrame) -> DataFrame:
    """Compute the open position count and exact liquidity between each pair of adjacent ticks in a pool.

    Each position is added to the running totals at its lower tick and subtracted at its upper tick.
    """

    def accumulate_depth(tick_ranges: DataFrame, scan: Scan) -> DataFrame:
        boundaries = tick_ranges.selectExpr(
            *POOL_KEY,
            f"""inline(array(
                struct(tick_lower AS tick_to, 1 AS change, balance AS delta),
                struct(tick_upper AS tick_to, -1 AS change, {wide.negate('balance')} AS delta)))""",
        )
        tick_deltas = boundaries.groupBy(*POOL_KEY, "tick_to").agg(
            *alias_exprs(change="sum(change)", delta=wide.total("delta"))
        )
        running_aggs = {
            "tick_from": max_of("tick_to", WindowFrame.BEFORE),
            "n_positions": sum_of("change", WindowFrame.BEFORE),
            "depth": wide_sum_of("delta", WindowFrame.BEFORE),
        }
        return scan(tick_deltas, POOL_KEY, ["tick_to"], running_aggs)

    depth_df = apply_per_group(
        checkpoint(positions.filter("tick_lower < tick_upper").drop("owner")),
        POOL_KEY,
        accumulate_depth,
    )
    return depth_df.filter("tick_from IS NOT NULL").select(
        *POOL_KEY,
        "tick_from",
        "tick_to",
        "n_positions",
        *alias_exprs(liquidity=wide.to_text("depth")),
    )


def top_lps_per_pool(positions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each pool's largest providers by exact open liquidity, with their share of all providers' liquidity.

    Spark applies the rank limit within each task before the shuffle, so a large pool does not skew one partition.
    """
    balances = (
        positions.filter("owner IS NOT NULL")
        .groupBy(*LP_KEY)
        .agg(*alias_exprs(balance=wide.total("balance")))
    )
    balances = checkpoint(
        balances.select(
            *LP_KEY,
            *alias_exprs(
                exact=wide.normalize("balance"), size=wide.to_double("balance")
            ),
        )
    )
    ranked_df = balances.select(
        "*",
        *alias_exprs(
            lp_rank=f"row_number() {series_window(POOL_KEY, 'exact DESC, owner')}"
        ),
    )
    top_lps = ranked_df.filter(f"lp_rank <= {top_n}").select(
        "*", *alias_exprs(so_far=f"sum(size) {series_window(POOL_KEY, 'lp_rank')}")
    )
    return lookup_join(
        top_lps,
        balances.groupBy(*POOL_KEY).agg(*alias_exprs(pool_size="sum(size)")),
        POOL_KEY,
    ).select(
        *POOL_KEY,
        "lp_rank",
        "owner",
        *alias_exprs(
            liquidity=wide.to_text("exact"),
            liquidity_share="size / pool_size",
            cumulative_share="so_far / pool_size",
        ),
    )
