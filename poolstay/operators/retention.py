"""Retention metrics per pool and cohort, computed from the LP mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from poolstay.domain import (
    CAMPAIGN_COHORTS,
    COHORTS,
    DAY,
    DURING_CAMPAIGN,
    POOL_KEY,
    POST_CAMPAIGN,
    PRE_CAMPAIGN,
)
from poolstay.functions import alias_exprs
from poolstay.functions.statistics import poisson_draw
from poolstay.operators.scans import WindowFrame, Scan, apply_per_group, sum_of

HORIZON_DAYS = (7, 30)
POOL_COHORT = (*POOL_KEY, "lp_cohort")


def is_retained(days: int, duration_col: str = "duration_seconds") -> str:
    """Return a SQL predicate for LPs retained at least ``days`` days. Active LPs count as retained regardless of tenure."""
    return f"coalesce(status = 0 OR {duration_col} >= {days * DAY}, false)"


def campaign_retention(
    lps: DataFrame, horizon_days: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Build the retention mart: :func:`cohort_retention` pivoted to one row per pool."""
    return apply_per_group(
        _select_hold_durations(lps),
        POOL_KEY,
        lambda durations, scan: pivot_cohorts(
            _aggregate_retention(durations, scan, horizon_days), horizon_days
        ),
    )


def cohort_retention(
    lps: DataFrame, horizon_days: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute LP count, retention percentage at each horizon and exact median hold time of exited LPs, per pool and cohort."""
    return apply_per_group(
        _select_hold_durations(lps),
        POOL_COHORT,
        lambda durations, scan: _aggregate_retention(durations, scan, horizon_days),
    )


def pivot_cohorts(
    cohorts: DataFrame, horizon_days: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Pivot :func:`cohort_retention` output into per-cohort columns. Empty cohorts get nulls, not zeros."""

    def pivot_expr(cohort: str, metric: str) -> str:
        return f"max({metric}) FILTER (WHERE lp_cohort = '{cohort}')"

    columns = {
        "n_lps_total": "sum(n_lps)",
        **{f"n_lps_{cohort}": pivot_expr(cohort, "n_lps") for cohort in COHORTS},
    }
    for cohort in (DURING_CAMPAIGN, PRE_CAMPAIGN, POST_CAMPAIGN):
        for metric in (
            *(f"retention_{days}d" for days in horizon_days),
            "median_hold_s",
        ):
            columns[f"{metric}_{cohort.removesuffix('_campaign')}"] = pivot_expr(
                cohort, metric
            )
    return cohorts.groupBy(*POOL_KEY).agg(*alias_exprs(**columns))


def bootstrap_retention_gap(
    lps: DataFrame, days: int = 30, num_resamples: int = 200
) -> DataFrame:
    """Compare each campaign cohort's retention with the baseline and estimate the standard error of the difference.

    Uses a Poisson bootstrap over wallets rather than rows, because a wallet's behaviour is correlated
    across pools. Weights come from a hash of the wallet and resample number, so they are deterministic
    and can be summed map-side without shuffling the exploded rows. Resample 0 is the observed data.
    """
    count_exprs = {}
    for cohort in COHORTS:
        count_exprs[f"n_{cohort}"] = f"count_if(lp_cohort = '{cohort}')"
        count_exprs[f"kept_{cohort}"] = (
            f"count_if(lp_cohort = '{cohort}' AND {is_retained(days)})"
        )
    weighted = (
        lps.groupBy("owner")
        .agg(*alias_exprs(**count_exprs, seed="xxhash64(owner)"))
        .select("*", *alias_exprs(resample=f"explode(sequence(0, {num_resamples}))"))
        .select(
            "*",
            *alias_exprs(
                weight=f"if(resample = 0, 1, {poisson_draw('seed', 'resample')})"
            ),
        )
    )
    samples = weighted.groupBy("resample").agg(
        *alias_exprs(**{name: f"sum(weight * {name})" for name in count_exprs})
    )

    def build_comparison_struct(cohort: str) -> str:
        return f"""named_struct(
            'lp_cohort', '{cohort}', 'n_lps', n_{cohort}, 'n_baseline', n_{PRE_CAMPAIGN},
            'retained_rate', try_divide(kept_{cohort}, n_{cohort}),
            'baseline_rate', try_divide(kept_{PRE_CAMPAIGN}, n_{PRE_CAMPAIGN}))"""

    comparisons = samples.selectExpr(
        "resample",
        f"inline(array({', '.join(map(build_comparison_struct, CAMPAIGN_COHORTS))}))",
    )
    observed_exprs = {
        name: f"max({name}) FILTER (WHERE resample = 0)"
        for name in ("n_lps", "n_baseline", "retained_rate", "baseline_rate")
    }
    std_error = "stddev_samp(retained_rate - baseline_rate) FILTER (WHERE resample > 0)"
    gaps = comparisons.groupBy("lp_cohort").agg(
        *alias_exprs(**observed_exprs, gap_std_error=std_error)
    )
    return gaps.filter("n_lps > 0 AND n_baseline > 0")


def _select_hold_durations(lps: DataFrame) -> DataFrame:
    return lps.select(
        *POOL_COHORT,
        "status",
        *alias_exprs(hold="if(status = 1, duration_seconds, NULL)"),
    )


def _aggregate_retention(
    durations: DataFrame, scan: Scan, horizon_days: Sequence[int]
) -> DataFrame:
    """Aggregate retention metrics per pool and cohort.

    The median is derived from cumulative counts because ``percentile`` would buffer a whole group's values in memory.
    """
    duration_counts = durations.groupBy(*POOL_COHORT, "status", "hold").agg(
        *alias_exprs(n="count(*)")
    )
    cumulative_counts = scan(
        duration_counts,
        POOL_COHORT,
        ["hold"],
        {
            "n_through": sum_of("n"),
            "n_holds": sum_of("if(hold IS NULL, 0, n)", WindowFrame.WHOLE),
        },
    )
    is_median_row = "n_holds BETWEEN 2 * (n_through - n) AND 2 * n_through"
    rate_exprs = {
        f"retention_{days}d": _percentage(
            f"sum(if({is_retained(days, 'hold')}, n, 0))", "sum(n)"
        )
        for days in horizon_days
    }
    return cumulative_counts.groupBy(*POOL_COHORT).agg(
        *alias_exprs(
            n_lps="sum(n)",
            **rate_exprs,
            median_hold_s=f"avg(hold) FILTER (WHERE {is_median_row})",
        )
    )


def _percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals. Integer arithmetic avoids rounding errors on ties."""
    return f"CAST(((20000 * {numerator} + {denominator}) div (2 * {denominator})) * 0.01 AS DECIMAL(5, 2))"
