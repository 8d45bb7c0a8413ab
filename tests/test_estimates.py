"""Tests that approximate and bootstrapped results are within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from poolstay.domain import CAMPAIGN_COHORTS, DAY, PRE_CAMPAIGN
from poolstay.plans import survival, wallets
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request, samples, awkward):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def test_approx_distinct_wallets_within_error_bound(spark, folder):
    events = (
        run_reference_sql("stage_lp_events", folder)
        .to_pandas()
        .dropna(subset=["owner", "block_timestamp"])
    )
    events["month"] = (
        pd.to_datetime(events.block_timestamp, unit="s")
        .dt.to_period("M")
        .dt.start_time.dt.date
    )
    events_by_group = {(None, None): events}
    events_by_group.update(
        {(chain, None): rows for chain, rows in events.groupby("chain_name")}
    )
    events_by_group.update(
        {(None, month): rows for month, rows in events.groupby("month")}
    )
    events_by_group.update(iter(events.groupby(["chain_name", "month"])))

    estimates = wallets.approx_distinct_wallets(spark, folder).collect()
    assert len(estimates) == len(events_by_group)
    for chain, month, n_events, n_wallets in estimates:
        rows = events_by_group[chain, month]
        assert n_events == len(rows)
        assert n_wallets == pytest.approx(rows.owner.nunique(), rel=0.03)


def test_approx_hold_quantiles_within_rank_error(spark, folder):
    exited_groups = (
        run_reference_sql("subjects", folder)
        .to_pandas()
        .query("status == 1")
        .groupby(["chain_name", "lp_cohort"])
    )
    estimates = survival.approx_hold_quantiles(spark, folder).collect()
    assert len(estimates) == 6 * exited_groups.ngroups
    for chain, cohort, pct, n_exited, hold_seconds in estimates:
        durations = exited_groups.get_group((chain, cohort)).duration_seconds
        rank = len(durations) * pct / 100
        rank_error = 0.001 * len(durations) + 1
        assert n_exited == len(durations) and hold_seconds in set(durations)
        assert (durations < hold_seconds).sum() <= rank + rank_error and (
            durations <= hold_seconds
        ).sum() >= rank - rank_error


def test_downsampled_km_curve_within_error_bound(spark, folder):
    approx_curve = (
        survival.approx_km_curve(spark, folder)
        .toPandas()
        .sort_values("duration_seconds")
    )
    exact_curve = (
        run_reference_sql("km_by_cohort", folder)
        .to_pandas()
        .sort_values("duration_seconds")
    )
    joined = pd.merge_asof(
        exact_curve, approx_curve, on="duration_seconds", by=["lp_cohort", "n_lps"]
    )
    assert ((joined.survival_x - joined.survival_y).abs() <= 0.004).all()
    assert approx_curve.groupby("lp_cohort").size().max() <= 251
    assert approx_curve.groupby("lp_cohort").survival.is_monotonic_decreasing.all()


def test_bootstrap_std_error_matches_clustered_std_error(spark, folder):
    lps = run_reference_sql("lp_positions", folder).to_pandas()
    lps["kept"] = ((lps.status == 0) | (lps.duration_seconds >= 30 * DAY)).astype(float)
    retained_by_cohort = lps.groupby("lp_cohort").kept
    sign = np.where(lps.lp_cohort == PRE_CAMPAIGN, -1, 1)
    lps["residual"] = (
        sign
        * (lps.kept - retained_by_cohort.transform("mean"))
        / retained_by_cohort.transform("size")
    )

    result = survival.bootstrap_retention_gap(spark, folder)
    gaps = {row.lp_cohort: row for row in result.collect()}
    for cohort in CAMPAIGN_COHORTS:
        cohort_pair = [cohort, PRE_CAMPAIGN]
        owner_residuals = (
            lps[lps.lp_cohort.isin(cohort_pair)].groupby("owner").residual.sum()
        )
        assert gaps[cohort][1:5] == pytest.approx(
            (
                *retained_by_cohort.size()[cohort_pair],
                *retained_by_cohort.mean()[cohort_pair],
            )
        )
        assert gaps[cohort].gap_std_error == pytest.approx(
            np.linalg.norm(owner_residuals), rel=0.2
        )
    assert_same_rows(survival.bootstrap_retention_gap(spark, folder), result)
