"""Tests for ML models: holdout accuracy, data leakage, recovery of synthetic effects and reproducibility."""

import numpy as np
import pytest

from poolstay.domain import DAY, LP_KEY
from poolstay.functions import alias_exprs
from poolstay.models import features
from poolstay.models.early_exit import train_early_exit_model
from poolstay.models.features import IS_HELD_OUT, build_entry_profiles
from poolstay.models.segments import compute_segment_centroids, segment_wallets
from poolstay.models.uplift import estimate_campaign_uplift
from poolstay.plans import models
from poolstay.plans.inputs import Inputs
from tests.support import assert_same_rows, run_reference_sql, frame, to_sorted_tuples


def get_holdout_labels(exports_dir):
    lps = run_reference_sql("subjects", exports_dir).to_pandas()
    lps["left_early"] = (lps.duration_seconds < 30 * DAY).astype(int)
    labelled_holdout = lps[
        lps.owner.str[-1].isin(list("0123"))
        & ((lps.status == 1) | (lps.left_early == 0))
    ]
    return labelled_holdout[[*LP_KEY, "left_early"]].itertuples(index=False, name=None)


def test_early_exit_model_auc_and_calibration_on_holdout(spark, samples):
    exports_dir = str(samples / "sf0.1")
    result = models.early_exit_model(spark, exports_dir)
    assert_same_rows(result.drop("exit_probability"), get_holdout_labels(exports_dir))
    scores = result.toPandas()
    is_positive = scores.left_early == 1
    roc_auc = (
        scores.exit_probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()
    assert roc_auc > 0.63
    assert scores.exit_probability.mean() == pytest.approx(is_positive.mean(), abs=0.03)


def test_early_exit_model_scores_malformed_entries(spark, awkward):
    result = models.early_exit_model(spark, awkward)
    scored_df = result.where("exit_probability BETWEEN 0 AND 1").drop(
        "exit_probability"
    )
    assert_same_rows(scored_df, get_holdout_labels(awkward))


def test_early_exit_model_does_not_leak_holdout_labels_or_future_events(
    spark, sample, tmp_path
):
    inputs = Inputs(spark, sample)
    lps, periods = inputs.lps_and_periods()
    lps = lps.where("status = 1")

    def train_and_score(lps, events, name):
        return train_early_exit_model(
            build_entry_profiles(lps, events, periods), str(tmp_path / name)
        ).drop("left_early")

    masked_lps = lps.withColumn(
        "duration_seconds",
        *alias_exprs(stay=f"duration_seconds * int(NOT {IS_HELD_OUT})"),
    )
    events_until_entry = (
        inputs.events()
        .join(lps, list(LP_KEY))
        .where("block_timestamp <= first_mint_timestamp")
    )
    assert_same_rows(
        train_and_score(masked_lps, events_until_entry, "blind"),
        train_and_score(lps, inputs.events(), "full"),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("points", [30, 0])
def test_uplift_recovers_synthetic_treatment_effect(spark, points):
    """Rewards raise wide-range retention by ``points`` percentage points.

    Narrow ranges are more likely to be treated but have no treatment effect, so range width is a confounder.
    """
    assignments = spark.range(60_000).selectExpr(
        "id",
        "pmod(hash(id, 1), 2) = 0 AS wide",
        "pmod(hash(id, 2), 100) < if(wide, 30, 70) AS rewards_live",
    )
    retained_expr = f"pmod(hash(id, 3), 100) < CASE WHEN NOT wide THEN 20 WHEN rewards_live THEN {50 + points} ELSE 50 END"
    profiles = assignments.select(
        "rewards_live",
        *alias_exprs(
            chain_name="'north'",
            pool_address="'0xa1'",
            owner="hex(id)",
            duration_seconds=f"if({retained_expr}, 40, 2) * {DAY}",
            status="0",
            first_mint_timestamp="0L",
            exit_timestamp=f"{40 * DAY}L",
            range_steps="if(wide, 2000D, 4D)",
            tick_spacing="60",
            liquidity="1D",
            via_router="false",
            one_sided="false",
        ),
    )
    uplift_by_style = {
        row.range_style: row for row in estimate_campaign_uplift(profiles).collect()
    }
    for style, effect in (("wide", points / 100), ("narrow", 0.0)):
        assert uplift_by_style[style].predicted_uplift == pytest.approx(
            effect, abs=0.02
        )
        assert uplift_by_style[style].observed_uplift == pytest.approx(effect, abs=0.04)
        assert 0.005 < uplift_by_style[style].observed_std_error < 0.02
    # Half of the LPs have the effect and their mean percentile rank is 0.25 above the median, so Qini = effect / 8.
    assert uplift_by_style["wide"].qini == pytest.approx(
        points / 800, abs=3 * uplift_by_style["wide"].qini_std_error
    )
    assert uplift_by_style["wide"].qini_std_error < 0.003


def test_fit_classifier_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_ITERATIONS", 1)
    train_df = features.with_features(
        spark.range(50).selectExpr("id", "int(id % 7 < id / 9) AS label"), ["id"]
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        features.fit_classifier(train_df, "label")


def test_uplift_includes_all_lps_with_30_days_of_follow_up(spark, awkward):
    lps = run_reference_sql("subjects", awkward).to_pandas()
    observation_end = lps.groupby(
        ["chain_name", "pool_address"]
    ).exit_timestamp.transform("max")
    uplift = models.campaign_uplift_model(spark, awkward).toPandas()
    assert (
        uplift.n_lps.sum()
        == (lps.first_mint_timestamp + 30 * DAY <= observation_end).sum()
    )
    assert uplift.predicted_uplift.between(-1, 1).all()


@pytest.mark.parametrize("exports", ["sample", "awkward"])
def test_wallet_segments_are_compact_and_deterministic(spark, request, exports):
    exports_dir = request.getfixturevalue(exports)
    result = models.wallet_segments(spark, exports_dir)
    lps = run_reference_sql("subjects", exports_dir).to_pandas()
    lps = lps.assign(
        days=lps.duration_seconds / DAY, rewarded=lps.lp_cohort == "during_campaign"
    ).groupby("owner")
    wallet_features = lps[["total_positions", "days", "status", "rewarded"]].mean()
    expected = [
        (owner, size, *means)
        for (owner, *means), size in zip(wallet_features.itertuples(), lps.size())
    ]
    assert_same_rows(result.drop("segment"), expected)

    actual = result.toPandas()
    points = actual.assign(
        n_pools=np.log(actual.n_pools),
        mean_positions=np.log(actual.mean_positions),
        mean_days=np.log1p(actual.mean_days),
    ).drop(columns=["owner", "segment"])
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(actual.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.55 * (points**2).to_numpy().sum()
    segment_sizes = to_sorted_tuples(
        compute_segment_centroids(result).select("segment", "n_wallets")
    )
    assert segment_sizes == sorted(actual.segment.value_counts().items())
    assert_same_rows(models.wallet_segments(spark, exports_dir), result)


def test_identical_wallets_share_one_segment(spark):
    schema = "owner string, total_positions int, duration_seconds bigint, status int, lp_cohort string"
    lps = frame(spark, [(owner, 3, 7, 1, "pre_campaign") for owner in "abc"], schema)
    assert [row.segment for row in segment_wallets(lps).collect()] == [0, 0, 0]
