"""Uplift modelling of the effect of rewards on retention, by provider and pool segment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.domain import DAY, POOL_KEY
from poolstay.functions import alias_exprs
from poolstay.functions.dates import day_number
from poolstay.models.features import (
    IS_HELD_OUT,
    PROVIDER_FEATURES,
    fit_classifier,
    with_features,
    with_probability,
)
from poolstay.operators.joins import lookup_join, add_summary_columns
from poolstay.operators.series import series_window
from poolstay.session import checkpoint, run_concurrently

SEGMENT_COLUMNS = ("range_style", "via_router", "pool_kind")

_NARROW_RANGE_STEPS = 32
_YOUNG_POOL_DAYS = 90
_CROWDED_POOL_LPS = 20
_POOL_FEATURES = ("log1p(pool_days)", "log1p(pool_lps)", "pool_churn")
_UPLIFT_BINS = 500


def estimate_campaign_uplift(
    profiles: DataFrame, retention_days: int = 30
) -> DataFrame:
    """Estimate how entering during active rewards changes retention probability, per provider and pool segment.

    Uses a T-learner: one classifier predicts retention at ``retention_days`` days for rewarded entries
    and another for unrewarded entries. ``predicted_uplift`` is the mean difference of their predictions.
    Campaigns are not randomly assigned, and the estimate is adjusted only for the provider's features
    and the pool's features as of the day before entry.

    The other columns validate the estimate on held-out wallets. ``observed_uplift`` is their unadjusted
    difference in retention, reported with sample sizes and a standard error. ``qini``, the same in every
    row, is the gain from targeting rewards with the model over random targeting. If it is within two
    ``qini_std_error`` of zero, there is no evidence that the model can distinguish between segments.

    Only entries at least ``retention_days`` days before their pool's last event are used, because later
    entries are right-censored: their outcome is known only if the provider exited.
    """
    entries = _with_pool_features(checkpoint(profiles)).filter(
        f"first_mint_timestamp + {retention_days * DAY} <= last_seen"
    )
    pool_size_label = f"if(pool_lps < {_CROWDED_POOL_LPS}, 'quiet', 'crowded')"
    derived_columns = alias_exprs(
        stayed=f"int(duration_seconds >= {retention_days * DAY})",
        range_style=f"if(range_steps <= {_NARROW_RANGE_STEPS}, 'narrow', 'wide')",
        pool_kind=f"if(pool_days < {_YOUNG_POOL_DAYS}, 'young', {pool_size_label})",
    )
    features_df = with_features(
        checkpoint(entries.select("*", *derived_columns)),
        (*PROVIDER_FEATURES, *_POOL_FEATURES),
    )
    training_df = features_df.filter(f"NOT {IS_HELD_OUT}")
    treated_model, control_model, propensity_model = run_concurrently(
        profiles.sparkSession,
        lambda: fit_classifier(training_df.filter("rewards_live"), "stayed"),
        lambda: fit_classifier(training_df.filter("NOT rewards_live"), "stayed"),
        lambda: fit_classifier(
            training_df.select("features", *alias_exprs(treated="int(rewards_live)")),
            "treated",
        ),
    )
    scored_df = with_probability(
        with_probability(features_df, treated_model, "if_rewarded"),
        control_model,
        "if_unrewarded",
    )

    def mean_prediction(column: str, model: object) -> str:
        return f"avg({column})" if model is not None else "double(NULL)"

    arm_filters = [
        f"FILTER (WHERE {IS_HELD_OUT} AND {arm})"
        for arm in ("rewards_live", "NOT rewards_live")
    ]
    # Apply add-one smoothing to each arm so that a small sample of identical outcomes does not have zero variance.
    variances = (
        f"(sum(stayed) {arm} + 1) * (sum(1 - stayed) {arm} + 1D) / pow(count(*) {arm} + 2, 3)"
        for arm in arm_filters
    )
    treated_mean = mean_prediction("if_rewarded", treated_model)
    control_mean = mean_prediction("if_unrewarded", control_model)
    segment_stats = scored_df.groupBy(*SEGMENT_COLUMNS).agg(
        *alias_exprs(
            n_lps="count(*)",
            n_rewarded="count_if(rewards_live)",
            stay_if_rewarded=treated_mean,
            stay_if_unrewarded=control_mean,
            predicted_uplift=f"{treated_mean} - {control_mean}",
            n_held_out_rewarded=f"count(*) {arm_filters[0]}",
            n_held_out_unrewarded=f"count(*) {arm_filters[1]}",
            observed_uplift=" - ".join(f"avg(stayed) {arm}" for arm in arm_filters),
            observed_std_error=f"sqrt({' + '.join(variances)})",
        )
    )
    return add_summary_columns(
        segment_stats,
        _compute_qini(
            with_probability(
                scored_df.filter(IS_HELD_OUT), propensity_model, "chance_rewarded"
            )
        ),
    )


def _with_pool_features(profiles: DataFrame) -> DataFrame:
    """Add the pool's age at entry, its LP count and churn rate as of the previous day, and its last event time."""
    lp_events = profiles.selectExpr(
        *POOL_KEY,
        "stack(2, first_mint_timestamp, 1, 0, exit_timestamp, 0, status) AS (at, entries, exits)",
    ).filter("at IS NOT NULL")
    daily_counts = lp_events.groupBy(*POOL_KEY, *alias_exprs(day=day_number("at")))
    daily_counts = daily_counts.agg(
        *alias_exprs(entries="sum(entries)", exits="sum(exits)", latest="max(at)")
    )
    running_window = series_window(POOL_KEY, "day")
    prior_entries, prior_exits = (
        f"(sum({column}) {running_window} - {column})"
        for column in ("entries", "exits")
    )
    feature_columns = alias_exprs(
        pool_days=f"day - min(day) {running_window}",
        pool_lps=f"greatest({prior_entries} - {prior_exits}, 0)",
        pool_churn=f"({prior_exits} + 1) / ({prior_entries} + 2)",
        last_seen=f"max(latest) OVER (PARTITION BY {', '.join(POOL_KEY)})",
    )
    profiles_with_day = profiles.select(
        "*", *alias_exprs(day=day_number("first_mint_timestamp"))
    )
    return lookup_join(
        profiles_with_day,
        daily_counts.select(*POOL_KEY, "day", *feature_columns),
        [*POOL_KEY, "day"],
    )


def _compute_qini(holdout_df: DataFrame) -> DataFrame:
    """Compute the covariance of each provider's doubly robust effect estimate with their predicted uplift rank.

    This is the Qini coefficient as estimated from observational data by Yadlowsky et al.
    ("Evaluating treatment prioritization rules via rank-weighted average treatment effects", 2021).
    """
    propensity = "least(greatest(chance_rewarded, 0.02), 0.98)"
    weighted_residual = f"if(rewards_live, (stayed - if_rewarded) / {propensity}, (if_unrewarded - stayed) / (1 - {propensity}))"
    effects = holdout_df.select(
        *alias_exprs(
            uplift="if_rewarded - if_unrewarded", effect=f"uplift + {weighted_residual}"
        )
    )
    bins = effects.groupBy(*alias_exprs(bin=f"round(uplift * {_UPLIFT_BINS})"))
    ranked_bins = bins.agg(
        *alias_exprs(n="count(*)", mean="avg(effect)", variance="var_pop(effect)")
    ).select(
        "n",
        "variance",
        *alias_exprs(
            rank="(sum(n) OVER (ORDER BY bin) - n / 2) / sum(n) OVER () - 0.5",
            excess="mean - sum(n * mean) OVER () / sum(n) OVER ()",
        ),
    )
    root_sum_squares = "sqrt(sum(n * rank * rank * (variance + excess * excess)))"
    return ranked_bins.agg(
        *alias_exprs(
            qini="sum(n * rank * excess) / sum(n)",
            qini_std_error=f"{root_sum_squares} / sum(n)",
        )
    )
