"""Predict at entry time which liquidity providers will exit early."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from poolstay.domain import DAY, LP_KEY
from poolstay.functions import alias_exprs
from poolstay.models.features import (
    IS_HELD_OUT,
    PROVIDER_FEATURES,
    fit_classifier,
    with_features,
    with_probability,
)
from poolstay.session import checkpoint

_FEATURES = (*PROVIDER_FEATURES, "rewards_live", "log1p(reward_days_left)")


def train_early_exit_model(
    profiles: DataFrame, model_path: str, days: int = 30
) -> DataFrame:
    """Fit on the training wallets, save the model to a new path, and score the held-out wallets with the reloaded model.

    ``profiles`` comes from :func:`poolstay.models.features.build_entry_profiles`. Active providers who
    entered less than ``days`` days ago have no label yet (right-censored) and are excluded.
    """
    label_sql = (
        f"CASE WHEN duration_seconds >= {days * DAY} THEN 0 WHEN status = 1 THEN 1 END"
    )
    examples = checkpoint(
        profiles.select("*", *alias_exprs(left_early=label_sql)).filter(
            "left_early IS NOT NULL"
        )
    )
    model = fit_classifier(
        with_features(examples.filter(f"NOT {IS_HELD_OUT}"), _FEATURES), "left_early"
    )
    if model is not None:
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)
    return score_entries(examples.filter(IS_HELD_OUT), model).select(
        *LP_KEY, "left_early", "exit_probability"
    )


def score_entries(
    profiles: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``exit_probability`` to entry profiles, including unlabelled ones such as those of new providers."""
    return with_probability(
        with_features(profiles, _FEATURES), model, "exit_probability"
    ).drop("features")
