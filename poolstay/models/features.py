"""Point-in-time provider features at entry, and the classifier shared by the models."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from poolstay.domain import CHAIN_ORDER, LP_KEY, POOL_KEY
from poolstay.functions import alias_exprs
from poolstay.functions.dates import seconds_to_days
from poolstay.operators.incentives import PERIOD_SPAN
from poolstay.operators.intervals import point_in_interval_join

# Hold out a quarter of the wallets from training. Splitting by wallet keeps all of a wallet's pools in the same split.
IS_HELD_OUT = "right(owner, 1) IN ('0', '1', '2', '3')"

MAX_ITERATIONS = 2_000

# Tick spacings of the standard fee tiers, widest first.
_TICK_SPACINGS = (200, 60, 10)

# The effect of range width saturates at both extremes, so it is modelled as piecewise linear.
PROVIDER_FEATURES = (
    *(
        f"ln(least(greatest(range_steps, {low}), {high}))"
        for low, high in pairwise((1, 8, 32, 128, 1024))
    ),
    "ln(tick_spacing)",
    "log1p(liquidity)",
    "via_router",
    "one_sided",
)


def build_entry_profiles(
    lps: DataFrame, events: DataFrame, periods: DataFrame
) -> DataFrame:
    """Enrich each LP that has an entry time with features of its first Mint and the reward status at entry.

    No events after the entry time are used, so the features are free of data leakage.
    """
    mint_columns = (
        "tick_lower",
        "tick_upper",
        "liquidity_raw",
        "amount0_raw",
        "amount1_raw",
        "sender",
    )
    first_mints = (
        events.filter("event_type = 'Mint' AND block_timestamp IS NOT NULL")
        .groupBy(*LP_KEY)
        .agg(
            *alias_exprs(
                mint=f"min(struct(block_timestamp, {', '.join((*CHAIN_ORDER, *mint_columns))}))"
            )
        )
    )
    tick_spacing_sql = "CASE {} ELSE 1 END".format(
        " ".join(
            f"WHEN mint.tick_lower % {s} = 0 AND mint.tick_upper % {s} = 0 THEN {s}"
            for s in _TICK_SPACINGS
        )
    )
    entries = point_in_interval_join(
        lps.join(first_mints, list(LP_KEY)),
        "first_mint_timestamp",
        periods,
        PERIOD_SPAN,
        POOL_KEY,
        "left",
    )
    return entries.select(
        *lps.columns,
        *alias_exprs(
            tick_spacing=tick_spacing_sql,
            range_steps=f"greatest((double(mint.tick_upper) - mint.tick_lower) / {tick_spacing_sql}, 1)",
            liquidity="greatest(double(mint.liquidity_raw), 0)",
            via_router="NOT mint.sender <=> owner",
            one_sided="mint.amount0_raw <=> '0' OR mint.amount1_raw <=> '0'",
            rewards_live="period_start IS NOT NULL",
            reward_days_left=f"coalesce({seconds_to_days('(period_end - first_mint_timestamp)')}, 0)",
        ),
    )


def with_features(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add the ``features`` vector column that Spark ML expects."""
    features_sql = ", ".join(f"double({expression})" for expression in expressions)
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def fit_classifier(examples: DataFrame, label: str) -> LogisticRegressionModel | None:
    """Fit a lightly regularised logistic regression, or return None if the training set is empty."""
    if examples.isEmpty():
        return None
    model = LogisticRegression(
        labelCol=label, family="binomial", regParam=1e-3, maxIter=MAX_ITERATIONS
    ).fit(examples)
    require_convergence("the classifier", model.summary.totalIterations)
    return model


def require_convergence(name: str, iterations: int) -> None:
    """Raise ``ArithmeticError`` if training reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(f"{name} did not converge in {MAX_ITERATIONS} iterations")


def with_probability(
    df: DataFrame, model: LogisticRegressionModel | None, name: str
) -> DataFrame:
    """Add the predicted probability of label 1, defaulting to 0.5 if there is no model.

    The value is rounded to nine decimal places because further digits depend on task completion order.
    """
    if model is None:
        return df.withColumn(name, lit(0.5))
    return model.transform(df).select(
        *df.columns, F.round(vector_to_array("probability")[1], 9).alias(name)
    )
