"""Cox proportional-hazards models with one categorical, possibly time-varying, covariate: the subject's state.

With categorical covariates the partial likelihood depends only on how many subjects of each state
are at risk at each exit time. Spark builds these risk sets once, and each Newton step is a single
aggregation over them that returns a few scalars. Ties are handled with Breslow's method.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from poolstay.domain import COHORTS, MAX_TIMESTAMP, POOL_KEY, WEEK
from poolstay.functions import sql_literal, alias_exprs
from poolstay.operators.intervals import overlap_join
from poolstay.operators.scans import WindowFrame, min_of, running, sum_of
from poolstay.session import checkpoint

_MAX_NEWTON_STEPS = 100
_STEP_TOLERANCE = 1e-9
_MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class _Likelihood:
    """The log partial likelihood at a point, with its gradient and observed information."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def cox_cohort_hazards(lps: DataFrame) -> DataFrame:
    """Estimate each campaign cohort's exit hazard ratio against pre-campaign providers, stratified by pool."""
    subjects = lps.filter("duration_seconds IS NOT NULL")
    risk_deltas = subjects.select(
        *POOL_KEY,
        *alias_exprs(
            duration="duration_seconds", state="lp_cohort", joining="1", exits="status"
        ),
    )
    cohort_sizes = risk_deltas.groupBy("state").agg(*alias_exprs(n_lps="count(*)"))
    estimates_df = fit_cox(risk_deltas, COHORTS, strata=POOL_KEY).join(
        cohort_sizes, "state", "left"
    )
    return estimates_df.fillna({"n_lps": 0}).selectExpr(
        "state AS lp_cohort", "n_lps", "n_exits", "hazard_ratio", "std_error"
    )


def cox_live_rewards(
    lps: DataFrame, reward_periods: DataFrame, post_reward_seconds: int = WEEK
) -> DataFrame:
    """Estimate the exit hazard ratios while a pool's rewards are live and shortly after they end.

    Every provider is counted in the baseline state for their whole lifetime, then reassigned to a
    reward state for each interval that overlaps a reward phase.
    """
    subjects = lps.filter("duration_seconds IS NOT NULL")
    lifetime_cols = ("first_mint_timestamp", "exit_timestamp")
    overlaps = overlap_join(
        subjects,
        lifetime_cols,
        _build_reward_phases(reward_periods, post_reward_seconds),
        ("starts", "ends"),
        POOL_KEY,
    ).select(
        "phase",
        *alias_exprs(
            before="greatest(starts, first_mint_timestamp) - first_mint_timestamp - 1",
            last="least(ends, exit_timestamp) - first_mint_timestamp",
            exited="if(exit_timestamp <= ends, status, 0)",
        ),
    )
    transition_deltas = overlaps.selectExpr("""stack(4,
            last, phase, 1, exited,
            last, 'baseline', -1, -exited,
            before, phase, -1, 0,
            before, 'baseline', 1, 0) AS (duration, state, joining, exits)""")
    baseline_deltas = subjects.select(
        *alias_exprs(
            duration="duration_seconds", state="'baseline'", joining="1", exits="status"
        )
    )
    estimates_df = fit_cox(
        baseline_deltas.unionByName(transition_deltas),
        ("baseline", "live", "just_ended"),
    )
    return estimates_df.withColumnRenamed("state", "reward_state")


def fit_cox(
    risk_deltas: DataFrame, states: Sequence[str], strata: Sequence[str] = ()
) -> DataFrame:
    """Fit a Cox model and return ``(state, n_exits, hazard_ratio, std_error)`` for each non-reference state.

    The first of ``states`` is the reference. Each row of ``risk_deltas`` adds ``joining`` subjects to
    the risk set of ``state`` at all times up to and including ``duration``, and records ``exits`` exits
    at ``duration``. The estimates are null if the likelihood has no unique finite maximum.
    """
    risk_sets = checkpoint(_build_risk_sets(risk_deltas, states, strata))
    exit_counts, is_identifiable = _check_identifiability(risk_sets, len(states))
    estimates = [("NULL", "NULL")] * (len(states) - 1)
    if is_identifiable:
        coefficients, information = _maximise_likelihood(risk_sets, exit_counts)
        std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
        estimates = [
            (f"{hazard_ratio:.17e}", f"{std_error:.17e}")
            for hazard_ratio, std_error in zip(np.exp(coefficients), std_errors)
        ]
    values_sql = ", ".join(
        f"({sql_literal(state)}, {n_exits}L, double({hazard_ratio}), double({std_error}))"
        for state, n_exits, (hazard_ratio, std_error) in zip(
            states[1:], exit_counts[1:], estimates
        )
    )
    return risk_deltas.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS fit(state, n_exits, hazard_ratio, std_error)"
    )


def _build_reward_phases(
    reward_periods: DataFrame, post_reward_seconds: int
) -> DataFrame:
    """Build disjoint live and post-reward intervals, truncating the latter at the start of the next period."""
    with_next_start = running(
        reward_periods,
        POOL_KEY,
        ["period_start DESC"],
        {"next_start": min_of("period_start", WindowFrame.BEFORE)},
    )
    end_expr = f"least(period_end, {MAX_TIMESTAMP})"
    phases_expr = f"""stack(2,
        'live', period_start, {end_expr},
        'just_ended', {end_expr} + 1, least({end_expr} + {post_reward_seconds}, next_start - 1)) AS (phase, starts, ends)"""
    return with_next_start.selectExpr(*POOL_KEY, phases_expr)


def _build_risk_sets(
    risk_deltas: DataFrame, states: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Compute ``at_risk_<i>`` and ``exits_<i>`` for every state ``i``, per stratum and exit time."""
    partition_cols = list(strata) or ["_everyone"]
    agg_exprs = {
        f"{column}_{index}": f"sum(if(state = {sql_literal(state)}, {column}, 0))"
        for column, (index, state) in product(("joining", "exits"), enumerate(states))
    }
    by_duration = risk_deltas.select("*", *alias_exprs(_everyone="true")).groupBy(
        *partition_cols, "duration"
    )
    by_duration = checkpoint(
        by_duration.agg(*alias_exprs(**agg_exprs, exits="sum(exits)"))
    )
    at_risk_aggs = {
        f"at_risk_{index}": sum_of(f"joining_{index}") for index in range(len(states))
    }
    risk_sets = running(
        by_duration, partition_cols, ["duration DESC"], at_risk_aggs
    ).filter("exits > 0")
    return risk_sets.select(
        "exits", *at_risk_aggs, *(f"exits_{index}" for index in range(len(states)))
    )


def _check_identifiability(
    risk_sets: DataFrame, n_states: int
) -> tuple[np.ndarray, bool]:
    """Return the exit count per state and whether the likelihood has a unique finite maximum.

    It has one if and only if the state graph is strongly connected, where an edge from ``a`` to ``b``
    means that ``a`` had an exit while ``b`` had a subject at risk.
    """
    exit_exprs = [f"coalesce(sum(exits_{state}), 0)" for state in range(n_states)]
    edge_exprs = [
        f"count_if(exits_{a} > 0 AND at_risk_{b} > 0)"
        for a, b in product(range(n_states), repeat=2)
    ]
    totals = np.array(risk_sets.selectExpr(*exit_exprs, *edge_exprs).first())
    adjacency = (totals[n_states:].reshape(n_states, n_states) > 0) | np.eye(
        n_states, dtype=bool
    )
    return totals[:n_states], bool(np.linalg.matrix_power(adjacency, n_states).all())


def _maximise_likelihood(
    risk_sets: DataFrame, exit_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the partial likelihood with Newton's method, halving any step that decreases it."""
    coefficients = np.zeros(len(exit_counts) - 1)
    best = _evaluate_likelihood(risk_sets, exit_counts, coefficients)
    step_limit = _MAX_STEP_SIZE
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(best.information, best.gradient)
        step_norm = np.abs(step).max()
        if step_norm < _STEP_TOLERANCE:
            return coefficients + step, best.information
        trial_coefficients = coefficients + step * min(1.0, step_limit / step_norm)
        trial = _evaluate_likelihood(risk_sets, exit_counts, trial_coefficients)
        if trial.value >= best.value or np.isclose(trial.value, best.value, rtol=1e-10):
            coefficients = trial_coefficients
            best = trial
            step_limit = _MAX_STEP_SIZE
        else:
            step_limit = min(step_limit, step_norm) / 2
    raise ArithmeticError(
        f"the Cox model did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _evaluate_likelihood(
    risk_sets: DataFrame, exit_counts: np.ndarray, coefficients: np.ndarray
) -> _Likelihood:
    n_coefficients = len(coefficients)
    hazards = [
        f"at_risk_{index + 1} * {np.exp(coefficient):.17e}"
        for index, coefficient in enumerate(coefficients)
    ]
    total_hazard = f"(at_risk_0 + {' + '.join(hazards)})"
    hazard_shares = [f"({hazard} / {total_hazard})" for hazard in hazards]
    terms = [
        f"ln({total_hazard})",
        *hazard_shares,
        *(f"{a} * {b}" for a, b in product(hazard_shares, repeat=2)),
    ]
    sums = np.array(
        risk_sets.selectExpr(*(f"sum(exits * {term})" for term in terms)).first()
    )
    expected_exits = sums[1 : n_coefficients + 1]
    return _Likelihood(
        value=float(exit_counts[1:] @ coefficients - sums[0]),
        gradient=exit_counts[1:] - expected_exits,
        information=np.diag(expected_exits)
        - sums[n_coefficients + 1 :].reshape(n_coefficients, n_coefficients),
    )
