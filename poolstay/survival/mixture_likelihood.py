"""Likelihood routines for a two-component exponential mixture, run on Spark executors.

The parameter vector ``theta`` holds the log-odds of being a short stayer and the logs of the two exit
rates. Each data point is a lifetime in days, with a weight and an exit indicator.
"""

from __future__ import annotations

import sys
from itertools import count

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-subject thresholds below which the log-likelihood gain and the curvature are treated as zero.
_GAIN_TOLERANCE = 1e-20
_CURVATURE_TOLERANCE = 1e-13
_CONVERGENCE_CHECK_INTERVAL = 25


def compute_derivatives(
    theta: np.ndarray, days: np.ndarray, weight: np.ndarray, exited: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood, its gradient and its flattened Hessian, all additive across partitions of the data."""
    log_density, posterior = _posterior(theta, days, exited)
    weighted_posterior = posterior * weight
    cumulative_hazard = np.exp(theta[1:, None]) * days
    mixture_weights = np.exp(_log_mixture_weights(theta))
    scores = exited - cumulative_hazard
    score_diff = np.vstack([np.ones_like(days), scores[0], -scores[1]])
    curvature = [
        mixture_weights.prod() * weight.sum(),
        *(weighted_posterior * cumulative_hazard).sum(axis=1),
    ]
    hessian = np.einsum(
        "ap,bp->ab", score_diff * weighted_posterior[0] * posterior[1], score_diff
    ) - np.diag(curvature)
    gradient = [
        weighted_posterior.sum(axis=1) @ [mixture_weights[1], -mixture_weights[0]],
        *(weighted_posterior * scores).sum(axis=1),
    ]
    return np.array([(weight * log_density).sum(), *gradient, *hessian.ravel()])


def newton_step(derivatives: np.ndarray, n_subjects: float) -> np.ndarray | None:
    """Return the Newton ascent step from summed :func:`compute_derivatives` output, or None if the gradient has vanished.

    Directions with near-zero curvature, which arise when the data support only one component, are skipped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(derivatives[4:].reshape(3, 3))
    has_curvature = np.abs(eigenvalues) > _CURVATURE_TOLERANCE * n_subjects
    step = eigenvectors[:, has_curvature] @ (
        derivatives[1:4]
        @ eigenvectors[:, has_curvature]
        / np.abs(eigenvalues[has_curvature])
    )
    return (
        step / max(1, np.abs(step).max())
        if step @ derivatives[1:4] > _GAIN_TOLERANCE * n_subjects
        else None
    )


def maximise_likelihood(
    theta: np.ndarray, days: np.ndarray, weight: np.ndarray, exited: np.ndarray
) -> np.ndarray:
    """Run expectation-maximisation until progress stalls, then converge to the same local maximum by Newton's method."""
    weighted_stats = np.stack([weight, weight * exited, weight * days])
    n_subjects = weight.sum()
    log_likelihood = -np.inf
    for iteration in count():
        log_density, posterior = _posterior(theta, days, exited)
        if iteration % _CONVERGENCE_CHECK_INTERVAL == 0:
            prev_log_likelihood = log_likelihood
            log_likelihood = (weight * log_density).sum()
            if log_likelihood - prev_log_likelihood < 1e-8 * n_subjects:
                break
        log_counts, log_exits, log_exposure = np.log(
            np.einsum("tp,kp->tk", weighted_stats, posterior) + np.finfo(float).tiny
        )
        theta = np.array([log_counts[0] - log_counts[1], *(log_exits - log_exposure)])

    derivatives = compute_derivatives(theta, days, weight, exited)
    step_size = 1.0
    while (
        step_size > 1e-6 and (step := newton_step(derivatives, n_subjects)) is not None
    ):
        trial_derivatives = compute_derivatives(
            theta + step_size * step, days, weight, exited
        )
        if trial_derivatives[0] > derivatives[0]:
            theta = theta + step_size * step
            derivatives = trial_derivatives
            step_size = 1.0
        else:
            step_size /= 4
    return theta


def _log_mixture_weights(theta: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, [-theta[0], theta[0]])


def _posterior(
    theta: np.ndarray, days: np.ndarray, exited: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's log-likelihood and its posterior probabilities of being a short and a long stayer."""
    log_joint = (
        _log_mixture_weights(theta)[:, None]
        + theta[1:, None] * exited
        - np.exp(theta[1:, None]) * days
    )
    log_density = np.logaddexp(*log_joint)
    return log_density, np.exp(log_joint - log_density)
