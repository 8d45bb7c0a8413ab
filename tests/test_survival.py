"""Compare survival estimators with a published clinical trial and subject-level reference fits."""

import numpy as np
import pytest

from poolstay.domain import COHORTS, DAY, POOL_KEY, WEEK
from poolstay.plans import survival
from poolstay.survival import parametric
from poolstay.survival.cox import fit_cox
from poolstay.survival.curves import crossing_times, kaplan_meier
from poolstay.survival.parametric import (
    compress_to_weighted_points,
    short_stayer_mixture,
    weibull_lifetimes,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    frame,
    override_large_group_threshold,
    to_sorted_tuples,
)

# Weeks of remission in the trial of Freireich et al. (1963); a plus sign marks a censored time.
TRIAL_DURATIONS = {
    "drug": "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
    "placebo": "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
}
LIFETIMES_SCHEMA = "arm string, duration_seconds bigint, status int"


@pytest.fixture(scope="module")
def trial(spark):
    rows = [
        (arm, int(time.rstrip("+")), int("+" not in time))
        for arm, times in TRIAL_DURATIONS.items()
        for time in times.split()
    ]
    return frame(spark, rows, "arm string, weeks int, relapsed int")


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def subjects(folder):
    return run_reference_sql("subjects", folder).to_pandas()


def test_kaplan_meier_matches_published_trial(trial):
    curves = kaplan_meier(trial, ["arm"], "weeks", "relapsed")
    points = curves.where(
        "(arm, weeks) IN (('drug', 0), ('drug', 6), ('drug', 23), ('placebo', 8), ('placebo', 23))"
    )
    assert_same_rows(
        points.select(
            "arm", "weeks", "at_risk", "exits", "survival", "ci_lower", "ci_upper"
        ),
        [
            ("drug", 0, 21, 0, 1.0, 1.0, 1.0),
            ("drug", 6, 21, 3, 0.857143, 0.619718, 0.951552),
            ("drug", 23, 6, 1, 0.448179, 0.188052, 0.680143),
            ("placebo", 8, 12, 4, 0.380952, 0.183067, 0.577789),
            ("placebo", 23, 1, 1, 0.0, 0.0, 0.0),
        ],
        tolerance=1e-5,
    )
    quantiles = crossing_times(
        curves, ["arm"], {"median": 0.5, "last_tenth": 0.1}, "weeks"
    )
    assert to_sorted_tuples(quantiles) == [
        ("drug", 21, 9, 23, None),
        ("placebo", 21, 21, 8, 17),
    ]


def test_cox_matches_published_trial(trial):
    risk_set_changes = trial.selectExpr(
        "weeks AS duration", "arm AS state", "1 AS joining", "relapsed AS exits"
    )
    assert_same_rows(
        fit_cox(risk_set_changes, ["drug", "placebo"]),
        [("placebo", 21, 4.5231, 0.40956)],
        tolerance=1e-4,
    )


def test_cox_returns_null_estimate_under_complete_separation(spark):
    rows = [(1, "a", 1, 1), (2, "a", 1, 1), (3, "b", 1, 1), (4, "b", 1, 0)]
    risk_set_changes = frame(
        spark, rows, "duration int, state string, joining int, exits int"
    )
    assert to_sorted_tuples(fit_cox(risk_set_changes, ["a", "b"])) == [
        ("b", 1, None, None)
    ]


def test_kaplan_meier_is_bitwise_identical_with_sliced_scan(spark, sample):
    expected = to_sorted_tuples(
        survival.km_overall(spark, sample).select("duration_seconds", "survival")
    )
    with override_large_group_threshold(spark, 10):
        assert (
            to_sorted_tuples(
                survival.km_overall(spark, sample).select(
                    "duration_seconds", "survival"
                )
            )
            == expected
        )


def fit_reference_cox(exits):
    """Fit a Cox model from ``(exiting subject's state, risk set states)`` pairs, with states encoded as 0 to 2."""
    exits = [(np.eye(3)[state, 1:], np.eye(3)[at_risk, 1:]) for state, at_risk in exits]
    beta = np.zeros(2)
    for _ in range(12):
        gradient = np.zeros(2)
        information = np.zeros((2, 2))
        for covariates, risk_set in exits:
            weights = np.exp(risk_set @ beta) / np.exp(risk_set @ beta).sum()
            centred = risk_set - weights @ risk_set
            gradient += covariates - weights @ risk_set
            information += centred.T @ (centred * weights[:, None])
        beta += np.linalg.solve(information, gradient)
    return zip(np.exp(beta), np.sqrt(np.diag(np.linalg.inv(information))))


def test_cohort_hazards_match_reference_fit(spark, folder, subjects):
    subjects["state"] = subjects.lp_cohort.map(COHORTS.index)
    exits = [
        (
            subject.state,
            pool.state[pool.duration_seconds >= subject.duration_seconds].to_numpy(),
        )
        for _, pool in subjects.groupby(list(POOL_KEY))
        for subject in pool[pool.status == 1].itertuples()
    ]
    cohort_counts = subjects.groupby("lp_cohort").status.agg(["size", "sum"])
    expected = [
        (cohort, *cohort_counts.loc[cohort], *fit)
        for cohort, fit in zip(COHORTS[1:], fit_reference_cox(exits))
    ]
    with override_large_group_threshold(spark, 50):
        assert_same_rows(
            survival.cox_cohort_hazards(spark, folder), expected, tolerance=1e-8
        )


def test_reward_hazards_match_reference_fit(spark, folder, subjects):
    pairs = subjects.reset_index().merge(
        run_reference_sql("incentive_periods", folder).to_pandas(), on=list(POOL_KEY)
    )

    def get_states_at(duration):
        timestamps = pairs.first_mint_timestamp + duration
        states = np.zeros(len(subjects), dtype=int)
        states[
            pairs["index"][
                (timestamps > pairs.period_end)
                & (timestamps <= pairs.period_end + WEEK)
            ]
        ] = 2
        states[
            pairs["index"][
                (timestamps >= pairs.period_start) & (timestamps <= pairs.period_end)
            ]
        ] = 1
        return states

    exits = []
    for subject in subjects[subjects.status == 1].itertuples():
        states = get_states_at(subject.duration_seconds)
        exits.append(
            (
                states[subject.Index],
                states[subjects.duration_seconds >= subject.duration_seconds],
            )
        )
    exit_counts = np.bincount([state for state, _ in exits])
    estimates = zip(("live", "just_ended"), exit_counts[1:], fit_reference_cox(exits))
    expected = [(name, count, *fit) for name, count, fit in estimates]
    with override_large_group_threshold(spark, 50):
        assert_same_rows(
            survival.cox_live_rewards(spark, folder), expected, tolerance=1e-8
        )


def weibull_by_subject(seconds, exited):
    days = np.maximum(seconds, 1) / DAY
    if len(set(days[exited])) < 2:
        return None, None, None
    log_ratios = np.log(days / days.max())
    low = 1e-6
    high = 1e12
    for _ in range(200):
        shape = np.sqrt(low * high)
        gradient = (
            1 / shape
            + log_ratios[exited].mean()
            - np.average(log_ratios, weights=np.exp(shape * log_ratios))
        )
        low, high = (shape, high) if gradient > 0 else (low, shape)
    scale = days.max() * (np.exp(shape * log_ratios).sum() / exited.sum()) ** (
        1 / shape
    )
    return shape, scale, scale * np.log(2) ** (1 / shape)


def mixture_by_subject(seconds, exited):
    days = np.maximum(seconds, 1) / DAY
    short_share = 0.5
    short_mean = 7.0
    long_mean = 180.0
    for _ in range(5_000):
        short_likelihood = short_share * np.exp(-days / short_mean) / short_mean**exited
        long_likelihood = (
            (1 - short_share) * np.exp(-days / long_mean) / long_mean**exited
        )
        responsibility = short_likelihood / (short_likelihood + long_likelihood)
        short_share = responsibility.mean()
        short_mean, long_mean = (
            weights @ days / (weights @ exited)
            for weights in (responsibility, 1 - responsibility)
        )
    return (
        short_share,
        short_mean,
        long_mean,
        np.log(short_likelihood + long_likelihood).sum(),
    )


def fit_by_group(subjects, group_cols, fit_fn):
    return [
        (
            *key,
            len(group),
            group.status.sum(),
            *fit_fn(group.duration_seconds.to_numpy(), group.status.to_numpy() == 1),
        )
        for key, group in subjects.groupby(list(group_cols))
    ]


def test_weibull_matches_reference_fit(spark, folder, subjects):
    expected = fit_by_group(subjects, POOL_KEY, weibull_by_subject)
    assert_same_rows(
        survival.weibull_lifetimes(spark, folder), expected, tolerance=1e-8
    )


def test_weibull_handles_large_and_degenerate_groups(spark):
    durations = np.random.default_rng(1).weibull(0.7, 50_000) * 40 * DAY
    rows = [
        *[
            ("large", int(min(duration, 90 * DAY)), int(duration < 90 * DAY))
            for duration in durations
        ],
        *[("nearly equal", 1_000_000 + offset, 1) for offset in (0, 1, 3)],
        *[
            ("one exit time", 0, 1),
            ("one exit time", 1, 1),
            ("one exit time", 50, 0),
            ("no exits", 9, 0),
        ],
    ]
    lifetimes = frame(spark, rows, LIFETIMES_SCHEMA)
    expected = fit_by_group(lifetimes.toPandas(), ["arm"], weibull_by_subject)
    assert_same_rows(weibull_lifetimes(lifetimes, ["arm"]), expected, tolerance=1e-8)


def test_mixture_matches_reference_fit(spark, folder, subjects):
    expected = fit_by_group(subjects, ["lp_cohort"], mixture_by_subject)
    assert_same_rows(
        survival.short_stayer_mixture(spark, folder), expected, tolerance=1e-8
    )


def test_mixture_converges_when_standard_em_is_slow(spark):
    quantiles = (np.arange(500) + 0.5) / 500
    seconds = np.rint(np.outer([-30 * DAY, -40 * DAY], np.log(quantiles))).ravel()
    (fit,) = short_stayer_mixture(
        frame(
            spark, [("a", int(duration), 1) for duration in seconds], LIFETIMES_SCHEMA
        ),
        ["arm"],
    ).collect()

    def log_likelihood(short_share, short_mean, long_mean):
        days = seconds / DAY
        return np.log(
            short_share * np.exp(-days / short_mean) / short_mean
            + (1 - short_share) * np.exp(-days / long_mean) / long_mean
        ).sum()

    # Complex-step differentiation gives each partial derivative without cancellation error.
    gradient = [
        log_likelihood(*(np.array(fit[3:6]) + 1e-30j * axis)).imag / 1e-30
        for axis in np.eye(3)
    ]
    assert gradient == pytest.approx([0, 0, 0], abs=1e-8)
    assert fit.log_likelihood == pytest.approx(log_likelihood(*fit[3:6]), rel=1e-12)
    # Reference values from 200,000 standard EM iterations.
    assert (fit.short_share, fit.short_mean_days) == pytest.approx(
        (0.1510, 24.18), rel=2e-3
    )


def test_mixture_returns_log_likelihood_without_unique_maximum(spark):
    single_component_rows = [("one kind", days * DAY, 1) for days in (9, 10, 11)] + [
        ("single", 2 * DAY, 1)
    ]
    censored_tail_rows = [("stayers", DAY, 1)] * 3 + [("stayers", 900 * DAY, 0)] * 3
    result = short_stayer_mixture(
        frame(spark, single_component_rows + censored_tail_rows, LIFETIMES_SCHEMA),
        ["arm"],
    )
    expected = [
        ("one kind", -3 * np.log(10) - 3),
        ("single", -np.log(2) - 1),
        ("stayers", 6 * np.log(0.5) - 3),
    ]
    assert_same_rows(result.select("arm", "log_likelihood"), expected, tolerance=1e-8)


def test_fits_do_not_depend_on_initial_bin_resolution(spark, sample, monkeypatch):
    monkeypatch.setattr(parametric, "_BINS_PER_LOG_UNIT", 1)
    subjects = run_reference_sql("subjects", sample).to_pandas()
    for fit_fn, reference_fn in (
        (weibull_lifetimes, weibull_by_subject),
        (short_stayer_mixture, mixture_by_subject),
    ):
        expected = fit_by_group(subjects, ["lp_cohort"], reference_fn)
        assert_same_rows(
            fit_fn(spark.createDataFrame(subjects), ["lp_cohort"]),
            expected,
            tolerance=1e-8,
        )


def test_mixture_returns_null_estimates_without_exits(spark):
    lifetimes = frame(spark, [("a", 5, 0), ("a", None, 1)], LIFETIMES_SCHEMA)
    assert to_sorted_tuples(short_stayer_mixture(lifetimes, ["arm"])) == [
        ("a", 1, 0, None, None, None, None)
    ]


def test_compression_bounds_group_size_and_preserves_moments(spark):
    values = spark.range(1, 1_000_001).selectExpr("true AS key", "double(id) AS x")
    points = compress_to_weighted_points(values, ["key"], "x")
    assert points.count() < 12_000
    moments = points.selectExpr(
        "sum(weight)", "sum(weight * value)", "sum(weight * value * value)"
    )
    assert_same_rows(
        moments,
        to_sorted_tuples(values.selectExpr("double(count(*))", "sum(x)", "sum(x * x)")),
    )
