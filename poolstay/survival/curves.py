"""Kaplan-Meier survival curves and the metrics derived from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from poolstay.domain import DAY
from poolstay.functions import sql_literal, sql_literal_list, alias_exprs
from poolstay.functions.dates import seconds_to_days
from poolstay.operators.joins import lookup_join
from poolstay.operators.scans import WindowFrame, min_of, running, sum_of
from poolstay.session import checkpoint

# Log-survival is summed in fixed point. Integer sums do not depend on partitioning, so a curve is
# reproducible on any cluster, non-increasing, and exactly constant between exits.
_LOG_FIXED_POINT_SCALE = f"{2**57}D"
# Absorbs rounding error so that a curve exactly at a survival level counts as having reached it.
_LEVEL_TOLERANCE = 1e-12


def kaplan_meier(
    lifetimes: DataFrame,
    by: Sequence[str] = (),
    duration: str = "duration_seconds",
    event: str = "status",
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate Kaplan-Meier curves, with one row per group and distinct duration, always including 0.

    Columns: ``n_subjects`` in the group; ``at_risk``, ``exits`` and ``censored`` at that duration;
    ``survival_before`` and ``survival``; and Greenwood's pointwise confidence interval on the log-log
    scale, ``ci_lower`` and ``ci_upper``. Censored subjects are still at risk at their own duration.
    """
    group_keys = list(by) or ["_everyone"]
    observations = lifetimes.filter(f"{duration} IS NOT NULL").selectExpr(
        *(by or ["true AS _everyone"]),
        f"stack(2, {duration}, {event}, {duration} * 0, NULL) AS (_at, _outcome)",
    )
    event_table = observations.groupBy(
        *group_keys, *alias_exprs(**{duration: "_at"})
    ).agg(
        *alias_exprs(exits="count_if(_outcome = 1)", censored="count_if(_outcome = 0)")
    )
    at_risk = "(n_subjects - coalesce(_gone, 0))"
    has_survivors = f"exits < {at_risk}"
    log_factor = f"if({has_survivors}, bigint(rint(log1p(-exits / {at_risk}) * {_LOG_FIXED_POINT_SCALE})), 0)"
    running_totals = running(
        checkpoint(event_table),
        group_keys,
        [duration],
        {
            "n_subjects": sum_of("exits + censored", WindowFrame.WHOLE),
            "_gone": sum_of("exits + censored", WindowFrame.BEFORE),
        },
        {
            "_log": sum_of(log_factor),
            "_greenwood": sum_of(
                f"if({has_survivors}, exits / {at_risk} / ({at_risk} - exits), 0)"
            ),
        },
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    curve = running_totals.select(
        *by,
        duration,
        "n_subjects",
        *alias_exprs(at_risk=at_risk),
        "exits",
        "censored",
        *alias_exprs(
            survival_before=f"exp((_log - {log_factor}) / {_LOG_FIXED_POINT_SCALE})",
            survival=f"if({has_survivors}, exp(_log / {_LOG_FIXED_POINT_SCALE}), 0)",
            _spread=f"if(_log = 0, 1, exp({z!r}D * sqrt(_greenwood) * {_LOG_FIXED_POINT_SCALE} / -_log))",
        ),
    )
    return curve.select(
        "*",
        *alias_exprs(
            ci_lower="pow(survival, _spread)", ci_upper="pow(survival, 1 / _spread)"
        ),
    ).drop("_spread")


def cumulative_incidence(
    curves: DataFrame, exits: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate the cumulative incidence of each ``cause`` at each of its exit times (Aalen and Johansen, 1978).

    ``exits`` has one row per exit of the subjects in ``curves``. A group's survival and the latest
    incidences of its causes sum to one.
    """
    join_keys = [*by, "duration_seconds"]
    exit_counts = exits.groupBy(*join_keys, "cause").agg(*alias_exprs(exits="count(*)"))
    steps = checkpoint(
        lookup_join(
            exit_counts,
            curves.select(*join_keys, "at_risk", "survival_before"),
            join_keys,
        )
    )
    # Sum in fixed point, as for survival, so the result is independent of partitioning and non-decreasing.
    incidence_agg = {
        "_risen": sum_of(
            f"bigint(rint(survival_before * exits / at_risk * {_LOG_FIXED_POINT_SCALE}))"
        )
    }
    return running(steps, [*by, "cause"], ["duration_seconds"], incidence_agg).select(
        *by,
        "cause",
        "duration_seconds",
        "at_risk",
        "exits",
        *alias_exprs(incidence=f"_risen / {_LOG_FIXED_POINT_SCALE}"),
    )


def crossing_times(
    curves: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, float],
    duration: str = "duration_seconds",
) -> DataFrame:
    """Return each curve's subject count, exit count, and first duration at or below each named survival level.

    The duration is null if the curve never reaches the level.
    """
    crossings = {
        name: f"min({duration}) FILTER (WHERE survival <= {level + _LEVEL_TOLERANCE!r}D)"
        for name, level in levels.items()
    }
    return curves.groupBy(*by).agg(
        *alias_exprs(n_subjects="max(n_subjects)", n_exited="sum(exits)", **crossings)
    )


def downsample_curves(
    curves: DataFrame,
    by: Sequence[str],
    steps: int = 250,
    duration: str = "duration_seconds",
) -> DataFrame:
    """Downsample each curve to at most ``steps + 1`` points by keeping the first point of each survival bin.

    The result is within ``1 / steps`` of the original curve at every duration.
    """
    bins = curves.groupBy(
        *by, "n_subjects", *alias_exprs(_band=f"ceil(survival * {steps})")
    )
    points = bins.agg(
        *alias_exprs(**{duration: f"min({duration})"}, survival="max(survival)")
    )
    return points.select(*by, duration, "n_subjects", "survival")


def restricted_mean_stay(
    curves: DataFrame,
    arm: str,
    baseline: str,
    horizon_days: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Compute the restricted mean survival time (RMST) per ``arm`` and horizon, and its gain over the baseline arm.

    Expects one curve per arm. The area under a curve is the horizon minus the sum of each drop in
    survival times the days remaining until the horizon.
    """
    days_lost = f"survival_before * exits / at_risk * greatest(horizon_days - {seconds_to_days('duration_seconds')}, 0)"
    means = (
        _explode_horizons(curves, horizon_days)
        .groupBy(arm, "horizon_days", "n_subjects")
        .agg(
            *alias_exprs(mean_stay_days=f"greatest(horizon_days - sum({days_lost}), 0)")
        )
    )
    is_baseline = f"{arm} = {sql_literal(baseline)}"
    baseline_mean = (
        f"max(if({is_baseline}, mean_stay_days, NULL)) OVER (PARTITION BY horizon_days)"
    )
    return means.select(
        "*",
        *alias_exprs(
            gain_days=f"if({is_baseline}, NULL, mean_stay_days - {baseline_mean})"
        ),
    )


def censoring_corrected_retention(
    curves: DataFrame, by: Sequence[str], horizon_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compare the reported retention rate with the Kaplan-Meier estimate at each horizon.

    The reported rate counts every subject censored before the horizon as retained.
    """
    before_horizon = f"duration_seconds < horizon_days * {DAY}L"
    n_retained = f"n_subjects - sum(if({before_horizon}, exits, 0))"
    return (
        _explode_horizons(curves, horizon_days)
        .groupBy(*by, "horizon_days", "n_subjects")
        .agg(
            *alias_exprs(
                n_retained=n_retained,
                n_too_young=f"sum(if({before_horizon}, censored, 0))",
                reported_rate=f"({n_retained}) / n_subjects",
                km_rate=f"min(if({before_horizon}, survival, 1))",
            )
        )
    )


def score_exit_risk(
    lifetimes: DataFrame, by: Sequence[str], days: int = 30
) -> DataFrame:
    """Score each active subject with the probability of exiting in the next ``days`` days, given survival so far.

    The probability is computed once per group and duration, then joined to the subjects.
    """
    curves = kaplan_meier(lifetimes, by)
    # Emit each duration twice: as a curve point, and as an as-of lookup row ``days`` days later.
    points = curves.selectExpr(
        *by,
        "duration_seconds",
        "survival AS survival_now",
        "censored",
        f"stack(2, duration_seconds, false, duration_seconds + {days * DAY}, true) AS (moment, is_question)",
    ).filter("censored > 0 OR NOT is_question")
    with_future_survival = running(
        checkpoint(points),
        by,
        ["moment", "is_question"],
        {"survival_then": min_of("survival_now")},
    )
    risks = with_future_survival.filter("is_question").select(
        *by,
        "duration_seconds",
        "survival_now",
        *alias_exprs(**{f"exit_risk_{days}d": "1 - survival_then / survival_now"}),
    )
    return lookup_join(lifetimes.filter("status = 0"), risks, [*by, "duration_seconds"])


def _explode_horizons(curves: DataFrame, horizon_days: Sequence[int]) -> DataFrame:
    return curves.select(
        "*",
        *alias_exprs(horizon_days=f"explode(array({sql_literal_list(*horizon_days)}))"),
    )
