"""Parametric lifetime models fitted by maximum likelihood, for any number of groups at once.

Every fit ends with Newton steps on the exact per-duration counts, aggregated by Spark, and stops
only when the gradient has vanished. To minimise the number of passes, each fit is initialised from
the maximum on a compressed copy of its group (:func:`compress_to_weighted_points`). Lifetimes are
clamped to at least one second, since neither model has a usable density at zero.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from poolstay.functions import alias_exprs
from poolstay.functions.dates import seconds_to_days
from poolstay.operators.joins import lookup_join, union_by_name
from poolstay.session import materialise_as_parquet
from poolstay.survival.mixture_likelihood import (
    maximise_likelihood,
    compute_derivatives,
    newton_step,
)

_BINS_PER_LOG_UNIT = 512
_BISECTION_STEPS = 44
_MAX_NEWTON_STEPS = 100
_SECONDS_PER_BLOCK = 1 << 17
_POINTS = "sort_array(collect_list(struct(value, weight, status)))"


def weibull_lifetimes(lifetimes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit ``S(t) = exp(-(t / scale_days) ^ shape)`` to each group that has exits at two or more durations.

    With ``v = ln(max duration / t)``, the shape ``k`` is the unique root of
    ``sum(exp(-k v) * (1 / k + v - mean v of the exits))``. It lies between 1 and ``1 + ln n``, both
    divided by that mean, and is located by bisection; the scale then follows in closed form.
    """
    subject_counts = _count_subjects(lifetimes, by)
    exit_time = "if(status = 1, seconds, NULL)"
    group_stats = subject_counts.groupBy(*by).agg(
        *alias_exprs(
            n_subjects="sum(weight)",
            n_exits="sum(status * weight)",
            longest="max(seconds)",
            can_fit=f"min({exit_time}) < max({exit_time})",
        ),
    )
    log_ratio = "log1p((longest - seconds) / seconds)"
    points = compress_to_weighted_points(
        lookup_join(subject_counts, group_stats, by),
        [*group_stats.columns, "status"],
        log_ratio,
        "weight",
    )
    samples = points.groupBy(*group_stats.columns).agg(
        *alias_exprs(
            points="collect_list(struct(value, weight))",
            exit_mean="try_divide(sum(status * weight * value), n_exits)",
        ),
    )
    score = "aggregate(points, 0D, (sum, p) -> sum + p.weight * exp(-k * p.value) * (1 / k + p.value - exit_mean))"
    half_range = "ln(n_subjects) / 2 / exit_mean"
    root = f"""aggregate(sequence(1, {_BISECTION_STEPS}), 1 / exit_mean + {half_range},
        (k, step) -> k + signum({score}) * {half_range} / pow(2, step))"""

    def apply_newton_step(fits: DataFrame) -> DataFrame:
        reweighted = lookup_join(subject_counts, fits, by).select(
            "*", *alias_exprs(v=log_ratio, tilt="weight * exp(-shape * v)")
        )
        moments = alias_exprs(
            total="sum(tilt)",
            mean="sum(tilt * v) / sum(tilt)",
            square="sum(tilt * v * v) / sum(tilt)",
        )
        step = "greatest((1 / shape + mean - exit_mean) / (pow(shape, -2) + square - mean * mean), -shape / 2)"
        scale = f"{seconds_to_days('longest')} * pow(total * exp(-step * mean) / n_exits, 1 / (shape + step))"
        with_step = (
            reweighted.groupBy(*fits.columns)
            .agg(*moments)
            .select("*", *alias_exprs(step=step))
        )
        updated_cols = alias_exprs(
            shape="shape + step", scale_days=scale, done="abs(step) < 1e-8 * shape"
        )
        return with_step.select(*group_stats.columns, "exit_mean", *updated_cols)

    initial_cols = alias_exprs(
        shape=f"if(can_fit, {root}, NULL)",
        scale_days="double(NULL)",
        done="can_fit IS NOT TRUE",
    )
    fits = _iterate_until_converged(
        samples.select(*group_stats.columns, "exit_mean", *initial_cols),
        apply_newton_step,
    )
    median = "scale_days * pow(ln(2), 1 / shape)"
    return fits.select(
        *by,
        "n_subjects",
        "n_exits",
        "shape",
        "scale_days",
        *alias_exprs(median_days=median),
    )


def short_stayer_mixture(
    lifetimes: DataFrame,
    by: Sequence[str],
    short_days: float = 7.0,
    long_days: float = 180.0,
) -> DataFrame:
    """Fit a two-component exponential mixture of short and long stayers to each group, without a fixed cut-off.

    The fit is the local maximum that expectation-maximisation converges to from equal mixture weights
    and the two given means. The estimates are null for a group without exits. If the data support only
    one component, or a component that never exits, there is no finite, unique maximum and only
    ``log_likelihood`` is meaningful.
    """
    initial_theta = -np.log([1, short_days, long_days])

    @arrow_udf("array<double>")
    def fit_initial_theta(samples: pa.Array) -> pa.Array:
        group_arrays = (
            [column.to_numpy() for column in points.values.flatten()]
            for points in samples
        )
        return pa.array(
            [
                maximise_likelihood(initial_theta, *arrays) if arrays[2].any() else None
                for arrays in group_arrays
            ],
            pa.list_(pa.float64()),
        )

    @arrow_udf("array<double>")
    def compute_block_derivatives(thetas: pa.Array, blocks: pa.Array) -> pa.Array:
        block_arrays = (
            [column.to_numpy() for column in points.values.flatten()]
            for points in blocks
        )
        return pa.array(
            [
                compute_derivatives(theta.values.to_numpy(), *arrays)
                for theta, arrays in zip(thetas, block_arrays)
            ]
        )

    @arrow_udf("array<double>")
    def compute_newton_steps(totals: pa.Array, group_sizes: pa.Array) -> pa.Array:
        steps = [
            newton_step(derivatives.values.to_numpy(), size)
            for derivatives, size in zip(totals, group_sizes.to_pylist())
        ]
        return pa.array(steps, pa.list_(pa.float64()))

    subject_counts = _count_subjects(lifetimes, by).select(
        "*", *alias_exprs(value=seconds_to_days("seconds"))
    )
    blocks = subject_counts.groupBy(
        *by, *alias_exprs(block=f"seconds div {_SECONDS_PER_BLOCK}")
    ).agg(*alias_exprs(points=_POINTS))
    group_cols = (*by, "n_subjects", "n_exits")

    def apply_newton_step(fits: DataFrame) -> DataFrame:
        block_derivatives = lookup_join(blocks, fits, by).select(
            *fits.columns, compute_block_derivatives("theta", "points").alias("part")
        )
        sum_exprs = ", ".join(
            f"sum(part[{index}])"
            for index in range(1 + len(initial_theta) + len(initial_theta) ** 2)
        )
        group_derivatives = block_derivatives.groupBy(*fits.columns).agg(
            *alias_exprs(totals=f"array({sum_exprs})")
        )
        next_theta = "coalesce(zip_with(theta, step, (at, by) -> at + by), theta)"
        # Also stop when the likelihood plateaus: along a flat ridge the gradient is only rounding noise.
        is_converged = "step IS NULL OR coalesce(abs(totals[0] - log_likelihood) < 1e-13 * n_subjects, false)"
        with_step = group_derivatives.withColumn(
            "step", compute_newton_steps("totals", "n_subjects")
        )
        return with_step.select(
            *group_cols,
            *alias_exprs(
                theta=next_theta, log_likelihood="totals[0]", done=is_converged
            ),
        )

    samples = compress_to_weighted_points(
        subject_counts, [*by, "status"], "value", "weight"
    ).groupBy(*by)
    count_aggs = alias_exprs(
        n_subjects="bigint(sum(weight))", n_exits="bigint(sum(status * weight))"
    )
    samples = samples.agg(*count_aggs, *alias_exprs(points=_POINTS)).withColumn(
        "theta", fit_initial_theta("points")
    )
    initial_fits = samples.select(
        *group_cols,
        "theta",
        *alias_exprs(log_likelihood="double(NULL)", done="n_exits = 0"),
    )
    estimates = alias_exprs(
        short_share="1 / (1 + exp(-theta[0]))",
        short_mean_days="nullif(exp(-theta[1]), double('inf'))",
        long_mean_days="nullif(exp(-theta[2]), double('inf'))",
    )
    return _iterate_until_converged(initial_fits, apply_newton_step).select(
        *group_cols, *estimates, "log_likelihood"
    )


def compress_to_weighted_points(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Compress each group's non-negative values into weighted points, as rows of ``(*keys, value, weight)``.

    Values are grouped into log-scale bins 0.2% wide, and up to two points per bin preserve its weight,
    mean and variance. Values that span eleven orders of magnitude thus need at most 26,000 points.
    """
    bins = df.groupBy(
        *keys, *alias_exprs(_bin=f"floor(ln({value}) * {_BINS_PER_LOG_UNIT})")
    )
    mean, mean_square = (
        f"(sum({weight} * pow({value}, {power})) / sum({weight}))" for power in (1, 2)
    )
    stddev = f"if(count(*) = 1, 0, sqrt(greatest({mean_square} - {mean} * {mean}, 0)))"
    moments = bins.agg(
        *alias_exprs(n=f"double(sum({weight}))", mean=mean, spread=stddev)
    )
    single_point = "array(struct(mean AS value, n AS weight))"
    point_pair = "array(struct(mean - spread AS value, n / 2 AS weight), struct(mean + spread AS value, n / 2 AS weight))"
    return moments.selectExpr(
        *keys, f"inline(if(spread = 0, {single_point}, {point_pair}))"
    )


def _count_subjects(lifetimes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count subjects by group, status and duration."""
    with_duration = lifetimes.filter("duration_seconds IS NOT NULL")
    grouped = with_duration.groupBy(
        *by, "status", *alias_exprs(seconds="greatest(duration_seconds, 1)")
    )
    return materialise_as_parquet(grouped.agg(*alias_exprs(weight="count(*)")))


def _iterate_until_converged(
    fits: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repeatedly apply ``update_fn`` to the fits not marked ``done`` until all have converged."""
    converged = []
    for _ in range(_MAX_NEWTON_STEPS):
        fits = materialise_as_parquet(fits)
        converged.append(fits.filter("done"))
        unconverged = fits.filter("done IS NOT TRUE")
        if unconverged.isEmpty():
            return union_by_name(converged)
        fits = update_fn(unconverged)
    raise ArithmeticError(
        f"a lifetime model did not converge in {_MAX_NEWTON_STEPS} steps"
    )
