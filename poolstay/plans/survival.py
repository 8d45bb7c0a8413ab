"""Survival analysis queries that estimate and compare LP lifetimes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from poolstay.domain import (
    DURING_CAMPAIGN,
    LP_KEY,
    POOL_KEY,
    POST_CAMPAIGN,
    PRE_CAMPAIGN,
)
from poolstay.functions import alias_exprs
from poolstay.functions.dates import seconds_to_days
from poolstay.jobs import analysis
from poolstay.operators import retention
from poolstay.operators.lifetimes import activity_lifetimes
from poolstay.operators.retention import POOL_COHORT
from poolstay.plans.inputs import Inputs, create_scratch_warehouse
from poolstay.survival import cox, curves, life_tables, logrank, parametric

_COHORT = ("lp_cohort",)
_EVENT_TABLE_COLUMNS = ("at_risk", "exits", "censored")
_CONFIDENCE_BAND_COLUMNS = ("survival", "ci_lower", "ci_upper")
_CUSTOMER_IDLE_DAYS = 180


def survival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the LP mart and all survival dashboard tables; return counts, medians and test results per segment."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    warehouse.lp_positions.replace(inputs.lazy_lps())
    return analysis.survival_report(warehouse)


def pool_survival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the survival report for the pool address with the most LPs."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    lp_counts = (
        warehouse.lp_positions.replace(inputs.lazy_lps())
        .groupBy("pool_address")
        .count()
    )
    top_pool = lp_counts.orderBy(desc("count"), "pool_address").first()
    address = top_pool.pool_address if top_pool else None
    report = analysis.survival_report(warehouse, address)
    return report.select(lit(address).cast("string").alias("pool_address"), "*")


def headline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, exited and active LPs."""
    return life_tables.headline_counts(Inputs(spark, folder).lazy_lps())


def survival_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count at-risk, exited and censored LPs at each duration, per chain."""
    return _fit_survival_curves(spark, folder, ["chain_name"]).select(
        "chain_name", "duration_seconds", *_EVENT_TABLE_COLUMNS
    )


def km_confidence_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Kaplan-Meier curve with a 95% confidence band for each chain."""
    return _fit_survival_curves(spark, folder, ["chain_name"]).select(
        "chain_name", "duration_seconds", *_CONFIDENCE_BAND_COLUMNS
    )


def km_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a single Kaplan-Meier curve for all LPs, with its event table and 95% confidence band."""
    return _fit_survival_curves(spark, folder, ()).select(
        "duration_seconds",
        *_duration_days_columns(),
        *_EVENT_TABLE_COLUMNS,
        *_CONFIDENCE_BAND_COLUMNS,
    )


def km_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Kaplan-Meier curve with a 95% confidence band for each campaign cohort."""
    km_curves = _rename_subject_count(_fit_survival_curves(spark, folder, _COHORT))
    return km_curves.select(
        *_COHORT,
        "n_lps",
        "duration_seconds",
        *_duration_days_columns(),
        *_EVENT_TABLE_COLUMNS,
        *_CONFIDENCE_BAND_COLUMNS,
    )


def km_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Kaplan-Meier curve for each pool and cohort."""
    return _fit_survival_curves(spark, folder, POOL_COHORT).select(
        *POOL_COHORT, "duration_seconds", *_EVENT_TABLE_COLUMNS, "survival"
    )


def km_median(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate censoring-aware lifetime quartiles per pool and cohort."""
    survival_levels = {"q25_seconds": 0.75, "median_seconds": 0.5, "q75_seconds": 0.25}
    return _rename_subject_count(
        curves.crossing_times(
            _fit_survival_curves(spark, folder, POOL_COHORT),
            POOL_COHORT,
            survival_levels,
        )
    )


def approx_km_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each cohort's curve for plotting, to at most 251 points with a maximum error of 0.004."""
    return _rename_subject_count(
        curves.downsample_curves(_fit_survival_curves(spark, folder, _COHORT), _COHORT)
    )


def restricted_mean_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the campaign effect in days from each cohort's restricted mean survival time at 7, 30 and 90 days."""
    return _rename_subject_count(
        curves.restricted_mean_stay(
            _fit_survival_curves(spark, folder, _COHORT), "lp_cohort", PRE_CAMPAIGN
        )
    )


def censoring_corrected_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compare reported retention with the censoring-aware estimate, per pool and cohort."""
    return _rename_subject_count(
        curves.censoring_corrected_retention(
            _fit_survival_curves(spark, folder, POOL_COHORT), POOL_COHORT
        )
    )


def active_lp_exit_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each active LP's probability of exiting within the next 30 days."""
    scored = curves.score_exit_risk(Inputs(spark, folder).lps(), _COHORT)
    return scored.select(
        *LP_KEY, *_COHORT, "duration_seconds", "survival_now", "exit_risk_30d"
    )


def at_risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count at-risk, exited and censored LPs at 30-day intervals, overall and per cohort."""
    return life_tables.at_risk_counts(
        analysis.by_segment(Inputs(spark, folder).pool_lifetimes()), ["segment"]
    )


def exit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of days to exit for exited LPs, using 30 equal-width bins."""
    return life_tables.exit_histogram(Inputs(spark, folder).pool_lifetimes())


def weekly_exit_hazard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exit hazard for each week since entry, per cohort."""
    return life_tables.weekly_exit_hazard(Inputs(spark, folder).lazy_lps(), _COHORT)


def approx_hold_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate holding time percentiles for exited LPs, per chain and cohort."""
    return life_tables.approx_hold_quantiles(
        Inputs(spark, folder).lazy_lps(), ["chain_name", *_COHORT]
    )


def logrank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a log-rank test of the post-campaign cohort against the during-campaign cohort."""
    lps = Inputs(spark, folder).lazy_lps()
    return _rename_subject_count(
        logrank.logrank_test(
            lps, "lp_cohort", [POST_CAMPAIGN], baseline=DURING_CAMPAIGN
        )
    )


def cohort_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Run log-rank tests of both campaign cohorts against the pre-campaign cohort."""
    return analysis.cohort_comparisons(Inputs(spark, folder).lazy_lps())


def stratified_logrank(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cohort log-rank tests stratified by pool."""
    return analysis.cohort_comparisons(
        Inputs(spark, folder).lazy_lps(), strata=POOL_KEY
    )


def logrank_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cohort log-rank tests per pool, with q-values that control the false discovery rate across all tests."""
    test_results = analysis.cohort_comparisons(
        Inputs(spark, folder).lazy_lps(), by=POOL_KEY
    )
    return logrank.with_q_values(test_results.drop("significant"))


def bootstrap_retention_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign cohort's 30-day retention with the baseline, bootstrapping the difference's uncertainty."""
    return retention.bootstrap_retention_gap(Inputs(spark, folder).lazy_lps())


def cox_cohort_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Cox hazard ratios of the campaign cohorts against pre-campaign LPs, stratified by pool."""
    return cox.cox_cohort_hazards(Inputs(spark, folder).pool_lifetimes())


def cox_live_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Cox hazard ratios while a pool's rewards are active and in the week after they end."""
    return cox.cox_live_rewards(*Inputs(spark, folder).lps_and_periods())


def weibull_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per pool, to extrapolate retention beyond the observation period."""
    return _rename_subject_count(
        parametric.weibull_lifetimes(Inputs(spark, folder).lazy_lps(), POOL_KEY)
    )


def short_stayer_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mixture model per cohort to estimate the share of short-term LPs and the mean short and long lifetimes."""
    return _rename_subject_count(
        parametric.short_stayer_mixture(Inputs(spark, folder).lazy_lps(), _COHORT)
    )


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Kaplan-Meier curves of customer lifetime per market segment, using off-chain order data."""
    inputs = Inputs(spark, folder)
    lifetimes = activity_lifetimes(
        inputs.read("orders"), "o_custkey", "date(o_orderdate)", _CUSTOMER_IDLE_DAYS
    )
    customers = lifetimes.join(inputs.read("customer"), expr("o_custkey = c_custkey"))
    km_curves = curves.kaplan_meier(
        customers, ["c_mktsegment"], duration="duration_days"
    )
    return km_curves.select(
        "c_mktsegment", "duration_days", *_EVENT_TABLE_COLUMNS, "survival"
    )


def _fit_survival_curves(
    spark: SparkSession, folder: str, by: Sequence[str]
) -> DataFrame:
    return curves.kaplan_meier(Inputs(spark, folder).lazy_lps(), by)


def _duration_days_columns() -> list:
    return alias_exprs(duration_days=seconds_to_days("duration_seconds"))


def _rename_subject_count(estimates: DataFrame) -> DataFrame:
    return estimates.withColumnRenamed("n_subjects", "n_lps")
