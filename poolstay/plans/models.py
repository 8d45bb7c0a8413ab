"""Queries that train models of LP behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.models import early_exit, segments, uplift
from poolstay.models.features import build_entry_profiles
from poolstay.plans.inputs import Inputs, create_scratch_warehouse
from poolstay.session import new_scratch_path
from poolstay.sources.warehouse import ANALYSIS


def early_exit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to predict which LPs exit within 30 days of entry, and score the held-out wallets."""
    return early_exit.train_early_exit_model(
        _build_entry_profiles(spark, folder),
        new_scratch_path(spark, "early-exit-model"),
    )


def campaign_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the uplift in 30-day retention from active rewards, by LP and pool characteristics."""
    return uplift.estimate_campaign_uplift(_build_entry_profiles(spark, folder))


def wallet_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster wallets into five behavioural segments and write each segment's size and centroid."""
    inputs, warehouse = create_scratch_warehouse(spark, folder)
    segmented = segments.segment_wallets(inputs.lazy_lps())
    warehouse.table(ANALYSIS, "wallet_segment_centres").replace(
        segments.compute_segment_centroids(segmented)
    )
    return segmented


def _build_entry_profiles(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    lps, periods = inputs.lps_and_periods()
    return build_entry_profiles(lps, inputs.events(), periods)
