"""Behavioural segmentation of wallets into groups such as reward seekers and long-term holders."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from poolstay.domain import DAY, DURING_CAMPAIGN
from poolstay.functions import alias_exprs
from poolstay.models.features import MAX_ITERATIONS, require_convergence, with_features
from poolstay.session import checkpoint

# Maps each wallet feature to the SQL expression that transforms it for clustering.
WALLET_FEATURES = {
    "n_pools": "ln(n_pools)",
    "mean_positions": "ln(mean_positions)",
    "mean_days": "log1p(mean_days)",
    "exit_share": "exit_share",
    "campaign_share": "campaign_share",
}

_SEED = 7
_WALLETS_PER_PARTITION = 50_000
_EPSILON = 1e-12


def segment_wallets(lps: DataFrame, num_segments: int = 5) -> DataFrame:
    """Aggregate each wallet's features across pools and assign a ``segment`` by k-means on the standardised features."""
    wallets = (
        lps.filter("duration_seconds IS NOT NULL")
        .groupBy("owner")
        .agg(
            *alias_exprs(
                n_pools="count(*)",
                mean_positions="sum(total_positions) / count(*)",
                mean_days=f"sum(duration_seconds) / count(*) / {DAY}",
                exit_share="sum(status) / count(*)",
                campaign_share=f"count_if(lp_cohort = '{DURING_CAMPAIGN}') / count(*)",
            )
        )
    )
    wallets = checkpoint(wallets)
    stat_exprs = (
        f"struct(avg({expr}), stddev_pop({expr}))" for expr in WALLET_FEATURES.values()
    )
    wallet_count, *feature_stats = wallets.selectExpr("count(*)", *stat_exprs).first()
    standardised_exprs = [
        f"({expr} - {mean:.17e}) / {stddev:.17e}"
        for expr, (mean, stddev) in zip(WALLET_FEATURES.values(), feature_stats)
        if stddev is not None and stddev > _EPSILON
    ]
    if not standardised_exprs:
        return wallets.select("*", *alias_exprs(segment="0"))
    features_df = with_features(wallets, standardised_exprs)
    # Initial centroids are sampled by position within partitions, so partitioning and row order must be deterministic.
    training_df = features_df.repartition(
        wallet_count // _WALLETS_PER_PARTITION + 1, "owner"
    ).sortWithinPartitions("owner")
    model = KMeans(
        k=num_segments,
        seed=_SEED,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        predictionCol="segment",
    ).fit(training_df)
    require_convergence("k-means", model.summary.numIter)
    return model.transform(features_df).drop("features")


def compute_segment_centroids(segmented_wallets: DataFrame) -> DataFrame:
    """Return each segment's size, feature means and centroid in the transformed feature space."""
    mean_exprs = {feature: f"avg({feature})" for feature in WALLET_FEATURES}
    centroid_fields = ", ".join(
        f"avg({expr}) AS {feature}" for feature, expr in WALLET_FEATURES.items()
    )
    return segmented_wallets.groupBy("segment").agg(
        *alias_exprs(
            n_wallets="count(*)", **mean_exprs, centre=f"struct({centroid_fields})"
        )
    )
