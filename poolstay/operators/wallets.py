"""Wallet analytics across pools and chains: clustering, approximate distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.functions import alias_exprs
from poolstay.functions.dates import day_number
from poolstay.operators.graphs import connected_components
from poolstay.operators.joins import lookup_join
from poolstay.session import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def wallet_clusters(mints: DataFrame, max_clients: int = 10) -> DataFrame:
    """Cluster wallets linked as sender and owner in staged Mints, so that each entity is counted once.

    A wallet that sends for more than ``max_clients`` other owners is treated as a router. Its edges are
    excluded because its clients are unrelated. The cluster ID is the smallest wallet address in the cluster.
    """
    pairs = checkpoint(mints.select("sender", "owner").distinct())
    roles = pairs.selectExpr(
        "stack(2, sender, sender != owner, owner, false) AS (wallet, serves_other)"
    )
    wallets = roles.filter("wallet IS NOT NULL").groupBy("wallet")
    wallets = checkpoint(
        wallets.agg(*alias_exprs(is_router=f"count_if(serves_other) > {max_clients}"))
    )

    edges = pairs.filter("sender != owner").toDF("a", "b")
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            wallets.filter("is_router").select(*alias_exprs(**{endpoint: "wallet"})),
            [endpoint],
            "left_anti",
        )
    members = checkpoint(
        connected_components(edges).withColumnRenamed("node", "wallet")
    )
    clusters = members.groupBy("component").agg(
        *alias_exprs(cluster_id="min(wallet)", cluster_size="count(*)")
    )
    return wallets.join(
        lookup_join(members, clusters, ["component"]), "wallet", "left"
    ).select(
        "wallet",
        *alias_exprs(
            cluster_id="coalesce(cluster_id, wallet)",
            cluster_size="coalesce(cluster_size, 1)",
        ),
        "is_router",
    )


def approx_distinct_wallets(events: DataFrame) -> DataFrame:
    """Estimate distinct LP wallets per chain and month, with subtotals and a grand total.

    One HyperLogLog sketch is built per chain and month. Totals merge the sketches to avoid double counting.
    """
    month = f"trunc(date_from_unix_date({day_number('block_timestamp')}), 'month')"
    sketches = (
        events.filter("owner IS NOT NULL AND block_timestamp IS NOT NULL")
        .groupBy("chain_name", *alias_exprs(event_month=month))
        .agg(
            *alias_exprs(
                n_events="count(*)",
                wallets=f"hll_sketch_agg(xxhash64(owner), {_SKETCH_BITS})",
            )
        )
    )
    return sketches.cube("chain_name", "event_month").agg(
        *alias_exprs(
            n_events="sum(n_events)",
            n_wallets="hll_sketch_estimate(hll_union_agg(wallets))",
        )
    )


def heavy_swap_senders(swaps: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the senders (typically routers and bots) with at least ``min_percent`` of a chain's staged swaps, using exact counts."""
    swaps_with_sender = swaps.filter("sender IS NOT NULL")
    sender_counts = swaps_with_sender.groupBy("chain_name", "sender").agg(
        *alias_exprs(n_swaps="count(*)")
    )
    chain_counts = swaps_with_sender.groupBy("chain_name").agg(
        *alias_exprs(n_chain_swaps="count(*)")
    )
    return lookup_join(
        sender_counts,
        chain_counts,
        ["chain_name"],
        where=f"100 * n_swaps >= {min_percent} * n_chain_swaps",
    )
