"""Publish the staging views, build and validate the marts, and update the LP mart incrementally between builds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from poolstay.events import BURN, MINT, SWAP
from poolstay.functions import sql_literal, alias_exprs
from poolstay.jobs.lp_mart import LpMart
from poolstay.operators import quality, retention, staging
from poolstay.operators.joins import union_by_name
from poolstay.sources.warehouse import ANALYSIS, MARTS, STAGING, STATE, Warehouse


@dataclass(frozen=True)
class RawTables:
    """The raw, string-typed source tables of the staging layer."""

    mints: DataFrame
    burns: DataFrame
    swaps: DataFrame
    campaigns: DataFrame

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> RawTables:
        event_dfs = (warehouse.events(layout).read() for layout in (MINT, BURN, SWAP))
        return cls(*event_dfs, warehouse.campaigns.read())

    def staged(self) -> dict[str, DataFrame]:
        """Return the staging models keyed by name."""
        return {
            "stage_lp_events": staging.stage_lp_events(self.mints, self.burns),
            "stage_swaps": staging.stage_swaps(self.swaps),
            "stage_campaigns": staging.stage_campaigns(self.campaigns),
        }


@dataclass(frozen=True)
class CheckOutcome:
    """Result of the data quality checks: the overall status and the persisted report with one row per check."""

    passed: bool
    report: DataFrame


def build_warehouse(
    warehouse: Warehouse, raw_tables: RawTables | None = None
) -> DataFrame:
    """Publish the staging views over ``raw_tables`` (default: the warehouse's tables) and overwrite both marts.

    Marts are fully rebuilt because a single new campaign can change any provider's cohort. Returns
    one summary row per relation, computed by reading it back.
    """
    views = _publish_layer(
        warehouse, STAGING, (raw_tables or RawTables.stored_in(warehouse)).staged()
    )
    lp_positions_df = LpMart(warehouse).rebuild(
        views["stage_lp_events"], views["stage_campaigns"]
    )
    retention_df = warehouse.campaign_retention.replace(
        retention.campaign_retention(lp_positions_df)
    )
    tables = _publish_layer(
        warehouse,
        MARTS,
        {"lp_positions": lp_positions_df, "campaign_retention": retention_df},
    )
    return union_by_name(
        df.agg(*alias_exprs(n_rows="count(*)")).select(
            *alias_exprs(
                model=sql_literal(name),
                layer=sql_literal(warehouse.layer_name(layer)),
                kind=sql_literal(kind),
            ),
            "n_rows",
            *alias_exprs(n_columns=str(len(df.columns))),
        )
        for layer, kind, relations in (
            (STAGING, "view", views),
            (MARTS, "table", tables),
        )
        for name, df in relations.items()
    )


def publish_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register a built warehouse's models as SQL views in this session, without rebuilding, and return them by name."""
    marts = {
        "lp_positions": warehouse.lp_positions.read(),
        "campaign_retention": warehouse.campaign_retention.read(),
    }
    staging_models = RawTables.stored_in(warehouse).staged()
    return {
        **_publish_layer(warehouse, STAGING, staging_models),
        **_publish_layer(warehouse, MARTS, marts),
    }


def run_checks(
    warehouse: Warehouse, models: Mapping[str, DataFrame] | None = None
) -> CheckOutcome:
    """Run all data quality checks on ``models`` (default: the warehouse's views and marts) and persist the report."""
    results_df = quality.quality_report(models or publish_views(warehouse))
    report_df = warehouse.table(ANALYSIS, "quality_report").replace(results_df)
    return CheckOutcome(
        passed=report_df.filter("NOT passed").count() == 0, report=report_df
    )


def store_failures(
    warehouse: Warehouse, models: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Like :func:`run_checks`, but persist and return every failing row or value."""
    failures_df = quality.quality_failures(models or publish_views(warehouse))
    return warehouse.table(ANALYSIS, "quality_failures").replace(failures_df)


def init_lp_mart(
    warehouse: Warehouse, events_df: DataFrame, campaigns_df: DataFrame
) -> None:
    """Initialize the LP mart from historical events. Later batches are applied in full, so they must not overlap them."""
    LpMart(warehouse).rebuild(events_df, campaigns_df, remember_events=False)


def merge_lp_positions(
    warehouse: Warehouse, batch_df: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Merge a batch of staged events into the existing LP mart and return the changed rows; see :meth:`LpMart.merge`."""
    return LpMart(warehouse).merge(batch_df, campaigns_df)


def _publish_layer(
    warehouse: Warehouse, layer: str, models: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return {name: warehouse.publish(layer, name, df) for name, df in models.items()}
