"""Input DataFrames and setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolstay.domain import POOL_KEY
from poolstay.jobs.history import import_tables
from poolstay.jobs.marts import RawTables
from poolstay.operators import campaigns, incentives, lifetimes, retention, staging
from poolstay.operators.logs import add_block_height, add_log_keys
from poolstay.session import checkpoint, materialise_as_parquet, run_concurrently
from poolstay.sources.exports import Exports
from poolstay.sources.warehouse import Warehouse


class Inputs(Exports):
    """Reader for exported tables that also builds the upstream models most queries depend on."""

    def logs(self) -> DataFrame:
        return add_log_keys(self.read("raw_logs"))

    def blocks(self) -> DataFrame:
        return add_block_height(self.read("raw_blocks"))

    def raw_tables(self) -> RawTables:
        return RawTables(
            *map(
                self.read,
                ("lp_mint_events", "lp_burn_events", "lp_swap_events", "raw_campaigns"),
            )
        )

    def events(self) -> DataFrame:
        return staging.stage_lp_events(
            self.read("lp_mint_events"), self.read("lp_burn_events")
        )

    def swaps(self) -> DataFrame:
        return staging.stage_swaps(self.read("lp_swap_events"))

    def campaigns(self) -> DataFrame:
        return staging.stage_campaigns(self.read("raw_campaigns"))

    def resolved_pools(self) -> DataFrame:
        return campaigns.resolve_opportunities(
            self.read("tracked_pools"), self.read("opportunities")
        )

    def lazy_lps(self) -> DataFrame:
        """Return the LP mart without materialising it, for queries that read it once."""
        return lifetimes.lp_positions(self.events(), self.campaigns())

    def lps(self) -> DataFrame:
        """Return the checkpointed LP mart, for queries that read it repeatedly."""
        return checkpoint(self.lazy_lps())

    def pool_lifetimes(self) -> DataFrame:
        """Like :meth:`lps`, but select only the pool key, cohort, status and duration columns."""
        return checkpoint(
            self.lazy_lps().select(*POOL_KEY, "lp_cohort", "status", "duration_seconds")
        )

    def models(self) -> dict[str, DataFrame]:
        """Return the three staging models and the two marts, keyed by name."""
        lps = self.lps()
        marts = {
            "lp_positions": lps,
            "campaign_retention": retention.campaign_retention(lps),
        }
        return self.raw_tables().staged() | marts

    def periods(self) -> DataFrame:
        """Return the incentive periods, materialised as Parquet."""
        return materialise_as_parquet(
            incentives.incentive_periods(self.campaigns(), self.resolved_pools())
        )

    def lps_and_periods(self) -> list[DataFrame]:
        return run_concurrently(self.spark, self.lps, self.periods)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *seed_tables: str
) -> tuple[Inputs, Warehouse]:
    """Return the folder's inputs and a new scratch warehouse seeded with the named exported tables."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    import_tables(inputs, warehouse, seed_tables)
    return inputs, warehouse
