"""Warehouse catalog: the location and schema of each table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from poolstay.domain import LOG_KEY, LP_KEY, POOL_KEY
from poolstay.events import EventLayout
from poolstay.functions.parsing import parse_long
from poolstay.session import new_scratch_path
from poolstay.sources import schemas
from poolstay.sources.pruning import Bucketing, bucket_by_block, bucket_by_key
from poolstay.sources.tables import KeyedTable, Table

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
ANALYSIS = "analysis"
STATE = "state"
LAYERS = (RAW, STAGING, MARTS, ANALYSIS, STATE)


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``<root>/<layer>/<name>``, and temporary views named ``<layer>_<name>``.

    ``layer_names`` overrides layer names, for example ``{"marts": "marts_dev"}`` for a development build.
    """

    spark: SparkSession
    root: str
    layer_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def layer_name(self, layer: str) -> str:
        """Return the layer's name override with whitespace trimmed, falling back to the default name."""
        return self.layer_names.get(layer, "").strip() or layer

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.layer_name(layer)}/{name}"

    def table(
        self,
        layer: str,
        name: str,
        schema: str | None = None,
        bucketing: Bucketing | None = None,
    ) -> Table:
        return Table(self.spark, self.path(layer, name), schema, bucketing)

    def keyed_table(
        self,
        layer: str,
        name: str,
        schema: str,
        key: Sequence[str],
        bucketing: Bucketing | None = None,
        **options,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(layer, name), schema, bucketing, key=key, **options
        )

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a temporary view over ``df`` and return the view."""
        view_name = "`" + f"{self.layer_name(layer)}_{name}".replace("`", "``") + "`"
        df.createOrReplaceTempView(view_name)
        return self.spark.table(view_name)

    @property
    def logs(self) -> Table:
        """Deduplicated raw logs."""
        return self.table(RAW, "logs", schemas.LANDED_LOGS, bucket_by_block())

    @property
    def log_extents(self) -> Table:
        """The block ranges of each pool's logs in the raw layer."""
        return self.table(
            STATE,
            "log_extents",
            f"{schemas.string_schema(*POOL_KEY)}, first_block bigint, last_block bigint",
        )

    @property
    def blocks(self) -> Table:
        """Deduplicated blocks referenced by the raw logs."""
        return self.table(RAW, "blocks", schemas.LANDED_BLOCKS, bucket_by_block())

    @property
    def quarantine(self) -> KeyedTable:
        """Logs that have no block timestamp or failed decoding, stored in full with the rejection reason."""
        return self.keyed_table(RAW, "rejected_logs", schemas.REJECTED_LOGS, LOG_KEY)

    def events(self, layout: EventLayout) -> Table:
        """Return the table of decoded events of one type, stored as strings."""
        return self.table(
            RAW,
            layout.table,
            schemas.string_schema(*layout.columns),
            bucket_by_block(parse_long("block_number")),
        )

    def imported_keys(self, layout: EventLayout) -> Table:
        """Return the key index of events imported from an earlier deployment, for lookups regardless of block."""
        schema = "chain_name string, transaction_hash string, log_number bigint"
        return self.table(
            STATE,
            f"imported_{layout.name.lower()}_keys",
            schema,
            bucket_by_key("transaction_hash"),
        )

    @property
    def campaigns(self) -> Table:
        """Reward campaigns, stored as strings."""
        return self.table(RAW, "campaigns", schemas.CAMPAIGNS)

    @property
    def cursors(self) -> KeyedTable:
        """The last processed block per job and pool."""
        return self.keyed_table(
            RAW, "block_cursors", schemas.CURSORS, ("job_name", *POOL_KEY)
        )

    @property
    def lp_positions(self) -> KeyedTable:
        """The LP mart: one lifetime record per liquidity provider and pool."""
        return self.lp_mart("lp_positions")

    def lp_mart(self, name: str) -> KeyedTable:
        """Return the named table with the LP mart schema."""
        return self.keyed_table(
            MARTS, name, schemas.LP_POSITIONS, LP_KEY, bucket_by_key("pool_address")
        )

    @property
    def campaign_retention(self) -> Table:
        """The retention mart: one row of cohort metrics per pool."""
        return self.table(MARTS, "campaign_retention")
