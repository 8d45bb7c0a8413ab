"""Streaming ingestion of saved campaign service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from poolstay.operators.campaigns import (
    deduplicate_campaigns,
    flatten_campaigns,
    filter_new_campaigns,
)
from poolstay.sources import schemas
from poolstay.sources.exports import Exports
from poolstay.sources.warehouse import RAW, STATE, Warehouse
from poolstay.streaming.runner import run_available_now


def stream_campaign_inserts(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Insert each new campaign from its lowest-id response; existing campaigns are never updated.

    Files can arrive out of response order, so micro-batches only stage candidates, and the final
    deduplication runs once the stream has caught up. Returns the log of all campaigns inserted by
    the stream, each with its source response id.
    """
    inserts_table = warehouse.table(
        RAW, "campaign_inserts", f"{schemas.CAMPAIGNS}, response_id bigint"
    )
    candidates_table = warehouse.table(
        STATE, "campaign_candidates", f"{inserts_table.schema}, pos int"
    )

    def deduplicate_new_campaigns(campaign_versions: DataFrame) -> DataFrame:
        return filter_new_campaigns(
            deduplicate_campaigns(campaign_versions, order=("response_id", "pos")),
            warehouse.campaigns.read(),
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        candidates_table.append(deduplicate_new_campaigns(batch_df), tag)

    run_available_now(
        flatten_campaigns(exports.stream("campaign_payloads")),
        warehouse,
        "campaign_inserts",
        process_batch,
    )
    for tag in candidates_table.tags()[-1:]:
        inserts_table.append(
            filter_new_campaigns(
                deduplicate_new_campaigns(candidates_table.read()), inserts_table.read()
            ),
            tag,
        )
        warehouse.campaigns.append(
            filter_new_campaigns(inserts_table.read(), warehouse.campaigns.read()), tag
        )
    return inserts_table.read()
