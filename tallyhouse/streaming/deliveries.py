"""Streaming upserts of corrected and late-arriving order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.deliveries import merge_sales_updates
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.plumbing import MicroBatch, start_stream


def start_sales_upsert(
    updates_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into the sales fact table, tolerating out-of-order and duplicate deliveries.

    Key conflicts are detected per micro-batch, so a delivery must not span batches. Move its
    directory into the landing directory atomically, and read the stream without a batch size limit.
    """

    def upsert_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        merge_sales_updates(batch_df, warehouse)

    return start_stream(updates_df, "sales_upsert", warehouse, upsert_batch, interval)
