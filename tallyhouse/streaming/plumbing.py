"""Helpers for streaming from a landing directory and passing each micro-batch to a warehouse job."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import Table
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import scratch_block
from tallyhouse.sources.warehouse import Warehouse

# Use RocksDB because the state holds a key for every row ever seen and would not fit in the executor heaps.
# Session settings take precedence over these defaults.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


class MicroBatch(NamedTuple):
    """Identifier for a micro-batch.

    `number` increases within a stream. `stream_id` is stable across restarts until the checkpoint is reset.
    """

    stream_id: str
    number: int


def read_landing_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` and its subdirectories using the table's staging schema."""
    reader = spark.readStream.schema(table.staging_schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def start_stream(
    df: DataFrame,
    name: str,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, MicroBatch], None],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` with each micro-batch and its identifier.

    The checkpoint is stored under the warehouse root, so a restart resumes where the stream stopped.
    A restart may replay one batch, so `write_batch` must be idempotent. For stateful streams,
    `write_batch` must fully consume the batch once for Spark to commit the state.

    Args:
        interval: The trigger interval, such as `"5 minutes"`. If omitted, the stream processes
            all available data and stops.
        state_partitions: The number of state store partitions. Defaults to the session's shuffle
            partitions and cannot be changed after the stream's first start.
    """
    spark = df.sparkSession
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(spark.sparkContext, checkpoint_dir).read_text("metadata")
        )["id"]
        with scratch_block(batch_df.sparkSession):
            write_batch(batch_df, MicroBatch(stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update").foreachBatch(run_batch).trigger(**trigger)
    )
    with _STREAM_START_LOCK:
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _override_spark_conf(spark, settings):
            return writer.option("checkpointLocation", checkpoint_dir).start()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can then be restored."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
