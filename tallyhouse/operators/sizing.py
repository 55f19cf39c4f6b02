"""DataFrame size estimates, broadcast checks and output rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Approximate size of an (id, date) key in a join's hash table.
_BYTES_PER_KEY = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a scan. It tends to overestimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def can_broadcast_keys(spark: SparkSession, key_count: int) -> bool:
    """Like `can_broadcast`, but based on key count, for highly compressed data whose file size is misleading."""
    return key_count * _BYTES_PER_KEY <= spark._jconf.autoBroadcastJoinThreshold()


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance the sparse output of a large scan to avoid writing one small file per task."""
    return df.hint("rebalance")
