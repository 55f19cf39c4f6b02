"""Two-pass external shuffle of a corpus into training shards.

The first pass partitions rows by seeded hashes: the id determines the shard, and the full row
determines the bucket within it. Buckets are sized to fit in memory. The second pass applies a
Fisher-Yates shuffle to each bucket and writes it. A shard is the concatenation of its buckets, so
every permutation of its rows is equally likely. Output is deterministic for the same rows and seed,
regardless of input partitioning or task retries.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import run_start_mask, prepare_workers
from tallyhouse.llm.corpus import (
    DOC_KEY,
    nest_rows,
    row_hash,
    unnest_rows,
    text_or_empty,
    with_duplicate_index,
)
from tallyhouse.operators.combining import join_lookup
from tallyhouse.sources.files import Folder

_BUCKET_KEY = ["shard", "bucket"]
_ROW_OVERHEAD_BYTES = 100


def write_shards(
    docs: DataFrame,
    target: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> None:
    """Write every row once, to Parquet files under `target/rows/shard=S/bucket=B`, in shuffled order.

    Duplicate rows are all written, distributed across their shard's buckets. Null ids share a shard,
    and texts are unchanged. Columns named `shard`, `bucket` or `slot` are overwritten. Empty input
    produces empty shards. The target must not exist, and `schema.ddl` marks the write as complete.

    Args:
        bucket_bytes: average text size per bucket. A task holds one bucket at a time.
    """
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(
            F.sum(F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_buckets = max(1, ceil(total_bytes / shards / bucket_bytes))

    sharded = nest_rows(
        docs,
        row_hash(docs).alias("row_key"),
        assign_shard(F.col("doc_id"), shards, seed).alias("shard"),
    )
    bucketed = with_duplicate_index(sharded, [*DOC_KEY, "row_key"]).withColumn(
        "bucket",
        F.pmod(F.xxhash64(F.lit(seed), "row_key", "copy"), F.lit(num_buckets)).cast(
            "int"
        ),
    )

    # Only bucket keys, counts and row indices are sent to Python. The rows stay in the JVM and are then sorted by slot.
    bucket_window = Window.partitionBy(_BUCKET_KEY).orderBy("row_key", "copy")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = bucketed.withColumns(
        {
            "rows": F.count("*").over(full_window),
            "place": F.row_number().over(bucket_window) - 1,
        }
    )
    prepare_workers(spark)
    slot_udf = F.arrow_udf(
        lambda *columns: _assign_slots(
            *(column.to_numpy() for column in columns), seed
        ),
        "long",
    )
    rows = numbered.withColumn("slot", slot_udf(*_BUCKET_KEY, "rows", "place"))
    rows = unnest_rows(rows, **{name: F.col(name) for name in (*_BUCKET_KEY, "slot")})
    rows.sortWithinPartitions(*_BUCKET_KEY, "slot").write.parquet(
        f"{target}/rows", partitionBy=_BUCKET_KEY, compression="zstd"
    )

    bucket_counts = (
        spark.read.schema(rows.schema)
        .parquet(f"{target}/rows")
        .groupBy(_BUCKET_KEY)
        .count()
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - F.col("count")
    bucket_counts.withColumn("first_slot", bucket_offset).write.parquet(
        f"{target}/buckets"
    )
    Folder(spark.sparkContext, target).add_text("schema.ddl", rows.schema.toDDL())


def read_shards(spark: SparkSession, target: str) -> DataFrame:
    """Read the written rows with their `shard`, `bucket` and `slot` (the zero-based position within the shard)."""
    schema = Folder(spark.sparkContext, target).read_text("schema.ddl")
    rows = (
        spark.read.schema(schema)
        .parquet(f"{target}/rows")
        .select(F.struct("*").alias("row"), *_BUCKET_KEY)
    )
    bucket_offsets = spark.read.parquet(f"{target}/buckets").drop("count")
    return unnest_rows(
        join_lookup(rows, bucket_offsets, _BUCKET_KEY),
        slot=F.col("first_slot") + F.col("row.slot"),
    )


def assign_shard(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """Assign a shard by rendezvous hashing on the id, so that adding a shard only moves rows into the new one."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def score_shard(shard: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), doc_id.cast("long"), shard), shard.alias("shard")
        )

    return F.array_max(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), score_shard)
    )["shard"]


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(size)`, swapping each element with itself or a later one."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _assign_slots(
    shard: np.ndarray,
    bucket: np.ndarray,
    bucket_size: np.ndarray,
    row_index: np.ndarray,
    seed: int,
) -> pa.Array:
    """Return each row's shuffled position within its bucket. The rows of a bucket are expected to be contiguous."""
    slots = np.empty(len(row_index), np.int64)
    for start, end in pairwise(
        [
            *np.flatnonzero(run_start_mask(shard) | run_start_mask(bucket)),
            len(row_index),
        ]
    ):
        rng = np.random.default_rng(
            [seed % 2**64, int(shard[start]), int(bucket[start])]
        )
        slots[start:end] = np.take(
            fisher_yates(bucket_size[start], rng), row_index[start:end]
        )
    return pa.array(slots)
