"""Intermediate tables stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder

_BLOCK_FOLDER: ContextVar[str | None] = ContextVar("scratch_block_folder", default=None)


def resolve_shared_folder(checkpoint_dir: str | None, master: str) -> str:
    """Return a directory accessible to all executors. It must be configured unless Spark runs in local mode."""
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`. What is put there lasts until the application ends."""
    return f"{_get_current_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, so they do not accumulate in long-running applications."""
    with Folder(spark.sparkContext, _get_current_folder(spark)).child_for_block(
        "block"
    ) as folder:
        token = _BLOCK_FOLDER.set(folder)
        try:
            yield
        finally:
            _BLOCK_FOLDER.reset(token)


def materialize(
    rows: DataFrame, purpose: str, folders_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, truncates the lineage, supports column
    pruning, and gives the planner accurate size statistics. If `folders_by` is set, the table is
    partitioned by that column to enable partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path, partitionBy=folders_by)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that Spark computes while `rows` is written, without a second pass.

    Write the returned DataFrame without an intervening shuffle. Spark counts each partition of a
    job's final stage exactly once despite retries, but does not guarantee this for earlier stages.
    """
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        ),
        observation,
    )


def get_application_folder(spark: SparkSession) -> str:
    """The application's own folder under `spark.checkpoint.dir`, which outlasts every `scratch_block`."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    return _create_application_folder(
        context, resolve_shared_folder(checkpoint_dir, context.master)
    )


def _get_current_folder(spark: SparkSession) -> str:
    return _BLOCK_FOLDER.get() or get_application_folder(spark)


@cache
def _create_application_folder(context: SparkContext, shared: str) -> str:
    return Folder(context, shared).child_until_exit("tallyhouse")
