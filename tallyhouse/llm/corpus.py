"""Shared helpers for corpus operators: table reads, document keys and materialization of intermediate results.

A document table has an integer `doc_id` and a `text` column. Both may contain nulls and duplicates.
Operators join results back to documents on `DOC_KEY`: the id, with nulls sorted last, and a 64-bit
hash of the text. Rows with the same key are treated as duplicates and get the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.combining import join_lookup
from tallyhouse.sources.scratch import materialize, scratch_block, new_scratch_path

DOC_KEY = ["id_key", "text_key"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPIES_PER_RUN = 256


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions for `DOC_KEY`."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [id_key.alias("id_key"), F.xxhash64(text_or_empty()).alias("text_key")]


def nest_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside its key, so intermediate columns cannot collide with input columns."""
    return docs.select(F.struct("*").alias("row"), *key_columns(), *extra_columns)


def unnest_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct and append the result columns. A result replaces an input column of the same name."""
    row = F.col("row")
    remaining_results = dict(results)
    columns = [
        (
            remaining_results.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining_results
            else row[name].alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in remaining_results.items())
    )


def row_hash(docs: DataFrame) -> Column:
    """Return a hash of all columns, regardless of their data types."""
    other_columns = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return F.xxhash64(
        text_or_empty(), F.isnull("text"), F.to_json(F.struct(*other_columns))
    )


def with_duplicate_index(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add `copy`, a zero-based index over the rows that share `key`. Such rows must be interchangeable.

    Hash or range partitioning on `copy` then distributes even heavily duplicated rows deterministically.
    Duplicates are counted before the shuffle and regenerated in parallel across tasks.
    """
    duplicate_counts = stored(
        rows.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1"),
        "repeated-rows",
    )
    first_index = F.lit(0).cast("long")
    if duplicate_counts.isEmpty():
        return rows.withColumn("copy", first_index)
    indexed_duplicates = (
        join_lookup(rows, duplicate_counts, key)
        .dropDuplicates(key)
        .withColumn(
            "run", F.expr(f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN}L))")
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, *key, "run")
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1))"
            ),
        )
        .drop("copies", "run")
    )
    return (
        join_lookup(rows, duplicate_counts, key, "left_anti")
        .withColumn("copy", first_index)
        .unionByName(indexed_duplicates)
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and immediately clean up its shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, purpose)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize `compute()` like `stored`, then delete its intermediate tables once the result is written."""
    path = new_scratch_path(spark, purpose)
    with scratch_block(spark):
        rows = compute()
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, where Spark's file-size estimate is unreliable."""
    return df.hint("merge")


def bounded_sample(rows: DataFrame, max_rows: int, sample_hash: Column) -> DataFrame:
    """Sample at most `max_rows` rows by `sample_hash`. Pre-filtering limits the shuffle to about twice that many."""
    stride = max(1, rows.count() // (2 * max_rows))
    return (
        rows.where(F.pmod(sample_hash, F.lit(stride)) == 0)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a higher-order array function."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
