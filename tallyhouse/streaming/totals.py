"""Running totals over streams of staged rows: revenue per day and stock per product.

Invalid rows are dropped and exact duplicates are removed across batches. Distinct rows that share a
key are all counted, because the first is already aggregated when the second arrives. There is no
watermark because rows can arrive months late and some are dated far in the future.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import StreamResetError
from tallyhouse.functions.rows import null_safe_join_condition
from tallyhouse.model import PRODUCTS, RECEIPTS, SALES
from tallyhouse.operators.cleaning import get_valid_rows
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Release, Warehouse
from tallyhouse.streaming.plumbing import MicroBatch, start_stream

DAILY_SALES_TABLE = "daily_sales"
STOCK_BALANCE_TABLE = "stock_balance"
MOVEMENT_TOTALS_TABLE = "movement_totals"

# Salting spreads the duplicates of a row across at most this many tasks.
_SALT_BUCKETS = 256


def start_daily_sales_stream(
    staged_sales: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `daily_sales`: line count, units and revenue by order date and line category."""
    key = ["order_date", "category"]
    sales = get_valid_rows(staged_sales, SALES).select(
        "row_id", "fingerprint", *key, "actual_qty_sold", "sales"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_totals = batch_df.groupBy(key).agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(actual_qty_sold) AS units_sold"),
            F.expr("sum(sales) AS total_sales"),
        )
        batch_totals = materialize(
            batch_totals.where("order_date IS NOT NULL"), "batch-totals"
        )
        with warehouse.release() as release:
            _merge_totals_idempotently(
                release, DAILY_SALES_TABLE, batch, batch_totals, key
            )

    return start_stream(
        _deduplicate_stream(sales),
        DAILY_SALES_TABLE,
        warehouse,
        write_batch,
        interval,
        state_partitions,
    )


def start_stock_balance_stream(
    staged_receipts: DataFrame,
    staged_sales: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that maintains `stock_balance`: units received, sold and on hand, and a stockout flag.

    `movement_totals` holds totals for every product ID. On startup and after each batch, the balance is
    rebuilt for the products currently in `dim_product`, so a movement may arrive before its product is loaded.
    """
    common_exprs = ("fingerprint", "trim(product_id) AS product_id")
    receipts = get_valid_rows(staged_receipts, RECEIPTS).selectExpr(
        "receipt_id", *common_exprs, "received_quantity"
    )
    sales = get_valid_rows(staged_sales, SALES).selectExpr(
        "row_id", *common_exprs, "actual_qty_sold"
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_totals = batch_df.groupBy("product_id").agg(
            F.expr("nvl(sum(received_quantity), 0) AS received_qty"),
            F.expr("nvl(sum(actual_qty_sold), 0) AS sold_qty"),
        )
        batch_totals = materialize(batch_totals, "batch-totals")
        with warehouse.release() as release:
            _merge_totals_idempotently(
                release, MOVEMENT_TOTALS_TABLE, batch, batch_totals, ["product_id"]
            )
            _refresh_stock_balance(release)

    if MOVEMENT_TOTALS_TABLE in warehouse.tables():
        with warehouse.release() as release:
            _refresh_stock_balance(release)
    movements = receipts.unionByName(sales, allowMissingColumns=True)
    return start_stream(
        _deduplicate_stream(movements),
        STOCK_BALANCE_TABLE,
        warehouse,
        write_batch,
        interval,
        state_partitions,
    )


def _refresh_stock_balance(release: Release) -> None:
    product_ids = release.read(PRODUCTS.name).selectExpr(
        "trim(product_id) AS product_id"
    )
    balances = release.read(MOVEMENT_TOTALS_TABLE).selectExpr(
        "*",
        "received_qty - sold_qty AS quantity_on_hand",
        "received_qty <= sold_qty AND greatest(received_qty, sold_qty) > 0 AS stocked_out",
    )
    release.replace(
        STOCK_BALANCE_TABLE, balances.join(product_ids, "product_id", "left_semi")
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    A single `dropDuplicates` would shuffle all duplicates of a row to one task. To avoid that skew,
    first deduplicate on a key salted by input partition, then deduplicate the remaining rows globally.
    """
    dedup_key = [
        name
        for name in (*RECEIPTS.key, *SALES.key, "fingerprint")
        if name in df.columns
    ]
    salted_df = df.withColumn(
        "splits", F.spark_partition_id() % _SALT_BUCKETS
    ).dropDuplicates([*dedup_key, "splits"])
    return salted_df.drop("splits").dropDuplicates(dedup_key)


def _merge_totals_idempotently(
    release: Release,
    name: str,
    batch: MicroBatch,
    batch_totals: DataFrame,
    key: Sequence[str],
) -> None:
    """Add a batch's totals to the stored running totals.

    The batch identifier is committed with the table, so replaying a batch is a no-op. A stream whose
    checkpoint was reset has lost its deduplication state and is rejected with `StreamResetError`.
    """
    totals = batch_totals
    if name in release:
        last_batch = MicroBatch(*release.notes(name)["batch"])
        if last_batch.stream_id != batch.stream_id:
            raise StreamResetError(
                f"another stream filled {name}; restore its checkpoint or use a new warehouse"
            )
        if last_batch.number >= batch.number:
            return
        stored_df = release.read(name)
        matched_df = stored_df.join(
            batch_totals,
            null_safe_join_condition(stored_df, batch_totals, key),
            "left_semi",
        )
        sums = (
            F.sum(column).alias(column)
            for column in batch_totals.columns
            if column not in key
        )
        totals = matched_df.unionByName(batch_totals).groupBy(*key).agg(*sums)
    release.upsert(name, totals, key)
    release.note(name, batch=list(batch))
