"""Tests for exactly-once stream processing across micro-batches and restarts."""

import shutil
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.model import PRODUCTS, RECEIPTS, SALES, SALES_UPDATES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.deliveries import start_sales_upsert
from tallyhouse.streaming.plumbing import read_landing_stream
from tallyhouse.streaming.totals import (
    start_daily_sales_stream,
    start_stock_balance_stream,
)
from tests.builders import collect_row_counts, collect_rows, typed, write_staging_table


class FailAfterPublish(Warehouse):
    """Simulate a failure after a batch is published but before it is committed to the stream's checkpoint."""

    @contextmanager
    def release(self):
        with super().release() as release:
            yield release
        raise InterruptedError


def test_daily_sales_handles_late_and_duplicate_rows_after_failure(
    spark, warehouse, tmp_path
):
    def make_sales_row(row_id, order_date, amount, category="Garden"):
        return {
            "row_id": row_id,
            "order_date": order_date,
            "sales": amount,
            "category": category,
        }

    def run_stream(target):
        start_daily_sales_stream(
            read_landing_stream(spark, tmp_path / "in", SALES), target
        ).awaitTermination()

    first_batch = [
        make_sales_row(1, "02/01/2016", "$5"),
        make_sales_row(2, "31/12/2099", None),
        make_sales_row(3, "2/1/2016", "1", None),
        make_sales_row(4, None, "9"),
    ]
    write_staging_table(tmp_path / "in" / "1.parquet", SALES, first_batch)
    run_stream(warehouse)
    assert warehouse.read("daily_sales").count() == 3

    second_batch = [
        make_sales_row(1, "2/1/2016", "5.00"),
        make_sales_row(1, "2/1/2016", "6"),
        make_sales_row(5, "2/1/2016", "2", None),
        make_sales_row(6, "2/1/2016", ""),
    ]
    write_staging_table(tmp_path / "in" / "2.parquet", SALES, second_batch)
    with pytest.raises(StreamingQueryException):
        run_stream(FailAfterPublish(spark, warehouse.root))
    run_stream(warehouse)

    assert collect_row_counts(warehouse.read("daily_sales")) == {
        (date(2016, 1, 2), "Garden", 2, None, 11): 1,
        (date(2016, 1, 2), None, 2, None, 3): 1,
        (date(2099, 12, 31), "Garden", 1, None, None): 1,
    }


def test_stock_balance_aggregates_both_streams_across_micro_batches(
    spark, warehouse, tmp_path
):
    with warehouse.release() as release:
        release.replace(
            "dim_product",
            typed(
                spark,
                PRODUCTS,
                [
                    {"product_id": product_id}
                    for product_id in ("A", " A", "B ", "C", "idle")
                ],
            ),
        )
    receipt = {"receipt_id": "1", "product_id": "A ", "received_quantity": 5}
    write_staging_table(
        tmp_path / "receipts" / "1.parquet", RECEIPTS, [receipt, {"product_id": "C"}]
    )
    write_staging_table(
        tmp_path / "receipts" / "2.parquet",
        RECEIPTS,
        [receipt, {"product_id": "B", "received_quantity": 1}],
    )
    write_staging_table(
        tmp_path / "sales" / "1.parquet",
        SALES,
        [{"product_id": "A", "actual_qty_sold": 2}, {"product_id": "unknown"}],
    )
    write_staging_table(
        tmp_path / "sales" / "2.parquet",
        SALES,
        [{"product_id": "A", "actual_qty_sold": 3}],
    )

    receipts = read_landing_stream(
        spark, tmp_path / "receipts", RECEIPTS, files_per_batch=1
    )
    sales = read_landing_stream(spark, tmp_path / "sales", SALES, files_per_batch=1)
    original_conf = spark.conf.getAll
    query = start_stock_balance_stream(receipts, sales, warehouse, state_partitions=2)
    query.awaitTermination()

    assert [
        progress.stateOperators[0].numShufflePartitions
        for progress in query.recentProgress
    ] == [2, 2]
    assert spark.conf.getAll == original_conf
    assert sorted(collect_rows(warehouse.read("stock_balance"))) == [
        ("A", 5, 5, 0, True),
        ("B", 1, 0, 1, False),
        ("C", 0, 0, 0, False),
    ]


def test_stock_balance_resumes_handles_late_products_and_rejects_checkpoint_reset(
    spark, warehouse, tmp_path
):
    def publish_products(*product_ids):
        with warehouse.release() as release:
            release.replace(
                "dim_product",
                typed(
                    spark,
                    PRODUCTS,
                    [{"product_id": product_id} for product_id in product_ids],
                ),
            )

    def run_stream(target):
        streams = (
            read_landing_stream(spark, tmp_path / table.name, table)
            for table in (RECEIPTS, SALES)
        )
        start_stock_balance_stream(
            *streams, target, state_partitions=1
        ).awaitTermination()
        return dict(
            collect_rows(target.read("stock_balance"), "product_id", "quantity_on_hand")
        )

    receipts = [
        {"product_id": "A", "received_quantity": 5},
        {"product_id": "late", "received_quantity": 7},
    ]
    write_staging_table(tmp_path / "fact_receipt" / "1.parquet", RECEIPTS, receipts)
    write_staging_table(
        tmp_path / "fact_sales" / "1.parquet",
        SALES,
        [{"product_id": "A", "actual_qty_sold": 2}],
    )
    publish_products("A")
    with pytest.raises(StreamingQueryException):
        run_stream(FailAfterPublish(spark, warehouse.root))
    write_staging_table(tmp_path / "fact_receipt" / "2.parquet", RECEIPTS, receipts)
    assert run_stream(warehouse) == {"A": 3}
    publish_products("A", "late")
    assert run_stream(warehouse) == {"A": 3, "late": 7}

    root_without_checkpoint = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="another stream filled"):
        run_stream(Warehouse(spark, root_without_checkpoint))


def test_sales_upsert_handles_failure_and_out_of_order_deliveries(
    spark, warehouse, tmp_path
):
    def run_stream(target):
        start_sales_upsert(
            read_landing_stream(spark, tmp_path / "in", SALES_UPDATES), target
        ).awaitTermination()

    with warehouse.release() as release:
        release.replace("fact_sales", typed(spark, SALES, [{}, {}, {}]))
    newer_updates = [
        {"row_id": 1, "delivery_no": 2},
        {"row_id": None, "delivery_no": 2},
    ]
    write_staging_table(
        tmp_path / "in" / "newer" / "part.parquet", SALES_UPDATES, newer_updates
    )
    with pytest.raises(StreamingQueryException):
        run_stream(FailAfterPublish(spark, warehouse.root))

    write_staging_table(
        tmp_path / "in" / "older" / "part.parquet",
        SALES_UPDATES,
        [{"row_id": n, "delivery_no": 1} for n in (1, 2, 4)],
    )
    write_staging_table(
        tmp_path / "in" / "again" / "part.parquet", SALES_UPDATES, newer_updates
    )
    run_stream(warehouse)

    assert sorted(
        collect_rows(warehouse.read("fact_sales"), "row_id", "delivery_no")
    ) == [(1, 2), (2, 1), (3, None), (4, 1)]
    assert collect_rows(
        warehouse.read("quarantine_fact_sales_update"), "reject_reason", "copies"
    ) == [("missing row_id", 1)]
