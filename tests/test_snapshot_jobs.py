"""Tests that every snapshot job produces the same result as a full recomputation."""

from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.model import PRODUCTS, RECEIPTS, SALES, SNAPSHOT, DateSpan
from tallyhouse.operators.stock import derive_stock
from tallyhouse.plans.refresh import compact_large_patches
from tallyhouse.plans.snapshot import (
    extend_snapshot,
    reload_snapshot,
    restate_products,
    restate_snapshot,
    store_snapshot,
    read_stored_stock,
)
from tests.builders import (
    collect_row_counts,
    count_rows_in_new_files,
    collect_rows,
    count_shuffled_rows,
    typed,
)


def may(day):
    return date(2020, 5, day)


def may_span_until(day):
    return DateSpan(may(1), may(day))


def sales(spark, *rows):
    return typed(
        spark,
        SALES,
        [
            {"product_id": product_id, "order_date": may(day), "actual_qty_sold": qty}
            for product_id, day, qty in rows
        ],
    )


@pytest.fixture(scope="module")
def products(spark):
    return typed(spark, PRODUCTS, [{}] * 30)


@pytest.fixture(scope="module")
def receipts(spark):
    return typed(
        spark,
        RECEIPTS,
        [
            {"product_id": "1", "receipt_date": may(day), "received_quantity": 10}
            for day in (3, 6)
        ],
    )


def assert_stored_stock_matches(warehouse, stock):
    expected = collect_row_counts(stock.daily_rows())
    stored = read_stored_stock(warehouse.tables())
    assert warehouse.read(SNAPSHOT.name).dtypes == list(SNAPSHOT.columns.items())
    assert collect_row_counts(warehouse.read(SNAPSHOT.name)) == expected
    assert collect_row_counts(stored.daily_rows()) == expected
    assert (stored.days, stored.calendar, stored.ids_trimmed) == (
        stock.days,
        stock.calendar,
        stock.ids_trimmed,
    )


@pytest.mark.parametrize(
    "stored_until", [2, 4], ids=["from empty", "from stored totals"]
)
def test_extend_snapshot_appends_new_days_idempotently(
    spark, warehouse, products, receipts, stored_until
):
    inputs = (products, receipts, sales(spark, ("1", 4, 3), (" 2", 8, 1), ("1", 20, 1)))
    store_snapshot(derive_stock(*inputs, may_span_until(stored_until)), warehouse)
    existing_files = set(warehouse.read(SNAPSHOT.name).inputFiles())

    assert extend_snapshot(*inputs, may_span_until(9), warehouse).count() == 30 * (
        9 - stored_until
    )
    assert extend_snapshot(*inputs, may_span_until(9), warehouse).isEmpty()
    assert_stored_stock_matches(warehouse, derive_stock(*inputs, may_span_until(9)))
    assert existing_files < set(warehouse.read(SNAPSHOT.name).inputFiles())


def test_reload_snapshot_reports_products_affected_by_id_trimming(
    spark, warehouse, receipts
):
    inputs = (
        typed(spark, PRODUCTS, [{}, {}, {"product_id": "3 "}]),
        receipts,
        sales(spark, ("1 ", 5, 4), ("2", 4, 1)),
    )
    store_snapshot(derive_stock(*inputs, may_span_until(9), trim_ids=False), warehouse)
    trimmed_stock = derive_stock(*inputs, may_span_until(9))
    assert sorted(collect_rows(reload_snapshot(trimmed_stock, warehouse))) == [
        ("1", 2, 20, 16),
        ("3", 4, None, 0),
        ("3 ", 4, 0, None),
    ]
    assert_stored_stock_matches(warehouse, trimmed_stock)


def test_restate_snapshot_patches_changed_products_idempotently(
    spark, warehouse, products, receipts
):
    store_snapshot(
        derive_stock(products, receipts, sales(spark, ("1", 5, 4)), may_span_until(9)),
        warehouse,
    )
    updated_stock = derive_stock(
        products, receipts, sales(spark, ("2", 6, 4)), may_span_until(9)
    )

    restated_df = restate_snapshot(updated_stock, warehouse)
    assert sorted(
        collect_rows(
            restated_df,
            "product_id",
            "snapshot_date",
            "previous_on_hand",
            "quantity_on_hand",
        )
    ) == [
        ("1", may(5), 6, 10),
        ("1", may(6), 16, 20),
        ("2", may(6), 0, -4),
    ]
    assert_stored_stock_matches(warehouse, updated_stock)
    published_versions = warehouse.tables().versions
    assert restate_snapshot(updated_stock, warehouse).isEmpty()
    assert warehouse.tables().versions == published_versions


def test_restate_snapshot_handles_changed_date_range_and_product_set(
    spark, warehouse, products, receipts
):
    store_snapshot(
        derive_stock(products, receipts, sales(spark, ("2", 1, 0)), may_span_until(9)),
        warehouse,
    )
    updated_stock = derive_stock(
        products.where("product_id != '9'"),
        receipts,
        sales(spark, ("2", 7, 0)),
        may_span_until(9),
    )
    assert collect_row_counts(
        restate_snapshot(updated_stock, warehouse), "snapshot_date", "previous_on_hand"
    ) == {(may(7), None): 29}
    assert_stored_stock_matches(warehouse, updated_stock)


def test_restate_snapshot_writes_only_changed_rows_for_many_products(
    spark, warehouse, products
):
    calendar = DateSpan(date(2019, 1, 1), may(9))
    receipts = typed(
        spark,
        RECEIPTS,
        [{"product_id": "1", "receipt_date": calendar.first, "received_quantity": 10}],
    )
    store_snapshot(
        derive_stock(products, receipts, sales(spark, ("1", 8, 1)), calendar), warehouse
    )
    existing_files = set(warehouse.read(SNAPSHOT.name).inputFiles())
    updated_sales = sales(spark, ("1", 8, 1), *((str(i), 7, 2) for i in range(20)))
    updated_stock = derive_stock(products, receipts, updated_sales, calendar)

    assert restate_snapshot(updated_stock, warehouse).count() == 38
    assert_stored_stock_matches(warehouse, updated_stock)
    assert count_rows_in_new_files(warehouse.read(SNAPSHOT.name), existing_files) == 38


def test_compacting_restatement_does_not_shuffle_daily_rows(
    spark, warehouse, products, configure
):
    calendar = DateSpan(date(2019, 1, 1), may(9))
    receipts = typed(
        spark,
        RECEIPTS,
        [{"product_id": "1", "receipt_date": calendar.first, "received_quantity": 10}],
    )
    store_snapshot(
        derive_stock(products, receipts, sales(spark, ("1", 8, 1)), calendar), warehouse
    )
    updated_stock = derive_stock(
        products, receipts, sales(spark, ("1", 8, 1), ("2", 1, 3)), calendar
    )
    restate_snapshot(updated_stock, warehouse)
    compact_large_patches(warehouse)
    assert warehouse.tables().versions[SNAPSHOT.name].patches

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        count_shuffled_rows(spark, lambda: compact_large_patches(warehouse))
        < 30 * len(calendar) / 10
    )
    assert not warehouse.tables().versions[SNAPSHOT.name].patches
    assert_stored_stock_matches(warehouse, updated_stock)


def test_restate_products_recomputes_only_requested_products(
    spark, warehouse, products, receipts
):
    store_snapshot(
        derive_stock(products, receipts, sales(spark, ("1", 5, 4)), may_span_until(9)),
        warehouse,
    )
    updated_sales = sales(spark, (" 2", 5, 4), ("3", 4, 1))
    product_ids_df = spark.createDataFrame(
        [("1",), (" 2",), ("unknown",)], "product_id string"
    )

    restated_df = restate_products(
        product_ids_df, products, receipts, updated_sales, warehouse
    )

    assert collect_row_counts(restated_df, "product_id") == {("1",): 2, ("2",): 2}
    assert_stored_stock_matches(
        warehouse,
        derive_stock(
            products,
            receipts,
            updated_sales.where("product_id != '3'"),
            may_span_until(9),
        ),
    )


def test_extend_snapshot_backfills_new_product_after_restatement(
    spark, warehouse, products, receipts
):
    inputs = (products, receipts, sales(spark, ("2", 4, 3), ("2", 8, 1)))
    existing_products = products.where("product_id != '1'")
    store_snapshot(
        derive_stock(existing_products, receipts, sales(spark), may_span_until(4)),
        warehouse,
    )
    restate_snapshot(
        derive_stock(existing_products, *inputs[1:], may_span_until(4)), warehouse
    )

    assert extend_snapshot(*inputs, may_span_until(9), warehouse).count() == 30 * 4 + 2
    assert_stored_stock_matches(warehouse, derive_stock(*inputs, may_span_until(9)))


def test_snapshot_with_duplicate_keys_is_not_published(
    spark, warehouse, products, receipts
):
    stock = derive_stock(products, receipts, sales(spark), may_span_until(9))
    with pytest.raises(DataQualityError):
        store_snapshot(
            replace(
                stock,
                intervals=stock.intervals.union(
                    stock.during(may_span_until(3)).intervals
                ),
            ),
            warehouse,
        )
    assert not warehouse.tables().versions
