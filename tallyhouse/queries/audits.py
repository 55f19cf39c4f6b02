"""Data quality checks: orphan keys, duplicates, key constraints, coverage and drift."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import PRODUCTS, PURCHASES, RECEIPTS, SALES, DateSpan
from tallyhouse.operators import audits, identity, profiling, sales
from tallyhouse.operators.calendar import (
    build_dim_date,
    get_calendar_range,
    with_date_keys,
)
from tallyhouse.operators.inventory import get_snapshot_dates
from tallyhouse.operators.stock import STOCK_INPUT_COLUMNS
from tallyhouse.plans import audit, inspection
from tallyhouse.plans.star import StoredStar, open_star_schema
from tallyhouse.sources.staging import Source, Staging
from tallyhouse.sources.warehouse import Warehouse


def orphan_sales_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer IDs in sales that are missing from the customer dimension."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(star.sales, star.customers, "customer_id")


def orphan_sales_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find product IDs in sales that are missing from the product dimension."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(star.sales, star.products, "product_id")


def orphan_purchase_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find supplier IDs in purchase orders that are missing from the supplier dimension."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(star.purchases, star.suppliers, "supplier_id")


def orphan_purchase_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find product IDs in purchase orders that are missing from the product dimension."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(star.purchases, star.products, "product_id")


def orphan_receipt_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Find purchase order IDs in goods receipts that are missing from the purchase fact table."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(star.receipts, star.purchases, "purchase_order_id")


def orphan_receipt_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find product IDs in goods receipts that are missing from the product dimension."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(star.receipts, star.products, "product_id")


def orphan_product_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find product supplier IDs missing from the supplier dimension, including null if a product has no supplier."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(star.products, star.suppliers, "supplier_id")


def orphan_snapshot_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find snapshot product IDs that are missing from the product dimension or appear there only with padding."""
    star = open_star_schema(spark, source)
    return audits.find_orphan_keys(
        audit.get_snapshot_products(star), star.products, "product_id"
    )


def orphan_snapshot_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find date keys in the stored snapshot that are missing from the date dimension.

    For staging, find the keys that would be orphaned by rolling the snapshot forward without extending the calendar.
    """
    star = open_star_schema(spark, source)
    if isinstance(star, StoredStar):
        return audits.find_orphan_keys(
            audit.snapshot_days(star), star.calendar, "date_key"
        )
    extended_stock = star.fresh_stock(get_calendar_range(star.calendar))
    return audits.find_orphan_keys(
        get_snapshot_dates(extended_stock),
        build_dim_date(spark, star.trading_days),
        "date_key",
    )


def duplicate_sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate (order_id, product_id) pairs in sales, such as split shipments."""
    return audits.find_duplicate_keys(
        open_star_schema(spark, source).sales, ["order_id", "product_id"]
    )


def duplicate_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate (purchase_order_id, product_id) pairs in staging."""
    return audits.find_duplicate_keys(
        Staging(spark, source).read(PURCHASES), ["purchase_order_id", "product_id"]
    )


def duplicate_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate (receipt_id, product_id) pairs in staging."""
    return audits.find_duplicate_keys(
        Staging(spark, source).read(RECEIPTS), ["receipt_id", "product_id"]
    )


def duplicate_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate (product_id, supplier_id) pairs in staging."""
    return audits.find_duplicate_keys(
        Staging(spark, source).read(PRODUCTS), ["product_id", "supplier_id"]
    )


def duplicate_drilldown(
    spark: SparkSession,
    source: Source,
    order_id: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return the full sales lines with a duplicate (order_id, product_id), optionally filtered by order or product."""
    star = open_star_schema(spark, source)
    key_filters = {"order_id": order_id, "product_id": product_id}
    predicates = [
        F.col(name) == value for name, value in key_filters.items() if value is not None
    ]
    sales_lines = (
        star.where(SALES, reduce(operator.and_, predicates))
        if predicates
        else star.reusing({SALES: SALES.columns}).sales
    )
    duplicate_keys = audits.find_duplicate_keys(sales_lines, list(key_filters))
    return with_date_keys(
        audits.get_duplicate_rows(duplicate_keys, sales_lines),
        star.calendar,
        SALES.date_keys,
    )


def missing_date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders, shipments and receipts with no matching date key."""
    star = open_star_schema(spark, source)
    return audits.count_missing_date_keys(star.dated(SALES), star.dated(RECEIPTS))


def date_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min and max dates of the calendar, snapshot and facts to check calendar coverage."""
    columns_by_table = {
        RECEIPTS: STOCK_INPUT_COLUMNS[RECEIPTS],
        SALES: (*STOCK_INPUT_COLUMNS[SALES], "actual_ship_date"),
    }
    return audit.date_ranges(open_star_schema(spark, source).reusing(columns_by_table))


def raw_text_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min and max raw order date strings in staging as a quick format check."""
    return profiling.get_string_range(Staging(spark, source).read(SALES), "order_date")


def key_violations(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Count not-null and unique key violations in staging and in the derived calendar and snapshot.

    If `warehouse` is given, check its stored calendar and snapshot instead of the derived ones.
    """
    return audit.find_key_violations(
        Staging(spark, source), open_star_schema(spark, warehouse or source)
    )


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each of the eleven foreign key constraints."""
    columns_by_table = {
        RECEIPTS: (*STOCK_INPUT_COLUMNS[RECEIPTS], "purchase_order_id"),
        SALES: (*STOCK_INPUT_COLUMNS[SALES], "actual_ship_date", "customer_id"),
        PURCHASES: ("purchase_order_id", "product_id", "supplier_id"),
    }
    return audit.foreign_key_violations(
        open_star_schema(spark, source).reusing(columns_by_table)
    )


def row_counts(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Count rows in the staging tables and in the typed tables derived from them or stored in `warehouse`."""
    return audit.row_counts(
        Staging(spark, source),
        open_star_schema(spark, warehouse or source).reusing(STOCK_INPUT_COLUMNS),
    )


def sales_attribute_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize mismatches between denormalized order line attributes and the dimensions."""
    columns = (
        "customer_id",
        *sales.CUSTOMER_ATTRIBUTES,
        "product_id",
        *sales.PRODUCT_ATTRIBUTES,
        "sales",
    )
    star = open_star_schema(spark, source).reusing({SALES: columns})
    return sales.compute_sales_attribute_drift(
        star.sales, star.customers, star.products
    )


def product_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group product IDs that refer to the same product across code and name changes."""
    star = open_star_schema(spark, source)
    return identity.resolve_product_identities(star.products, star.sales)


def audit_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run all audits on staging and its derived tables (or `warehouse`), write findings and return pass/fail results."""
    star = open_star_schema(spark, warehouse or source)
    return audit.audit_warehouse(
        Staging(spark, source), star, Warehouse.at(spark, target)
    )


def profile_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write a preview of `table`, or all eight tables, and return each column's null count, distinct count and range."""
    return inspection.profile_warehouse(
        open_star_schema(spark, source), Warehouse.at(spark, target), table
    )


def reconcile_stock_movements(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    calendar_start: date | None = None,
    calendar_end: date | None = None,
) -> DataFrame:
    """Summarize each product's receipts and sales as counted in stock or by exclusion reason.

    The date range defaults to the trading days.
    """
    star = open_star_schema(spark, source)
    date_range = DateSpan(
        calendar_start or star.trading_days.first,
        calendar_end or star.trading_days.last,
    )
    return inspection.reconcile_stock_movements(
        star, Warehouse.at(spark, target), date_range
    )
