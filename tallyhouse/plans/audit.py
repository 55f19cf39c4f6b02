"""Data quality checks for the whole warehouse.

On a built warehouse, the checks read the stored daily snapshot rows, since those are what users query.
On staging those rows do not exist yet, so the checks run on the equivalent stock intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model import (
    CALENDAR,
    LOADED_TABLES,
    PRODUCTS,
    PURCHASES,
    RECEIPTS,
    SALES,
    SNAPSHOT,
)
from tallyhouse.operators import audits, inventory
from tallyhouse.operators.combining import union_all
from tallyhouse.plans.star import StarSchema, StoredStar
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse

FOREIGN_KEY_VIOLATIONS_TABLE = "foreign_key_violations"

# A product can legitimately appear twice on an order because of a split shipment or a discount.
_NON_BLOCKING_CHECK = "duplicate_sales_lines"

_AUDITED_COLUMNS = {
    PRODUCTS: ("product_id", "supplier_id"),
    PURCHASES: ("purchase_order_id", "product_id", "supplier_id"),
    RECEIPTS: (
        "receipt_id",
        "purchase_order_id",
        "product_id",
        "receipt_date",
        "received_quantity",
    ),
    SALES: (
        "row_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "actual_ship_date",
        "actual_qty_sold",
    ),
}


def audit_warehouse(staging: Staging, star: StarSchema, target: Warehouse) -> DataFrame:
    """Run every check, publish its findings to a table of the same name, and return a pass/fail summary.

    Row counts and date ranges are also published. The audited tables are not modified.
    """
    star = star.reusing(_AUDITED_COLUMNS)
    findings = _build_audit_findings(staging, star)
    with target.release() as release:
        release.replace_all(
            {
                "row_counts": row_counts(staging, star),
                "date_ranges": date_ranges(star),
                **findings,
            }
        )
    return audits.row_counts(
        {name: release.read(name) for name in findings}
    ).selectExpr(
        "table_name AS check_name",
        "row_count AS findings",
        f"row_count = 0 OR table_name = '{_NON_BLOCKING_CHECK}' AS passed",
    )


def row_counts(staging: Staging, star: StarSchema) -> DataFrame:
    """Count the rows in each staging table, each loaded table and the snapshot."""
    staging_dfs = {table.staging_name: staging.read(table) for table in LOADED_TABLES}
    loaded_dfs = {table.name: star.table(table) for table in LOADED_TABLES}
    if isinstance(star, StoredStar):
        return audits.row_counts(
            staging_dfs | loaded_dfs | {SNAPSHOT.name: star.table(SNAPSHOT)}
        )
    snapshot_count = inventory.count_snapshot_rows(star.stock).selectExpr(
        f"'{SNAPSHOT.name}' AS table_name", "row_count"
    )
    return audits.row_counts(staging_dfs | loaded_dfs).unionByName(snapshot_count)


def date_ranges(star: StarSchema) -> DataFrame:
    """Return the first and last date of the calendar, the snapshot, orders, shipments and receipts."""
    return audits.date_ranges(
        {
            CALENDAR.name: star.calendar.select("full_date"),
            SNAPSHOT.name: snapshot_days(star).select("snapshot_date"),
            SALES.name: star.sales.select("order_date", "actual_ship_date"),
            RECEIPTS.name: star.receipts.select("receipt_date"),
        }
    )


def find_key_violations(staging: Staging, star: StarSchema) -> DataFrame:
    """Count not-null violations and duplicate keys in the six staging tables, the calendar and the snapshot."""
    return union_all(
        [
            *(
                audits.count_key_violations(
                    staging.read(table), table.staging_name, table.key, table.never_null
                )
                for table in LOADED_TABLES
            ),
            audits.count_key_violations(
                star.calendar, CALENDAR.name, CALENDAR.key, CALENDAR.never_null
            ),
            audits.count_key_violations(star.calendar, CALENDAR.name, ["full_date"]),
            _find_snapshot_key_violations(star),
        ]
    )


def foreign_key_violations(star: StarSchema) -> DataFrame:
    """Count the rows that violate each of the model's foreign keys."""
    tables = {table: star.dated(table) for table in (*LOADED_TABLES, CALENDAR)}
    return audits.foreign_key_violations(
        {**tables, SNAPSHOT: _count_rows_per_snapshot_key(star)}
    )


def snapshot_days(star: StarSchema) -> DataFrame:
    """Return rows covering every `snapshot_date` and `date_key` in the snapshot, possibly with duplicates."""
    return (
        star.table(SNAPSHOT)
        if isinstance(star, StoredStar)
        else inventory.get_snapshot_dates(star.stock)
    )


def get_snapshot_products(star: StarSchema) -> DataFrame:
    """Return rows covering every `product_id` in the snapshot, possibly with duplicates."""
    return (
        star.table(SNAPSHOT) if isinstance(star, StoredStar) else star.stock.intervals
    )


def _count_rows_per_snapshot_key(star: StarSchema) -> DataFrame:
    if not isinstance(star, StoredStar):
        return audits.snapshot_keys(star.stock)
    key_counts = (
        star.table(SNAPSHOT)
        .groupingSets([["product_id"], ["date_key"]], "product_id", "date_key")
        .count()
    )
    return key_counts.withColumnRenamed("count", "row_count")


def _find_snapshot_key_violations(star: StarSchema) -> DataFrame:
    if not isinstance(star, StoredStar):
        return audits.count_snapshot_key_violations(star.stock)
    return audits.count_key_violations(
        star.table(SNAPSHOT), SNAPSHOT.name, SNAPSHOT.key, SNAPSHOT.never_null
    )


def _build_audit_findings(staging: Staging, star: StarSchema) -> dict[str, DataFrame]:
    return {
        "negative_inventory": star.stock.daily_rows(inventory.NEGATIVE_STOCK_CONDITION),
        "orphan_sales_customers": audits.find_orphan_keys(
            star.sales, star.customers, "customer_id"
        ),
        "orphan_sales_products": audits.find_orphan_keys(
            star.sales, star.products, "product_id"
        ),
        "orphan_purchase_suppliers": audits.find_orphan_keys(
            star.purchases, star.suppliers, "supplier_id"
        ),
        "orphan_purchase_products": audits.find_orphan_keys(
            star.purchases, star.products, "product_id"
        ),
        "orphan_receipt_purchases": audits.find_orphan_keys(
            star.receipts, star.purchases, "purchase_order_id"
        ),
        "orphan_receipt_products": audits.find_orphan_keys(
            star.receipts, star.products, "product_id"
        ),
        "orphan_snapshot_dates": audits.find_orphan_keys(
            snapshot_days(star), star.calendar, "date_key"
        ),
        "orphan_snapshot_products": audits.find_orphan_keys(
            get_snapshot_products(star), star.products, "product_id"
        ),
        "orphan_product_suppliers": audits.find_orphan_keys(
            star.products, star.suppliers, "supplier_id"
        ),
        "duplicate_sales_lines": audits.find_duplicate_keys(
            star.sales, ["order_id", "product_id"]
        ),
        # Loaded tables cannot contain duplicate keys, so these three checks read from staging.
        "duplicate_purchases": audits.find_duplicate_keys(
            staging.read(PURCHASES), ["purchase_order_id", "product_id"]
        ),
        "duplicate_receipts": audits.find_duplicate_keys(
            staging.read(RECEIPTS), ["receipt_id", "product_id"]
        ),
        "duplicate_products": audits.find_duplicate_keys(
            staging.read(PRODUCTS), ["product_id", "supplier_id"]
        ),
        **audits.find_rows_missing_date_keys(star.dated(SALES), star.dated(RECEIPTS)),
    }
