"""Maintenance queries that update warehouse tables.

Each query updates the tables in its target. A table is initialized from staging only if it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SALES_UPDATES,
    SNAPSHOT,
    STAR_TABLES,
)
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.deliveries import get_matched_sales, upsert_sales
from tallyhouse.operators.stock import STOCK_INPUT_COLUMNS
from tallyhouse.plans import deliveries, refresh, snapshot
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.loads import load_missing_tables
from tallyhouse.plans.star import StagedStarSchema, StarSchema, StoredStar
from tallyhouse.sources.staging import Source, Staging
from tallyhouse.sources.warehouse import Warehouse


def append_sales_lines(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Append new lines from incremental deliveries, keeping each line's first version, and return the sales fact."""
    updates, warehouse = _prepare_deliveries_and_warehouse(
        spark, source, target, with_parents=strict
    )
    deliveries.append_sales_lines(updates, warehouse, strict=strict)
    return warehouse.read(SALES.name)


def merge_sales_updates(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert incremental deliveries, keeping each line's latest version, and return the sales fact."""
    updates, warehouse = _prepare_deliveries_and_warehouse(
        spark, source, target, with_parents=strict
    )
    deliveries.merge_sales_updates(updates, warehouse, strict=strict)
    return warehouse.read(SALES.name)


def admit_sales_deliveries(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert lines with valid customer and product foreign keys, and reconcile row counts per delivery."""
    updates, warehouse = _prepare_deliveries_and_warehouse(
        spark, source, target, with_parents=True
    )
    return deliveries.merge_valid_sales_deliveries(updates, warehouse, strict=strict)


def reload_inventory_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the snapshot using trimmed instead of padded product IDs, and return the changed products."""
    warehouse = Warehouse.at(spark, target)
    star = _resolve_star_schema(spark, source, warehouse).reusing(STOCK_INPUT_COLUMNS)
    _store_snapshot_if_missing(star, warehouse, trim_ids=False)
    return snapshot.reload_snapshot(
        star.fresh_stock(snapshot.read_stored_stock(warehouse.tables()).calendar),
        warehouse,
    )


def extend_inventory_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Roll the stored snapshot forward over the extended calendar and return the added rows."""
    warehouse = Warehouse.at(spark, target)
    star = _resolve_star_schema(spark, source, warehouse).reusing(STOCK_INPUT_COLUMNS)
    _store_snapshot_if_missing(star, warehouse)
    return snapshot.extend_snapshot(
        star.products,
        star.receipts,
        star.sales,
        get_calendar_range(star.calendar),
        warehouse,
    )


def restate_inventory_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply corrected and late-arriving order lines to the snapshot and return the changed rows."""
    warehouse = Warehouse.at(spark, target)
    columns = ("row_id", *STOCK_INPUT_COLUMNS[SALES])
    star = _resolve_star_schema(spark, source, warehouse).reusing(
        {**STOCK_INPUT_COLUMNS, SALES: columns}
    )
    _store_snapshot_if_missing(star, warehouse)

    staged_star = StagedStarSchema(Staging(spark, source)).reusing(
        {SALES_UPDATES: (*columns, "delivery_no")}
    )
    updates = staged_star.table(SALES_UPDATES)
    sales = (
        warehouse.read(SALES.name) if SALES.name in warehouse.tables() else star.sales
    )
    affected_product_ids = (
        get_matched_sales(updates, sales)
        .select("product_id")
        .union(updates.select("product_id"))
    )
    return snapshot.restate_products(
        affected_product_ids,
        star.products,
        star.receipts,
        upsert_sales(sales, updates),
        warehouse,
    )


def refresh_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply incremental deliveries to the target, building it first if empty, and return monthly totals."""
    staging = Staging(spark, source)
    warehouse = Warehouse.at(spark, target)
    if not any(table.name in warehouse.tables() for table in STAR_TABLES):
        build_warehouse(
            staging, warehouse, staging.source.trading_days, staging.source.calendar_end
        )
    return refresh.refresh_warehouse(
        staging.read(SALES_UPDATES), staging, warehouse, staging.source.calendar_end
    )


def _prepare_deliveries_and_warehouse(
    spark: SparkSession, source: Source, target: str | None, *, with_parents: bool
) -> tuple[DataFrame, Warehouse]:
    staging = Staging(spark, source)
    warehouse = Warehouse.at(spark, target)
    load_missing_tables(
        staging, (SALES, CUSTOMERS, PRODUCTS) if with_parents else (SALES,), warehouse
    )
    return staging.read(SALES_UPDATES), warehouse


def _resolve_star_schema(
    spark: SparkSession, source: Source, warehouse: Warehouse
) -> StarSchema:
    """Prefer existing warehouse tables, which may contain corrections, and fall back to the source."""
    stored_star = StoredStar(warehouse.tables())
    if all(table.name in stored_star.tables for table in STAR_TABLES):
        return stored_star
    existing_tables = {
        table: stored_star.table(table)
        for table in STOCK_INPUT_COLUMNS
        if table.name in stored_star.tables
    }
    return StagedStarSchema(Staging(spark, source), existing_tables)


def _store_snapshot_if_missing(
    star: StarSchema, warehouse: Warehouse, *, trim_ids: bool = True
) -> None:
    if SNAPSHOT.name not in warehouse.tables():
        snapshot.store_snapshot(star.fresh_stock(trim_ids=trim_ids), warehouse)
