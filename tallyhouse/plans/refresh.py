"""Incrementally refresh an existing warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import CALENDAR, CALENDAR_END, SALES, SNAPSHOT
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.sizing import can_broadcast_keys
from tallyhouse.operators.stock import STOCKOUT_CONDITION
from tallyhouse.plans.audit import audit_warehouse
from tallyhouse.plans.calendar_links import link_facts_to_calendar
from tallyhouse.plans.deliveries import merge_sales_updates
from tallyhouse.plans.publishing import publish_inventory_kpis, publish_sales_reports
from tallyhouse.plans.snapshot import (
    INTERVALS_TABLE,
    compact_snapshot,
    extend_snapshot,
    restate_stale_stock,
)
from tallyhouse.plans.star import StoredStar
from tallyhouse.session import run_concurrently
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import TableSet, Warehouse

# Sort keys for the patched tables that are compacted in key order.
_PATCHED_TABLE_KEYS = {
    SALES.name: SALES.key,
    INTERVALS_TABLE: ("product_id", "valid_from"),
}


def refresh_warehouse(
    staged_updates: DataFrame,
    staging: Staging,
    warehouse: Warehouse,
    calendar_end: date = CALENDAR_END,
) -> DataFrame:
    """Merge the staged deliveries, restate and extend the snapshot, and refresh audits, reports and KPIs.

    Each step commits independently and derives its pending work from stored state, so an interrupted
    run leaves readable tables and the next run completes it. Large patches are compacted before the
    snapshot extension and the reports read the tables.

    Args:
        staging: The extracts that the warehouse was built from, required by some audits.
        calendar_end: The date through which the date dimension and snapshot are extended.

    Returns:
        Control totals for each month in the date dimension, read from the stored tables.
    """
    link_facts_to_calendar(warehouse, calendar_end)
    merge_sales_updates(staged_updates, warehouse)
    restate_stale_stock(warehouse)
    compact_large_patches(warehouse)
    star = StoredStar(warehouse.tables())
    extend_snapshot(
        star.products,
        star.receipts,
        star.sales,
        get_calendar_range(star.calendar),
        warehouse,
    )
    compact_large_patches(warehouse)

    star = StoredStar(warehouse.tables())
    refresh_tasks = [
        lambda: audit_warehouse(staging, star, warehouse),
        lambda: publish_sales_reports(star, warehouse),
        lambda: publish_inventory_kpis(star, warehouse),
    ]
    run_concurrently(warehouse.spark, refresh_tasks)
    return _compute_monthly_totals(star.tables)


def compact_large_patches(warehouse: Warehouse, max_patch_ratio: float = 0.1) -> None:
    """Compact the sales and stock tables whose patches are too large to broadcast.

    Sales and intervals are rewritten in key order, with the same rows, once patches exceed `max_patch_ratio`
    of the table. This threshold bounds write amplification. It does not apply to the daily snapshot, since
    rebuilding that from the intervals is cheaper than merging such large patches on read.
    """
    with warehouse.release() as release:
        for name, sort_key in _PATCHED_TABLE_KEYS.items():
            if name in release and release.is_heavily_patched(name, max_patch_ratio):
                release.compact(name, ordered_by=sort_key)
        snapshot_patch_rows = (
            release.patch_rows(SNAPSHOT.name) if SNAPSHOT.name in release else 0
        )
        if snapshot_patch_rows and not can_broadcast_keys(
            release.spark, snapshot_patch_rows
        ):
            compact_snapshot(release)


def _compute_monthly_totals(tables: TableSet) -> DataFrame:
    def aggregate_by_month(df: DataFrame, date_key: str, *agg_exprs: str) -> DataFrame:
        return df.groupBy(F.expr(f"{date_key} DIV 100 AS month")).agg(
            *map(F.expr, agg_exprs)
        )

    sales = tables.read(SALES.name)
    daily_stock = (
        tables.read(SNAPSHOT.name)
        .groupBy("date_key")
        .agg(
            F.expr("count(*) AS products"),
            F.expr(f"count_if({STOCKOUT_CONDITION}) AS stockouts"),
            F.expr("sum(quantity_on_hand) AS units"),
        )
    )
    order_aggs = (
        "count(*) AS order_lines",
        "sum(sales) AS total_sales",
        "count(delivery_no) AS merged_lines",
    )
    stock_aggs = (
        "sum(products) AS snapshot_rows",
        "sum(stockouts) AS stockout_days",
        "max_by(units, date_key) AS closing_units",
    )
    monthly_totals = (
        aggregate_by_month(
            tables.read(CALENDAR.name),
            "date_key",
            "trunc(min(full_date), 'month') AS month_start",
        )
        .join(aggregate_by_month(sales, "order_date_key", *order_aggs), "month", "left")
        .join(
            aggregate_by_month(sales, "ship_date_key", "count(*) AS shipped_lines"),
            "month",
            "left",
        )
        .join(aggregate_by_month(daily_stock, "date_key", *stock_aggs), "month", "left")
    )
    return monthly_totals.selectExpr(
        "month_start",
        *(f"nvl({name}, 0) AS {name}" for name in monthly_totals.columns[2:]),
    )
