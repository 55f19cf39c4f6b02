"""Publish all sales reports, or all inventory KPIs, as one consistent set of tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.model import CUSTOMERS, PRODUCTS, RECEIPTS, SALES
from tallyhouse.operators import inventory, kpis
from tallyhouse.operators import sales as reports
from tallyhouse.operators.audits import compute_control_totals
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources.warehouse import Warehouse

_REPORTED_COLUMNS = {
    CUSTOMERS: ("customer_id", "segment", "country"),
    PRODUCTS: ("product_id", "product_name", "category"),
    SALES: (
        "row_id",
        "order_id",
        "order_date",
        "customer_id",
        "customer_name",
        "region",
        "product_id",
        "category",
        "sales",
        "quantity",
    ),
}

_KPI_COLUMNS = {
    PRODUCTS: ("product_id", "product_name", "category"),
    RECEIPTS: ("product_id", "receipt_date", "received_quantity"),
    SALES: ("product_id", "order_date", "actual_ship_date", "actual_qty_sold"),
}


def publish_sales_reports(star: StarSchema, target: Warehouse) -> DataFrame:
    """Publish the nine sales reports and return each one's row count and revenue, read back from `target`."""
    star = star.reusing(_REPORTED_COLUMNS)
    sales = star.sales
    customers = star.customers
    products = star.products
    tables = {
        "sales_lines": (reports.sales_lines(sales, products), "sales"),
        "sales_by_customer": (
            reports.aggregate_revenue_by(sales, "customer_name"),
            "total_sales",
        ),
        "sales_by_segment": (reports.sales_by_segment(sales, customers), "total_sales"),
        "sales_by_region": (
            reports.aggregate_revenue_by(sales, "region"),
            "total_sales",
        ),
        "sales_by_category": (
            reports.aggregate_revenue_by(sales, "category"),
            "total_sales",
        ),
        "sales_by_year_category": (
            reports.sales_by_year_category(sales, star.calendar, products),
            "total_sales",
        ),
        "customer_countries": (reports.get_distinct_values(customers, "country"), None),
        "customer_segments": (reports.get_distinct_values(customers, "segment"), None),
        "products_per_category": (reports.products_per_category(products), None),
    }
    totals = _publish(tables, target, "decimal(22,2)")
    return totals.selectExpr(
        "table_name AS report", "row_count", "total AS total_sales"
    )


def publish_inventory_kpis(
    star: StarSchema,
    target: Warehouse,
    year: int = kpis.OVERSTOCK_YEAR,
    threshold: int = kpis.LONG_STOCKOUT_DAYS,
) -> DataFrame:
    """Publish the nine KPI tables and return each one's row count, null count and total, read back from `target`.

    Args:
        year: The year whose closing stock and shipments are used to compute days of inventory.
        threshold: The number of stockout days per year above which a product is flagged as a long stockout.
    """
    star = star.reusing(_KPI_COLUMNS)
    stock = star.stock
    sales = star.sales
    products = star.products
    overstock = kpis.overstock_days_of_inventory(stock, sales, products, year)
    long_stockouts = kpis.long_stockout_products(stock, products, threshold)
    tables = {
        "zero_stock_rows": (inventory.zero_stock_rows(stock), "quantity_on_hand"),
        "inventory_on_hand": (
            kpis.inventory_on_hand(products, star.receipts, sales),
            "inventory_on_hand",
        ),
        "year_end_inventory": (
            kpis.year_end_inventory(stock, products),
            "total_inventory",
        ),
        "avg_stockout_days": (
            kpis.avg_stockout_days(stock, products),
            "avg_stockout_days",
        ),
        "stockout_by_year": (
            kpis.stockout_by_year(stock, products),
            "avg_stockout_days",
        ),
        "stockout_by_category_year": (
            kpis.stockout_by_category_year(stock, products),
            "avg_stockout_days",
        ),
        "long_stockout_products": (long_stockouts, long_stockouts.columns[-1]),
        "overstock_days_of_inventory": (overstock, "days_of_inventory"),
        "inventory_turnover": (kpis.inventory_turnover(stock), "turnover_ratio"),
    }
    totals = _publish(tables, target, "decimal(38,2)")
    return totals.selectExpr(
        "table_name AS kpi", "row_count", "null_values", "total AS value_total"
    )


def _publish(
    tables: Mapping[str, tuple[DataFrame, str | None]],
    target: Warehouse,
    total_type: str,
) -> DataFrame:
    """Publish tables and return their control totals. `tables` maps each name to (DataFrame, column to sum)."""
    with target.release() as release:
        release.replace_all({name: df for name, (df, _) in tables.items()})
    published_tables = {name: release.read(name) for name in tables}
    return compute_control_totals(
        published_tables,
        {name: total_col for name, (_, total_col) in tables.items()},
        total_type,
    )
