"""Sales and purchasing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import RECEIPTS, SALES
from tallyhouse.operators import cube, purchasing, sales
from tallyhouse.operators.calendar import with_date_keys
from tallyhouse.operators.stock import STOCK_INPUT_COLUMNS
from tallyhouse.plans import publishing
from tallyhouse.plans.star import open_star_schema
from tallyhouse.sources.staging import Source
from tallyhouse.sources.warehouse import Warehouse


def customer_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct customer countries."""
    return sales.get_distinct_values(
        open_star_schema(spark, source).customers, "country"
    )


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct customer segments."""
    return sales.get_distinct_values(
        open_star_schema(spark, source).customers, "segment"
    )


def products_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count the products in each category."""
    return sales.products_per_category(open_star_schema(spark, source).products)


def sales_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customer names by revenue. Customers with the same name are aggregated together."""
    return sales.aggregate_revenue_by(
        open_star_schema(spark, source).sales, "customer_name"
    )


def sales_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Rank delivery regions by revenue."""
    return sales.aggregate_revenue_by(open_star_schema(spark, source).sales, "region")


def sales_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Rank categories by revenue, using the category recorded on each order line."""
    return sales.aggregate_revenue_by(open_star_schema(spark, source).sales, "category")


def sales_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customer segments by revenue."""
    star = open_star_schema(spark, source)
    return sales.sales_by_segment(star.sales, star.customers)


def sales_by_year_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by order year and product dimension category."""
    star = open_star_schema(spark, source)
    return sales.sales_by_year_category(star.sales, star.calendar, star.products)


def sales_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return all order lines with the product dimension's name and category, sorted by revenue descending."""
    star = open_star_schema(spark, source).reusing(
        {SALES: ("row_id", "order_id", "product_id", "quantity", "sales")}
    )
    return sales.sales_lines(star.sales, star.products)


def order_lookup(
    spark: SparkSession, source: Source, order_id: str = "SO-000000042"
) -> DataFrame:
    """Return all lines of one order with their date keys."""
    star = open_star_schema(spark, source)
    return with_date_keys(
        star.where(SALES, F.col("order_id") == order_id), star.calendar, SALES.date_keys
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue, units and orders for every combination of year, region, segment and category."""
    return cube.build_sales_cube(open_star_schema(spark, source).sales)


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customer and order counts by category and year."""
    return sales.estimate_distinct_buyers(open_star_schema(spark, source).sales)


def purchase_receipt_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return every purchase order with its outstanding quantity and days late."""
    star = open_star_schema(spark, source)
    return purchasing.reconcile_purchase_receipts(star.purchases, star.receipts)


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier's yearly spend, in-full and on-time order counts, and actual versus standard lead time."""
    star = open_star_schema(spark, source)
    return purchasing.build_supplier_scorecard(
        star.suppliers, star.purchases, star.receipts
    )


def plan_replenishment(spark: SparkSession, source: Source) -> DataFrame:
    """Propose orders, as of the last snapshot date, to restore products at or below reorder point to target stock."""
    star = open_star_schema(spark, source).reusing(
        {RECEIPTS: ("purchase_order_id", *STOCK_INPUT_COLUMNS[RECEIPTS])}
    )
    return purchasing.plan_replenishment(
        star.stock, star.products, star.purchases, star.receipts
    )


def publish_sales_reports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish all sales reports together and return their control totals."""
    return publishing.publish_sales_reports(
        open_star_schema(spark, source), Warehouse.at(spark, target)
    )
