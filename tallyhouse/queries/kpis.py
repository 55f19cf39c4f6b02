"""Inventory KPIs: stock on hand, stockout days, overstock and turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import RECEIPTS, SALES
from tallyhouse.operators import kpis, valuation
from tallyhouse.operators.kpis import LONG_STOCKOUT_DAYS, OVERSTOCK_YEAR
from tallyhouse.operators.stock import STOCK_INPUT_COLUMNS
from tallyhouse.plans import publishing
from tallyhouse.plans.star import open_star_schema
from tallyhouse.sources.staging import Source
from tallyhouse.sources.warehouse import Warehouse

_SALES_AND_SHIPMENT_COLUMNS = {SALES: (*STOCK_INPUT_COLUMNS[SALES], "actual_ship_date")}


def inventory_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy on-hand metric per product, including the fan-out from joining every receipt to every sale."""
    star = open_star_schema(spark, source)
    return kpis.inventory_on_hand(star.products, star.receipts, star.sales)


def inventory_on_hand_net(spark: SparkSession, source: Source) -> DataFrame:
    """Return physical stock per product: units received minus units sold."""
    star = open_star_schema(spark, source)
    return kpis.inventory_on_hand_net(star.products, star.receipts, star.sales)


def year_end_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return stock per category on the last snapshot date of each year."""
    star = open_star_schema(spark, source)
    return kpis.year_end_inventory(star.stock, star.products)


def avg_stockout_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average number of stockout days per product."""
    star = open_star_schema(spark, source)
    return kpis.avg_stockout_days(star.stock, star.products)


def stockout_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return average stockout days per product, grouped by year."""
    star = open_star_schema(spark, source)
    return kpis.stockout_by_year(star.stock, star.products)


def stockout_by_category_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return average stockout days per product, grouped by category and year."""
    star = open_star_schema(spark, source)
    return kpis.stockout_by_category_year(star.stock, star.products)


def long_stockout_products(
    spark: SparkSession, source: Source, threshold: int = LONG_STOCKOUT_DAYS
) -> DataFrame:
    """Report products with more than `threshold` stockout days, by category and year."""
    star = open_star_schema(spark, source)
    return kpis.long_stockout_products(star.stock, star.products, threshold)


def overstock_days_of_inventory(
    spark: SparkSession, source: Source, year: int = OVERSTOCK_YEAR
) -> DataFrame:
    """Rank products by days of inventory at year end."""
    star = open_star_schema(spark, source).reusing(_SALES_AND_SHIPMENT_COLUMNS)
    return kpis.overstock_days_of_inventory(star.stock, star.sales, star.products, year)


def inventory_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy turnover metric per product: the sum of cumulative sales divided by average stock."""
    return kpis.inventory_turnover(open_star_schema(spark, source).stock)


def inventory_turnover_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return standard turnover per product: units sold divided by average stock."""
    return kpis.inventory_turnover_units(open_star_schema(spark, source).stock)


def product_year_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return all four KPI groups per product and year, for dashboards."""
    star = open_star_schema(spark, source).reusing(_SALES_AND_SHIPMENT_COLUMNS)
    return kpis.build_product_year_scorecard(star.stock, star.sales)


def approx_stock_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 10th, 50th and 90th percentiles of daily stock per category and year."""
    star = open_star_schema(spark, source)
    return kpis.compute_stock_percentiles(star.stock, star.products)


def value_inventory_fifo(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cost and age of each product's year-end stock using FIFO valuation."""
    star = open_star_schema(spark, source).reusing(
        {RECEIPTS: ("receipt_id", "purchase_order_id", *STOCK_INPUT_COLUMNS[RECEIPTS])}
    )
    return valuation.value_inventory_fifo(star.stock, star.purchases, star.receipts)


def publish_inventory_kpis(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    year: int = OVERSTOCK_YEAR,
    threshold: int = LONG_STOCKOUT_DAYS,
) -> DataFrame:
    """Publish all KPI tables together and return their control totals."""
    return publishing.publish_inventory_kpis(
        open_star_schema(spark, source), Warehouse.at(spark, target), year, threshold
    )
