"""Queries that build and report on the daily stock snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import SNAPSHOT
from tallyhouse.operators import inventory
from tallyhouse.plans.snapshot import store_snapshot
from tallyhouse.plans.star import open_star_schema
from tallyhouse.sources.staging import Source
from tallyhouse.sources.warehouse import Warehouse


def inventory_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write end-of-day stock per product and date, and return the stored rows."""
    return _build_and_store_snapshot(spark, source, target, trim_ids=True)


def inventory_snapshot_untrimmed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return the snapshot using exact product ID matching, which drops movements with padded IDs."""
    return _build_and_store_snapshot(spark, source, target, trim_ids=False)


def snapshot_head(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return the first `n` snapshot rows ordered by date and product."""
    return inventory.snapshot_head(open_star_schema(spark, source).stock, n)


def product_timeline(
    spark: SparkSession,
    source: Source,
    product_id: str = "KIT-MU-00000001",
    n: int = 50,
) -> DataFrame:
    """Return a product's stock for the first `n` snapshot dates."""
    return inventory.product_timeline(
        open_star_schema(spark, source).product_stock(product_id), product_id, n
    )


def inventory_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return total units on hand per day."""
    return inventory.inventory_by_day(open_star_schema(spark, source).stock)


def negative_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshot rows where cumulative units sold exceed cumulative units received."""
    return inventory.negative_inventory(open_star_schema(spark, source).stock)


def latest_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's stock on the latest snapshot date, ordered by ascending quantity."""
    return inventory.latest_inventory(open_star_schema(spark, source).stock)


def active_snapshot_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count snapshot rows with at least one non-zero quantity."""
    return inventory.count_active_snapshot_rows(open_star_schema(spark, source).stock)


def active_snapshot_rows(spark: SparkSession, source: Source, n: int = 50) -> DataFrame:
    """Return the earliest `n` snapshot rows with at least one non-zero quantity."""
    return inventory.active_snapshot_rows(open_star_schema(spark, source).stock, n)


def zero_stock_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshot rows where the quantity on hand is exactly zero."""
    return inventory.zero_stock_rows(open_star_schema(spark, source).stock)


def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contiguous stockout period with its duration and minimum quantity on hand."""
    return inventory.find_stockout_periods(open_star_schema(spark, source).stock)


def monthly_stock_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Return opening stock, receipts, sales and closing stock by category and month."""
    star = open_star_schema(spark, source)
    return inventory.compute_monthly_stock_rollforward(star.stock, star.products)


def _build_and_store_snapshot(
    spark: SparkSession, source: Source, target: str | None, *, trim_ids: bool
) -> DataFrame:
    star = open_star_schema(spark, source)
    warehouse = Warehouse.at(spark, target)
    store_snapshot(star.fresh_stock(trim_ids=trim_ids), warehouse)
    return warehouse.read(SNAPSHOT.name)
