"""Queries that load staging data into typed warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    CALENDAR,
    CUSTOMERS,
    LOADED_TABLES,
    PRODUCTS,
    PURCHASES,
    RECEIPTS,
    SALES,
    SUPPLIERS,
    Table,
    get_star_table,
)
from tallyhouse.operators import calendar, cleaning, profiling
from tallyhouse.operators.combining import union_all
from tallyhouse.plans import build, calendar_links
from tallyhouse.plans.loads import load_missing_tables, load_table
from tallyhouse.plans.star import open_star_schema
from tallyhouse.sources.staging import Source, Staging
from tallyhouse.sources.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build the full star schema and reconcile each table's row count against staging."""
    staging = Staging(spark, source)
    calendar_bounds = staging.source.trading_days, staging.source.calendar_end
    return build.build_warehouse(
        staging, Warehouse.at(spark, target), *calendar_bounds
    ).drop("reused")


def load_dim_supplier(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert valid suppliers, preserving existing rows, and return the table."""
    return _load_and_read_table(
        spark, source, target, SUPPLIERS, strict=strict, keep_stored=True
    )


def load_dim_customer(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the customer dimension with valid rows and return the table."""
    return _load_and_read_table(spark, source, target, CUSTOMERS, strict=strict)


def load_dim_product(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the product dimension, parsing prices and costs as decimals, and return the table."""
    return _load_and_read_table(spark, source, target, PRODUCTS, strict=strict)


def load_fact_purchase(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the purchase order fact, parsing dates and costs, and return the table."""
    return _load_and_read_table(spark, source, target, PURCHASES, strict=strict)


def load_fact_receipt(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the goods receipt fact, parsing dates, and return the table."""
    return _load_and_read_table(spark, source, target, RECEIPTS, strict=strict)


def load_fact_sales(
    spark: SparkSession, source: Source, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the sales fact, parsing dates and revenue, and return the table."""
    return _load_and_read_table(spark, source, target, SALES, strict=strict)


def preview_sales(
    spark: SparkSession, source: Source, n: int = 10, table: str = SALES.name
) -> DataFrame:
    """Return the first `n` rows by key of a star schema table (sales by default) to spot-check a load."""
    return open_star_schema(spark, source).preview(get_star_table(table), n)


def clean_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged currency string with its parsed amount, or null if it would be rejected."""
    staging = Staging(spark, source)
    return profiling.profile_currency_strings(
        {table: staging.read(table) for table in (PRODUCTS, PURCHASES, SALES)}
    )


def parse_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged date string with its parsed date, or null if it would be rejected."""
    staging = Staging(spark, source)
    return profiling.profile_date_strings(
        {table: staging.read(table) for table in (PURCHASES, RECEIPTS, SALES)}
    )


def rejection_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows a load would quarantine, by staging table and reason, without loading anything."""
    staging = Staging(spark, source)
    return union_all(
        cleaning.count_rejection_reasons(staging.read(table), table).selectExpr(
            f"'{table.staging_name}' AS table_name", "*"
        )
        for table in LOADED_TABLES
    )


def sales_date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines with date keys for the order date and actual ship date."""
    star = open_star_schema(spark, source)
    return calendar.with_date_keys(star.sales, star.calendar, SALES.date_keys)


def receipt_date_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return goods receipts with the date key for the receipt date."""
    star = open_star_schema(spark, source)
    return calendar.with_date_keys(star.receipts, star.calendar, RECEIPTS.date_keys)


def link_facts_to_calendar(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Link the target's sales and receipts to its date dimension, creating missing tables, and report coverage."""
    staging = Staging(spark, source)
    warehouse = Warehouse.at(spark, target)
    load_missing_tables(staging, (SALES, RECEIPTS), warehouse)
    with warehouse.release() as release:
        if CALENDAR.name not in release:
            release.replace(
                CALENDAR.name,
                calendar.build_dim_date(spark, staging.source.trading_days),
            )
    return calendar_links.link_facts_to_calendar(warehouse, staging.source.calendar_end)


def calendar_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension with daily counts of lines ordered, lines shipped, purchases and receipts."""
    star = open_star_schema(spark, source)
    return calendar.calendar_activity(
        star.calendar, star.purchases, star.receipts, star.sales
    )


def _load_and_read_table(
    spark: SparkSession,
    source: Source,
    target: str | None,
    table: Table,
    **options: bool,
) -> DataFrame:
    warehouse = Warehouse.at(spark, target)
    load_table(Staging(spark, source).read(table), table, warehouse, **options)
    return warehouse.read(table.name)
