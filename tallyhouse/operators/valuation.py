"""FIFO inventory valuation and aging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import exact_ratio
from tallyhouse.functions.dates import in_date_range
from tallyhouse.operators.combining import join_lookup
from tallyhouse.operators.stock import StockBalances
from tallyhouse.sources.scratch import materialize

_CLOSING_STOCK_KEY = ["snapshot_date", "product_id"]


def value_inventory_fifo(
    stock: StockBalances, purchases: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compute `stock_value`, `uncosted_units` and inventory age per in-stock product on each year's last snapshot date.

    Units on hand are allocated to the latest receipts and valued at the unit cost of each receipt's purchase order.
    Within a day, a higher receipt id counts as later. To limit skew from high-volume products, receipts are
    pre-aggregated by day, and only those on the one partially consumed day are sorted individually.
    """
    closing_date = f"least(make_date(year, 12, 31), DATE'{stock.days.last}')"
    closing_stock = stock.by_year().where(
        f"valid_to = {closing_date} AND quantity_on_hand > 0"
    )
    closing_stock = closing_stock.selectExpr(
        "valid_to AS snapshot_date", "product_id", "quantity_on_hand"
    )

    lots = receipts.where(in_date_range("receipt_date", stock.calendar)).where(
        "received_quantity > 0"
    )
    lots = join_lookup(
        lots,
        purchases.select("purchase_order_id", "unit_cost"),
        ["purchase_order_id"],
        "left",
    )
    lots = lots.selectExpr(
        "trim(product_id) AS product_id",
        "receipt_date",
        "receipt_id",
        "received_quantity AS units",
        "unit_cost",
    )
    lots = materialize(lots, "costed-receipts")

    candidate_days = (
        closing_stock.withColumnRenamed("quantity_on_hand", "wanted")
        .join(_aggregate_lots_by_day(lots, "product_id"), "product_id")
        .where("receipt_date <= snapshot_date")
    )
    allocated_days = materialize(
        _allocate_supplies(candidate_days, "receipt_date"), "days-in-stock"
    )
    partial_day = allocated_days.where("wanted < units").select(
        *_CLOSING_STOCK_KEY, "receipt_date", "wanted"
    )
    partial_day_lots = _allocate_supplies(
        partial_day.join(lots, ["product_id", "receipt_date"]), "receipt_id"
    )
    partial_day_totals = _aggregate_lots_by_day(
        partial_day_lots.withColumn("units", F.least("units", "wanted")),
        *_CLOSING_STOCK_KEY,
    )

    allocations = partial_day_totals.unionByName(
        allocated_days.where("wanted >= units").drop("wanted")
    ).groupBy(_CLOSING_STOCK_KEY)
    totals = allocations.agg(
        *(F.sum(name).alias(name) for name in ("units", "costed_units", "cost")),
        F.expr("min(receipt_date) AS oldest_receipt_date"),
        F.expr(
            "sum(CAST(units AS decimal(20,0)) * datediff(snapshot_date, receipt_date)) AS unit_days"
        ),
    )
    return closing_stock.join(totals, _CLOSING_STOCK_KEY, "left").select(
        *closing_stock.columns,
        F.expr("CAST(nvl(cost, 0) AS decimal(38,2)) AS stock_value"),
        F.expr("quantity_on_hand - nvl(costed_units, 0) AS uncosted_units"),
        "oldest_receipt_date",
        exact_ratio("unit_days", "units").alias("avg_age_days"),
    )


def _aggregate_lots_by_day(lots: DataFrame, *group_columns: str) -> DataFrame:
    return lots.groupBy(*group_columns, "receipt_date").agg(
        F.expr("sum(units) AS units"),
        F.expr("sum(nvl2(unit_cost, units, 0)) AS costed_units"),
        F.expr("sum(units * unit_cost) AS cost"),
    )


def _allocate_supplies(supplies: DataFrame, order_column: str) -> DataFrame:
    """Keep the latest supplies needed to cover `wanted`, updating it to the quantity unallocated before each row."""
    allocated_units = f"sum(units) OVER (PARTITION BY {', '.join(_CLOSING_STOCK_KEY)} ORDER BY {order_column} DESC) - units"
    return supplies.withColumn("wanted", F.expr(f"wanted - ({allocated_units})")).where(
        "wanted > 0"
    )
