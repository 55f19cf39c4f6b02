"""Purchase order reconciliation, supplier scorecards and replenishment planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.stock import StockBalances


def reconcile_purchase_receipts(purchases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each purchase order with its receipt totals, outstanding quantity and days late.

    The outstanding quantity is negative for over-deliveries, and days late is negative for early deliveries.
    """
    receipt_totals = receipts.groupBy("purchase_order_id").agg(
        F.expr("count(*) AS receipts"),
        F.expr("sum(received_quantity) AS received"),
        F.expr("max(receipt_date) AS last_receipt_date"),
    )
    return purchases.join(receipt_totals, "purchase_order_id", "left").selectExpr(
        "purchase_order_id",
        "product_id",
        "supplier_id",
        "status",
        "order_quantity",
        "nvl(receipts, 0) AS receipt_count",
        "nvl(received, 0) AS received_quantity",
        "order_quantity - nvl(received, 0) AS outstanding_quantity",
        "last_receipt_date",
        "datediff(last_receipt_date, expected_delivery_date) AS days_late",
    )


def build_supplier_scorecard(
    suppliers: DataFrame, purchases: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Aggregate order count, cost, completion and lead time metrics per supplier and order year.

    Cancelled orders and orders without a date or a positive quantity are excluded. An order is completed on the
    first day its end-of-day cumulative receipts reach the ordered quantity; a later return does not reopen it.
    """
    receipts_by_day = receipts.dropna(subset="receipt_date").groupBy(
        "purchase_order_id", "receipt_date"
    )
    cumulative_receipts = receipts_by_day.agg(
        F.expr("sum(received_quantity) AS units")
    ).selectExpr(
        "*",
        "sum(units) OVER (PARTITION BY purchase_order_id ORDER BY receipt_date) AS so_far",
    )
    eligible_orders = purchases.where(
        "order_date IS NOT NULL AND order_quantity > 0 AND status IS DISTINCT FROM 'Cancelled'"
    )
    orders = (
        eligible_orders.join(cumulative_receipts, "purchase_order_id", "left")
        .groupBy(
            "purchase_order_id",
            "supplier_id",
            "order_date",
            "expected_delivery_date",
            "total_cost",
        )
        .agg(
            F.expr(
                "min(IF(so_far >= order_quantity, receipt_date, NULL)) AS completed_on"
            )
        )
    )
    yearly_metrics = orders.groupBy(
        "supplier_id", F.year("order_date").alias("year")
    ).agg(
        F.expr("count(*) AS order_count"),
        F.expr("sum(total_cost) AS total_cost"),
        F.expr("count(completed_on) AS completed_orders"),
        F.expr("count_if(completed_on <= expected_delivery_date) AS on_time_orders"),
        # The exact median buffers one count per distinct lead time, not one value per order.
        F.expr(
            "CAST(median(datediff(completed_on, order_date)) AS decimal(18,1)) AS median_lead_days"
        ),
    )
    enriched = yearly_metrics.join(suppliers, "supplier_id", "left")
    return enriched.select(
        "supplier_id",
        "year",
        "supplier_name",
        "lead_time_days",
        *yearly_metrics.columns[2:],
    )


def plan_replenishment(
    stock: StockBalances, products: DataFrame, purchases: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return on-hand, on-order and proposed quantities and proposed cost per product as of the last snapshot date.

    A product is replenished to its target when its inventory position (on hand plus on order) is at or
    below its reorder point. The proposal is null if either setting is missing. Joins use trimmed product
    ids; if several ids trim to the same value, settings come from the raw id that sorts first.
    """
    as_of_date = f"DATE'{stock.days.last}'"
    receipts_by_order = receipts.where(f"receipt_date <= {as_of_date}").groupBy(
        "purchase_order_id"
    )
    on_order = (
        purchases.where(
            f"order_date <= {as_of_date} AND nvl(status, '') NOT IN ('Closed', 'Cancelled')"
        )
        .join(
            receipts_by_order.agg(F.expr("sum(received_quantity) AS received")),
            "purchase_order_id",
            "left",
        )
        .groupBy(F.trim("product_id").alias("product_id"))
        .agg(
            F.expr(
                "sum(greatest(nvl(order_quantity, 0) - nvl(received, 0), 0)) AS on_order"
            )
        )
    )
    first_row_expr = "min(struct(product_id AS id, supplier_id, reorder_point_qty, target_stock_qty, standard_unit_cost))"
    settings = products.groupBy(F.trim("product_id").alias("product_id")).agg(
        F.expr(f"{first_row_expr} AS settings")
    )
    position = "(quantity_on_hand + on_order)"
    proposal = f"""CASE WHEN target_stock_qty IS NULL OR reorder_point_qty IS NULL THEN NULL
                        WHEN {position} <= reorder_point_qty THEN greatest(target_stock_qty - {position}, 0)
                        ELSE 0 END"""
    return (
        stock.on(stock.days.last)
        .join(settings.select("product_id", "settings.*"), "product_id", "left")
        .join(on_order, "product_id", "left")
        .fillna({"on_order": 0})
        .selectExpr(
            "product_id",
            "supplier_id",
            "quantity_on_hand",
            "on_order",
            "reorder_point_qty",
            "target_stock_qty",
            f"{proposal} AS proposed_quantity",
            "CAST(proposed_quantity * standard_unit_cost AS decimal(38,2)) AS proposed_cost",
        )
    )
