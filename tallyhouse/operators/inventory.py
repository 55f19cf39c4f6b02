"""Views of the stock snapshot. Each filters or aggregates the intervals before exploding them into daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_date_range
from tallyhouse.functions.rows import unpivot_sql
from tallyhouse.operators.stock import (
    INTERVAL_DAYS_EXPR,
    STOCKOUT_CONDITION,
    StockBalances,
    explode_intervals,
    explode_intervals_balanced,
)

NEGATIVE_STOCK_CONDITION = "quantity_on_hand < 0"
_ACTIVE_CONDITION = "cumulative_received_qty != 0 OR cumulative_sold_qty != 0"


def snapshot_head(stock: StockBalances, n: int = 20) -> DataFrame:
    """Return the first `n` snapshot rows, ordered by date and product."""
    return _get_first_daily_rows(stock.intervals, n)


def product_timeline(stock: StockBalances, product_id: str, n: int = 50) -> DataFrame:
    """Return one product's rows for the first `n` days of the snapshot."""
    return _get_first_daily_rows(
        stock.intervals.where(F.col("product_id") == product_id), n
    )


def active_snapshot_rows(stock: StockBalances, n: int = 50) -> DataFrame:
    """Return the first `n` rows with any non-zero quantity, ordered by date and product."""
    return _get_first_daily_rows(stock.intervals.where(_ACTIVE_CONDITION), n)


def count_active_snapshot_rows(stock: StockBalances) -> DataFrame:
    """Count the snapshot rows with any non-zero quantity."""
    return _count_daily_rows(stock.intervals.where(_ACTIVE_CONDITION))


def count_snapshot_rows(stock: StockBalances) -> DataFrame:
    """Count the rows in the snapshot."""
    return _count_daily_rows(stock.intervals)


def get_snapshot_dates(stock: StockBalances) -> DataFrame:
    """Return the distinct `snapshot_date` and `date_key` values in the snapshot."""
    longest_per_start = stock.intervals.groupBy("valid_from").agg(
        F.max("valid_to").alias("valid_to")
    )
    covering_intervals = longest_per_start.groupBy("valid_to").agg(
        F.min("valid_from").alias("valid_from")
    )
    return explode_intervals(covering_intervals).distinct()


def negative_inventory(stock: StockBalances) -> DataFrame:
    """Return the rows where cumulative sales exceed receipts, ordered by date and product."""
    return explode_intervals_balanced(
        stock.intervals.where(NEGATIVE_STOCK_CONDITION), by_product=False
    ).orderBy("snapshot_date", "product_id")


def zero_stock_rows(stock: StockBalances) -> DataFrame:
    """Return the rows with exactly zero stock on hand, including days before a product's first movement."""
    return stock.daily_rows("quantity_on_hand = 0")


def latest_inventory(stock: StockBalances) -> DataFrame:
    """Return each product's balance on the last snapshot date, lowest stock first."""
    return stock.on(stock.days.last).orderBy("quantity_on_hand", "product_id")


def inventory_by_day(stock: StockBalances) -> DataFrame:
    """Return total units on hand per day across all products, net of negative balances."""
    return (
        stock.daily_total("quantity_on_hand", "total_inventory_units")
        .drop("date_key")
        .orderBy("snapshot_date")
    )


def find_stockout_periods(stock: StockBalances) -> DataFrame:
    """Find each product's periods of consecutive stockout days, with their duration and minimum stock."""
    # Gaps and islands: an interval's end date minus the cumulative stockout days is constant within a run.
    cumulative_days = F.sum(F.expr(INTERVAL_DAYS_EXPR)).over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    runs = stock.intervals.where(STOCKOUT_CONDITION).withColumn(
        "run", F.unix_date("valid_to") - cumulative_days
    )
    return (
        runs.groupBy("product_id", "run")
        .agg(
            F.expr("min(valid_from) AS start_date"),
            F.expr("max(valid_to) AS end_date"),
            F.expr(f"int(sum({INTERVAL_DAYS_EXPR})) AS stockout_days"),
            F.expr("min(quantity_on_hand) AS lowest_on_hand"),
            F.expr(f"max(valid_to) = DATE'{stock.days.last}' AS ongoing"),
        )
        .drop("run")
    )


def compute_monthly_stock_rollforward(
    stock: StockBalances, products: DataFrame
) -> DataFrame:
    """Compute the stock roll-forward per category and month: opening + received - sold = closing units."""
    # Add each interval's cumulative totals when it starts and subtract them when the next one starts,
    # so summing by month gives that month's movements.
    deltas = stock.intervals.join(
        products.select("product_id", "category"), "product_id"
    ).selectExpr(
        "*",
        unpivot_sql(
            ["valid_from AS day, 1 AS sign", "valid_to + 1 AS day, -1 AS sign"]
        ),
    )
    monthly_movements = (
        deltas.where(in_date_range("day", stock.days))
        .groupBy("category", F.trunc("day", "month").alias("month"))
        .agg(
            F.expr("sum(sign * cumulative_received_qty) AS received"),
            F.expr("sum(sign * cumulative_sold_qty) AS sold"),
        )
    )
    window_clause = "OVER (PARTITION BY category ORDER BY month)"
    balances = monthly_movements.selectExpr(
        "*",
        f"sum(received - sold) {window_clause} AS closing_units",
        f"nvl(lead(month) {window_clause} - 1, DATE'{stock.days.last}') AS quiet_until",
    )
    forward_filled = balances.selectExpr(
        "*", "explode(sequence(month, quiet_until, INTERVAL 1 MONTH)) AS month_start"
    )
    return forward_filled.selectExpr(
        "category",
        "month_start",
        "closing_units - IF(month_start = month, received - sold, 0) AS opening_units",
        "IF(month_start = month, received, 0) AS received_units",
        "IF(month_start = month, sold, 0) AS sold_units",
        "closing_units",
    )


def _get_first_daily_rows(intervals: DataFrame, n: int) -> DataFrame:
    """Return the first `n` daily rows. Only the `n` earliest intervals can contain them, so only those are exploded."""
    earliest = intervals.orderBy("valid_from", "product_id").limit(n)
    return explode_intervals(earliest).orderBy("snapshot_date", "product_id").limit(n)


def _count_daily_rows(intervals: DataFrame) -> DataFrame:
    return intervals.selectExpr(f"nvl(sum({INTERVAL_DAYS_EXPR}), 0) AS row_count")
