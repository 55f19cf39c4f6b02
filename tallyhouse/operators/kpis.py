"""The four KPI families: stock on hand, stockout days, days of inventory and turnover.

The snapshot uses trimmed product ids. Category KPIs join them to the dimension's untrimmed ids,
so they exclude any product that appears in the dimension only with whitespace padding. The audit
of orphan snapshot products reports these.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import exact_ratio
from tallyhouse.functions.dates import in_date_range
from tallyhouse.model import DateSpan
from tallyhouse.operators.stock import (
    INTERVAL_DAYS_EXPR,
    STOCKOUT_CONDITION,
    StockBalances,
    movements,
)

# Annual demand is averaged over this many days, even in leap years.
DAYS_PER_YEAR = 365
OVERSTOCK_YEAR = 2015
LONG_STOCKOUT_DAYS = 15

_STOCKOUT_DAYS_EXPR = (
    f"sum(IF({STOCKOUT_CONDITION}, {INTERVAL_DAYS_EXPR}, 0)) AS stockout_days"
)


def inventory_on_hand(
    products: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the warehouse's legacy on-hand metric, which differs from physical stock.

    The metric is received minus sold units over a many-to-many join of receipts and order lines on
    untrimmed product ids, and is null unless both sides have a quantity. The fan-out counts each
    receipt once per line and vice versa, so sums and counts reproduce it without running that join.
    For physical stock, see `inventory_on_hand_net`.
    """
    received = receipts.groupBy("product_id").agg(
        F.expr("count(*) AS receipts"), F.expr("sum(received_quantity) AS received")
    )
    sold = sales.groupBy("product_id").agg(
        F.expr("count(*) AS lines"), F.expr("sum(actual_qty_sold) AS sold")
    )
    on_hand_expr = "CAST(lines AS decimal(19,0)) * received - CAST(receipts AS decimal(19,0)) * sold"
    return (
        products.select("product_id")
        .join(received, "product_id", "left")
        .join(sold, "product_id", "left")
        .selectExpr("product_id", f"bigint({on_hand_expr}) AS inventory_on_hand")
        .orderBy(F.desc_nulls_first("inventory_on_hand"), "product_id")
    )


def inventory_on_hand_net(
    products: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute physical stock per trimmed product id: total units received minus sold, regardless of date."""
    known_products = products.selectExpr(
        "trim(product_id) AS product_id", "0L AS net", "true AS known"
    )
    net_movements = movements(receipts, sales).selectExpr(
        "product_id", "bigint(received) - sold AS net", "false AS known"
    )
    totals = (
        net_movements.unionByName(known_products)
        .groupBy("product_id")
        .agg(F.expr("sum(net) AS inventory_on_hand"), F.expr("max(known) AS known"))
    )
    return (
        totals.where("known")
        .drop("known")
        .orderBy(F.desc("inventory_on_hand"), "product_id")
    )


def year_end_inventory(stock: StockBalances, products: DataFrame) -> DataFrame:
    """Return units on hand per category on each year's last snapshot date."""
    closing_balances = stock.by_year().where(
        f"valid_to = least(make_date(year, 12, 31), DATE'{stock.days.last}')"
    )
    return (
        _with_category(closing_balances, products)
        .groupBy("year", "category")
        .agg(F.sum("quantity_on_hand").alias("total_inventory"))
        .orderBy("year", F.asc_nulls_last("category"))
    )


def aggregate_stock_by_product_year(stock: StockBalances) -> DataFrame:
    """Aggregate snapshot days, stockout days, unit-days and closing balances per product and calendar year."""
    return (
        stock.by_year()
        .groupBy("product_id", "year")
        .agg(
            F.expr(f"sum({INTERVAL_DAYS_EXPR}) AS days"),
            F.expr(_STOCKOUT_DAYS_EXPR),
            F.expr(f"sum(quantity_on_hand * {INTERVAL_DAYS_EXPR}) AS unit_days"),
            F.expr("max_by(quantity_on_hand, valid_from) AS closing_on_hand"),
            F.expr("max_by(cumulative_sold_qty, valid_from) AS closing_sold"),
        )
    )


def avg_stockout_days(stock: StockBalances, products: DataFrame) -> DataFrame:
    """Compute average stockout days across all products, counting products with no stockouts as zero."""
    per_product = (
        stock.intervals.where(STOCKOUT_CONDITION)
        .groupBy("product_id")
        .agg(F.expr(_STOCKOUT_DAYS_EXPR))
    )
    all_products = products.select("product_id").join(per_product, "product_id", "left")
    return _compute_avg_stockout_days(all_products.fillna({"stockout_days": 0}))


def stockout_by_year(stock: StockBalances, products: DataFrame) -> DataFrame:
    """Compute average stockout days per product for each year. Partial years are not annualized."""
    yearly = _compute_avg_stockout_days(
        _with_category(aggregate_stock_by_product_year(stock), products), "year"
    )
    return yearly.withColumnRenamed("year", "stockout_year").orderBy("stockout_year")


def stockout_by_category_year(stock: StockBalances, products: DataFrame) -> DataFrame:
    """Compute average stockout days per product for each category and year."""
    yearly = _compute_avg_stockout_days(
        _with_category(aggregate_stock_by_product_year(stock), products),
        "category",
        "year",
    )
    return yearly.orderBy(F.asc_nulls_last("category"), "year")


def long_stockout_products(
    stock: StockBalances, products: DataFrame, threshold: int = LONG_STOCKOUT_DAYS
) -> DataFrame:
    """Count the products with more than `threshold` stockout days per category and year."""
    return (
        _with_category(
            aggregate_stock_by_product_year(stock).where(
                F.col("stockout_days") > threshold
            ),
            products,
        )
        .groupBy("category", "year")
        .agg(F.count("*").alias(f"products_with_stockout_above_{threshold}_days"))
        .orderBy(F.asc_nulls_last("category"), "year")
    )


def overstock_days_of_inventory(
    stock: StockBalances,
    sales: DataFrame,
    products: DataFrame,
    year: int = OVERSTOCK_YEAR,
) -> DataFrame:
    """Compute days of inventory per product: stock on 31 December divided by that year's average daily shipments.

    Results are sorted in descending order; products with no shipments get null and sort last.
    """
    year_range = DateSpan(date(year, 1, 1), date(year, 12, 31))
    shipments = _aggregate_shipments_by_year(
        sales.where(in_date_range("actual_ship_date", year_range))
    )
    product_lookup = products.selectExpr(
        "product_id AS listed_id", "product_name", "trim(product_id) AS product_id"
    )
    return (
        stock.on(year_range.last)
        .join(shipments, "product_id", "left")
        .join(product_lookup, "product_id")
        .select(
            F.col("listed_id").alias("product_id"),
            "product_name",
            "quantity_on_hand",
            exact_ratio("nvl(shipped, 0)", f"{DAYS_PER_YEAR}").alias("avg_daily_sales"),
            exact_ratio("quantity_on_hand", "shipped", times=f"{DAYS_PER_YEAR}").alias(
                "days_of_inventory"
            ),
        )
        .orderBy(F.desc_nulls_last("days_of_inventory"), "product_id")
    )


def inventory_turnover(stock: StockBalances) -> DataFrame:
    """Compute the warehouse's legacy turnover: cumulative sales summed over all days, divided by average stock.

    It sums a measure that is already cumulative, so it grows with the length of the snapshot. For
    the conventional ratio, see `inventory_turnover_units`.
    """
    return _compute_turnover(stock, f"sum(cumulative_sold_qty * {INTERVAL_DAYS_EXPR})")


def inventory_turnover_units(stock: StockBalances) -> DataFrame:
    """Compute conventional turnover: units sold during the snapshot period divided by average stock."""
    return _compute_turnover(stock, "max_by(cumulative_sold_qty, valid_from)")


def build_product_year_scorecard(stock: StockBalances, sales: DataFrame) -> DataFrame:
    """Return all four KPI families in one row per product and year."""
    previous_closing_sold = F.lag("closing_sold", 1, 0).over(
        Window.partitionBy("product_id").orderBy("year")
    )
    return (
        aggregate_stock_by_product_year(stock)
        .withColumn("units_sold", F.col("closing_sold") - previous_closing_sold)
        .join(_aggregate_shipments_by_year(sales), ["product_id", "year"], "left")
        .select(
            "product_id",
            "year",
            "closing_on_hand",
            "units_sold",
            "stockout_days",
            exact_ratio("units_sold", "unit_days", times="days").alias(
                "turnover_ratio"
            ),
            exact_ratio("closing_on_hand", "shipped", times=f"{DAYS_PER_YEAR}").alias(
                "days_of_inventory"
            ),
        )
    )


def compute_stock_percentiles(
    stock: StockBalances, products: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute percentiles of daily stock per category and year, weighting each product-day equally.

    A histogram of stock levels weighted by interval length is exact, and cheaper than a quantile sketch
    over daily rows. It is ranked in buckets of 65,536 levels, so no task sorts an entire category.
    """
    group_cols = ["category", "year"]
    histogram = (
        _with_category(stock.by_year(), products)
        .groupBy(*group_cols, "quantity_on_hand")
        .agg(F.expr(f"sum({INTERVAL_DAYS_EXPR}) AS days"))
        .selectExpr(
            f"struct({', '.join(group_cols)}, shiftright(quantity_on_hand, 16) AS position) AS band",
            "quantity_on_hand",
            "days",
        )
    )
    group_window = Window.partitionBy(*(f"band.{name}" for name in group_cols))
    bucket_offsets = (
        histogram.groupBy("band")
        .agg(F.sum("days").alias("days"))
        .select(
            "band",
            (
                F.sum("days").over(group_window.orderBy("band.position"))
                - F.col("days")
            ).alias("days_below"),
            F.sum("days").over(group_window).alias("product_days"),
        )
    )
    cumulative_bucket_days = F.sum("days").over(
        Window.partitionBy("band").orderBy("quantity_on_hand")
    )
    ranked = histogram.withColumn("days_within", cumulative_bucket_days).join(
        bucket_offsets, "band"
    )
    threshold_expr = "100 * (days_below + days_within) >= product_days"
    return ranked.groupBy(*(f"band.{name}" for name in group_cols)).agg(
        F.max("product_days").alias("product_days"),
        *(
            F.expr(
                f"min(IF({threshold_expr} * {percentile}, quantity_on_hand, NULL)) AS p{percentile}"
            )
            for percentile in percentiles
        ),
    )


def _with_category(per_product: DataFrame, products: DataFrame) -> DataFrame:
    return per_product.join(products.select("product_id", "category"), "product_id")


def _compute_avg_stockout_days(per_product: DataFrame, *group_cols: str) -> DataFrame:
    return per_product.groupBy(*group_cols).agg(
        exact_ratio("sum(stockout_days)", "count(*)").alias("avg_stockout_days")
    )


def _aggregate_shipments_by_year(sales: DataFrame) -> DataFrame:
    """Sum shipped units per product and year. Demand uses the ship date, although stock is deducted on the order date."""
    order_lines = sales.selectExpr(
        "trim(product_id) AS product_id",
        "year(actual_ship_date) AS year",
        "actual_qty_sold",
    )
    return order_lines.groupBy("product_id", "year").agg(
        F.sum("actual_qty_sold").alias("shipped")
    )


def _compute_turnover(stock: StockBalances, sold_expr: str) -> DataFrame:
    """Divide `sold_expr` by average stock per product, sorted descending. A zero average gives null, which sorts first."""
    totals = stock.intervals.groupBy("product_id").agg(
        F.expr(f"{sold_expr} AS sold"),
        F.expr(f"sum(quantity_on_hand * {INTERVAL_DAYS_EXPR}) AS unit_days"),
    )
    ratio = exact_ratio("sold", "unit_days", times=f"{len(stock.days)}").alias(
        "turnover_ratio"
    )
    return totals.select("product_id", ratio).orderBy(
        F.desc_nulls_first("turnover_ratio"), "product_id"
    )
