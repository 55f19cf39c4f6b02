"""Anomaly detection for likely data entry errors in receipts and order lines.

Typos change a quantity multiplicatively rather than additively, so quantities are compared on a
log scale. Each product's receipt and sale baselines are estimated from percentiles, which are
robust to outliers. Estimates for products with few movements are shrunk towards the category mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.features import catalogue
from tallyhouse.model import DateSpan
from tallyhouse.operators.combining import join_lookup
from tallyhouse.operators.sizing import rebalance_for_write
from tallyhouse.operators.stock import StockBalances
from tallyhouse.sources.scratch import materialize

ANOMALY_THRESHOLD = 3.5

# Weight of the category prior, as an equivalent number of product movements.
_CATEGORY_WEIGHT = 3

# Lot sizes are often constant. This floor on the spread avoids flagging a half or double lot.
_MIN_SPREAD = 0.5

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# Partial deliveries are common, so flag a small quantity only if it could be missing a digit.
_MISSING_DIGIT_RATIO = 0.12

_DATE_TOLERANCE_DAYS = 366


def detect_movement_anomalies(
    stock: StockBalances,
    products: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    min_spread_samples: int = 21,
) -> DataFrame:
    """Return anomalous movements of known products, listing those that explain a stock problem first.

    Args:
        min_spread_samples: Products with fewer movements fall back to their category's spread,
            since a single outlier can determine the 90th percentile of such a small sample.

    Returns:
        The movement's type, id, product, date and quantity, followed by:

        - `usual_quantity`: the baseline quantity for the product's receipts or order lines.
        - `score`: the signed deviation from that baseline, in units of spread on a log scale.
        - `reason`: a score beyond `threshold`, a negative receipt, or a date that is missing or
          over a year outside the calendar.
        - `stock_error`: the units by which stock is overstated if the movement is an error.
        - `quantity_on_hand`: stock on the movement date, or on the last snapshot date if not covered.
        - `effect`: `negative stock` or `overstock`, if that condition holds and the error contributes to it.
    """
    product_attributes = catalogue(products).select(
        "product_id", "category", "target_stock_qty"
    )
    movements = _union_movements(receipts, sales)
    baselines = _compute_quantity_baselines(
        movements, product_attributes, min_spread_samples
    )
    with_baselines = join_lookup(movements, baselines, ["movement_type", "product_id"])
    anomalies = _judged(with_baselines, stock.calendar, threshold).dropna(
        subset="reason"
    )
    anomalies = materialize(rebalance_for_write(anomalies), "suspect-movements")

    first_day = f"DATE'{stock.days.first}'"
    last_day = f"DATE'{stock.days.last}'"
    snapshot_date = f"IF(movement_date BETWEEN {first_day} AND {last_day}, movement_date, {last_day})"
    dated_anomalies = anomalies.withColumn("snapshot_date", F.expr(snapshot_date))
    enriched = join_lookup(
        dated_anomalies,
        stock.on_hand_at(dated_anomalies),
        ["product_id", "snapshot_date"],
        "left",
    ).selectExpr(
        *movements.columns,
        "round(exp(centre), 1) AS usual_quantity",
        "round(score, 2) AS score",
        "reason",
        "stock_error",
        "quantity_on_hand",
        """CASE WHEN stock_error < 0 AND quantity_on_hand < 0 THEN 'negative stock'
                WHEN stock_error > 0 AND quantity_on_hand > target_stock_qty THEN 'overstock' END AS effect""",
    )
    return enriched.orderBy(
        F.isnull("effect"), F.abs("stock_error").desc(), "movement_type", "movement_id"
    )


def _judged(movements: DataFrame, calendar: DateSpan, threshold: float) -> DataFrame:
    """Add each movement's anomaly `score`, `reason` (null if not anomalous) and `stock_error`."""
    days_before_args = f"DATE'{calendar.first}', movement_date"
    days_after_args = f"movement_date, DATE'{calendar.last}'"
    scored = movements.selectExpr(
        "*",
        "(ln(abs(double(quantity))) - centre) / spread AS score",
        f"nvl(greatest(datediff({days_before_args}), datediff({days_after_args})) > {_DATE_TOLERANCE_DAYS}, true) AS misdated",
    )
    return scored.selectExpr(
        "*",
        f"""CASE WHEN misdated THEN 'implausible date'
                 WHEN movement_type = 'receipt' AND quantity < 0 THEN 'negative receipt'
                 WHEN score >= {threshold} THEN 'unusually large'
                 WHEN score <= {-threshold} AND abs(quantity / exp(centre)) <= {_MISSING_DIGIT_RATIO} THEN 'unusually small'
            END AS reason""",
        """IF(movement_type = 'receipt', 1, -1)
           * IF(misdated, -bigint(quantity), quantity - bigint(round(exp(centre)))) AS stock_error""",
    )


def _union_movements(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    def to_movements(
        facts: DataFrame,
        movement_type: str,
        id_column: str,
        date_column: str,
        quantity_column: str,
    ) -> DataFrame:
        return facts.selectExpr(
            f"'{movement_type}' AS movement_type",
            f"string({id_column}) AS movement_id",
            "trim(product_id) AS product_id",
            f"{date_column} AS movement_date",
            f"{quantity_column} AS quantity",
        )

    incoming = to_movements(
        receipts, "receipt", "receipt_id", "receipt_date", "received_quantity"
    )
    outgoing = to_movements(sales, "sale", "row_id", "order_date", "actual_qty_sold")
    return incoming.unionByName(outgoing).where("quantity != 0")


def _compute_quantity_baselines(
    movements: DataFrame, product_attributes: DataFrame, min_spread_samples: int
) -> DataFrame:
    """Estimate the `centre` and `spread` of log quantities per movement type and product."""
    # Rounding the log of an int to two decimals limits each histogram to about 2,000 buckets.
    log_quantity = F.expr("rint(100 * ln(abs(double(quantity)))) / 100 AS size")
    histogram = movements.groupBy("movement_type", "product_id", log_quantity).count()
    product_stats = (
        histogram.groupBy("movement_type", "product_id")
        .agg(
            F.expr("sum(count) AS moves"),
            F.expr("percentile(size, array(0.5, 0.9), count) AS at"),
        )
        .selectExpr(
            "* EXCEPT (at)",
            "at[0] AS centre",
            f"(at[1] - at[0]) / {_P90_Z_SCORE} AS spread",
        )
    )
    product_stats = materialize(
        product_stats.join(product_attributes, "product_id"), "usual-quantities"
    )
    category_stats = product_stats.groupBy("movement_type", "category").agg(
        F.expr("avg(centre) AS peer_centre"), F.expr("avg(spread) AS peer_spread")
    )

    def shrink_to_category(stat_name: str, estimate_sql: str) -> str:
        return f"(moves * {estimate_sql} + {_CATEGORY_WEIGHT} * peer_{stat_name}) / (moves + {_CATEGORY_WEIGHT})"

    spread_with_fallback = f"IF(moves >= {min_spread_samples}, spread, peer_spread)"
    return join_lookup(
        product_stats, category_stats, ["movement_type", "category"]
    ).selectExpr(
        "movement_type",
        "product_id",
        "target_stock_qty",
        f"{shrink_to_category('centre', 'centre')} AS centre",
        f"greatest({shrink_to_category('spread', spread_with_fallback)}, {_MIN_SPREAD}D) AS spread",
    )
