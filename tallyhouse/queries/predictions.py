"""Forecasting and anomaly detection based on sales and inventory history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import anomalies
from tallyhouse.learning.demand import FORECAST_CUTOFF
from tallyhouse.learning.stockout_risk import RISK_CUTOFF
from tallyhouse.model import RECEIPTS, SALES
from tallyhouse.operators.stock import STOCK_INPUT_COLUMNS
from tallyhouse.plans.predictions import publish_demand_forecast, publish_stockout_risk
from tallyhouse.plans.star import open_star_schema
from tallyhouse.sources.staging import Source
from tallyhouse.sources.warehouse import Warehouse


def forecast_product_demand(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Return forecast and actual units sold per product for the three months after `cutoff`."""
    return publish_demand_forecast(
        open_star_schema(spark, source), Warehouse.at(spark, target), cutoff
    )


def predict_stockout_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = RISK_CUTOFF,
) -> DataFrame:
    """Return the next month's stockout probability and actual outcome for each product in stock on `cutoff`."""
    return publish_stockout_risk(
        open_star_schema(spark, source), Warehouse.at(spark, target), cutoff
    )


def detect_movement_anomalies(
    spark: SparkSession, source: Source, threshold: float = anomalies.ANOMALY_THRESHOLD
) -> DataFrame:
    """Find likely data entry errors in receipts and order lines, and the stock problems they explain."""
    star = open_star_schema(spark, source).reusing(
        {
            table: (*table.key, *STOCK_INPUT_COLUMNS[table])
            for table in (RECEIPTS, SALES)
        }
    )
    return anomalies.detect_movement_anomalies(
        star.stock, star.products, star.receipts, star.sales, threshold
    )
