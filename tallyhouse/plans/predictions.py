"""Publish model predictions along with fit status and holdout evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.learning.demand import (
    FORECAST_CUTOFF,
    forecast_accuracy,
    forecast_demand,
)
from tallyhouse.learning.stockout_risk import (
    RISK_CUTOFF,
    predict_stockout_risk,
    risk_accuracy,
)
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def publish_demand_forecast(
    star: StarSchema, target: Warehouse, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Publish and return `demand_forecast`. `demand_forecast_accuracy` compares its error with the baseline's."""
    return _publish(
        "demand_forecast",
        forecast_demand(star.products, star.sales, cutoff),
        forecast_accuracy,
        target,
    )


def publish_stockout_risk(
    star: StarSchema, target: Warehouse, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Publish and return `stockout_risk`. `stockout_risk_accuracy` holds its area under the ROC curve."""
    return _publish(
        "stockout_risk",
        predict_stockout_risk(star.stock, star.products, cutoff),
        risk_accuracy,
        target,
    )


def _publish(
    table_name: str,
    predictions: DataFrame,
    evaluate_fn: Callable[[DataFrame], DataFrame],
    target: Warehouse,
) -> DataFrame:
    with target.release() as release:
        release.replace(table_name, predictions)
        release.replace(f"{table_name}_accuracy", evaluate_fn(release.read(table_name)))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s held out: %s",
            table_name,
            release.read(f"{table_name}_accuracy").first().asDict(),
        )
    return release.read(table_name).drop("fitted")
