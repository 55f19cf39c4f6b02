"""Per-product demand forecasting for the three months after a cut-off.

A product's recent and long-run sales rates are deseasonalised by category and discounted by the
probability that it has been discontinued. A linear regression, trained with every earlier month
end as a forecast origin, learns how to weight them, which also captures growth. The result is
scaled by the seasonal factor of the forecast month.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.features import (
    catalogue,
    month_offset_sql,
    month_start,
    require_month_end,
    season,
    with_seasonal_factors,
)
from tallyhouse.sources.scratch import materialize, observe_metrics

FORECAST_CUTOFF = date(2018, 9, 30)

_FORECAST_HORIZONS = (1, 2, 3)
_LONG_RUN_MONTHS = 36

# The prior odds that a product is discontinued in any one month.
_DISCONTINUATION_ODDS = 0.01

_RATE_FEATURES = {
    "quarter_rate": "quarter_units / least(age, 3)",
    "year_rate": "year_units / least(age, 12)",
    "live_year_rate": "alive * year_units / least(age, 12)",
    "live_long_rate": "alive * long_run_units / age",
    "launch_rate": "IF(long_run_lines = 0, log1p(greatest(target_stock_qty, 1)), 0)",
}


def forecast_demand(
    products: DataFrame, sales: DataFrame, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return `forecast_units`, `actual_units` and `prior_year_units` per product and forecast month.

    Order lines after `cutoff` are used only for `actual_units`. The model is trained on every
    earlier origin and horizon whose label is known at the cut-off. If those labels do not vary,
    `fitted` is false and the forecast falls back to the discounted long-run rate.
    """
    require_month_end(cutoff)
    training_filter = "origin + ahead <= 0"
    label = f"IF({training_filter}, actual_units, NULL)"
    examples, label_stats = observe_metrics(
        _build_examples(_aggregate_monthly_demand(products, sales, cutoff)),
        varied=f"nvl(min({label}) < max({label}), false)",
    )
    examples = materialize(examples, "demand-examples")
    fitted = label_stats.get["varied"]
    if fitted:
        examples = VectorAssembler(
            inputCols=list(_RATE_FEATURES), outputCol="features"
        ).transform(examples)
        estimator = LinearRegression(
            labelCol="actual_units",
            weightCol="weight",
            fitIntercept=False,
            regParam=0.01,
            solver="normal",
        )
        predictions = estimator.fit(examples.where(training_filter)).transform(examples)
    else:
        predictions = examples.withColumn("prediction", F.col("live_long_rate"))
    return predictions.where("origin = 0").selectExpr(
        "product_id",
        f"add_months(DATE'{month_start(cutoff, 0)}', ahead) AS month_start",
        "actual_units",
        "prior_year_units",
        "round(greatest(prediction, 0), 4) AS forecast_units",
        f"{fitted} AS fitted",
    )


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecasts and of a prior-year monthly average baseline."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "sum(abs(forecast_units - actual_units)) AS model_error",
        "sum(abs(prior_year_units / 12 - actual_units)) AS baseline_error",
        "every(fitted) AS fitted",
    )


def _aggregate_monthly_demand(
    products: DataFrame, sales: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate units and order lines by product and month, zero-filled from the first sales month to the last horizon."""
    order_lines = sales.selectExpr(
        "trim(product_id) AS product_id",
        f"{month_offset_sql('order_date', cutoff)} AS month",
        "actual_qty_sold",
    )
    totals = (
        order_lines.where(f"month <= {max(_FORECAST_HORIZONS)}")
        .groupBy("product_id", "month")
        .agg(
            F.expr("nvl(sum(actual_qty_sold), 0) AS units"), F.expr("count(*) AS lines")
        )
    )
    product_attributes = materialize(catalogue(products), "catalogue")
    totals, history_stats = observe_metrics(
        totals.join(product_attributes, "product_id", "left_semi"),
        first_month="least(min(month), 0)",
    )
    totals = materialize(totals, "monthly-totals")
    first_month = history_stats.get["first_month"]
    month_spine = product_attributes.selectExpr(
        "*", f"explode(sequence({first_month}, {max(_FORECAST_HORIZONS)})) AS month"
    )
    monthly = month_spine.join(totals, ["product_id", "month"], "left").fillna(
        0, ["units", "lines"]
    )
    return with_seasonal_factors(
        materialize(monthly, "monthly-demand"), 1 - first_month
    )


def _build_examples(monthly: DataFrame) -> DataFrame:
    """Build one example per product, origin and horizon, with point-in-time rate features and actual units sold."""
    window_spec = "PARTITION BY product_id ORDER BY month"

    def rolling_sql(window_months: int, aggregate: str) -> str:
        return f"{aggregate} OVER ({window_spec} ROWS {window_months - 1} PRECEDING)"

    deseasonalised_units = f"sum(greatest(units, 0) / {season('month')})"
    column_exprs = {
        "quarter_units": rolling_sql(3, deseasonalised_units),
        "year_units": rolling_sql(12, deseasonalised_units),
        "long_run_units": rolling_sql(_LONG_RUN_MONTHS, deseasonalised_units),
        "prior_year_units": rolling_sql(12, "sum(units)"),
        "long_run_lines": rolling_sql(_LONG_RUN_MONTHS, "sum(lines)"),
        "age": f"nvl(month - {rolling_sql(_LONG_RUN_MONTHS, 'min(IF(lines > 0, month, NULL))')}, 0) + 1",
        "silence": f"nvl(month - {rolling_sql(_LONG_RUN_MONTHS, 'max(IF(lines > 0, month, NULL))')}, 0)",
        **{
            f"units_{horizon}": f"lead(units, {horizon}) OVER ({window_spec})"
            for horizon in _FORECAST_HORIZONS
        },
        **{
            f"season_{horizon}": season(f"month + {horizon}")
            for horizon in _FORECAST_HORIZONS
        },
    }
    rolling_stats = monthly.selectExpr(
        "product_id",
        "month AS origin",
        "target_stock_qty",
        *(f"{sql} AS {name}" for name, sql in column_exprs.items()),
    ).where("origin <= 0")

    # Assuming Poisson order arrivals, a sales gap is stronger evidence of discontinuation for a faster seller.
    active_probability = f"1 / (1 + {_DISCONTINUATION_ODDS}D * silence * exp(least(silence * long_run_lines / age, 30))) AS alive"
    horizon_structs = ", ".join(
        f"struct({n} AS ahead, units_{n} AS actual_units, season_{n} AS season)"
        for n in _FORECAST_HORIZONS
    )
    return rolling_stats.selectExpr(
        "*", active_probability, f"inline(array({horizon_structs}))"
    ).selectExpr(
        "product_id",
        "origin",
        "ahead",
        "actual_units",
        "prior_year_units",
        *(f"season * {sql} AS {name}" for name, sql in _RATE_FEATURES.items()),
        # Demand variance grows with its level; without weights, the best seller would dominate the fit.
        "1 / (1 + season * long_run_units / age) AS weight",
    )
