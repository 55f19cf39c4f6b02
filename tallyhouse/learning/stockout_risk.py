"""Next-month stockout prediction for products currently in stock.

Every earlier month end provides a labelled training example. A logistic regression is trained on
stock relative to demand, the product's stockout history, its planning parameters and seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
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
from tallyhouse.model import DateSpan
from tallyhouse.operators.stock import STOCKOUT_CONDITION, StockBalances
from tallyhouse.sources.scratch import materialize, observe_metrics

RISK_CUTOFF = date(2018, 11, 30)

_LOOKBACK_MONTHS = 12

_FEATURES = {
    "thin_cover": "greatest(year_sold, 0) / (greatest(year_sold, 0) + 12D * quantity_on_hand)",
    "below_reorder_point": "nvl(double(quantity_on_hand <= reorder_point_qty), 0)",
    "year_stockouts": "year_stockouts",
    "quarter_stockouts": "quarter_stockouts",
    "log_season": f"ln({season('month + 1')})",
    **{
        f"log_{name}": f"log1p(greatest({name}, 0))"
        for name in (
            "quantity_on_hand",
            "usual_on_hand",
            "year_sold",
            "quarter_sold",
            "lead_time_days",
            "reorder_point_qty",
            "target_stock_qty",
        )
    },
}


def predict_stockout_risk(
    stock: StockBalances, products: DataFrame, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Return the predicted `risk` and next month's `stocked_out` label for each product in stock on `cutoff`.

    Data after `cutoff` is used only for `stocked_out`. The model is trained to convergence on all
    earlier month ends. Unless both classes occur in the training data, `fitted` is false and `risk`
    falls back to the only observed label, or 0.5 if there is no history.
    """
    require_month_end(cutoff)
    examples, label_stats = observe_metrics(
        _build_examples(stock, products, cutoff),
        examples="count_if(month < 0 AND stocked_out IS NOT NULL)",
        stockouts="count_if(month < 0 AND stocked_out)",
    )
    examples = materialize(examples, "stockout-examples")
    example_count = label_stats.get["examples"]
    stockout_count = label_stats.get["stockouts"]
    fitted = 0 < stockout_count < example_count
    if fitted:
        examples = VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(examples)
        training = (
            examples.where("month < 0")
            .selectExpr("features", "double(stocked_out) AS label")
            .dropna()
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.001, maxIter=1_000
        )
        predictions = estimator.fit(training).transform(examples)
    else:
        predictions = examples.withColumn(
            "prediction",
            F.lit(stockout_count / example_count if example_count else 0.5),
        )
    return predictions.where(F.col("closing_day") == cutoff).selectExpr(
        "product_id",
        "quantity_on_hand",
        "nvl(stocked_out, false) AS stocked_out",
        "round(prediction, 6) AS risk",
        f"{fitted} AS fitted",
    )


def risk_accuracy(risks: DataFrame) -> DataFrame:
    """Compute the ROC AUC of `risk` against `stocked_out`. The AUC is null unless both classes occur."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(risks.selectExpr("risk", "double(stocked_out) AS label"))
    return risks.select(
        F.expr("count(*) AS products"),
        F.expr("count_if(stocked_out) AS stockouts"),
        F.when(F.expr("min(stocked_out) != max(stocked_out)"), auc).alias(
            "area_under_roc"
        ),
        F.expr("every(fitted) AS fitted"),
    )


def _build_examples(
    stock: StockBalances, products: DataFrame, cutoff: date
) -> DataFrame:
    """Build features and a next-month stockout label for each product in stock at each month end."""
    label_window_end = month_start(cutoff, 2) - timedelta(days=1)
    history = stock.during(DateSpan(stock.days.first, label_window_end))
    month_offsets = f"sequence({month_offset_sql('valid_from', cutoff)}, {month_offset_sql('valid_to', cutoff)})"
    month_ends = (
        history.intervals.selectExpr("*", f"explode({month_offsets}) AS month")
        .groupBy("product_id", "month")
        .agg(
            F.expr("max_by(quantity_on_hand, valid_from) AS quantity_on_hand"),
            F.expr("max_by(cumulative_sold_qty, valid_from) AS sold"),
            F.expr(f"max({STOCKOUT_CONDITION}) AS ran_out"),
        )
    )

    window_spec = "PARTITION BY product_id ORDER BY month"
    rolling_stats = month_ends.selectExpr(
        "product_id",
        "month",
        "quantity_on_hand",
        f"sold - lag(sold) OVER ({window_spec}) AS units",
        f"sold - lag(sold, 3, 0) OVER ({window_spec}) AS quarter_sold",
        f"sold - lag(sold, {_LOOKBACK_MONTHS}, 0) OVER ({window_spec}) AS year_sold",
        f"avg(int(ran_out)) OVER ({window_spec} ROWS 2 PRECEDING) AS quarter_stockouts",
        f"avg(int(ran_out)) OVER ({window_spec} ROWS {_LOOKBACK_MONTHS - 1} PRECEDING) AS year_stockouts",
        f"avg(quantity_on_hand) OVER ({window_spec} ROWS {_LOOKBACK_MONTHS - 1} PRECEDING) AS usual_on_hand",
        f"lead(ran_out) OVER ({window_spec}) AS stocked_out",
    )
    monthly = materialize(
        rolling_stats.join(catalogue(products), "product_id"), "monthly-stock"
    )
    first_day = history.days.first
    history_months = max(
        0, (cutoff.year - first_day.year) * 12 + cutoff.month - first_day.month
    )
    in_stock = with_seasonal_factors(monthly, history_months).where(
        "quantity_on_hand > 0 AND month <= 0"
    )
    return in_stock.selectExpr(
        "product_id",
        "month",
        f"least(last_day(add_months(DATE'{cutoff}', month)), DATE'{stock.days.last}') AS closing_day",
        "quantity_on_hand",
        "stocked_out",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )
