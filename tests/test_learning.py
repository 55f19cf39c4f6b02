"""Test that the models beat their baselines on held-out months and use no data after their cutoff."""

import random
from datetime import date, timedelta

import pytest

from tallyhouse.learning.anomalies import detect_movement_anomalies
from tallyhouse.learning.demand import FORECAST_CUTOFF, forecast_demand
from tallyhouse.learning.stockout_risk import RISK_CUTOFF, predict_stockout_risk
from tallyhouse.model import PRODUCTS, RECEIPTS, SALES, TRADING_DAYS
from tallyhouse.operators.stock import derive_stock
from tallyhouse.plans.star import open_star_schema
from tallyhouse.queries import predictions
from tallyhouse.queries.predictions_sql import FORECAST_OUTCOMES, STOCKOUT_OUTCOMES
from tests.builders import assert_tables_equal, collect_rows, run_duckdb_sql, typed


def test_forecast_beats_prior_year_monthly_average(spark, sample_data, warehouse):
    forecasts = predictions.forecast_product_demand(
        spark, str(sample_data / "sf0.1"), warehouse.root
    ).collect()
    model_error = sum(abs(row.forecast_units - row.actual_units) for row in forecasts)
    baseline_error = sum(
        abs(row.prior_year_units / 12 - row.actual_units) for row in forecasts
    )
    assert model_error < 0.9 * baseline_error
    accuracy_df = warehouse.read("demand_forecast_accuracy")
    assert collect_rows(accuracy_df) == [
        pytest.approx((len(forecasts), model_error, baseline_error, True))
    ]


def test_stockout_risk_meets_auc_threshold(spark, sample_data, warehouse):
    risks = predictions.predict_stockout_risk(
        spark, str(sample_data / "sf0.1"), warehouse.root
    ).collect()
    positives, negatives = (
        [row.risk for row in risks if row.stocked_out == outcome]
        for outcome in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert auc >= 0.8
    assert collect_rows(warehouse.read("stockout_risk_accuracy")) == [
        pytest.approx((len(risks), len(positives), auc, True))
    ]


def test_messy_data_gives_exact_outcomes_and_scores_in_range(spark, messy_staging):
    forecasts = predictions.forecast_product_demand(spark, messy_staging).toArrow()
    assert_tables_equal(
        forecasts.drop_columns("forecast_units"),
        run_duckdb_sql(FORECAST_OUTCOMES, messy_staging),
    )
    assert all(0 <= units < 100 for units in forecasts["forecast_units"].to_pylist())

    risks = predictions.predict_stockout_risk(spark, messy_staging).toArrow()
    assert_tables_equal(
        risks.drop_columns("risk"), run_duckdb_sql(STOCKOUT_OUTCOMES, messy_staging)
    )
    assert all(0 <= risk <= 1 for risk in risks["risk"].to_pylist())


def test_forecast_ignores_sales_after_cutoff(spark, sample_data):
    star = open_star_schema(spark, str(sample_data / "sf0.01"))
    full_data_forecasts, pre_cutoff_forecasts = (
        {
            (row.product_id, row.month_start): row.forecast_units
            for row in forecast_demand(star.products, sales_df).collect()
        }
        for sales_df in (
            star.sales,
            star.sales.where(star.sales.order_date <= FORECAST_CUTOFF),
        )
    )
    assert pre_cutoff_forecasts == pytest.approx(full_data_forecasts, abs=2e-4)


def test_stockout_risk_ignores_movements_after_cutoff(spark, sample_data):
    star = open_star_schema(spark, str(sample_data / "sf0.01"))
    receipts_df = star.receipts.where(f"receipt_date <= '{RISK_CUTOFF}'")
    sales_df = star.sales.where(f"order_date <= '{RISK_CUTOFF}'")
    full_data_risks, pre_cutoff_risks = (
        dict(
            collect_rows(
                predict_stockout_risk(stock, star.products), "product_id", "risk"
            )
        )
        for stock in (
            star.stock,
            derive_stock(star.products, receipts_df, sales_df, TRADING_DAYS),
        )
    )
    assert pre_cutoff_risks
    assert pre_cutoff_risks == pytest.approx(full_data_risks, abs=2e-6)


def test_both_models_are_fitted_at_smallest_scale_factor(spark, sample_data, warehouse):
    predictions.forecast_product_demand(
        spark, str(sample_data / "sf0.001"), warehouse.root
    )
    predictions.predict_stockout_risk(
        spark, str(sample_data / "sf0.001"), warehouse.root
    )
    assert all(
        warehouse.read(f"{name}_accuracy").first().fitted
        for name in ("demand_forecast", "stockout_risk")
    )


@pytest.mark.parametrize(
    ("months", "fitted"),
    [((7, 8, 9), True), ((9,), False)],
    ids=["few examples", "none"],
)
def test_constant_demand_gives_constant_forecast(spark, months, fitted):
    products_df = typed(
        spark,
        PRODUCTS,
        [{"product_id": "steady"}, {"product_id": " steady"}, {"product_id": "unsold"}],
    )
    sales_rows = [
        {
            "product_id": "steady",
            "order_date": date(2018, month, 9),
            "actual_qty_sold": 6,
        }
        for month in months
    ]
    forecasts_df = forecast_demand(products_df, typed(spark, SALES, sales_rows))
    expected = [
        (product_id, pytest.approx(units, abs=0.05), fitted)
        for product_id, units in [("steady", 6), ("unsold", 0)] * 3
    ]
    assert (
        collect_rows(
            forecasts_df.orderBy("month_start", "product_id"),
            "product_id",
            "forecast_units",
            "fitted",
        )
        == expected
    )
    with pytest.raises(ValueError, match="last day of a month"):
        forecast_demand(products_df, typed(spark, SALES, sales_rows), date(2018, 9, 15))


def test_flags_only_injected_anomalies(spark):
    rng = random.Random(11)
    start = date(2016, 1, 1)

    def make_receipt(product_id, day, units, **overrides):
        return {
            "product_id": product_id,
            "receipt_date": start + timedelta(days=day),
            "received_quantity": units,
            **overrides,
        }

    def make_sale(product_id, day, units, **overrides):
        return {
            "product_id": product_id,
            "order_date": start + timedelta(days=day),
            "actual_qty_sold": units,
            **overrides,
        }

    scales = {"cups": 1, "pans": 1, "jars": 2, "nails": 40}
    receipts = [
        make_receipt(product_id, day, scale * rng.choice([32, 32, 32, 16, 48]))
        for product_id, scale in scales.items()
        for day in range(0, 300, 10)
    ]
    sales = [
        make_sale(product_id, day, scale * rng.randint(1, 5))
        for product_id, scale in scales.items()
        for day in range(300)
    ]
    sales += [
        make_sale("cups", 50, -2),
        make_sale("cups", 51, 0),
        make_sale("cups", 52, None),
        make_sale("unknown", 5, 9_000),
    ]
    receipts += [
        make_receipt("pans", 100, 3_200, receipt_id="extra zeros"),
        make_receipt(" nails", 100, 12, receipt_id="lost digits"),
        make_receipt("jars", 100, -64, receipt_id="wrong sign"),
        make_receipt("jars", 30_000, 64, receipt_id="wrong year"),
    ]
    sales.append(make_sale("cups", 200, 333, row_id=-1))
    products_df = typed(
        spark,
        PRODUCTS,
        [
            {"product_id": product_id, "target_stock_qty": 200 * scale}
            for product_id, scale in scales.items()
        ],
    )
    fact_dfs = typed(spark, RECEIPTS, receipts), typed(spark, SALES, sales)

    anomalies = detect_movement_anomalies(
        derive_stock(products_df, *fact_dfs, TRADING_DAYS), products_df, *fact_dfs
    ).collect()

    assert {row.movement_id: row.reason for row in anomalies} == {
        "extra zeros": "unusually large",
        "lost digits": "unusually small",
        "wrong sign": "negative receipt",
        "wrong year": "implausible date",
        "-1": "unusually large",
    }
    effects = {row.movement_id: row.effect for row in anomalies}
    assert (effects["extra zeros"], effects["-1"]) == ("overstock", "negative stock")
