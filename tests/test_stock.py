"""Tests for stock derivation and KPIs, using a small hand-checkable dataset and edge cases."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.model import PRODUCTS, RECEIPTS, SALES, SNAPSHOT, DateSpan
from tallyhouse.operators import audits, inventory, kpis
from tallyhouse.operators.stock import derive_stock
from tests.builders import collect_row_counts, collect_rows, typed

CALENDAR = DateSpan(date(2019, 12, 29), date(2020, 1, 3))


def dec(day):
    return date(2019, 12, day)


def jan(day):
    return date(2020, 1, day)


def create_stock_inputs(spark, products, receipts=(), sales=()):
    sales_columns = ("product_id", "order_date", "actual_qty_sold", "actual_ship_date")
    return (
        typed(
            spark,
            PRODUCTS,
            [
                {"product_id": product_id, "category": category}
                for product_id, category in products.items()
            ],
        ),
        typed(
            spark,
            RECEIPTS,
            [
                dict(zip(("product_id", "receipt_date", "received_quantity"), row))
                for row in receipts
            ],
        ),
        typed(spark, SALES, [dict(zip(sales_columns, row)) for row in sales]),
    )


@pytest.fixture(scope="module")
def example(spark):
    """A reaches zero, goes negative and recovers; B's sale has a padded ID; C has no sales; D has no movements."""
    return create_stock_inputs(
        spark,
        {"A": "X", "B": "X", "C": "Y", "D": "Y"},
        [("A", dec(30), 5), ("A", jan(2), 4), ("A", jan(5), 10), ("C", dec(31), 3)],
        [
            ("A", dec(31), 5, dec(31)),
            ("A", jan(1), 2, jan(3)),
            ("B ", dec(30), 1, dec(31)),
        ],
    )


@pytest.fixture(scope="module")
def stock(example):
    return derive_stock(*example, CALENDAR)


def collect_on_hand_series(stock):
    series = {}
    for _, product_id, quantity in sorted(
        collect_rows(
            stock.daily_rows(), "snapshot_date", "product_id", "quantity_on_hand"
        )
    ):
        series.setdefault(product_id, []).append(quantity)
    return series


def test_daily_stock(stock):
    assert stock.days == DateSpan(dec(30), jan(3))
    assert stock.daily_rows().dtypes == list(SNAPSHOT.columns.items())
    assert collect_on_hand_series(stock) == {
        "A": [5, 0, -2, 2, 2],
        "B": [-1] * 5,
        "C": [0, 3, 3, 3, 3],
        "D": [0] * 5,
    }
    assert collect_rows(inventory.inventory_by_day(stock), "total_inventory_units") == [
        (4,),
        (2,),
        (0,),
        (4,),
        (4,),
    ]


def test_sale_with_padded_id_is_unmatched_without_trimming(example):
    assert (
        collect_on_hand_series(derive_stock(*example, CALENDAR, trim_ids=False))["B"]
        == [0] * 5
    )


def test_negative_active_and_zero_stock_row_counts(stock):
    assert inventory.negative_inventory(stock).count() == 6
    assert collect_rows(inventory.count_active_snapshot_rows(stock)) == [(14,)]
    assert inventory.zero_stock_rows(stock).count() == 7


def test_inventory_on_hand_with_both_formulas(example):
    assert collect_rows(kpis.inventory_on_hand(*example)) == [
        ("B", None),
        ("C", None),
        ("D", None),
        ("A", 17),
    ]
    assert collect_rows(kpis.inventory_on_hand_net(*example)) == [
        ("A", 12),
        ("C", 3),
        ("D", 0),
        ("B", -1),
    ]


def test_year_end_inventory_uses_last_snapshot_date_of_each_year(stock, example):
    assert collect_rows(kpis.year_end_inventory(stock, example[0])) == [
        (2019, "X", -1),
        (2019, "Y", 3),
        (2020, "X", 1),
        (2020, "Y", 3),
    ]


def test_stockout_days(stock, example):
    products = example[0]
    assert collect_rows(kpis.avg_stockout_days(stock, products)) == [(1.75,)]
    assert collect_rows(kpis.stockout_by_year(stock, products)) == [
        (2019, 0.75),
        (2020, 1),
    ]
    by_category_df = kpis.stockout_by_category_year(stock, products)
    assert collect_rows(by_category_df) == [
        ("X", 2019, 1.5),
        ("X", 2020, 2),
        ("Y", 2019, 0),
        ("Y", 2020, 0),
    ]
    assert collect_rows(kpis.long_stockout_products(stock, products, threshold=2)) == [
        ("X", 2020, 1)
    ]


def test_stockout_period_spans_year_boundary_and_quantity_changes(stock):
    assert sorted(collect_rows(inventory.find_stockout_periods(stock))) == [
        ("A", dec(31), jan(1), 2, -2, False),
        ("B", dec(30), jan(3), 5, -1, True),
    ]


def test_days_of_inventory(stock, example):
    products, _, sales = example
    assert collect_rows(
        kpis.overstock_days_of_inventory(stock, sales, products, 2019).drop(
            "product_name"
        )
    ) == [
        ("A", 0, Decimal("0.01"), 0),
        ("B", -1, 0, -365),
        ("C", 3, 0, None),
        ("D", 0, 0, None),
    ]
    assert kpis.overstock_days_of_inventory(stock, sales, products, 2020).isEmpty()


def test_inventory_turnover_with_both_formulas(stock):
    assert collect_rows(kpis.inventory_turnover(stock)) == [
        ("D", None),
        ("A", Decimal("18.57")),
        ("C", 0),
        ("B", -5),
    ]
    assert collect_rows(kpis.inventory_turnover_units(stock)) == [
        ("D", None),
        ("A", 5),
        ("C", 0),
        ("B", -1),
    ]


def test_point_in_time_stock_lookup(spark, stock):
    lookup_keys = [
        ("A", jan(1)),
        ("A", jan(1)),
        ("A", jan(3)),
        ("A", jan(4)),
        ("C", dec(30)),
        ("unknown", jan(1)),
    ]
    lookup_df = spark.createDataFrame(
        lookup_keys, "product_id string, snapshot_date date"
    )
    assert sorted(collect_rows(stock.on_hand_at(lookup_df))) == [
        ("A", jan(1), -2),
        ("A", jan(3), 2),
        ("C", dec(30), 0),
    ]


def test_movements_without_stock_impact_still_extend_date_range(spark):
    receipts = [
        ("A", dec(1), 50),
        ("A", None, 60),
        ("A\t", dec(30), 70),
        (" A", dec(30), 2),
        ("unknown", jan(1), None),
    ]
    stock = derive_stock(
        *create_stock_inputs(spark, {"A": None, " A ": None}, receipts), CALENDAR
    )
    assert collect_on_hand_series(stock) == {"A": [0, 2, 2, 2]}


@pytest.mark.parametrize(
    "receipts",
    [[], [("A", None, 1)], [("A", jan(9), 1)]],
    ids=["none", "undated", "after the calendar"],
)
def test_snapshot_is_empty_without_movements_in_calendar_range(spark, receipts):
    products, *facts = create_stock_inputs(spark, {"A": "X"}, receipts)
    stock = derive_stock(products, *facts, CALENDAR)
    assert not stock.days
    assert inventory.latest_inventory(stock).isEmpty()
    assert inventory.compute_monthly_stock_rollforward(stock, products).isEmpty()
    assert collect_rows(inventory.count_snapshot_rows(stock)) == [(0,)]
    assert collect_rows(kpis.avg_stockout_days(stock, products)) == [(0,)]


def test_interval_key_check_matches_row_level_key_check(stock):
    overlap_df = stock.during(DateSpan(dec(31), jan(2))).intervals.where(
        "product_id < 'C'"
    )
    null_key_df = stock.intervals.where("product_id = 'D'").replace({"D": None})
    invalid_stock = replace(
        stock,
        intervals=stock.intervals.union(overlap_df)
        .union(overlap_df)
        .union(null_key_df),
    )
    row_violations_df = audits.count_key_violations(
        invalid_stock.daily_rows(), SNAPSHOT.name, SNAPSHOT.key, SNAPSHOT.never_null
    )
    assert collect_row_counts(
        audits.count_snapshot_key_violations(invalid_stock)
    ) == collect_row_counts(row_violations_df)
    assert dict(
        collect_rows(row_violations_df.where("violations > 0"), "rule", "violations")
    ) == {"unique": 6, "not_null": 5}
