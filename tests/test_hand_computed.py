"""Query tests on a small dataset. Expected results are computed by hand, independently of the model."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.model import (
    CUSTOMERS,
    PRODUCTS,
    PURCHASES,
    RECEIPTS,
    SALES,
    SALES_UPDATES,
    SUPPLIERS,
)
from tallyhouse.queries import audits, inventory, kpis, loading, maintenance, sales
from tests.builders import collect_rows, write_staging_folder


def march_date(day):
    return date(2016, 3, day)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


SALES_LINE_COLUMNS = "row_id order_id order_date customer_id customer_name region product_id category sales actual_qty_sold"
SAMPLE_TABLES = {
    SUPPLIERS: table("supplier_id supplier_name lead_time_days", ("S1", "Acorn", 2)),
    CUSTOMERS: table(
        "customer_id customer_name segment country region",
        ("C1", "Ana", "Trade", "Northland", "Hills"),
        ("C2", "Ana", None, "northland", "Coast"),
        ("C3", "Bo", "Household", None, None),
    ),
    PRODUCTS: table(
        "product_id product_name category supplier_id reorder_point_qty target_stock_qty standard_unit_cost",
        ("A", "Mug", "Kitchen", "S1", 12, 20, "$1.50"),
        ("A", "Mug", "Kitchen", "S1", 12, 20, "1.5"),
        ("B ", "Rake", "Kitchen", "S9", 0, 4, None),
        ("C", "Lamp", None, None, None, 9, "$3"),
    ),
    PURCHASES: table(
        "purchase_order_id product_id supplier_id order_date expected_delivery_date"
        " order_quantity unit_cost total_cost",
        ("P1", "A", "S1", "2016-02-28", "2016-03-01", 8, "$2", "$16"),
        ("P1", "A", "S1", "2016-2-28", "2016-03-01", 8, "$2", "$16"),
        ("P2", " A", "S1", "2016-02-27", "2016-03-02", 2, "$3", None),
        ("P3", "A", "S7", "2016-03-02", None, 5, None, None),
    ),
    RECEIPTS: table(
        "receipt_id purchase_order_id product_id receipt_date received_quantity",
        ("R1", "P1", "A", "2016-03-01", 8),
        ("R2", "P2", "A ", "2016-03-03", 2),
        ("R3", "P8", "A", None, 4),
        ("R4", "P1", "A", "2016-03-02", 1),
        ("R4", "P1", "A", "2016-03-02", 9),
    ),
    SALES: table(
        f"{SALES_LINE_COLUMNS} actual_ship_date",
        (
            1,
            "O1",
            "02/03/2016",
            "C1",
            "Ana",
            "Hills",
            "A",
            "Kitchen",
            "$10.00",
            1,
            "2016-03-03",
        ),
        (
            2,
            "O1",
            "2/3/2016",
            "C1",
            "Ana",
            "Coast",
            "A",
            "kitchen",
            "$5.50",
            2,
            "1900-01-01",
        ),
        (3, "O2", "02/03/2016", "C2", "Ana", "Coast", "B", "Kitchen", "$7.00", 3, None),
        (4, "O3", "03/03/2016", "C3", "Bo", None, "C", None, None, 0, None),
        (5, "O3", None, "C9", None, "Hills", "C", None, "-$1.00", None, None),
        # The unparseable amount is synthetic test data.
        (6, "O4", "01/03/2016", "C1", "Ana", "Hills", "A", "Kitchen", "n/a", 1, None),
    ),
    SALES_UPDATES: table(
        "row_id delivery_no customer_id product_id sales",
        (1, 1, "C1", "A", "$12"),
        (1, 1, "C1", "A", "12"),
        (7, 1, "C1", "B", "$1"),
        (7, 2, "C1", "A", "$4"),
        (1, 2, "C2", "A", None),
        (2, 2, "C9", "A", "$9"),
        (3, None, "C1", "A", "$1"),
    ),
}

# Stock on 1, 2 and 3 March: A has 8, 5 and 7; B has 0, -3 and -3; C stays at 0.
A1, A2, A3 = (
    (march_date(day), 20160300 + day, "A", *quantities)
    for day, quantities in [(1, (8, 0, 8)), (2, (8, 3, 5)), (3, (10, 3, 7))]
)
B1, B2, B3 = (
    (march_date(day), 20160300 + day, "B", *quantities)
    for day, quantities in [(1, (0, 0, 0)), (2, (0, 3, -3)), (3, (0, 3, -3))]
)
C1, C2, C3 = ((march_date(day), 20160300 + day, "C", 0, 0, 0) for day in (1, 2, 3))

EXPECTED_ORDERED = {
    sales.products_per_category: [("Kitchen", 2), (None, 1)],
    sales.sales_by_customer: [("Bo", None), ("Ana", 22.5), (None, -1)],
    sales.sales_by_region: [(None, None), ("Coast", 12.5), ("Hills", 9)],
    sales.sales_by_category: [("Kitchen", 17), ("kitchen", 5.5), (None, -1)],
    sales.sales_by_segment: [("Household", None), ("Trade", 15.5), (None, 7)],
    sales.sales_by_year_category: [(2016, None, None), (2016, "Kitchen", 15.5)],
    sales.sales_lines: [
        ("O3", "Lamp", None, None, None),
        ("O1", "Mug", "Kitchen", None, 10),
        ("O1", "Mug", "Kitchen", None, 5.5),
        ("O3", "Lamp", None, None, -1),
    ],
    inventory.snapshot_head: [A1, B1, C1, A2, B2, C2, A3, B3, C3],
    inventory.active_snapshot_rows: [A1, A2, B2, A3, B3],
    inventory.latest_inventory: [B3, C3, A3],
}

EXPECTED_UNORDERED = {
    sales.customer_countries: [("Northland",), ("northland",), (None,)],
    sales.customer_segments: [("Trade",), ("Household",), (None,)],
    sales.purchase_receipt_reconciliation: [
        ("P1", "A", "S1", None, 8, 1, 8, 0, march_date(1), 0),
        ("P2", " A", "S1", None, 2, 1, 2, 0, march_date(3), 1),
        ("P3", "A", "S7", None, 5, 0, 0, 5, None, None),
    ],
    sales.supplier_scorecard: [
        ("S1", 2016, "Acorn", 2, 2, 16, 2, 1, 3.5),
        ("S7", 2016, None, None, 1, None, 0, 0, None),
    ],
    sales.plan_replenishment: [
        ("A", "S1", 7, 5, 12, 20, 8, 12),
        ("B", "S9", -3, 0, 0, 4, 7, None),
        ("C", None, 0, 0, None, 9, None, None),
    ],
    kpis.product_year_scorecard: [
        ("A", 2016, 7, 3, 0, Decimal("0.45"), 2555),
        ("B", 2016, -3, 3, 2, -1.5, None),
        ("C", 2016, 0, 0, 0, None, None),
    ],
    kpis.approx_stock_percentiles: [
        ("Kitchen", 2016, 3, 5, 7, 8),
        (None, 2016, 3, 0, 0, 0),
    ],
    inventory.monthly_stock_rollforward: [
        ("Kitchen", march_date(1), 0, 10, 3, 7),
        (None, march_date(1), 0, 0, 0, 0),
    ],
    kpis.value_inventory_fifo: [
        (march_date(3), "A", 7, 16, 0, march_date(1), Decimal("1.43"))
    ],
    audits.orphan_sales_products: [("B",)],
    audits.orphan_purchase_suppliers: [("S7",)],
    audits.orphan_purchase_products: [(" A",)],
    audits.orphan_receipt_purchases: [("P8",)],
    audits.orphan_receipt_products: [("A ",)],
    audits.orphan_product_suppliers: [("S9",), (None,)],
    audits.orphan_snapshot_products: [("B",)],
    audits.duplicate_sales_lines: [("O1", "A", 2), ("O3", "C", 2)],
    audits.duplicate_purchases: [("P1", "A", 2)],
    audits.duplicate_receipts: [("R4", "A", 2)],
    audits.duplicate_products: [("A", "S1", 2)],
    audits.missing_date_keys: [(1, 1, 1)],
    audits.raw_text_range: [("01/03/2016", "2/3/2016")],
    audits.date_ranges: [
        ("dim_date", "full_date", date(2014, 1, 1), date(2019, 1, 17)),
        ("fact_inventory_snapshot", "snapshot_date", march_date(1), march_date(3)),
        ("fact_sales", "order_date", march_date(2), march_date(3)),
        ("fact_sales", "actual_ship_date", date(1900, 1, 1), march_date(3)),
        ("fact_receipt", "receipt_date", march_date(1), march_date(3)),
    ],
    audits.row_counts: [
        *[
            ("raw_dim_supplier", 1),
            ("raw_dim_customer", 3),
            ("raw_dim_product", 4),
            ("raw_fact_purchase", 4),
        ],
        *[
            ("raw_fact_receipt", 5),
            ("raw_fact_sales", 6),
            ("dim_supplier", 1),
            ("dim_customer", 3),
            ("dim_product", 3),
        ],
        *[
            ("fact_purchase", 3),
            ("fact_receipt", 3),
            ("fact_sales", 5),
            ("fact_inventory_snapshot", 9),
        ],
    ],
    audits.sales_attribute_drift: [
        *[
            ("customer_name", 4, 0, 0, 0),
            ("segment", 4, 3, 2, 15.5),
            ("region", 4, 1, 1, 5.5),
            ("city", 4, 0, 0, 0),
        ],
        *[
            ("state", 4, 0, 0, 0),
            ("country", 4, 3, 2, 22.5),
            ("product_name", 4, 4, 2, 14.5),
        ],
        *[("category", 4, 1, 1, 5.5), ("sub_category", 4, 0, 0, 0)],
    ],
    audits.reconcile_stock_movements: [
        ("A", "receipt", "counted", 2, 10, march_date(1), march_date(3)),
        ("A", "receipt", "undated", 1, 4, None, None),
        ("A", "sale", "counted", 2, 3, march_date(2), march_date(2)),
        ("B", "sale", "counted", 1, 3, march_date(2), march_date(2)),
        ("C", "sale", "counted", 1, 0, march_date(3), march_date(3)),
        ("C", "sale", "undated", 1, 0, None, None),
    ],
    loading.rejection_reasons: [
        ("raw_fact_receipt", "conflicting key", 2),
        ("raw_fact_sales", "unreadable sales", 1),
    ],
    maintenance.admit_sales_deliveries: [
        (1, 3, 0, 1, 1, 0, 1, 2),
        (2, 3, 0, 0, 1, 1, 1, -8),
        (None, 1, 1, 0, 0, 0, 0, 0),
    ],
}

# For results with many rows or columns: (filter condition, selected columns, expected rows).
EXPECTED_SUBSETS = {
    audits.foreign_key_violations: (
        "violations > 0",
        "constraint_name violations",
        [
            *[
                ("fk_fact_sales_customer", 1),
                ("fk_fact_sales_product", 1),
                ("fk_fact_purchase_supplier", 1),
            ],
            *[
                ("fk_fact_purchase_product", 1),
                ("fk_fact_receipt_purchase_order", 1),
                ("fk_fact_receipt_product", 1),
            ],
            ("fk_fact_inventory_snapshot_product", 3),
        ],
    ),
    audits.duplicate_drilldown: (
        "true",
        "row_id order_date_key",
        [(1, 20160302), (2, 20160302), (4, 20160303), (5, None)],
    ),
    sales.sales_cube: (
        "grouped_by IN ('total', 'region')",
        "region line_count order_count units_sold total_sales",
        [
            (None, 5, 3, 6, 21.5),
            ("Hills", 2, 2, 1, 9),
            ("Coast", 2, 2, 5, 12.5),
            (None, 1, 1, 0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_staging_folder(tmp_path_factory.mktemp("shop"), SAMPLE_TABLES)


@pytest.fixture(scope="module")
def results(spark, shop):
    """Return a future per query. The queries are small, so they run concurrently."""

    def run_query(query):
        condition, columns, _ = EXPECTED_SUBSETS.get(query, ("true", "", None))
        return collect_rows(query(spark, shop).where(condition), *columns.split())

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (*EXPECTED_ORDERED, *EXPECTED_UNORDERED, *EXPECTED_SUBSETS)
        }


@pytest.mark.parametrize("query", EXPECTED_ORDERED)
def test_query_returns_expected_rows_in_order(results, query):
    assert results[query].result() == EXPECTED_ORDERED[query]


@pytest.mark.parametrize("query", [*EXPECTED_UNORDERED, *EXPECTED_SUBSETS])
def test_query_returns_expected_rows_in_any_order(results, query):
    expected = (
        EXPECTED_SUBSETS[query][-1]
        if query in EXPECTED_SUBSETS
        else EXPECTED_UNORDERED[query]
    )
    assert len(results[query].result()) == len(expected)
    assert set(results[query].result()) == set(expected)


@pytest.mark.parametrize(
    ("parameters", "row_ids"),
    [
        ({"order_id": "O1"}, [1, 2]),
        ({"product_id": "C"}, [4, 5]),
        ({"order_id": "O1", "product_id": "C"}, []),
    ],
)
def test_duplicate_drilldown_filters_by_order_and_product(
    spark, shop, parameters, row_ids
):
    assert (
        sorted(
            row.row_id
            for row in audits.duplicate_drilldown(spark, shop, **parameters).collect()
        )
        == row_ids
    )
