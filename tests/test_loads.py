"""Tests for staging validation rules and the load job. The malformed values are synthetic test data."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.model import SALES, SUPPLIERS
from tallyhouse.operators import cleaning
from tallyhouse.plans.loads import LoadCounts, load_table
from tallyhouse.queries.loading_sql import LOAD_FACT_SALES
from tallyhouse.sources.staging import Staging
from tests.builders import (
    assert_tables_equal,
    collect_row_counts,
    collect_rows,
    run_duckdb_sql,
    staged,
)

SALES_LINES = [
    {"row_id": 1, "order_date": "03/01/2015", "sales": "$1,000.00"},
    {"row_id": 1, "order_date": "3/1/2015", "sales": "999.995"},
    {"row_id": 2, "city": "Elm"},
    {"row_id": 2, "city": "Elm"},
    {"row_id": 2, "state": "Elm"},
    {"row_id": 2, "sales": "n/a"},
    {"row_id": 3, "sales": "5"},
    {"row_id": 3, "sales": "", "customer_id": None},
    {"row_id": 4, "order_id": ""},
    {"row_id": 5, "ship_date": "03/01/2015"},
    {"row_id": None},
    {"row_id": None},
]


@pytest.fixture(params=["with broadcast", "without broadcast"])
def screening_method(request, configure):
    """Run with and without broadcast joins, so small tables also exercise the join used for large ones."""
    if request.param == "without broadcast":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_every_staged_row_is_accepted_deduplicated_or_quarantined(
    spark, warehouse, screening_method
):
    counts = load_table(staged(spark, SALES, SALES_LINES), SALES, warehouse)

    assert counts == LoadCounts(
        staged_rows=12, accepted_rows=3, rejected_rows=8, repeated_rows=1
    )
    assert sorted(
        collect_rows(warehouse.read("fact_sales"), "row_id", "order_date", "sales")
    ) == [
        (1, date(2015, 1, 3), Decimal("1000.00")),
        (3, None, Decimal("5.00")),
        (4, None, None),
    ]
    assert collect_row_counts(
        warehouse.read("quarantine_fact_sales"), "row_id", "sales", "reject_reason"
    ) == {
        (2, None, "conflicting key"): 3,
        (2, "n/a", "unreadable sales"): 1,
        (3, "", "missing customer_id, unreadable sales"): 1,
        (5, None, "unreadable ship_date"): 1,
        (None, None, "missing row_id"): 2,
    }


def test_accepted_rows_match_sql_for_each_join_strategy(
    spark, messy_staging, screening_method
):
    accepted_df = cleaning.StagingValidation(
        Staging(spark, messy_staging).read(SALES), SALES
    ).accepted()
    assert_tables_equal(
        accepted_df.drop("copies").toArrow(),
        run_duckdb_sql(LOAD_FACT_SALES, messy_staging),
    )


def test_rerun_overwrites_table_and_quarantine(spark, warehouse):
    suppliers_df = staged(spark, SUPPLIERS, [{}, {"supplier_name": None}])
    for _ in range(2):
        load_table(suppliers_df, SUPPLIERS, warehouse)
    assert [
        warehouse.read(name).count()
        for name in ("dim_supplier", "quarantine_dim_supplier")
    ] == [1, 1]


def test_insert_only_load_preserves_existing_rows(spark, warehouse):
    load_table(
        staged(spark, SUPPLIERS, [{"supplier_name": "first"}]),
        SUPPLIERS,
        warehouse,
        keep_stored=True,
    )
    for _ in range(2):
        load_table(
            staged(spark, SUPPLIERS, [{"supplier_name": "later"}] * 2),
            SUPPLIERS,
            warehouse,
            keep_stored=True,
        )
    assert collect_row_counts(warehouse.read("dim_supplier")) == Counter(
        [("1", "first", None), ("2", "later", None)]
    )


@pytest.mark.parametrize(
    "flawed",
    [[{"supplier_name": None}], [{"supplier_id": "9"}] * 2],
    ids=["rejected", "repeated"],
)
def test_strict_load_with_invalid_or_duplicate_row_publishes_nothing(
    spark, warehouse, flawed
):
    load_table(staged(spark, SUPPLIERS, [{}]), SUPPLIERS, warehouse, strict=True)
    versions_before = warehouse.tables().versions
    with pytest.raises(DataQualityError):
        load_table(
            staged(spark, SUPPLIERS, [{}, *flawed]), SUPPLIERS, warehouse, strict=True
        )
    assert warehouse.tables().versions == versions_before


@pytest.mark.parametrize("keys_by_value", [1_000, 1])
def test_lookup_detects_key_conflicts_across_orders(spark, monkeypatch, keys_by_value):
    monkeypatch.setattr(cleaning, "KEYS_BY_VALUE", keys_by_value)
    sales_df = staged(
        spark,
        SALES,
        [
            {"row_id": 1, "order_id": "A"},
            {"row_id": 2, "order_id": "A"},
            {"row_id": 2, "order_id": "B"},
        ],
    )
    assert collect_rows(
        cleaning.accepted_rows_where(sales_df, SALES, F.col("order_id") == "A"),
        "row_id",
    ) == [(1,)]
    assert cleaning.accepted_rows_where(
        sales_df, SALES, F.col("order_id") == "unknown"
    ).isEmpty()


def test_preview_skips_rejected_keys(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "KEYS_BY_VALUE", 1)
    sales_df = staged(spark, SALES, [{"sales": "n/a"}] * 5 + [{}] * 3)
    assert collect_rows(cleaning.first_accepted_rows(sales_df, SALES, 2), "row_id") == [
        (6,),
        (7,),
    ]
