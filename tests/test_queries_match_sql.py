"""Test that every query with a reference SQL statement matches its result on sample and messy data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.builders import assert_tables_equal, run_duckdb_sql

QUERIES = {
    constant.lower(): (
        getattr(import_module(f"tallyhouse.queries.{module}"), constant.lower()),
        statement,
    )
    for module in ("loading", "maintenance", "inventory", "kpis", "sales", "audits")
    for constant, statement in vars(
        import_module(f"tallyhouse.queries.{module}_sql")
    ).items()
    if constant.isupper()
    and callable(
        getattr(import_module(f"tallyhouse.queries.{module}"), constant.lower(), None)
    )
}

SORT_KEYS = {
    "preview_sales": ["row_id"],
    "calendar_activity": ["full_date"],
    "snapshot_head": ["snapshot_date", "product_id"],
    "product_timeline": ["snapshot_date"],
    "inventory_by_day": ["snapshot_date"],
    "negative_inventory": ["snapshot_date", "product_id"],
    "latest_inventory": ["quantity_on_hand"],
    "active_snapshot_rows": ["snapshot_date", "product_id"],
    "inventory_on_hand": ["inventory_on_hand"],
    "inventory_on_hand_net": ["inventory_on_hand"],
    "year_end_inventory": ["year", "category"],
    "stockout_by_year": ["stockout_year"],
    "stockout_by_category_year": ["category", "year"],
    "long_stockout_products": ["category", "year"],
    "overstock_days_of_inventory": ["days_of_inventory"],
    "inventory_turnover": ["turnover_ratio"],
    "inventory_turnover_units": ["turnover_ratio"],
    "products_per_category": ["total_products"],
    "sales_by_customer": ["total_sales"],
    "sales_by_region": ["total_sales"],
    "sales_by_category": ["total_sales"],
    "sales_by_segment": ["total_sales"],
    "sales_by_year_category": ["year_num", "total_sales"],
    "sales_lines": ["sales"],
}


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, sample_data, messy_staging):
    return messy_staging if request.param == "messy" else str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a mapping of selected query names to futures. The queries are small, so they run concurrently."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(
            lambda query: query(spark, folder).toArrow(), QUERIES[name][0]
        )
        for name in dict.fromkeys(selected_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folder, messy_staging, name):
    actual = results[name].result()
    expected = run_duckdb_sql(QUERIES[name][1], folder)
    assert expected.num_rows or folder != messy_staging, "an empty match proves nothing"
    assert_tables_equal(actual, expected)
    for column in SORT_KEYS.get(name, []):
        assert actual[column].equals(expected[column])
