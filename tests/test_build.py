"""Test building the warehouse, resuming an interrupted build and querying the published tables."""

from datetime import date

import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.model import CUSTOMERS, PRODUCTS, SALES, SNAPSHOT, STAR_TABLES, DateSpan
from tallyhouse.plans import build
from tallyhouse.plans.audit import audit_warehouse
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.star import StoredStar, open_star_schema
from tallyhouse.queries import audits_sql, kpis, kpis_sql, loading_sql, sales, sales_sql
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import (
    assert_tables_equal,
    collect_rows,
    run_duckdb_sql,
    write_staging_table,
    write_staging_folder,
)


@pytest.fixture(scope="module")
def restarted(spark, messy_staging, tmp_path_factory):
    """Interrupt a build during the snapshot write, resume it, and return the warehouse and build summary."""
    staging = Staging(spark, messy_staging)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))

    def write_partial_snapshot_and_fail(release, stock):
        release.replace(SNAPSHOT.name, stock.on(stock.days.first))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "write_snapshot", write_partial_snapshot_and_fail)
        build_warehouse(staging, warehouse)
    assert not warehouse.tables().versions
    return warehouse, build_warehouse(
        staging, Warehouse(spark, warehouse.root), resume=True
    )


def test_resume_builds_only_incomplete_tables(restarted, messy_staging):
    _, summary_df = restarted
    assert collect_rows(summary_df.where("NOT reused"), "table_name") == [
        (SNAPSHOT.name,)
    ]
    assert_tables_equal(
        summary_df.drop("reused").toArrow(),
        run_duckdb_sql(loading_sql.BUILD_WAREHOUSE, messy_staging),
    )


def test_resume_does_not_duplicate_quarantined_rows(restarted):
    warehouse, summary_df = restarted
    for name, rejected_rows in collect_rows(
        summary_df.dropna(subset="rejected_rows"), "table_name", "rejected_rows"
    ):
        assert warehouse.read(f"quarantine_{name}").count() == rejected_rows


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        pytest.param("fact_sales", loading_sql.SALES_DATE_KEYS, id="sales"),
        pytest.param("fact_receipt", loading_sql.RECEIPT_DATE_KEYS, id="receipts"),
        pytest.param(
            "foreign_key_violations", audits_sql.FOREIGN_KEY_VIOLATIONS, id="findings"
        ),
    ],
)
def test_stored_tables_match_reference_sql(restarted, messy_staging, name, statement):
    assert_tables_equal(
        restarted[0].read(name).toArrow(), run_duckdb_sql(statement, messy_staging)
    )


def test_warehouse_reports_match_staging_reports(
    spark, restarted, messy_staging, warehouse
):
    root = restarted[0].root
    assert isinstance(open_star_schema(spark, root), StoredStar)
    for result_df, statement in [
        (
            kpis.publish_inventory_kpis(spark, root, warehouse.root),
            kpis_sql.PUBLISH_INVENTORY_KPIS,
        ),
        (
            sales.publish_sales_reports(spark, root, warehouse.root),
            sales_sql.PUBLISH_SALES_REPORTS,
        ),
        (sales.order_lookup(spark, root), sales_sql.ORDER_LOOKUP),
        (warehouse.read("inventory_turnover"), kpis_sql.INVENTORY_TURNOVER),
        (warehouse.read("sales_lines"), sales_sql.SALES_LINES),
    ]:
        assert_tables_equal(
            result_df.toArrow(), run_duckdb_sql(statement, messy_staging)
        )


def test_audit_writes_results_without_modifying_audited_warehouse(
    spark, restarted, messy_staging, warehouse
):
    audited_tables = restarted[0].tables()
    audit_results = audit_warehouse(
        Staging(spark, messy_staging), StoredStar(audited_tables), warehouse
    ).toArrow()
    assert_tables_equal(
        audit_results, run_duckdb_sql(audits_sql.AUDIT_WAREHOUSE, messy_staging)
    )
    assert set(warehouse.tables().versions) == {
        *audit_results["check_name"].to_pylist(),
        "row_counts",
        "date_ranges",
    }
    assert_tables_equal(
        warehouse.read("row_counts").toArrow(),
        run_duckdb_sql(audits_sql.ROW_COUNTS, messy_staging),
    )
    assert restarted[0].tables().versions == audited_tables.versions


def test_strict_build_publishes_only_after_inputs_are_fixed(spark, warehouse, tmp_path):
    order_line = {"order_date": "30/12/2020", "actual_qty_sold": 2}
    staging_dir = write_staging_folder(
        tmp_path,
        {
            SALES: [order_line],
            PRODUCTS: [{"product_id": "x"}],
            CUSTOMERS: [{"customer_id": None}],
        },
    )

    def run_strict_build():
        date_range = DateSpan(date(2020, 1, 1), date(2020, 12, 31))
        return build_warehouse(
            Staging(spark, staging_dir),
            warehouse,
            date_range,
            date(2021, 1, 2),
            strict=True,
            resume=True,
        )

    with pytest.raises(DataQualityError, match="raw_dim_customer has 1 rejected"):
        run_strict_build()
    write_staging_table(
        tmp_path / "raw_dim_customer.parquet",
        CUSTOMERS,
        [{"customer_id": "someone else"}],
    )
    with pytest.raises(DataQualityError, match="fk_fact_sales_customer"):
        run_strict_build()
    assert not warehouse.tables().versions

    write_staging_table(
        tmp_path / "raw_dim_customer.parquet", CUSTOMERS, [{"customer_id": "x"}]
    )
    summary_df = run_strict_build()
    assert collect_rows(summary_df.where("NOT reused"), "table_name") == [
        ("dim_customer",)
    ]
    assert collect_rows(summary_df.where("table_name = 'dim_date'"), "row_count") == [
        (368,)
    ]
    assert all(table.name in warehouse.tables() for table in STAR_TABLES)
