"""Tests for the public queries against a persistent warehouse with a caller-supplied calendar."""

import shutil
from datetime import date

import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.model import (
    CUSTOMERS,
    PRODUCTS,
    RECEIPTS,
    SALES,
    SALES_UPDATES,
    SNAPSHOT,
    STAR_TABLES,
    DateSpan,
)
from tallyhouse.plans.inspection import audit_stored_snapshot
from tallyhouse.plans.refresh import compact_large_patches
from tallyhouse.plans.snapshot import restate_stale_stock
from tallyhouse.queries import audits, audits_sql, inventory, kpis, loading, maintenance
from tallyhouse.sources.staging import DatedSource
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import (
    assert_tables_equal,
    collect_row_counts,
    collect_rows,
    run_duckdb_sql,
    write_staging_folder,
)


def line(row_id, product_id, order_date, units, **overrides):
    return {
        "row_id": row_id,
        "product_id": product_id,
        "order_date": order_date,
        "actual_qty_sold": units,
        **overrides,
    }


TABLES = {
    CUSTOMERS: [{"customer_id": "x"}],
    PRODUCTS: [{"product_id": "A"}, {"product_id": "B"}],
    RECEIPTS: [
        {"product_id": product_id, "receipt_date": "2023-12-29", "received_quantity": 2}
        for product_id in ("A", "new")
    ],
    SALES: [line(1, "A", "30/12/2023", 5), line(2, "B", "1/1/2024", 1)],
    SALES_UPDATES: [
        line(1, "B", "31/12/2023", 5, delivery_no=1),
        line(3, "ghost", "2/1/2024", 1, delivery_no=2),
    ],
}


def make_2023_source(folder):
    return DatedSource(
        folder, DateSpan(date(2023, 1, 1), date(2023, 12, 31)), date(2024, 1, 5)
    )


def collect_closing_stock(warehouse):
    return dict(
        collect_rows(
            warehouse.read(SNAPSHOT.name).where("date_key = 20240102"),
            "product_id",
            "quantity_on_hand",
        )
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return make_2023_source(
        write_staging_folder(tmp_path_factory.mktemp("staging"), TABLES)
    )


@pytest.fixture(scope="module")
def first_build(spark, source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built"))
    loading.build_warehouse(spark, source, root)
    return root


@pytest.fixture
def built(spark, first_build, tmp_path):
    return Warehouse(spark, shutil.copytree(first_build, tmp_path / "built"))


def test_staging_queries_use_calendar_and_warn_on_out_of_range_movements(
    spark, source, caplog
):
    assert inventory.negative_inventory(spark, source.folder).isEmpty()
    assert "movements run from 2023-12-29 to 2024-01-01" in caplog.text
    oversold = collect_rows(
        inventory.negative_inventory(spark, source),
        "date_key",
        "product_id",
        "quantity_on_hand",
    )
    assert oversold == [(20231230, "A", -3), (20231231, "A", -3)]
    assert collect_rows(kpis.avg_stockout_days(spark, source)) == [(1,)]
    assert collect_rows(audits.orphan_snapshot_dates(spark, source)) == [(20240101,)]


def test_maintenance_preserves_merged_rows_and_date_keys(
    spark, source, built, tmp_path
):
    merged_rows = collect_row_counts(
        maintenance.merge_sales_updates(spark, source, built.root)
    )
    products_folder = write_staging_folder(
        tmp_path / "later", {PRODUCTS: [*TABLES[PRODUCTS], {"product_id": "new"}]}
    )
    loading.load_dim_product(spark, products_folder, built.root)

    def link_and_extend():
        loading.link_facts_to_calendar(spark, source, built.root)
        return (
            maintenance.extend_inventory_snapshot(spark, source, built.root).count(),
            built.tables().versions,
        )

    added_count, published_versions = link_and_extend()
    assert added_count == 3 * 2 + 3
    assert link_and_extend() == (0, published_versions)
    assert collect_row_counts(built.read(SALES.name)) == merged_rows
    assert collect_closing_stock(built) == {"A": -3, "B": -1, "new": 2}

    maintenance.restate_inventory_snapshot(spark, source, built.root)
    assert collect_closing_stock(built) == {"A": 2, "B": -6, "new": 2}
    reloaded_df = loading.load_fact_sales(spark, source, built.root)
    assert set(collect_rows(reloaded_df, "order_date_key")) == {
        (20231230,),
        (20240101,),
    }


@pytest.mark.parametrize(
    "query",
    [
        maintenance.append_sales_lines,
        maintenance.merge_sales_updates,
        maintenance.admit_sales_deliveries,
    ],
)
def test_strict_incremental_load_with_unknown_product_publishes_nothing(
    spark, source, built, query
):
    versions_before = built.tables().versions
    with pytest.raises(DataQualityError, match="fk_fact_sales_product"):
        query(spark, source, built.root, strict=True)
    assert built.tables().versions == versions_before


def test_validated_merge_quarantines_orphans_and_is_idempotent(spark, source, built):
    maintenance.admit_sales_deliveries(spark, source, built.root)
    sales_version = built.tables().versions[SALES.name]
    maintenance.admit_sales_deliveries(spark, source, built.root)

    assert built.tables().versions[SALES.name] == sales_version
    assert dict(collect_rows(built.read(SALES.name), "row_id", "order_date_key")) == {
        1: 20231231,
        2: 20240101,
    }
    quarantined = collect_rows(
        built.read("quarantine_fact_sales_update"), "row_id", "reject_reason"
    )
    assert quarantined == [(3, "breaks fk_fact_sales_product")]


def test_refresh_resumes_after_interruption_and_matches_rebuild(
    spark, source, built, warehouse, monkeypatch, configure
):
    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("tallyhouse.plans.refresh.restate_stale_stock", interrupt)
        maintenance.refresh_warehouse(spark, source, built.root)
    monthly_df = maintenance.refresh_warehouse(spark, source, built.root)

    assert collect_rows(monthly_df.where("order_lines > 0").orderBy("month_start")) == [
        (date(2023, 12, 1), 1, 0, 1, 0, 6, 1, -3),
        (date(2024, 1, 1), 2, 0, 1, 0, 4, 2, -4),
    ]
    assert audit_stored_snapshot(built, warehouse).isEmpty()
    published_versions = built.tables().versions
    assert restate_stale_stock(built).isEmpty()
    assert built.tables().versions == published_versions
    assert collect_rows(built.read("orphan_sales_products")) == [("ghost",)]
    assert collect_row_counts(
        built.read("foreign_key_violations")
    ) == collect_row_counts(audits.foreign_key_violations(spark, built.root))

    patched = {
        table.name: collect_row_counts(built.read(table.name))
        for table in (SALES, SNAPSHOT)
    }
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    compact_large_patches(built)
    assert {name: collect_row_counts(built.read(name)) for name in patched} == patched
    assert all(
        published_versions[name].patches and not built.tables().versions[name].patches
        for name in patched
    )


def test_only_large_patches_are_compacted(spark, warehouse, configure):
    def upsert_batch(step):
        with warehouse.release() as release:
            batch_df = spark.range(0, 20_000, step, 2).selectExpr(
                "id AS row_id", f"xxhash64(id, {step}) AS amount"
            )
            release.upsert(SALES.name, batch_df, SALES.key)

    def compact_and_count_patches():
        compact_large_patches(warehouse)
        return len(warehouse.tables().versions[SALES.name].patches)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    upsert_batch(step=1)
    upsert_batch(step=100)
    assert compact_and_count_patches() == 1

    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    upsert_batch(step=3)
    assert compact_and_count_patches() == 2

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows_before = collect_row_counts(warehouse.read(SALES.name))
    assert compact_and_count_patches() == 0
    compacted_df = warehouse.read(SALES.name)
    assert collect_row_counts(compacted_df) == rows_before
    assert (
        len(
            collect_row_counts(
                compacted_df.where("row_id < 100").select("_metadata.file_name")
            )
        )
        == 1
        < len(compacted_df.inputFiles())
    )


def test_audits_detect_invalid_rows_in_stored_snapshot(spark, source, built, warehouse):
    # The invalid rows are synthetic test data.
    orphan_row = {
        "snapshot_date": date(2030, 1, 1),
        "date_key": 20300101,
        "product_id": "ghost",
    }
    with built.release() as release:
        release.append(SNAPSHOT.name, spark.createDataFrame([orphan_row, orphan_row]))

    def collect_snapshot_results(audit_df):
        return {row[1:] for row in collect_rows(audit_df) if row[0] == SNAPSHOT.name}

    violations_df = audits.key_violations(spark, source, built.root).where(
        "violations > 0"
    )
    assert collect_snapshot_results(violations_df) >= {
        ("snapshot_date,product_id", "unique", 1),
        ("quantity_on_hand", "not_null", 2),
    }
    assert collect_snapshot_results(audits.row_counts(spark, source, built.root)) == {
        (8,)
    }
    date_ranges_df = audits.date_ranges(spark, built.root)
    assert collect_snapshot_results(date_ranges_df) == {
        ("snapshot_date", date(2023, 12, 29), date(2030, 1, 1))
    }
    fk_violations = dict(collect_rows(audits.foreign_key_violations(spark, built.root)))
    assert (
        fk_violations["fk_fact_inventory_snapshot_date"]
        == fk_violations["fk_fact_inventory_snapshot_product"]
        == 2
    )
    assert collect_rows(audits.orphan_snapshot_products(spark, built.root)) == [
        ("ghost",)
    ]
    assert collect_rows(audits.orphan_snapshot_dates(spark, built.root)) == [
        (20300101,)
    ]
    assert set(
        collect_rows(
            audit_stored_snapshot(built, warehouse),
            "finding",
            "product_id",
            "day_count",
        )
    ) == {
        (finding, "ghost", 1)
        for finding in (
            "repeated",
            "null_value",
            "unknown_product",
            "unknown_day",
            "surplus",
        )
    }


def test_preview_supports_all_star_schema_tables(spark, first_build):
    previews = [
        loading.preview_sales(spark, first_build, n=2, table=table.name)
        for table in STAR_TABLES
    ]
    assert [preview.columns for preview in previews] == [
        list(table.columns) for table in STAR_TABLES
    ]
    assert [preview.count() for preview in previews] == [0, 1, 2, 2, 0, 2, 2, 2]


def test_profile_matches_sql_with_distinct_counts_within_tolerance(
    spark, messy_staging, warehouse
):
    sort_keys = [("table_name", "ascending"), ("column_name", "ascending")]
    profile = (
        audits.profile_warehouse(spark, messy_staging, warehouse.root)
        .toArrow()
        .sort_by(sort_keys)
    )
    expected = run_duckdb_sql(audits_sql.EXACT_COLUMN_PROFILE, messy_staging).sort_by(
        sort_keys
    )

    assert profile.num_rows == 79
    assert_tables_equal(
        profile.drop_columns("approx_distinct"),
        expected.drop_columns("approx_distinct"),
    )
    assert profile["approx_distinct"].to_pylist() == pytest.approx(
        expected["approx_distinct"].to_pylist(), rel=0.03
    )
    assert warehouse.read("preview_fact_inventory_snapshot").count() == 10
