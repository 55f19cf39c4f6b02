"""Test the CLI end to end: stage, build, upsert corrections, extend the snapshot and query."""

import re
from datetime import date

import pytest

from tallyhouse.cli import main
from tallyhouse.model import LOADED_TABLES, PRODUCTS, RECEIPTS, SALES, SALES_UPDATES
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import (
    collect_rows,
    write_csv,
    write_staging_table,
    write_staging_folder,
)


def run(command, *flags, **options):
    arguments = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    return main([command, *flags, *arguments])


def test_pipeline_from_csv_to_restated_snapshot(spark, warehouse, tmp_path, capsys):
    order_line = {
        "row_id": 1,
        "order_id": "O",
        "customer_id": "C",
        "product_id": "P",
        "order_date": "31/12/2018",
        "actual_qty_sold": 4,
    }
    receipt = {
        "receipt_id": "R",
        "purchase_order_id": "PO",
        "product_id": "P",
        "receipt_date": "2018-12-30",
        "received_quantity": 10,
    }
    write_csv(
        tmp_path / "csv" / "products.csv",
        PRODUCTS,
        [{"product_id": "P", "product_name": "Mug"}],
    )
    write_csv(tmp_path / "csv" / "receipts.csv", RECEIPTS, [receipt])
    write_csv(tmp_path / "csv" / "sales.csv", SALES, [order_line])
    staging_dir = tmp_path / "staging"
    root = warehouse.root

    assert run("stage", extracts_folder=tmp_path / "csv", target=staging_dir) == 0
    assert run("build", "--strict", staging=staging_dir, warehouse=root) == 1
    assert "fk_fact_sales_customer" in capsys.readouterr().err
    assert run("build", "--resume", staging=staging_dir, warehouse=root) == 0

    updates_dir = write_staging_folder(
        tmp_path / "later",
        {SALES_UPDATES: [{**order_line, "actual_qty_sold": 3, "delivery_no": 1}]},
    )
    new_order_line = {
        **order_line,
        "row_id": 2,
        "order_date": "2/1/2019",
        "delivery_no": 2,
    }
    write_staging_table(
        tmp_path / "landing" / "raw_fact_sales_update" / "2.parquet",
        SALES_UPDATES,
        [new_order_line],
    )
    assert run("merge-sales", staging=updates_dir, warehouse=root) == 0
    assert run("stream-sales-upsert", landing=tmp_path / "landing", warehouse=root) == 0
    assert run("restate-snapshot", warehouse=root) == 0
    assert run("extend-snapshot", warehouse=root) == 0

    assert dict(
        collect_rows(
            warehouse.read("fact_inventory_snapshot"),
            "snapshot_date",
            "quantity_on_hand",
        )
    ) == {
        date(2018, 12, 30): 10,
        date(2018, 12, 31): 7,
        date(2019, 1, 1): 7,
        date(2019, 1, 2): 3,
    }
    capsys.readouterr()
    assert run("compact", warehouse=root, stored_table="stock_intervals") == 0
    assert len(warehouse.read("stock_intervals").inputFiles()) == 1
    assert (
        run(
            "query",
            "--parameter=product_id=P",
            "--parameter=n=3",
            name="product_timeline",
            source=root,
        )
        == 0
    )
    assert re.findall(r"\d{8}", capsys.readouterr().out) == [
        "20181230",
        "20181231",
        "20190101",
    ]
    weekday_query = (
        "SELECT day_name FROM fact_sales JOIN dim_date ON order_date_key = date_key"
    )
    assert run("sql", warehouse=root, statement=weekday_query) == 0
    assert "Wednesday" in capsys.readouterr().out


def test_builds_warehouse_from_individual_jobs(spark, warehouse, tmp_path):
    required_fields = dict.fromkeys(SALES.required, "x")
    order_line = {
        "row_id": 1,
        **required_fields,
        "order_date": "1/12/2018",
        "actual_qty_sold": 4,
    }
    receipt = {"receipt_date": "2018-11-30", "received_quantity": 10}
    new_order_line = {**order_line, "row_id": 2, "delivery_no": 1}
    tables = {
        PRODUCTS: [{"product_id": "x"}],
        RECEIPTS: [receipt],
        SALES_UPDATES: [new_order_line],
    }
    staging_dir = write_staging_folder(tmp_path / "staging", tables)
    landing_dir = tmp_path / "landing"
    marts_dir = tmp_path / "marts"
    write_csv(tmp_path / "csv" / "sales.csv", SALES, [order_line])
    write_staging_table(
        landing_dir / "raw_fact_sales" / "1.parquet", SALES, [order_line]
    )
    write_staging_table(
        landing_dir / "raw_fact_receipt" / "1.parquet", RECEIPTS, [receipt]
    )

    for command, options in [
        *(
            ("load", {"staging": staging_dir, "table": table.name})
            for table in LOADED_TABLES
            if table is not SALES
        ),
        ("import-sales", {"extracts_folder": tmp_path / "csv"}),
        ("link-calendar", {}),
        ("store-snapshot", {}),
        ("append-sales", {"staging": staging_dir}),
        ("reload-snapshot", {}),
        ("stream-daily-sales", {"landing": landing_dir}),
        ("stream-stock-balance", {"landing": landing_dir}),
        ("audit", {"staging": staging_dir, "target": marts_dir}),
        *(
            (name, {"target": marts_dir})
            for name in ("publish-reports", "publish-kpis", "forecast", "stockout-risk")
        ),
    ]:
        assert run(command, warehouse=warehouse.root, **options) == 0, command

    assert collect_rows(warehouse.read("daily_sales"), "units_sold") == [(4,)]
    assert collect_rows(warehouse.read("stock_balance"), "quantity_on_hand") == [(6,)]
    marts = Warehouse(spark, marts_dir)
    assert collect_rows(marts.read("year_end_inventory")) == [(2018, None, 2)]
    assert collect_rows(marts.read("orphan_sales_customers")) == [("x",)]
    assert [
        marts.read(name).count()
        for name in ("sales_lines", "demand_forecast", "stockout_risk")
    ] == [2, 3, 1]


def test_reports_missing_table_and_unknown_parameter(spark, tmp_path, capsys):
    query_args = ["query", "--name", "snapshot_head", "--source", str(tmp_path)]
    assert main(query_args) == 1
    assert "has no staging table raw_dim_product" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="snapshot_head takes n=20"):
        main([*query_args, "--parameter", "rows=5"])
