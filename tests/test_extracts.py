"""Test staging and importing CSV files. All records, including the malformed ones, are synthetic."""

import csv
from collections import Counter
from pathlib import Path

from tallyhouse.model import CUSTOMERS, LOADED_TABLES, SALES
from tallyhouse.plans.extracts import (
    import_sales_csv,
    read_extracts,
    stage_csv_extracts,
)
from tallyhouse.sources.staging import Staging
from tests.builders import (
    collect_row_counts,
    generate_dirty_tables,
    collect_rows,
    write_csv,
)

CUSTOMER_HEADER = ",".join(CUSTOMERS.columns)


def test_rows_round_trip_through_split_csv_files(spark, warehouse, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    tables = generate_dirty_tables(seed=3)
    for table in LOADED_TABLES:
        write_csv(
            tmp_path / "in" / "north" / f"{table.name}.csv", table, tables[table][::2]
        )
        write_csv(
            tmp_path / "in" / "south" / f"{table.name}.csv",
            table,
            tables[table][1::2],
            quoting=csv.QUOTE_ALL,
        )

    stage_csv_extracts(read_extracts(spark, tmp_path / "in"), warehouse)

    for table in LOADED_TABLES:
        expected = (
            tuple(
                None if row.get(name) == "" else row.get(name) for name in table.columns
            )
            for row in tables[table]
        )
        assert collect_row_counts(
            Staging(spark, warehouse.root).read(table)
        ) == Counter(expected)
    assert warehouse.read("quarantine_csv_records").isEmpty()


def test_quarantines_malformed_records_and_files_with_unknown_headers(
    spark, warehouse, tmp_path
):
    malformed_records = {
        "S3,short": "wrong number of fields",
        "S4,long,1,1": "wrong number of fields",
        " ": "wrong number of fields",
        'S5,12" wide,1': "malformed quotes",
        "S6,padded, 1": "unreadable integer",
        "S7,huge,2147483648": "unreadable integer",
    }
    files = {
        "suppliers.csv": [
            "\ufeffsupplier_id,supplier_name,lead_time_days",
            'S1,"a, ""\U0001f600""","+7"',
            "",
            ',"",',
            *malformed_records,
        ],
        "swapped.csv": ["supplier_name,supplier_id,lead_time_days", "Acorn,S1,3"],
        "late_header.csv": ["", CUSTOMER_HEADER, "", ""],
        "header_only.csv": [CUSTOMER_HEADER],
        "header_twice.csv": [CUSTOMER_HEADER, CUSTOMER_HEADER],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines), encoding="utf-8")

    summary_df = stage_csv_extracts(read_extracts(spark, tmp_path / "in"), warehouse)

    assert {
        Path(name).name: tuple(stats) for name, *stats in collect_rows(summary_df)
    } == {
        "suppliers.csv": ("raw_dim_supplier", 2, 6, 3, 8),
        "swapped.csv": (None, 0, 1, 0, 0),
        "late_header.csv": (None, 0, 1, 0, 0),
        "header_only.csv": ("raw_dim_customer", 0, 0, 0, 0),
        "header_twice.csv": ("raw_dim_customer", 1, 0, 0, 53),
    }
    assert dict(
        collect_rows(
            warehouse.read("quarantine_csv_records"), "line_text", "reject_reason"
        )
    ) == {
        **malformed_records,
        **dict.fromkeys(["Acorn,S1,3", CUSTOMER_HEADER], "unknown header"),
    }


def test_reports_hidden_and_empty_files_that_spark_skips(spark, warehouse, tmp_path):
    for name in ("south.csv", "_north.csv", ".drafts/east.csv"):
        write_csv(tmp_path / "in" / name, CUSTOMERS, [{"customer_id": "C1"}])
    for name in ("empty.csv", "_SUCCESS"):
        (tmp_path / "in" / name).touch()

    summary_df = stage_csv_extracts(read_extracts(spark, tmp_path / "in"), warehouse)

    assert {
        Path(name).name: counts
        for name, *counts in collect_rows(
            summary_df, "file_name", "staged_rows", "bad_rows"
        )
    } == {
        "south.csv": [1, 0],
        "_north.csv": [0, 1],
        "east.csv": [0, 1],
        "empty.csv": [0, 0],
    }
    assert collect_row_counts(
        warehouse.read("quarantine_csv_records"), "reject_reason"
    ) == {("hidden file name",): 2}


def test_sales_import_deduplicates_across_files_and_reports_orphan_ids(
    spark, warehouse, tmp_path
):
    def make_row(row_id, **overrides):
        return {
            "row_id": row_id,
            "order_id": "O",
            "customer_id": "C1",
            "product_id": "P1",
            "order_date": "2/1/2016",
            **overrides,
        }

    write_csv(
        tmp_path / "in" / "a.csv",
        SALES,
        [make_row(1, postal_code="00417"), make_row(2), make_row("three")],
    )
    write_csv(
        tmp_path / "in" / "b.csv",
        SALES,
        [
            make_row(1, postal_code="00417"),
            make_row(2, quantity=1),
            make_row(4, customer_id="C2"),
        ],
    )
    write_csv(
        tmp_path / "in" / "c.csv",
        CUSTOMERS,
        [{"customer_id": "C1", "customer_name": "Ana"}],
    )

    records = read_extracts(spark, tmp_path / "in")
    for _ in range(2):
        import_sales_csv(records, warehouse)

    sales_rows = collect_rows(
        warehouse.read("fact_sales"), "row_id", "postal_code", "order_date_key"
    )
    assert sorted(sales_rows) == [(1, "00417", 20160102), (4, None, 20160102)]
    assert [
        warehouse.read(name).count()
        for name in ("quarantine_fact_sales", "quarantine_csv_records")
    ] == [2, 1]
    assert collect_rows(warehouse.read("orphan_sales_customers")) == [("C2",)]
    assert collect_rows(warehouse.read("orphan_sales_products")) == [("P1",)]
