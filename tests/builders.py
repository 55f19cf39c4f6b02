"""Test data builders and assertion helpers. All data, including the corrupted text, is synthetic."""

import csv
import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.model import (
    CUSTOMERS,
    LOADED_TABLES,
    PRODUCTS,
    PURCHASES,
    RECEIPTS,
    SALES,
    SALES_UPDATES,
    SUPPLIERS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def _build_arrow_table(table, columns, rows):
    """Build an Arrow table from row dicts.

    The first key column defaults to the row number, required columns to "x", and all others to null.
    """
    key = table.key[0]
    key_type = str if columns[key] == "string" else int
    records = [
        {key: key_type(number), **dict.fromkeys(table.required, "x"), **row}
        for number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def typed(spark, table, rows):
    """Create a DataFrame with the table's typed warehouse schema."""
    return spark.createDataFrame(_build_arrow_table(table, table.columns, rows))


def staged(spark, table, rows):
    """Create a DataFrame with the table's staging schema."""
    return spark.createDataFrame(_build_arrow_table(table, table.staging_columns, rows))


def write_staging_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(table, table.staging_columns, rows), path)


def write_staging_folder(folder, rows_by_table):
    """Write all staging tables to `folder` and return its path. Tables not in `rows_by_table` are empty."""
    for table in (*LOADED_TABLES, SALES_UPDATES):
        write_staging_table(
            Path(folder) / f"{table.staging_name}.parquet",
            table,
            rows_by_table.get(table, []),
        )
    return str(folder)


def write_csv(path, table, rows, **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.DictWriter(file, list(table.columns), **dialect)
        file.write(",".join(table.columns) + "\r\n")
        writer.writerows(rows)


def collect_rows(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_row_counts(df, *columns):
    """Count the occurrences of each distinct row."""
    return Counter(collect_rows(df, *columns))


def count_rows_in_new_files(df, previous_files):
    """Count the rows in the input files of `df`, excluding `previous_files`."""
    new_files = set(df.inputFiles()) - previous_files
    return sum(
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in new_files
    )


def count_shuffled_rows(spark, action):
    """Run `action` and return the number of shuffle records written by its jobs."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {
        stage
        for job in jobs
        for stage in job.stageIds
        if sc.statusTracker().getStageInfo(stage)
    }
    assert stages
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def run_duckdb_sql(statement, folder):
    """Run a DuckDB query against the Parquet tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    assert [
        name for name in actual.column_names if not actual[name].equals(expected[name])
    ] == []


def generate_dirty_tables(
    seed, start_date=date(2015, 11, 1), end_date=date(2019, 1, 25)
):
    """Generate staging rows with every kind of data quality issue, at much higher rates than in real extracts."""
    rng = random.Random(seed)

    def maybe_replace(value, *alternatives, probability=0.12):
        return rng.choice(alternatives) if rng.random() < probability else value

    def random_label(*values):
        value = rng.choice(values)
        return maybe_replace(value, None, "", value.lower(), f"{value} ")

    def random_id(prefix, count):
        value = f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count):02d}"
        return maybe_replace(
            value,
            None,
            "",
            f" {value}",
            f"{value}  ",
            f"{value}\t",
            f"{value}\u00a0",
            value.lower(),
        )

    def random_product_id():
        return maybe_replace(
            random_id("P", 24), "KIT-MU-00000001", "\uff5e", "\U0001f600"
        )

    def random_date(date_format):
        value = start_date + timedelta(
            days=rng.randrange((end_date - start_date).days + 1)
        )
        text = date_format.format(value)
        return maybe_replace(
            text,
            None,
            None,
            f" {text} ",
            text.replace("-0", "-").replace("/0", "/"),
            "",
            f"{text} 09:30",
        )

    def random_amount():
        return maybe_replace(
            f"${rng.randrange(-5_000, 300_000) / 100:,.2f}",
            None,
            "12.345",
            " -$.005 ",
            "7.",
            "n/a",
            "1e2",
        )

    def random_quantity():
        return maybe_replace(rng.randrange(1, 6), None, 0, -2)

    iso_format = "{:%Y-%m-%d}"
    day_first_format = "{:%d/%m/%Y}"

    def build_order_line(row_id):
        return {
            "row_id": maybe_replace(row_id, None, probability=0.02),
            "order_id": random_id("SO-0000000", 60),
            "order_date": random_date(day_first_format),
            "ship_date": maybe_replace(None, random_date(iso_format)),
            "customer_id": random_id("C", 14),
            "customer_name": random_label("Ana", "Bo, Jr.", "Zoë", "Zoe\u0308"),
            "segment": random_label("Trade", "Household"),
            "country": random_label("Northland"),
            "region": random_label("Hills", "Coast"),
            "product_id": random_product_id(),
            "category": random_label("Garden", "Bedding"),
            "product_name": maybe_replace(
                None, f"Item {rng.randrange(40)}", "", probability=0.04
            ),
            "sales": random_amount(),
            "quantity": random_quantity(),
            "actual_qty_sold": random_quantity(),
            "actual_ship_date": random_date(iso_format),
        }

    product_ids = [
        *(f"P{n:02d}" for n in range(20)),
        " P01",
        "P20  ",
        " P20",
        "",
        "Idle",
        "\uff5e",
        "\U0001f600",
    ]
    rows_by_table = {
        SUPPLIERS: [
            {
                "supplier_id": f"S{n:02d}",
                "supplier_name": random_label("Acorn"),
                "lead_time_days": random_quantity(),
            }
            for n in range(6)
        ],
        CUSTOMERS: [
            {
                "customer_id": maybe_replace(f"C{n:02d}", None, f"C{n:02d}  "),
                "customer_name": random_label("Ana", "Zoë"),
                "segment": random_label("Trade", "Household"),
                "region": random_label("Hills", "Coast"),
                "country": random_label("Northland", "Southland"),
            }
            for n in range(12)
        ],
        PRODUCTS: [
            {
                "product_id": product_id,
                "product_name": maybe_replace(f"Item {rng.randrange(40)}", ""),
                "category": random_label("Garden", "Bedding"),
                "supplier_id": random_id("S", 8),
                "avg_unit_price": random_amount(),
                "reorder_point_qty": random_quantity(),
                "target_stock_qty": random_quantity(),
            }
            for product_id in product_ids
        ],
        PURCHASES: [
            {
                "purchase_order_id": f"PO{n:02d}",
                "product_id": random_product_id(),
                "supplier_id": random_id("S", 8),
                "order_date": random_date(iso_format),
                "expected_delivery_date": maybe_replace(
                    random_date(iso_format), "2099-12-31", "0001-01-01", "1582-10-04"
                ),
                "order_quantity": maybe_replace(random_quantity(), 2**31 - 1, -(2**31)),
                "unit_cost": random_amount(),
                "total_cost": maybe_replace(random_amount(), "$123,456,789,012.34"),
                "status": random_label("Open", "Closed"),
            }
            for n in range(60)
        ],
        RECEIPTS: [
            {
                "receipt_id": maybe_replace(f"R{n}", None, probability=0.02),
                "purchase_order_id": random_id("PO", 70),
                "product_id": random_product_id(),
                "receipt_date": random_date(iso_format),
                "received_quantity": maybe_replace(
                    random_quantity(), 2**31 - 1, probability=0.005
                ),
            }
            for n in range(400)
        ],
        SALES: [build_order_line(row_id) for row_id in range(-3, 500)],
        SALES_UPDATES: [
            {
                **build_order_line(rng.randrange(460, 530)),
                "delivery_no": maybe_replace(rng.randrange(-1, 5), None),
            }
            for _ in range(120)
        ],
    }

    for table, rows in rows_by_table.items():
        for row in rng.sample(rows, len(rows) // 5):
            null_column = rng.choice(
                [name for name in table.columns if name not in table.key]
            )
            rows.append(maybe_replace(row, {**row, null_column: None}, probability=0.4))
        rows.extend([rows[0]] * (len(rows) // 2))
        rng.shuffle(rows)
    # Keep the timeline's default product uncorrupted so that its timeline is not empty.
    rows_by_table[PRODUCTS].append(
        {"product_id": "KIT-MU-00000001", "product_name": "Mug", "category": "Garden"}
    )
    return rows_by_table
