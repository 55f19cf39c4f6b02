"""Test that the snapshot audit matches a day-by-day comparison without shuffling every daily row."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tallyhouse.model import SNAPSHOT, DateSpan, ddl
from tallyhouse.operators.calendar import build_dim_date
from tallyhouse.operators.reconciliation import snapshot_findings
from tallyhouse.operators.stock import derive_stock
from tallyhouse.sources.scratch import materialize
from tests.builders import collect_row_counts, collect_rows, count_shuffled_rows

# The range spans the Unix epoch, so it covers both negative and positive day numbers.
STOCK_DATE_SPAN = DateSpan(date(1969, 6, 1), date(1970, 10, 14))


def build_products_and_stock(spark, product_count):
    products_df = spark.range(product_count).selectExpr("string(id) AS product_id")
    movements_df = products_df.selectExpr(
        "*", "explode(array(0, 90 + int(product_id), 500)) AS day"
    )
    receipts_df = movements_df.selectExpr(
        "*",
        f"DATE'{STOCK_DATE_SPAN.first}' + day AS receipt_date",
        "5 AS received_quantity",
    )
    sales_df = movements_df.selectExpr(
        "*", f"DATE'{STOCK_DATE_SPAN.last}' - day AS order_date", "3 AS actual_qty_sold"
    )
    return products_df, derive_stock(
        products_df, receipts_df, sales_df, STOCK_DATE_SPAN
    )


def compute_expected_findings(stored_rows, expected_rows):
    expected_by_key = {(row[2], row[0]): row for row in expected_rows}
    known_product_ids = {row[2] for row in expected_rows}
    known_date_keys = {None, *(row[1] for row in expected_rows)}
    stored_by_key = defaultdict(list)
    days_by_finding = defaultdict(list)
    for row in stored_rows:
        stored_by_key[row[2], row[0]].append(row)
    for product_id, day in {*expected_by_key, *stored_by_key}:
        rows, expected_row = stored_by_key[product_id, day], expected_by_key.get(
            (product_id, day)
        )
        checks = {
            "repeated": len(rows) > 1,
            "null_value": any(None in row for row in rows),
            "unknown_product": rows and product_id not in known_product_ids,
            "unknown_day": any(row[1] not in known_date_keys for row in rows),
            "missing": not rows,
            "surplus": not expected_row,
            "wrong_quantity": expected_row
            and any(row[3:] != expected_row[3:] for row in rows),
        }
        for finding in filter(checks.get, checks):
            days_by_finding[finding, product_id].append(day)
    return {
        (
            *key,
            len(days),
            min(filter(None, days), default=None),
            max(filter(None, days), default=None),
        ): 1
        for key, days in days_by_finding.items()
    }


@pytest.mark.parametrize(
    ("most_copies", "threshold"), [(2, "10m"), (6, "10m"), (6, "-1")]
)
def test_findings_match_reference_on_randomly_corrupted_snapshot(
    spark, configure, most_copies, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    products_df, stock = build_products_and_stock(spark, 6)
    expected_rows = sorted(collect_rows(stock.daily_rows()))
    stored_rows = []
    rng = random.Random(most_copies)
    # Synthetic corruptions, as (column index, replacement value) pairs.
    corruptions = [
        (1, None),
        (1, 20300101),
        (3, None),
        (3, 5),
        (4, 6),
        (5, None),
        (5, -1),
    ]
    if most_copies > 2:
        corruptions += [
            (0, None),
            (0, date(2030, 1, 1)),
            (2, None),
            (2, "ghost"),
            (2, "1"),
        ]
    for row in expected_rows:
        for _ in range(rng.randint(0, most_copies) if rng.random() < 0.05 else 1):
            column_index, value = rng.choice(corruptions)
            stored_rows.append(
                (*row[:column_index], value, *row[column_index + 1 :])
                if rng.random() < 0.05
                else row
            )
    stored_rows += [(None,) * 6] * (most_copies - 1)
    rng.shuffle(stored_rows)

    stored_df = spark.createDataFrame(stored_rows, ddl(SNAPSHOT.columns))
    findings_df = snapshot_findings(
        stored_df, stock, products_df, build_dim_date(spark, STOCK_DATE_SPAN)
    )
    assert collect_row_counts(findings_df) == compute_expected_findings(
        stored_rows, expected_rows
    )


@pytest.mark.parametrize("further_copies", [1, 2])
def test_audit_shuffles_only_a_fraction_of_stored_rows(spark, further_copies):
    products_df, stock = build_products_and_stock(spark, 100)
    day = STOCK_DATE_SPAN.first + timedelta(days=70)
    duplicates_df = (
        stock.on(day)
        .selectExpr("*", f"explode(sequence(1, {further_copies})) AS copy")
        .drop("copy")
    )
    stored_df = materialize(stock.daily_rows().unionByName(duplicates_df), "daily-rows")

    def run_audit():
        findings_df = snapshot_findings(
            stored_df, stock, products_df, build_dim_date(spark, STOCK_DATE_SPAN)
        )
        assert collect_row_counts(findings_df.drop("product_id")) == {
            ("repeated", 1, day, day): 100
        }

    assert count_shuffled_rows(spark, run_audit) < stored_df.count() / 3
