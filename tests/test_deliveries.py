"""Test appending and upserting incremental batches of order lines."""

import pytest

from tallyhouse.model import SALES, SALES_UPDATES, TRADING_DAYS
from tallyhouse.operators.calendar import build_dim_date, with_date_keys
from tallyhouse.plans import deliveries
from tallyhouse.plans.deliveries import append_sales_lines, merge_sales_updates
from tests.builders import collect_row_counts, collect_rows, staged, typed

UPDATES = [
    {"row_id": 1, "delivery_no": 1, "quantity": 11},
    {"row_id": 1, "delivery_no": 3},
    {"row_id": 2, "delivery_no": 2, "quantity": 21},
    {"row_id": 2, "delivery_no": 2, "quantity": 22},
    {"row_id": 3, "delivery_no": 2, "quantity": 32, "order_date": "5/1/2016"},
    {"row_id": 3, "delivery_no": 1, "quantity": 31},
    {"row_id": 3, "delivery_no": 1, "quantity": 31},
    {"row_id": 4, "delivery_no": None},
    {"row_id": 4, "delivery_no": None},
]
EXPECTED_REJECTIONS = {
    (2, 2, "conflicting key", 1): 2,
    (4, None, "missing delivery_no", 2): 1,
}


@pytest.fixture
def updates(spark, warehouse):
    with warehouse.release() as release:
        release.replace(
            "fact_sales", typed(spark, SALES, [{"quantity": 10}, {"quantity": 20}])
        )
    return staged(spark, SALES_UPDATES, UPDATES)


def stored(warehouse):
    return sorted(
        collect_rows(warehouse.read("fact_sales"), "row_id", "quantity", "delivery_no")
    )


def collect_quarantined_rows(warehouse):
    return collect_row_counts(
        warehouse.read("quarantine_fact_sales_update"),
        "row_id",
        "delivery_no",
        "reject_reason",
        "copies",
    )


def test_append_keeps_first_version_and_is_idempotent(warehouse, updates):
    existing_key_rejections = dict.fromkeys(
        [
            (row_id, delivery_no, "key already stored", 1)
            for row_id, delivery_no in [(1, 1), (1, 3), (3, 2)]
        ],
        1,
    )
    for _ in range(2):
        append_sales_lines(updates, warehouse)
        assert stored(warehouse) == [(1, 10, None), (2, 20, None), (3, 31, 1)]
        assert (
            collect_quarantined_rows(warehouse)
            == EXPECTED_REJECTIONS | existing_key_rejections
        )


def test_append_creates_missing_table(spark, warehouse):
    append_sales_lines(staged(spark, SALES_UPDATES, UPDATES), warehouse)
    assert stored(warehouse) == [(1, 11, 1), (3, 31, 1)]


def test_merge_keeps_latest_version_regardless_of_arrival_order(warehouse, updates):
    for batch_df in (
        updates.where("delivery_no > 1"),
        updates,
        updates.where("delivery_no = 1"),
    ):
        merge_sales_updates(batch_df, warehouse)
        assert stored(warehouse) == [(1, None, 3), (2, 20, None), (3, 32, 2)]
    assert collect_quarantined_rows(warehouse) == EXPECTED_REJECTIONS


def test_interrupted_merge_leaves_table_unchanged(warehouse, updates, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "_quarantine", raise_interrupted)
        merge_sales_updates(updates, warehouse)
    assert sorted(collect_rows(warehouse.read("fact_sales"), "row_id", "quantity")) == [
        (1, 10),
        (2, 20),
    ]
    merge_sales_updates(updates, warehouse)
    assert stored(warehouse) == [(1, None, 3), (2, 20, None), (3, 32, 2)]


def test_merge_populates_date_keys_when_target_has_them(spark, warehouse, updates):
    with warehouse.release() as release:
        release.replace("dim_date", build_dim_date(spark, TRADING_DAYS))
        release.replace(
            "fact_sales",
            with_date_keys(
                release.read("fact_sales"), release.read("dim_date"), SALES.date_keys
            ),
        )
    merge_sales_updates(updates, warehouse)
    assert dict(
        collect_rows(warehouse.read("fact_sales"), "row_id", "order_date_key")
    ) == {1: None, 2: None, 3: 20160105}
