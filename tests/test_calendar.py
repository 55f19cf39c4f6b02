"""Test the date dimension and date key assignment."""

import calendar as names
from datetime import date, timedelta

import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.model import (
    CALENDAR,
    CALENDAR_DAYS,
    RECEIPTS,
    SALES,
    TRADING_DAYS,
    DateSpan,
)
from tallyhouse.operators.calendar import (
    build_dim_date,
    get_calendar_range,
    extend_dim_date,
    with_date_keys,
)
from tallyhouse.plans.calendar_links import link_facts_to_calendar
from tests.builders import collect_rows, typed


def january_span(start_day, end_day):
    return DateSpan(date(2019, 1, start_day), date(2019, 1, end_day))


def test_dim_date_attributes_match_standard_library(spark):
    days = [CALENDAR_DAYS.first + timedelta(days=offset) for offset in range(1843)]
    dim_date_df = build_dim_date(spark, CALENDAR_DAYS)
    assert dict(dim_date_df.dtypes) == CALENDAR.columns
    assert collect_rows(dim_date_df) == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            names.month_name[day.month],
            day.day,
            names.day_name[day.weekday()],
            day.isocalendar().week,
            day.isoweekday() in (6, 7),
        )
        for day in days
    ]


def test_reversed_date_range_returns_no_rows(spark):
    assert build_dim_date(spark, january_span(9, 3)).isEmpty()


def test_extend_dim_date_adds_only_missing_dates(spark):
    extended_df = extend_dim_date(
        build_dim_date(spark, january_span(1, 5)), january_span(4, 9)
    )
    rerun_df = extend_dim_date(extended_df, january_span(4, 9))
    assert sorted(collect_rows(rerun_df)) == collect_rows(
        build_dim_date(spark, january_span(1, 9))
    )
    assert get_calendar_range(rerun_df) == january_span(1, 9)


def test_get_calendar_range_rejects_gaps(spark):
    with pytest.raises(DataQualityError):
        get_calendar_range(
            extend_dim_date(
                build_dim_date(spark, january_span(1, 2)), january_span(5, 6)
            )
        )


def test_preserves_existing_key_when_date_is_not_in_dim_date(spark):
    receipts_df = typed(
        spark,
        RECEIPTS,
        [
            {"receipt_date": day}
            for day in (date(2019, 1, 1), date(2019, 1, 5), date.max, None)
        ],
    )
    for date_range in (january_span(1, 2), january_span(5, 6)):
        receipts_df = with_date_keys(
            receipts_df, build_dim_date(spark, date_range), RECEIPTS.date_keys
        )
    assert dict(collect_rows(receipts_df, "receipt_id", "receipt_date_key")) == {
        "1": 20190101,
        "2": 20190105,
        "3": None,
        "4": None,
    }


def store_facts(spark, warehouse, receipts_df):
    order_line = {
        "order_date": date(2018, 12, 30),
        "ship_date": date(2019, 1, 1),
        "actual_ship_date": date(2019, 1, 4),
    }
    with warehouse.release() as release:
        release.replace_all(
            {
                "fact_sales": typed(spark, SALES, [order_line, {}]),
                "fact_receipt": receipts_df,
                "dim_date": build_dim_date(spark, TRADING_DAYS),
            }
        )


def test_linking_populates_date_keys_and_is_idempotent(spark, warehouse):
    store_facts(
        spark, warehouse, typed(spark, RECEIPTS, [{"receipt_date": date(2019, 1, 18)}])
    )
    assert sorted(collect_rows(link_facts_to_calendar(warehouse))) == [
        ("order_date_key", 1, 0, 1, 0, 20181230, 20181230),
        ("receipt_date_key", 0, 0, 0, 1, None, None),
        ("ship_date_key", 1, 1, 1, 0, 20190104, 20190104),
    ]
    first_run_versions = warehouse.tables().versions
    link_facts_to_calendar(warehouse)
    assert warehouse.tables().versions == first_run_versions

    link_facts_to_calendar(warehouse, date(2019, 1, 31))
    assert collect_rows(warehouse.read("fact_receipt"), "receipt_date_key") == [
        (20190118,)
    ]
    assert warehouse.tables().versions["fact_sales"] == first_run_versions["fact_sales"]


def test_linking_rejects_orphaned_date_key(spark, warehouse):
    store_facts(
        spark,
        warehouse,
        typed(spark, RECEIPTS, [{}]).selectExpr("*", "19990101 AS receipt_date_key"),
    )
    with pytest.raises(DataQualityError, match="fk_receipt_date_key"):
        link_facts_to_calendar(warehouse)
    assert "order_date_key" not in warehouse.read("fact_sales").columns
