"""Build the date dimension and look up date keys for fact tables.

The dimension has one row per day, so it stays small regardless of fact table size: years 1 to 9999
total 3.7 million rows. It is always broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.dates import date_key
from tallyhouse.model import CALENDAR, EMPTY_DATE_RANGE, DateSpan
from tallyhouse.operators.combining import union_all


def build_dim_date(spark: SparkSession, date_range: DateSpan) -> DataFrame:
    """Build one row per day, with English month and day names. Weeks are ISO weeks, but years are calendar years."""
    dates_df = spark.range(0, len(date_range), 1, 1).selectExpr(
        f"date_add(DATE'{date_range.first}', int(id)) AS full_date"
    )
    return dates_df.select(
        date_key("full_date").alias("date_key"), "full_date"
    ).selectExpr(
        "*",
        "year(full_date) AS year_num",
        "quarter(full_date) AS quarter_num",
        "month(full_date) AS month_num",
        "date_format(full_date, 'MMMM') AS month_name",
        "day(full_date) AS day_num",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekofyear(full_date) AS week_of_year",
        "weekday(full_date) >= 5 AS is_weekend",
    )


def build_missing_date_rows(calendar_df: DataFrame, date_range: DateSpan) -> DataFrame:
    """Build rows for the dates in `date_range` that are missing from the date dimension."""
    expected_df = build_dim_date(calendar_df.sparkSession, date_range)
    existing_df = F.broadcast(calendar_df.select("full_date"))
    return expected_df.join(existing_df, "full_date", "left_anti").selectExpr(
        *CALENDAR.columns
    )


def extend_dim_date(calendar_df: DataFrame, date_range: DateSpan) -> DataFrame:
    """Extend the date dimension to cover `date_range`. This operation is idempotent."""
    return calendar_df.unionByName(build_missing_date_rows(calendar_df, date_range))


def get_calendar_range(calendar_df: DataFrame) -> DateSpan:
    """Return the calendar's date range. Raise if it has gaps, since stock movements on those dates would be lost."""
    min_date, max_date, row_count = calendar_df.selectExpr(
        "min(full_date)", "max(full_date)", "count(full_date)"
    ).first()
    date_range = DateSpan(min_date, max_date) if row_count else EMPTY_DATE_RANGE
    if len(date_range) != row_count:
        raise DataQualityError(
            f"the calendar has {row_count} rows for the {len(date_range)} days from {min_date} to {max_date}"
        )
    return date_range


def with_date_keys(
    fact_df: DataFrame, calendar_df: DataFrame, date_keys: Mapping[str, str]
) -> DataFrame:
    """Add or refresh date key columns. `date_keys` maps each key column to its source date column.

    Keys are looked up rather than computed, so a date absent from the dimension surfaces as a
    missing key. Unmatched rows keep their existing key, if any.
    """
    input_columns = fact_df.columns
    for key_column, date_column in date_keys.items():
        lookup_df = calendar_df.selectExpr(
            f"full_date AS {date_column}", "date_key AS found_key"
        )
        resolved_key = (
            F.coalesce("found_key", key_column)
            if key_column in input_columns
            else F.col("found_key")
        )
        fact_df = (
            fact_df.join(F.broadcast(lookup_df), date_column, "left")
            .withColumn(key_column, resolved_key)
            .drop("found_key")
        )
    return fact_df.selectExpr(*dict.fromkeys([*input_columns, *date_keys]))


def calendar_activity(
    calendar_df: DataFrame,
    purchases_df: DataFrame,
    receipts_df: DataFrame,
    sales_df: DataFrame,
) -> DataFrame:
    """Return every calendar day with its counts of ordered lines, shipped lines, purchases and receipts.

    A run of zeros between active days suggests a missing source extract.
    """
    event_date_dfs = [
        sales_df.selectExpr(
            "order_date AS lines_ordered", "actual_ship_date AS lines_shipped"
        ),
        purchases_df.selectExpr("order_date AS purchases_placed"),
        receipts_df.selectExpr("receipt_date AS receipts_booked"),
    ]
    event_types = [event_type for df in event_date_dfs for event_type in df.columns]
    events_df = union_all(
        df.unpivot([], df.columns, "kind", "full_date") for df in event_date_dfs
    )
    daily_counts_df = events_df.groupBy("full_date").agg(
        *(
            F.expr(f"count_if(kind = '{event_type}') AS {event_type}")
            for event_type in event_types
        )
    )
    count_exprs = (
        f"nvl({event_type}, 0) AS {event_type}" for event_type in event_types
    )
    return (
        calendar_df.join(daily_counts_df, "full_date", "left")
        .selectExpr(*CALENDAR.columns, *count_exprs)
        .orderBy("full_date")
    )
