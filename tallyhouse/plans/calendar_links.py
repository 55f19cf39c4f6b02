"""Backfill date dimension keys on existing fact tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.rows import unpivot_sql
from tallyhouse.model import (
    CALENDAR,
    CALENDAR_END,
    FOREIGN_KEYS,
    RECEIPTS,
    SALES,
    Table,
)
from tallyhouse.operators.audits import foreign_key_violations, require_foreign_keys
from tallyhouse.operators.calendar import (
    build_dim_date,
    get_calendar_range,
    with_date_keys,
)
from tallyhouse.operators.combining import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Release, Warehouse

_FACT_TABLES = (SALES, RECEIPTS)


def link_facts_to_calendar(
    warehouse: Warehouse, calendar_end: date = CALENDAR_END
) -> DataFrame:
    """Extend the date dimension to `calendar_end`, then add and backfill the fact tables' date keys.

    Returns coverage statistics per key column: rows with a key, rows keyed by this extension, rows
    with a null date, rows whose date is missing from the dimension, and the minimum and maximum key.
    """
    with warehouse.release() as release:
        date_range = get_calendar_range(release.read(CALENDAR.name))
        if not date_range:
            raise DataQualityError("the stored calendar is empty")
        if calendar_end > date_range.last:
            release.append(
                CALENDAR.name,
                build_dim_date(release.spark, date_range.following(calendar_end)),
            )
        run_concurrently(
            release.spark,
            [partial(_backfill_date_keys, release, table) for table in _FACT_TABLES],
        )
        _validate_date_foreign_keys(release)
    return union_all(
        _compute_date_key_coverage(release.read(table.name), table, date_range.last)
        for table in _FACT_TABLES
    )


def _backfill_date_keys(release: Release, table: Table) -> None:
    """Rewrite a fact table with recomputed date keys, skipping the write if no key would change."""
    fact_df = release.read(table.name)
    calendar = release.read(CALENDAR.name)
    if set(table.date_keys) <= set(fact_df.columns):
        keys_expr = f"struct({', '.join(table.date_keys)})"
        recomputed_df = with_date_keys(
            fact_df.selectExpr("*", f"{keys_expr} AS stored_keys"),
            calendar,
            table.date_keys,
        )
        if recomputed_df.where(f"stored_keys IS DISTINCT FROM {keys_expr}").isEmpty():
            return
    release.replace(table.name, with_date_keys(fact_df, calendar, table.date_keys))


def _validate_date_foreign_keys(release: Release) -> None:
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.parent is CALENDAR and fk.child in _FACT_TABLES
    ]
    tables = {table: release.read(table.name) for table in (*_FACT_TABLES, CALENDAR)}
    require_foreign_keys(foreign_key_violations(tables, foreign_keys))


def _compute_date_key_coverage(
    fact_df: DataFrame, table: Table, previous_end: date
) -> DataFrame:
    metric_exprs = (
        f"""'{key_col}' AS key_column,
            count({key_col}) AS keyed_rows,
            count_if({key_col} IS NOT NULL AND {date_col} > DATE'{previous_end}') AS keyed_by_extension,
            count_if({key_col} IS NULL AND {date_col} IS NULL) AS undated_rows,
            count_if({key_col} IS NULL AND {date_col} IS NOT NULL) AS uncovered_rows,
            min({key_col}) AS min_key,
            max({key_col}) AS max_key"""
        for key_col, date_col in table.date_keys.items()
    )
    return fact_df.selectExpr(unpivot_sql(metric_exprs))
