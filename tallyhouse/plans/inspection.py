"""Profiling and reconciliation checks beyond the routine audit. The inspected tables are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.model import (
    LOADED_TABLES,
    SNAPSHOT,
    STAR_TABLES,
    DateSpan,
    get_star_table,
)
from tallyhouse.operators import reconciliation
from tallyhouse.operators.combining import union_all
from tallyhouse.operators.profiling import column_profile
from tallyhouse.operators.sizing import rebalance_for_write
from tallyhouse.operators.stock import STOCK_INPUT_COLUMNS
from tallyhouse.plans.star import StarSchema, StoredStar
from tallyhouse.sources.warehouse import Warehouse

_PREVIEW_ROWS = 10


def profile_warehouse(
    star: StarSchema, target: Warehouse, table_name: str | None = None
) -> DataFrame:
    """Publish and return `column_profile` for all tables, or only for `table_name` if given.

    Also publishes ten rows of each profiled table as `preview_<table>`.
    """
    selected_tables = [get_star_table(table_name)] if table_name else STAR_TABLES
    star = star.reusing(
        {table: table.columns for table in selected_tables if table in LOADED_TABLES}
    )
    tables = {table.name: star.dated(table) for table in selected_tables}
    previews = {
        f"preview_{name}": df.limit(_PREVIEW_ROWS) for name, df in tables.items()
    }
    profile = union_all(column_profile(df, name) for name, df in tables.items())
    with target.release() as release:
        release.replace_all({"column_profile": profile, **previews})
    return release.read("column_profile")


def reconcile_stock_movements(
    star: StarSchema, target: Warehouse, date_range: DateSpan
) -> DataFrame:
    """Reconcile all receipts and sales against the stock derived for `date_range`.

    Publishes excluded movements and their reasons as `uncounted_movements`, and publishes and returns
    the totals as `movement_outcomes`. Fails without publishing if the counted units do not match the stock.
    """
    star = star.reusing(
        {
            table: dict.fromkeys((*table.key, *columns))
            for table, columns in STOCK_INPUT_COLUMNS.items()
        }
    )
    outcomes = reconciliation.movement_outcomes(
        star.products, star.receipts, star.sales, date_range
    )
    uncounted_df = rebalance_for_write(
        outcomes.where(F.col("outcome") != reconciliation.OUTCOME_COUNTED)
    )
    with target.release() as release:
        release.replace_all(
            {
                "movement_outcomes": reconciliation.aggregate_movement_outcomes(
                    outcomes
                ),
                "uncounted_movements": uncounted_df,
            }
        )
        totals = release.read("movement_outcomes")
        if discrepancies := reconciliation.find_unit_discrepancies(
            totals, star.fresh_stock(date_range)
        ).take(5):
            raise DataQualityError(
                f"counted movements and stock differ, for example in {discrepancies}"
            )
    return totals


def audit_stored_snapshot(warehouse: Warehouse, target: Warehouse) -> DataFrame:
    """Compare every daily snapshot row with stock recomputed from the stored fact tables.

    Publishes and returns `snapshot_findings`. Also publishes the row count and date range as `snapshot_extent`.
    """
    star = StoredStar(warehouse.tables())
    snapshot = star.table(SNAPSHOT)
    expected_stock = star.fresh_stock(trim_ids=star.stock.ids_trimmed)
    findings = reconciliation.snapshot_findings(
        snapshot, expected_stock, star.products, star.calendar
    )
    snapshot_stats = snapshot.selectExpr(
        "count(*) AS row_count",
        "min(snapshot_date) AS first_date",
        "max(snapshot_date) AS last_date",
    )
    with target.release() as release:
        release.replace_all(
            {"snapshot_findings": findings, "snapshot_extent": snapshot_stats}
        )
    return release.read("snapshot_findings")
