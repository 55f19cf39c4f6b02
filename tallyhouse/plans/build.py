"""Build the full star schema from the six staging tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.model import (
    CALENDAR,
    CALENDAR_END,
    LOADED_TABLES,
    PRODUCTS,
    RECEIPTS,
    SALES,
    SNAPSHOT,
    STAR_TABLES,
    TRADING_DAYS,
    DateSpan,
    Table,
)
from tallyhouse.operators.audits import require_foreign_keys
from tallyhouse.operators.calendar import build_dim_date, extend_dim_date
from tallyhouse.operators.combining import union_all
from tallyhouse.operators.stock import derive_stock
from tallyhouse.plans.audit import FOREIGN_KEY_VIOLATIONS_TABLE, foreign_key_violations
from tallyhouse.plans.loads import LoadCounts, write_load
from tallyhouse.plans.snapshot import write_snapshot
from tallyhouse.plans.star import StoredStar
from tallyhouse.session import run_concurrently
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Release, TableSet, Warehouse


def build_warehouse(
    staging: Staging,
    warehouse: Warehouse,
    trading_days: DateSpan = TRADING_DAYS,
    calendar_end: date = CALENDAR_END,
    *,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Build and atomically publish all eight tables, their quarantine tables and the foreign key violation counts.

    Each table is checkpointed as soon as it is written, but readers see the previous warehouse
    version until the whole build completes.

    Args:
        trading_days: The date range of the stock snapshot.
        calendar_end: The date through which the date dimension is extended for date key lookups.
        strict: Fail without publishing on any rejected row, duplicate row or foreign key violation.
        resume: Reuse tables checkpointed by a previous run, unless their inputs have changed.

    Returns:
        One summary row per table, read back from storage: `row_count`, the load's `staged_rows`,
        `rejected_rows` and `repeated_rows`, the control total `units`, and a `reused` flag.
    """
    spark = warehouse.spark
    checkpoints = warehouse.work_in_progress()
    calendar = extend_dim_date(
        build_dim_date(spark, trading_days), trading_days.following(calendar_end)
    )
    date_bounds = [
        str(day) for day in (trading_days.first, trading_days.last, calendar_end)
    ]
    reused_tables: set[Table] = set()

    def build_or_reuse(
        table: Table, input_signature: list[str], write_fn: Callable[[Release], object]
    ) -> None:
        with checkpoints.release() as step:
            if (
                resume
                and table.name in step
                and step.notes(table.name).get("inputs") == input_signature
            ):
                reused_tables.add(table)
            else:
                write_fn(step)
                step.note(table.name, inputs=input_signature)

    def load(table: Table) -> None:
        input_signature = staging.signature(table) + (
            date_bounds if table.date_keys else []
        )
        build_or_reuse(
            table,
            input_signature,
            lambda step: write_load(step, staging.read(table), table, calendar),
        )

    def write_calendar() -> None:
        build_or_reuse(
            CALENDAR, date_bounds, lambda step: step.replace(CALENDAR.name, calendar)
        )

    run_concurrently(
        spark,
        [*(partial(load, table) for table in reversed(LOADED_TABLES)), write_calendar],
    )
    loaded_tables = checkpoints.tables()
    if strict:
        for table in LOADED_TABLES:
            LoadCounts.noted(loaded_tables, table).require_clean(table)

    stock_sources = [table.name for table in (PRODUCTS, RECEIPTS, SALES)]
    build_or_reuse(
        SNAPSHOT,
        date_bounds
        + [
            path
            for name in stock_sources
            for path in loaded_tables.versions[name].paths
        ],
        lambda step: write_snapshot(
            step, derive_stock(*map(loaded_tables.read, stock_sources), trading_days)
        ),
    )

    with warehouse.release() as release:
        release.adopt(checkpoints.tables())
        release.replace(
            FOREIGN_KEY_VIOLATIONS_TABLE, foreign_key_violations(StoredStar(release))
        )
        if strict:
            require_foreign_keys(release.read(FOREIGN_KEY_VIOLATIONS_TABLE))
    return union_all(
        _summarize_table(release, table, table in reused_tables)
        for table in STAR_TABLES
    )


def _summarize_table(tables: TableSet, table: Table, reused: bool) -> DataFrame:
    metadata = tables.notes(table.name)
    return tables.read(table.name).selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        *(
            f"bigint({metadata.get(name, 'NULL')}) AS {name}"
            for name in ("staged_rows", "rejected_rows", "repeated_rows")
        ),
        (
            f"nvl(sum({table.units}), 0) AS units"
            if table.units
            else "bigint(NULL) AS units"
        ),
        f"{reused} AS reused",
    )
