"""Load individual staging tables into the warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.errors import DataQualityError
from tallyhouse.model import CALENDAR, Table
from tallyhouse.operators.calendar import with_date_keys
from tallyhouse.operators.cleaning import SINGLE_ROW_KEY, StagingValidation
from tallyhouse.operators.sizing import rebalance_for_write
from tallyhouse.operators.stock import STOCK_INPUT_COLUMNS
from tallyhouse.plans.snapshot import mark_stock_stale
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import observe_metrics
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Release, TableSet, Warehouse


@dataclass(frozen=True)
class LoadCounts:
    """Staged, accepted, rejected and duplicate row counts for a load."""

    staged_rows: int
    accepted_rows: int
    rejected_rows: int
    repeated_rows: int

    @classmethod
    def noted(cls, tables: TableSet, table: Table) -> LoadCounts:
        """Read the load counts from a stored table's metadata."""
        metadata = tables.notes(table.name)
        return cls(**{field.name: metadata[field.name] for field in fields(cls)})

    def require_balanced(self, table: Table) -> None:
        if (
            self.staged_rows
            != self.accepted_rows + self.rejected_rows + self.repeated_rows
        ):
            raise DataQualityError(
                f"{table.staging_name} changed while it was loaded: {self}"
            )

    def require_clean(self, table: Table) -> None:
        if self.rejected_rows or self.repeated_rows:
            raise DataQualityError(
                f"{table.staging_name} has {self.rejected_rows} rejected and {self.repeated_rows} repeated rows"
            )


def load_table(
    staged: DataFrame,
    table: Table,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    keep_stored: bool = False,
) -> LoadCounts:
    """Publish accepted rows to the table and rejected rows to its quarantine table.

    Date keys are added if the existing table has them.

    Args:
        strict: Fail without publishing if there are any rejected or duplicate rows.
        keep_stored: Insert only rows with new keys instead of overwriting the table.
    """
    with warehouse.release() as release:
        counts = write_load(release, staged, table, get_linked_calendar(release, table))
        if strict:
            counts.require_clean(table)
        if keep_stored and table.name in release.published:
            incoming_df = release.read(table.name)
            release.adopt(release.published, [table.name])
            release.append(
                table.name,
                incoming_df.join(
                    release.read(table.name), list(table.key), "left_anti"
                ),
            )
        if table in STOCK_INPUT_COLUMNS:
            mark_stock_stale(release)
    return counts


def load_missing_tables(
    staging: Staging, tables: Iterable[Table], warehouse: Warehouse
) -> None:
    """Load any of `tables` that are missing from the warehouse, leaving existing tables unchanged."""
    with warehouse.release() as release:
        missing_tables = [table for table in tables if table.name not in release]
        run_concurrently(
            release.spark,
            [
                partial(write_load, release, staging.read(table), table)
                for table in missing_tables
            ],
        )


def get_linked_calendar(tables: TableSet, table: Table) -> DataFrame | None:
    """Return the date dimension if the stored table has date keys, otherwise None."""
    stored_date_keys = (
        table.name in tables
        and table.date_keys.keys() & tables.versions[table.name].columns.keys()
    )
    return tables.read(CALENDAR.name) if stored_date_keys else None


def write_load(
    release: Release, staged: DataFrame, table: Table, calendar: DataFrame | None = None
) -> LoadCounts:
    """Validate staged rows, write them to a release, and reconcile row counts. Adds date keys if given `calendar`."""

    def write_classified(classified_df: DataFrame) -> DataFrame:
        if calendar is None:
            return release.replace_with_part(
                table.name,
                list(table.columns),
                classified_df,
                "verdict",
                SINGLE_ROW_KEY,
            )
        keyed_df = with_date_keys(classified_df, calendar, table.date_keys)
        return release.replace_with_part(
            table.name,
            [*table.columns, *table.date_keys],
            keyed_df,
            "verdict",
            SINGLE_ROW_KEY,
        )

    validation = StagingValidation(staged, table, write_classified)
    unique_df = release.read(table.name)

    def write_deduplicated() -> dict[str, int]:
        df, observation = observe_metrics(
            validation.repeated(), rows="count(*)", surplus="nvl(sum(copies - 1), 0)"
        )
        release.append(table.name, df.drop("copies"))
        return observation.get

    def write_rejected() -> dict[str, int]:
        df, observation = observe_metrics(
            rebalance_for_write(validation.rejected()), rows="count(*)"
        )
        release.replace(table.quarantine_name, df)
        return observation.get

    unique_count, dedup_metrics, reject_metrics = run_concurrently(
        release.spark, [unique_df.count, write_deduplicated, write_rejected]
    )
    counts = LoadCounts(
        validation.staged_rows,
        unique_count + dedup_metrics["rows"],
        reject_metrics["rows"],
        dedup_metrics["surplus"],
    )
    counts.require_balanced(table)
    release.note(table.name, **asdict(counts))
    return counts
