"""Star schema tables, either read from a warehouse or derived from staging on the fly.

Reports, KPIs and audits take a `StarSchema`, so they can run on new extracts before anything is
published and skip cleaning once the warehouse is built.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import (
    CALENDAR,
    CUSTOMERS,
    PRODUCTS,
    PURCHASES,
    RECEIPTS,
    SALES,
    SNAPSHOT,
    STAR_TABLES,
    SUPPLIERS,
    DateSpan,
    Table,
)
from tallyhouse.operators import cleaning
from tallyhouse.operators.calendar import (
    build_dim_date,
    get_calendar_range,
    with_date_keys,
)
from tallyhouse.operators.stock import StockBalances, derive_product_stock, derive_stock
from tallyhouse.plans.snapshot import read_stored_stock
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.staging import Source, Staging
from tallyhouse.sources.warehouse import TableSet

_DERIVED_TABLES = (CALENDAR, SNAPSHOT)


class StarSchema(ABC):
    """Interface to the model's eight tables. `trading_days` is the date range that bounds the snapshot."""

    trading_days: DateSpan

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return a table with only its declared columns."""

    @property
    @abstractmethod
    def stock(self) -> StockBalances:
        """The stock snapshot as intervals."""

    def fresh_stock(
        self, date_range: DateSpan | None = None, *, trim_ids: bool = True
    ) -> StockBalances:
        """Recompute stock from the current facts over `date_range`, which defaults to `trading_days`."""
        date_range = self.trading_days if date_range is None else date_range
        return derive_stock(
            self.products, self.receipts, self.sales, date_range, trim_ids=trim_ids
        )

    def product_stock(self, product_id: str) -> StockBalances:
        """Return the stock snapshot for a single product."""
        return replace(
            self.stock,
            intervals=self.stock.intervals.where(F.col("product_id") == product_id),
        )

    def where(self, table: Table, condition: Column) -> DataFrame:
        """Filter a table by a selective predicate on its ID columns."""
        return self.table(table).where(condition)

    def preview(self, table: Table, n: int = 10) -> DataFrame:
        """Return the first `n` rows ordered by key."""
        return self.table(table).orderBy(*table.key).limit(n)

    def dated(self, table: Table) -> DataFrame:
        """Return a table with its date key columns, if it has any."""
        return with_date_keys(self.table(table), self.calendar, table.date_keys)

    def reusing(self, columns_by_table: Mapping[Table, Sequence[str]]) -> StarSchema:
        """Return a star schema optimized for repeated reads of these tables, using only the given columns."""
        return self

    @property
    def suppliers(self) -> DataFrame:
        return self.table(SUPPLIERS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    @property
    def purchases(self) -> DataFrame:
        return self.table(PURCHASES)

    @property
    def receipts(self) -> DataFrame:
        return self.table(RECEIPTS)

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)


@dataclass
class StoredStar(StarSchema):
    """Star schema backed by the tables of a built warehouse."""

    tables: TableSet

    def table(self, table: Table) -> DataFrame:
        return self.tables.read(table.name).selectExpr(*table.columns)

    @cached_property
    def stock(self) -> StockBalances:
        return read_stored_stock(self.tables)

    @property
    def trading_days(self) -> DateSpan:
        return (
            self.stock.calendar
            if SNAPSHOT.name in self.tables
            else get_calendar_range(self.calendar)
        )

    def dated(self, table: Table) -> DataFrame:
        stored_df = self.tables.read(table.name)
        if set(table.date_keys) <= set(stored_df.columns):
            return stored_df.selectExpr(*table.columns, *table.date_keys)
        return super().dated(table)


@dataclass
class StagedStarSchema(StarSchema):
    """Star schema derived from staging, matching what a build with the source's calendar would write."""

    staging: Staging
    cleaned: dict[Table, DataFrame] = field(default_factory=dict)

    @property
    def trading_days(self) -> DateSpan:
        return self.staging.source.trading_days

    def table(self, table: Table) -> DataFrame:
        if table is CALENDAR:
            date_range = DateSpan(
                self.trading_days.first,
                max(self.trading_days.last, self.staging.source.calendar_end),
            )
            return build_dim_date(self.staging.spark, date_range)
        if table is SNAPSHOT:
            return self.stock.daily_rows()
        if table not in self.cleaned:
            self.cleaned[table] = cleaning.accepted_rows(
                self.staging.read(table), table
            )
        return self.cleaned[table]

    @cached_property
    def stock(self) -> StockBalances:
        return self.fresh_stock()

    def product_stock(self, product_id: str) -> StockBalances:
        return derive_product_stock(
            product_id, self.products, self.receipts, self.sales, self.trading_days
        )

    def where(self, table: Table, condition: Column) -> DataFrame:
        if table in _DERIVED_TABLES:
            return super().where(table, condition)
        return cleaning.accepted_rows_where(self.staging.read(table), table, condition)

    def preview(self, table: Table, n: int = 10) -> DataFrame:
        if table in _DERIVED_TABLES:
            return super().preview(table, n)
        return cleaning.first_accepted_rows(self.staging.read(table), table, n)

    def reusing(self, columns_by_table: Mapping[Table, Sequence[str]]) -> StarSchema:
        write_tasks = [
            partial(materialize, self.table(table).selectExpr(*columns), table.name)
            for table, columns in columns_by_table.items()
        ]
        materialized_dfs = run_concurrently(self.staging.spark, write_tasks)
        return replace(
            self, cleaned=self.cleaned | dict(zip(columns_by_table, materialized_dfs))
        )


def open_star_schema(spark: SparkSession, source: Source) -> StarSchema:
    """Open `source` as a built warehouse with its stored calendar, or as staging with the source's calendar."""
    staging = Staging(spark, source)
    if any(table.name in staging.published for table in STAR_TABLES):
        return StoredStar(staging.published)
    return StagedStarSchema(staging)
