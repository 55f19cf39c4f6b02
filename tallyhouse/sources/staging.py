"""The staging layer: raw extracts, with monetary amounts and dates still stored as strings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingTableError
from tallyhouse.model import CALENDAR_END, TRADING_DAYS, DateSpan, Table
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DatedSource:
    """A staging directory and the calendar settings used to query it.

    Attributes:
        trading_days: The date range that the stock snapshot may cover.
        calendar_end: The date through which the calendar is extended for date keys, if it would end earlier.
    """

    folder: str
    trading_days: DateSpan = TRADING_DAYS
    calendar_end: date = CALENDAR_END


# A plain path uses the default calendar settings.
Source = str | DatedSource


class Staging:
    """Reader for a directory of `raw_<table>.parquet` datasets or the output of the CSV staging job."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source if isinstance(source, DatedSource) else DatedSource(source)
        self.published = Warehouse(spark, self.source.folder).tables()

    def read(self, table: Table) -> DataFrame:
        """Read a staging table using its declared schema."""
        return self.spark.read.schema(table.staging_schema).parquet(*self._paths(table))

    def signature(self, table: Table) -> list[str]:
        """Return fingerprints that change when the table is restaged."""
        return [
            Folder(self.spark.sparkContext, path).signature()
            for path in self._paths(table)
        ]

    def _paths(self, table: Table) -> list[str]:
        root = self.published.root
        name = table.staging_name
        if name in self.published:
            return [f"{root}/{path}" for path in self.published.versions[name].paths]
        if not Folder(self.spark.sparkContext, root).contains(f"{name}.parquet"):
            raise MissingTableError(f"{root} has no staging table {name}")
        return [f"{root}/{name}.parquet"]
