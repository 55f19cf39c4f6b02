"""Column expressions for dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model import DateSpan


def date_key(column: str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def in_date_range(column: str, date_range: DateSpan) -> Column:
    """Check whether a date falls within `date_range`, inclusive."""
    return F.expr(
        f"{column} BETWEEN DATE'{date_range.first}' AND DATE'{date_range.last}'"
    )
