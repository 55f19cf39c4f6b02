"""Strict parsers for staged strings. Each takes a column name and returns null for malformed values.

Spark's casts are fast but lenient: they accept exponents, time components and tabs. A regex
therefore validates the format first, and the cast then validates the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model import Table

_MONEY_PATTERN = r"^[0-9$,.+ -]++\z"
_ISO_DATE_PATTERN = r"^ *+(?!0000)\d{4}-\d\d?+-\d\d?+ *+\z"
_DAY_FIRST_DATE_PATTERN = r"^ *+\d\d?+/\d\d?+/(?!0000)\d{4} *+\z"
_INTEGER_PATTERN = r"^[+-]?+\d++\z"


def _cast_if_matches(
    column: str, pattern: str, value_sql: str, data_type: str
) -> Column:
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({value_sql} AS {data_type}) END"
    )


def parse_money(column: str, data_type: str = "decimal(12,2)") -> Column:
    """Parse a string such as `-$1,234.565` as a decimal, rounding half cents away from zero."""
    return _cast_if_matches(
        column, _MONEY_PATTERN, f"replace(replace({column}, '$'), ',')", data_type
    )


def parse_iso_date(column: str) -> Column:
    """Parse a string such as `2016-03-04` or `2016-3-4` as a date."""
    return _cast_if_matches(column, _ISO_DATE_PATTERN, column, "date")


def parse_day_first_date(column: str) -> Column:
    """Parse a day-first string such as `04/03/2016` or `4/3/2016` as a date."""
    year = f"substring_index(rtrim({column}), '/', -1)"
    month = f"substring_index(substring_index({column}, '/', 2), '/', -1)"
    day = f"substring_index(ltrim({column}), '/', 1)"
    return _cast_if_matches(
        column,
        _DAY_FIRST_DATE_PATTERN,
        f"concat({year}, '-', {month}, '-', {day})",
        "date",
    )


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse a string containing only digits and an optional sign as `data_type`."""
    return _cast_if_matches(column, _INTEGER_PATTERN, column, data_type)


def converted(table: Table, column: str, source_column: str | None = None) -> Column:
    """Parse a staged money or date column to its declared type, reading from `source_column` if given."""
    source_column = source_column or column
    if table.columns[column] != "date":
        return parse_money(source_column, table.columns[column])
    return (
        parse_day_first_date(source_column)
        if column in table.day_first
        else parse_iso_date(source_column)
    )
