"""Single-line CSV parsing with RFC 4180 quoting rules.

Spark's CSV reader silently repairs malformed quotes, but staging jobs need to report them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def parse_csv_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""
    raw_fields = f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                       WHEN {line} RLIKE r'{_RECORD_PATTERN}'
                       THEN regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})') END"""
    unquoted = """CASE WHEN field IN ('', '""') THEN NULL
                       WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
                       ELSE field END"""
    return F.expr(f"transform({raw_fields}, field -> {unquoted})")
