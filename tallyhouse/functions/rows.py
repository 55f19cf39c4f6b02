"""Expressions for hashing, joining and unpivoting rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(column_types: Mapping[str, str]) -> Column:
    """Return a 64-bit hash of the columns in `column_types` to distinguish rows that share a key.

    Spark's hash skips nulls, so null flags are hashed too; otherwise a value shifted to the
    next column would go undetected. Two distinct rows collide with probability 2^-64. That is
    negligible among versions of one key, but not across an entire large table.
    """
    # Arrays are hashed in a loop, which the JVM JIT-compiles much sooner than per-column code.
    groups = [
        [name for name in column_types if column_types[name] == data_type]
        for data_type in dict.fromkeys(column_types.values())
    ]
    groups.append([f"{name} IS NULL" for name in column_types])
    arrays = (f"array({', '.join(group)})" for group in groups)
    return F.expr(f"xxhash64({', '.join(arrays)})")


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join keys."""
    return reduce(
        operator.and_, (left[name].eqNullSafe(right[name]) for name in join_keys)
    )


def unpivot_sql(select_lists: Iterable[str]) -> str:
    """Build SQL that unpivots a row into one row per select list. All lists must use the same column names."""
    structs = ", ".join(f"struct({columns})" for columns in select_lists)
    return f"inline(array({structs}))"
