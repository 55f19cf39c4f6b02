"""Exact ratio calculations for KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(numerator: str, denominator: str, *, times: str = "1") -> Column:
    """Return `numerator * times / denominator` rounded half away from zero to two decimals, or null on division by zero.

    The arguments are integer SQL expressions. Doubles round ties such as 201 / 200 incorrectly,
    and decimal division loses precision before the final rounding, so the result is computed
    in hundredths using integer division.
    """
    dividend = f"(CAST({numerator} AS decimal(38,0)) * ({times}))"
    divisor = f"CAST(nullif({denominator}, 0) AS decimal(38,0))"
    rounding_offset = f"IF({dividend} < 0, -abs({divisor}), abs({divisor}))"
    return F.expr(
        f"CAST(((200 * {dividend} + {rounding_offset}) div (2 * {divisor})) * 0.01BD AS decimal(18,2))"
    )
