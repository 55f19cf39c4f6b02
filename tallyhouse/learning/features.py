"""Feature engineering helpers shared by the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combining import join_lookup

# Additive smoothing in units per category and month, so low-volume categories get seasonal factors near 1.
_SEASON_SMOOTHING = 100


def catalogue(products: DataFrame) -> DataFrame:
    """Deduplicate products by trimmed id, keeping the least padded id's attributes and lowercasing the category."""
    attributes = "nvl(lower(trim(category)), '') AS category, lead_time_days, reorder_point_qty, target_stock_qty"
    canonical_attributes = F.expr(
        f"min_by(struct({attributes}), struct(length(product_id), product_id)) AS attributes"
    )
    return (
        products.groupBy(F.trim("product_id").alias("product_id"))
        .agg(canonical_attributes)
        .select("product_id", "attributes.*")
    )


def month_offset_sql(column: str, cutoff: date) -> str:
    """Build SQL for a date's month offset, where the month of `cutoff` is 0 and the next is 1."""
    return (
        f"(year({column}) * 12 + month({column}) - {cutoff.year * 12 + cutoff.month})"
    )


def month_start(cutoff: date, month_offset: int) -> date:
    """Return the first day of the month that is `month_offset` months from `cutoff`."""
    year, month_index = divmod(cutoff.year * 12 + cutoff.month - 1 + month_offset, 12)
    return date(year, month_index + 1, 1)


def require_month_end(cutoff: date) -> None:
    if (month_start(cutoff, 1) - cutoff).days != 1:
        raise ValueError(f"the cut-off must be the last day of a month, not {cutoff}")


def with_seasonal_factors(monthly: DataFrame, history_months: int) -> DataFrame:
    """Add `seasons`, an array of twelve monthly demand factors relative to the category mean.

    Factors are estimated from `units` over all complete years up to month 0. Look them up with `season`.
    """
    lookback_months = 12 * (history_months // 12)
    volume = "greatest(units, 0)"
    mean = f"(sum({volume}) / 12 + {_SEASON_SMOOTHING})"
    factors = (
        f"(sum(IF(pmod(month, 12) = {n}, {volume}, 0)) + {_SEASON_SMOOTHING}) / {mean}"
        for n in range(12)
    )
    history = monthly.where(f"month > {-lookback_months} AND month <= 0")
    category_factors = history.groupBy("category").agg(
        F.expr(f"array({', '.join(factors)}) AS seasons")
    )
    return join_lookup(monthly, category_factors, ["category"], "left")


def season(month_offset: str) -> str:
    """Build SQL that looks up the seasonal factor for a month offset."""
    return f"nvl(seasons[pmod({month_offset}, 12)], 1)"
