"""Sales totals for every combination of dashboard filters.

Distinct order counts are not additive across cells, so Spark's built-in cube would shuffle every
order once for each of the 16 grouping sets. They are additive along any dimension that is constant
within an order, however, and most orders vary only by category, if at all. Each order is therefore
expanded only over its varying dimensions; the rest are rolled up later from the small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A set of dimensions is encoded as a bitmask.
_DIMENSION_BITS = {"year": 1, "region": 2, "segment": 4, "category": 8}
_ALL_DIMENSIONS_MASK = sum(_DIMENSION_BITS.values())
_SUBSETS = [
    [subset for subset in range(_ALL_DIMENSIONS_MASK + 1) if subset & mask == subset]
    for mask in range(_ALL_DIMENSIONS_MASK + 1)
]


def build_sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate lines, distinct orders, units and revenue for every subset of year, region, segment and category.

    `grouped_by` names the grouping set, which distinguishes a null value from a rolled-up dimension.
    """
    order_lines = sales.selectExpr(
        "order_id",
        "year(order_date) AS year",
        "region",
        "segment",
        "category",
        "1 AS line_count",
        "actual_qty_sold AS units_sold",
        "sales AS total_sales",
    )
    additive_measures = ("line_count", "units_sold", "total_sales")

    # Pre-aggregate so the window sees at most one row per order and cell, regardless of line count.
    order_cells = _sum_measures(order_lines, ["order_id"], additive_measures)
    diff_mask_expr = " + ".join(
        f"IF({name} <=> first({name}) OVER (PARTITION BY order_id), 0, {bit})"
        for name, bit in _DIMENSION_BITS.items()
    )
    with_masks = order_cells.selectExpr("*", f"{diff_mask_expr} AS differs").selectExpr(
        "*",
        "bit_or(differs) OVER (PARTITION BY order_id) AS varying",
        "0 AS summed_over",
    )
    per_order = _sum_measures(
        _expand_grouping_sets(with_masks, "varying"),
        ["order_id", "varying", "summed_over"],
        additive_measures,
    )

    measures = ("line_count", "order_count", "units_sold", "total_sales")
    per_cell = _sum_measures(
        per_order.withColumn("order_count", F.lit(1)),
        ["varying", "summed_over"],
        measures,
    )
    cube = _sum_measures(
        _expand_grouping_sets(per_cell, f"{_ALL_DIMENSIONS_MASK} - varying"),
        ["summed_over"],
        measures,
    )
    dimension_names = ", ".join(
        f"IF(summed_over & {bit} = 0, '{name}', NULL)"
        for name, bit in _DIMENSION_BITS.items()
    )
    return cube.selectExpr(
        f"IF(summed_over = {_ALL_DIMENSIONS_MASK}, 'total', concat_ws(',', {dimension_names})) AS grouped_by",
        *_DIMENSION_BITS,
        *measures[:-1],
        "CAST(total_sales AS decimal(22,2)) AS total_sales",
    )


def _sum_measures(
    df: DataFrame, extra_group_cols: list[str], measures: tuple[str, ...]
) -> DataFrame:
    return df.groupBy(*extra_group_cols, *_DIMENSION_BITS).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )


def _expand_grouping_sets(df: DataFrame, mask_expr: str) -> DataFrame:
    """Emit each row once per subset of the dimensions in `mask_expr`, nulling that subset and adding it to `summed_over`."""
    subset_arrays = ", ".join(
        f"array({', '.join(map(str, subsets))})" for subsets in _SUBSETS
    )
    exploded = df.selectExpr(
        "*", f"explode(array({subset_arrays})[{mask_expr}]) AS subset"
    )
    masked_dimensions = {
        name: F.expr(f"IF(subset & {bit} = 0, {name}, NULL)")
        for name, bit in _DIMENSION_BITS.items()
    }
    return exploded.withColumns(
        {**masked_dimensions, "summed_over": F.expr("summed_over + subset")}
    )
