"""Revenue reports.

Order lines carry denormalized customer and product attributes, which may differ from the
dimensions. Each report documents which source it uses. Rankings put null totals first and break ties
by the grouping key, which also lets the sort spread rows with equal totals across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import unpivot_sql
from tallyhouse.operators.combining import join_lookup
from tallyhouse.sources.scratch import materialize

CUSTOMER_ATTRIBUTES = ("customer_name", "segment", "region", "city", "state", "country")
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")

# 2^15 buckets give a standard error of 0.6% in a sketch of 32 KB.
_HLL_LG_CONFIG_K = 15


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def products_per_category(products: DataFrame) -> DataFrame:
    """Count products per category, sorted by count descending."""
    counts = products.groupBy("category").agg(F.count("*").alias("total_products"))
    return counts.orderBy(F.desc("total_products"), "category")


def aggregate_revenue_by(sales: DataFrame, column: str) -> DataFrame:
    """Aggregate revenue by an order line column, sorted by revenue descending."""
    return _aggregate_revenue(sales, column).orderBy(
        F.desc_nulls_first("total_sales"), column
    )


def sales_by_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue by the customer dimension's segment, excluding lines with no matching customer."""
    per_customer = sales.groupBy("customer_id").agg(F.sum("sales").alias("sales"))
    return aggregate_revenue_by(
        per_customer.join(customers.select("customer_id", "segment"), "customer_id"),
        "segment",
    )


def sales_by_year_category(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue by order year and the product dimension's category, excluding unmatched dates and products."""
    years = F.broadcast(calendar.selectExpr("full_date AS order_date", "year_num"))
    per_product = (
        sales.join(years, "order_date")
        .groupBy("product_id", "year_num")
        .agg(F.sum("sales").alias("sales"))
    )
    enriched = per_product.join(products.select("product_id", "category"), "product_id")
    totals = _aggregate_revenue(enriched, "year_num", "category")
    return totals.orderBy("year_num", F.desc_nulls_first("total_sales"), "category")


def sales_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join order lines to the product dimension's name and category, sorted by sales descending."""
    lines = sales.select("row_id", "order_id", "product_id", "quantity", "sales")
    enriched = join_lookup(
        lines, products.select("product_id", "product_name", "category"), ["product_id"]
    )
    ranked = enriched.orderBy(F.desc_nulls_first("sales"), "row_id")
    return ranked.select("order_id", "product_name", "category", "quantity", "sales")


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Return the line count and approximate distinct customers and orders per order year and order line category."""
    # Hash the values first, because the HLL sketch skips empty strings.
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({column}), {_HLL_LG_CONFIG_K})) AS {alias}"
        )
        for column, alias in (
            ("customer_id", "approx_customers"),
            ("order_id", "approx_orders"),
        )
    )
    grouped = sales.where("order_date IS NOT NULL").groupBy(
        F.year("order_date").alias("year"), "category"
    )
    return grouped.agg(F.expr("count(*) AS line_count"), *estimates)


def compute_sales_attribute_drift(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the line count, id count and revenue for which each denormalized attribute differs from its dimension."""
    customer_drift = _compute_attribute_drift(
        sales, customers, "customer_id", CUSTOMER_ATTRIBUTES
    )
    return customer_drift.unionByName(
        _compute_attribute_drift(sales, products, "product_id", PRODUCT_ATTRIBUTES)
    )


def _aggregate_revenue(sales: DataFrame, *group_columns: str) -> DataFrame:
    return sales.groupBy(*group_columns).agg(
        F.expr("CAST(sum(sales) AS decimal(22,2)) AS total_sales")
    )


def _compute_attribute_drift(
    sales: DataFrame, dimension: DataFrame, join_key: str, attributes: Sequence[str]
) -> DataFrame:
    lookup = dimension.selectExpr(
        join_key, *(f"{name} AS listed_{name}" for name in attributes)
    )
    variants = sales.groupBy(join_key, *attributes).agg(
        F.expr("count(*) AS lines"), F.expr("sum(sales) AS sales")
    )
    joined = join_lookup(
        materialize(variants, "attribute-variants"), lookup, [join_key]
    )
    mismatch_conditions = {
        name: f"{name} IS DISTINCT FROM listed_{name}" for name in attributes
    }
    per_id = joined.groupBy(join_key).agg(
        F.expr("sum(lines) AS lines"),
        *(
            F.expr(f"sum(IF({condition}, lines, 0)) AS lines_{name}")
            for name, condition in mismatch_conditions.items()
        ),
        *(
            F.expr(f"sum(IF({condition}, sales, NULL)) AS sales_{name}")
            for name, condition in mismatch_conditions.items()
        ),
    )
    metric_exprs = (
        f"""'{name}' AS attribute,
            nvl(sum(lines), 0) AS compared_lines,
            nvl(sum(lines_{name}), 0) AS differing_lines,
            count_if(lines_{name} > 0) AS affected_ids,
            CAST(nvl(sum(sales_{name}), 0) AS decimal(22,2)) AS differing_sales"""
        for name in attributes
    )
    return per_id.selectExpr(unpivot_sql(metric_exprs))
