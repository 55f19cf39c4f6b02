"""DuckDB reference SQL for the queries in `sales`."""

from itertools import combinations

from tallyhouse.model import SALES
from tallyhouse.queries.star_sql import date_keys, statement

_REVENUE_EXPR = "sum(sales)::DECIMAL(22,2) AS total_sales"


def _build_revenue_ranking_sql(column: str, from_clause: str = "fact_sales") -> str:
    return statement(
        f"FROM {from_clause} SELECT {column}, {_REVENUE_EXPR} GROUP BY ALL ORDER BY 2 DESC NULLS FIRST"
    )


CUSTOMER_COUNTRIES = statement("FROM dim_customer SELECT DISTINCT country")
CUSTOMER_SEGMENTS = statement("FROM dim_customer SELECT DISTINCT segment")
PRODUCTS_PER_CATEGORY = statement(
    "FROM dim_product SELECT category, count(*) AS total_products GROUP BY ALL ORDER BY 2 DESC"
)

SALES_BY_CUSTOMER = _build_revenue_ranking_sql("customer_name")
SALES_BY_REGION = _build_revenue_ranking_sql("region")
SALES_BY_CATEGORY = _build_revenue_ranking_sql("category")
SALES_BY_SEGMENT = _build_revenue_ranking_sql(
    "buyer.segment", "fact_sales JOIN dim_customer buyer USING (customer_id)"
)

SALES_BY_YEAR_CATEGORY = statement(
    f"""SELECT year(order_date)::INT AS year_num, listed.category, {_REVENUE_EXPR}
        FROM fact_sales JOIN dim_product listed USING (product_id) WHERE order_date IN (SELECT full_date FROM dim_date)
        GROUP BY ALL ORDER BY 1, 3 DESC NULLS FIRST"""
)

SALES_LINES = statement(
    """FROM fact_sales JOIN dim_product listed USING (product_id)
       SELECT order_id, listed.product_name, listed.category, quantity, sales ORDER BY 5 DESC NULLS FIRST"""
)

ORDER_LOOKUP = statement(
    f"SELECT *, {date_keys(SALES)} FROM fact_sales WHERE order_id = 'SO-000000042'"
)

SALES_CUBE = statement(
    " UNION ALL BY NAME ".join(
        f"""SELECT '{",".join(grouping_set) or "total"}' AS grouped_by, {"".join(f"{name}, " for name in grouping_set)}
                   count(*) AS line_count, count(DISTINCT order_id) AS order_count,
                   sum(actual_qty_sold)::BIGINT AS units_sold, {_REVENUE_EXPR}
            FROM dated GROUP BY {", ".join(grouping_set) or "()"} HAVING line_count > 0"""
        for size in (4, 3, 2, 1, 0)
        for grouping_set in combinations(
            ("year", "region", "segment", "category"), size
        )
    ),
    dated="SELECT *, year(order_date)::INT AS year FROM fact_sales",
)

PURCHASE_RECEIPT_RECONCILIATION = statement(
    """SELECT purchase_order_id, ordered.product_id, supplier_id, status, order_quantity,
              count(receipt_id) AS receipt_count, coalesce(sum(came.received_quantity), 0)::BIGINT AS received_quantity,
              order_quantity - coalesce(sum(came.received_quantity), 0)::BIGINT AS outstanding_quantity,
              max(receipt_date) AS last_receipt_date, max(receipt_date - expected_delivery_date)::INT AS days_late
       FROM fact_purchase ordered LEFT JOIN fact_receipt came USING (purchase_order_id) GROUP BY 1, 2, 3, 4, 5"""
)

PUBLISH_SALES_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, sum({revenue_expr})::DECIMAL(22,2) AS total_sales FROM ({query})"
    for name, query, revenue_expr in (
        ("customer_countries", CUSTOMER_COUNTRIES, "NULL"),
        ("customer_segments", CUSTOMER_SEGMENTS, "NULL"),
        ("products_per_category", PRODUCTS_PER_CATEGORY, "NULL"),
        ("sales_by_customer", SALES_BY_CUSTOMER, "total_sales"),
        ("sales_by_segment", SALES_BY_SEGMENT, "total_sales"),
        ("sales_by_region", SALES_BY_REGION, "total_sales"),
        ("sales_by_category", SALES_BY_CATEGORY, "total_sales"),
        ("sales_by_year_category", SALES_BY_YEAR_CATEGORY, "total_sales"),
        ("sales_lines", SALES_LINES, "sales"),
    )
)

SUPPLIER_SCORECARD = statement(
    """SELECT supplier_id, year(order_date)::INT AS year, s.supplier_name, lead_time_days, count(*) AS order_count,
              sum(total_cost)::DECIMAL(24,2) AS total_cost, count(completed_on) AS completed_orders,
              count(*) FILTER (completed_on <= expected_delivery_date) AS on_time_orders,
              median(completed_on - order_date)::DECIMAL(18,1) AS median_lead_days
       FROM counted LEFT JOIN dim_supplier s USING (supplier_id) GROUP BY ALL""",
    received="""SELECT *, sum(received_quantity) OVER (PARTITION BY purchase_order_id ORDER BY receipt_date) AS so_far
                FROM fact_receipt WHERE receipt_date IS NOT NULL""",
    counted="""SELECT *, (SELECT min(receipt_date) FROM received
                          WHERE purchase_order_id = p.purchase_order_id AND so_far >= order_quantity) AS completed_on
               FROM fact_purchase p
               WHERE order_date IS NOT NULL AND order_quantity > 0 AND status IS DISTINCT FROM 'Cancelled'""",
)

PLAN_REPLENISHMENT = statement(
    """SELECT latest.product_id, supplier_id, quantity_on_hand, coalesce(units, 0)::BIGINT AS on_order,
              reorder_point_qty, target_stock_qty,
              (quantity_on_hand + on_order <= reorder_point_qty)::INT
              * (target_stock_qty - least(target_stock_qty, quantity_on_hand + on_order)) AS proposed_quantity,
              (proposed_quantity * standard_unit_cost::DECIMAL(38,2))::DECIMAL(38,2) AS proposed_cost
       FROM latest LEFT JOIN awaited USING (product_id)
       JOIN dim_product p ON trim(p.product_id, ' ') = latest.product_id
       QUALIFY p.product_id = min(p.product_id) OVER (PARTITION BY latest.product_id)""",
    today="SELECT max(snapshot_date) FROM fact_inventory_snapshot",
    latest="FROM fact_inventory_snapshot WHERE snapshot_date = (FROM today)",
    awaited="""SELECT trim(product_id, ' ') AS product_id,
                      sum(greatest(0, coalesce(order_quantity, 0) - (
                          SELECT coalesce(sum(received_quantity), 0) FROM fact_receipt
                          WHERE purchase_order_id = p.purchase_order_id AND receipt_date <= (FROM today)))) AS units
               FROM fact_purchase p
               WHERE order_date <= (FROM today) AND (status IN ('Closed', 'Cancelled')) IS NOT TRUE GROUP BY 1""",
)
