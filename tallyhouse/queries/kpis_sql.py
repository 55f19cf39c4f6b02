"""DuckDB reference SQL for the queries in `kpis`."""

from functools import partial

from tallyhouse.queries.inventory_sql import ZERO_STOCK_ROWS
from tallyhouse.queries.star_sql import STOCKOUT_CONDITION, ratio_expr, statement

_build_kpi_sql = partial(
    statement,
    yearly=f"""SELECT product_id, date_key // 10000 AS year, count(*) AS days, count(*) FILTER ({STOCKOUT_CONDITION}) AS days_out,
                      sum(quantity_on_hand) AS unit_days, arg_max(quantity_on_hand, date_key) AS closing,
                      arg_max(cumulative_sold_qty, date_key) AS sold_to_date
               FROM fact_inventory_snapshot GROUP BY ALL""",
    categorised="SELECT category, yearly.* FROM yearly JOIN dim_product USING (product_id)",
    shipments="""SELECT trim(product_id, ' ') AS product_id, year(actual_ship_date)::INT AS year,
                        sum(actual_qty_sold) AS shipped FROM fact_sales GROUP BY ALL""",
)

_AVG_STOCKOUT_DAYS_EXPR = (
    f"{ratio_expr('sum(days_out)', 'count(*)')} AS avg_stockout_days"
)


def _build_turnover_sql(units_sold_expr: str) -> str:
    return statement(
        f"""SELECT product_id, {ratio_expr(f"{units_sold_expr} * count(*)", "sum(quantity_on_hand)")} AS turnover_ratio
            FROM fact_inventory_snapshot GROUP BY ALL ORDER BY 2 DESC NULLS FIRST"""
    )


INVENTORY_ON_HAND = statement(
    """SELECT product_id, (units_in - units_out)::BIGINT AS inventory_on_hand
       FROM dim_product LEFT JOIN pairs USING (product_id) ORDER BY 2 DESC NULLS FIRST""",
    pairs="""SELECT product_id, sum(received_quantity) AS units_in, sum(actual_qty_sold) AS units_out
             FROM fact_receipt JOIN fact_sales USING (product_id) GROUP BY ALL""",
)

INVENTORY_ON_HAND_NET = statement(
    """SELECT id AS product_id,
              ((SELECT coalesce(sum(received_quantity), 0) FROM fact_receipt r WHERE trim(r.product_id, ' ') = id)
               - (SELECT coalesce(sum(actual_qty_sold), 0) FROM fact_sales s WHERE trim(s.product_id, ' ') = id)
              )::BIGINT AS inventory_on_hand
       FROM (SELECT DISTINCT trim(product_id, ' ') AS id FROM dim_product) ORDER BY 2 DESC"""
)

YEAR_END_INVENTORY = _build_kpi_sql(
    "SELECT year, category, sum(closing)::BIGINT AS total_inventory FROM categorised GROUP BY ALL ORDER BY ALL"
)

AVG_STOCKOUT_DAYS = _build_kpi_sql(
    f"""SELECT {ratio_expr("coalesce(sum(days_out), 0)", "count(DISTINCT product_id)")} AS avg_stockout_days
        FROM dim_product LEFT JOIN yearly USING (product_id)"""
)

STOCKOUT_BY_YEAR = _build_kpi_sql(
    f"SELECT year AS stockout_year, {_AVG_STOCKOUT_DAYS_EXPR} FROM categorised GROUP BY ALL ORDER BY ALL"
)
STOCKOUT_BY_CATEGORY_YEAR = _build_kpi_sql(
    f"SELECT category, year, {_AVG_STOCKOUT_DAYS_EXPR} FROM categorised GROUP BY ALL ORDER BY ALL"
)

LONG_STOCKOUT_PRODUCTS = _build_kpi_sql(
    """FROM categorised SELECT category, year, count(*) AS products_with_stockout_above_15_days
       WHERE days_out > 15 GROUP BY ALL ORDER BY ALL"""
)

OVERSTOCK_DAYS_OF_INVENTORY = _build_kpi_sql(
    f"""SELECT listed.product_id, product_name, quantity_on_hand,
               {ratio_expr("coalesce(shipped, 0)", "365")} AS avg_daily_sales,
               {ratio_expr("quantity_on_hand * 365", "shipped")} AS days_of_inventory
        FROM dim_product listed
        JOIN fact_inventory_snapshot held ON held.product_id = trim(listed.product_id, ' ') AND date_key = 20151231
        LEFT JOIN shipments ON shipments.product_id = held.product_id AND year = 2015
        ORDER BY 5 DESC NULLS LAST"""
)

INVENTORY_TURNOVER = _build_turnover_sql("sum(cumulative_sold_qty)")
INVENTORY_TURNOVER_UNITS = _build_turnover_sql("arg_max(cumulative_sold_qty, date_key)")

PRODUCT_YEAR_SCORECARD = _build_kpi_sql(
    f"""SELECT product_id, year, closing AS closing_on_hand,
               sold_to_date - lag(sold_to_date, 1, 0) OVER (PARTITION BY product_id ORDER BY year) AS units_sold,
               days_out AS stockout_days, {ratio_expr("units_sold * days", "unit_days")} AS turnover_ratio,
               {ratio_expr("closing * 365", "shipped")} AS days_of_inventory
        FROM yearly LEFT JOIN shipments USING (product_id, year)"""
)

APPROX_STOCK_PERCENTILES = statement(
    """SELECT category, year, len(levels) AS product_days, levels[(product_days + 9) // 10] AS p10,
              levels[(product_days + 1) // 2] AS p50, levels[(9 * product_days + 9) // 10] AS p90
       FROM (SELECT category, date_key // 10000 AS year, list_sort(list(quantity_on_hand)) AS levels
             FROM fact_inventory_snapshot JOIN dim_product USING (product_id) GROUP BY ALL)"""
)

PUBLISH_INVENTORY_KPIS = " UNION ALL ".join(
    f"""SELECT '{name}' AS kpi, count(*) AS row_count, count(*) FILTER ({value_column} IS NULL) AS null_values,
               sum({value_column})::DECIMAL(38,2) AS value_total FROM ({query})"""
    for name, query, value_column in (
        ("inventory_on_hand", INVENTORY_ON_HAND, "inventory_on_hand"),
        ("year_end_inventory", YEAR_END_INVENTORY, "total_inventory"),
        ("zero_stock_rows", ZERO_STOCK_ROWS, "quantity_on_hand"),
        ("avg_stockout_days", AVG_STOCKOUT_DAYS, "avg_stockout_days"),
        ("stockout_by_year", STOCKOUT_BY_YEAR, "avg_stockout_days"),
        ("stockout_by_category_year", STOCKOUT_BY_CATEGORY_YEAR, "avg_stockout_days"),
        (
            "long_stockout_products",
            LONG_STOCKOUT_PRODUCTS,
            "products_with_stockout_above_15_days",
        ),
        (
            "overstock_days_of_inventory",
            OVERSTOCK_DAYS_OF_INVENTORY,
            "days_of_inventory",
        ),
        ("inventory_turnover", INVENTORY_TURNOVER, "turnover_ratio"),
    )
)

VALUE_INVENTORY_FIFO = statement(
    f"""SELECT snapshot_date, product_id, quantity_on_hand,
               coalesce(sum(units * unit_cost::DECIMAL(38,2)), 0)::DECIMAL(38,2) AS stock_value,
               (quantity_on_hand - coalesce(sum(units) FILTER (unit_cost IS NOT NULL), 0))::BIGINT AS uncosted_units,
               min(receipt_date) AS oldest_receipt_date,
               {ratio_expr("sum(units * (snapshot_date - receipt_date))", "sum(units)")} AS avg_age_days
        FROM closing LEFT JOIN (FROM drawn WHERE units > 0) USING (snapshot_date, product_id)
        GROUP BY snapshot_date, product_id, quantity_on_hand""",
    closing="""FROM fact_inventory_snapshot WHERE quantity_on_hand > 0 AND snapshot_date IN (
                   SELECT max(snapshot_date) FROM fact_inventory_snapshot GROUP BY year(snapshot_date))""",
    drawn="""SELECT snapshot_date, c.product_id, receipt_date, unit_cost,
                    least(received_quantity, quantity_on_hand + received_quantity - sum(received_quantity) OVER (
                        PARTITION BY snapshot_date, c.product_id ORDER BY receipt_date DESC, receipt_id DESC
                    ))::BIGINT AS units
             FROM closing c JOIN fact_receipt r ON trim(r.product_id, ' ') = c.product_id AND received_quantity > 0
                                               AND receipt_date BETWEEN '2014-01-01' AND snapshot_date
             LEFT JOIN fact_purchase USING (purchase_order_id)""",
)
