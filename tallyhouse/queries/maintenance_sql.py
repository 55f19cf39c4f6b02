"""DuckDB reference SQL for the queries in `maintenance`."""

from tallyhouse.queries.star_sql import (
    STOCKOUT_CONDITION,
    build_snapshot_sql,
    statement,
)

_CHANGED_CONDITION = """(was.cumulative_received_qty, was.cumulative_sold_qty)
              IS DISTINCT FROM (now.cumulative_received_qty, now.cumulative_sold_qty)"""

APPEND_SALES_LINES = statement("FROM appended_sales")
MERGE_SALES_UPDATES = statement("FROM merged_sales")

RELOAD_INVENTORY_SNAPSHOT = statement(
    f"""SELECT product_id, count(*) FILTER ({_CHANGED_CONDITION}) AS changed_days,
               arg_max(was.quantity_on_hand, snapshot_date) AS old_on_hand,
               arg_max(now.quantity_on_hand, snapshot_date) AS new_on_hand
        FROM untrimmed was FULL JOIN fact_inventory_snapshot now USING (snapshot_date, product_id)
        GROUP BY ALL HAVING changed_days > 0""",
    untrimmed=build_snapshot_sql(product_id="product_id"),
)

EXTEND_INVENTORY_SNAPSHOT = statement(
    "FROM rolled_forward WHERE year(snapshot_date) > 2018",
    rolled_forward=build_snapshot_sql(last_day="2019-01-17"),
)

RESTATE_INVENTORY_SNAPSHOT = statement(
    f"""SELECT now.*, was.quantity_on_hand AS previous_on_hand
        FROM rebuilt now LEFT JOIN fact_inventory_snapshot was USING (snapshot_date, product_id) WHERE {_CHANGED_CONDITION}""",
    rebuilt=build_snapshot_sql(sales="merged_sales"),
)

ADMIT_SALES_DELIVERIES = statement(
    """SELECT delivery_no, staged_rows, staged_rows - copies AS rejected_rows,
              copies - cleaned AS repeated_rows, cleaned - taken AS orphan_lines,
              fresh AS inserted_lines, taken - fresh AS replaced_lines, gained::DECIMAL(22,2) AS sales_change
       FROM per_delivery""",
    admitted="""FROM fact_sales_update SEMI JOIN dim_customer USING (customer_id)
                SEMI JOIN dim_product USING (product_id)""",
    steps="""SELECT delivery_no, lag(row_id) OVER earlier IS NULL AS is_new,
                    coalesce(sales, 0) - coalesce(lag(sales) OVER earlier, 0) AS gain
             FROM (FROM fact_sales UNION ALL BY NAME FROM admitted)
             WINDOW earlier AS (PARTITION BY row_id ORDER BY delivery_no NULLS FIRST)""",
    per_delivery="""SELECT *, (SELECT count(*) FROM fact_sales_update WHERE delivery_no = d.delivery_no) AS cleaned,
                           (SELECT count(*) FROM valid_fact_sales_update v SEMI JOIN fact_sales_update
                            USING (row_id, delivery_no) WHERE v.delivery_no = d.delivery_no) AS copies
                    FROM (SELECT delivery_no, count(*) AS staged_rows FROM raw_fact_sales_update GROUP BY ALL) d,
                    LATERAL (SELECT count(*) AS taken, count(*) FILTER (is_new) AS fresh,
                                    coalesce(sum(gain), 0) AS gained
                             FROM steps WHERE delivery_no = d.delivery_no)""",
)

REFRESH_WAREHOUSE = statement(
    f"""SELECT date_trunc('month', full_date)::DATE AS month_start, coalesce(sum(lines), 0)::BIGINT AS order_lines,
               coalesce(sum(sales), 0)::DECIMAL(22,2) AS total_sales, coalesce(sum(merged), 0)::BIGINT AS merged_lines,
               coalesce(sum(shipped), 0)::BIGINT AS shipped_lines, coalesce(sum(products), 0)::BIGINT AS snapshot_rows,
               coalesce(sum(stockouts), 0)::BIGINT AS stockout_days,
               coalesce(arg_max(units, full_date), 0)::BIGINT AS closing_units
        FROM dim_date
        LEFT JOIN (SELECT order_date AS full_date, count(*) AS lines, sum(sales) AS sales, count(delivery_no) AS merged
                   FROM merged_sales GROUP BY ALL) USING (full_date)
        LEFT JOIN (SELECT actual_ship_date AS full_date, count(*) AS shipped FROM merged_sales GROUP BY ALL)
                  USING (full_date)
        LEFT JOIN (SELECT snapshot_date AS full_date, count(*) AS products, count(*) FILTER ({STOCKOUT_CONDITION}) AS stockouts,
                          sum(quantity_on_hand) AS units FROM rebuilt GROUP BY ALL) USING (full_date)
        GROUP BY ALL""",
    rebuilt=build_snapshot_sql(sales="merged_sales", last_day="2019-01-17"),
)
