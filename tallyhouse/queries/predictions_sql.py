"""DuckDB reference SQL for the model-independent columns of the queries in `predictions`."""

from tallyhouse.queries.star_sql import STOCKOUT_CONDITION, statement

FORECAST_OUTCOMES = statement(
    """SELECT id AS product_id, month_start,
              coalesce(sum(actual_qty_sold) FILTER (date_trunc('month', order_date) = month_start), 0)::BIGINT
                  AS actual_units,
              coalesce(sum(actual_qty_sold) FILTER (order_date BETWEEN '2017-10-01' AND '2018-09-30'), 0)::BIGINT
                  AS prior_year_units
       FROM wanted LEFT JOIN fact_sales ON trim(product_id, ' ') = id GROUP BY ALL""",
    wanted="""SELECT DISTINCT trim(product_id, ' ') AS id, make_date(2018, unnest([10, 11, 12]), 1) AS month_start
              FROM dim_product""",
)

STOCKOUT_OUTCOMES = statement(
    f"""SELECT product_id, quantity_on_hand,
               product_id IN (SELECT product_id FROM fact_inventory_snapshot WHERE date_key > 20181130 AND {STOCKOUT_CONDITION})
                   AS stocked_out
        FROM fact_inventory_snapshot WHERE date_key = 20181130 AND quantity_on_hand > 0"""
)
