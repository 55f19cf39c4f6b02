"""DuckDB SQL equivalents of the queries in `inventory`."""

from tallyhouse.queries.star_sql import (
    STOCKOUT_CONDITION,
    build_snapshot_sql,
    statement,
)

_SNAPSHOT_TABLE = "fact_inventory_snapshot"
_ACTIVE_CONDITION = (
    "[cumulative_received_qty, cumulative_sold_qty, quantity_on_hand] != [0, 0, 0]"
)

INVENTORY_SNAPSHOT = statement(f"FROM {_SNAPSHOT_TABLE}")
INVENTORY_SNAPSHOT_UNTRIMMED = statement(
    "FROM untrimmed", untrimmed=build_snapshot_sql(product_id="product_id")
)
SNAPSHOT_HEAD = statement(f"FROM {_SNAPSHOT_TABLE} ORDER BY ALL LIMIT 20")
PRODUCT_TIMELINE = statement(
    f"FROM {_SNAPSHOT_TABLE} WHERE product_id = 'KIT-MU-00000001' ORDER BY ALL LIMIT 50"
)
NEGATIVE_INVENTORY = statement(
    f"FROM {_SNAPSHOT_TABLE} WHERE quantity_on_hand < 0 ORDER BY ALL"
)
ZERO_STOCK_ROWS = statement(f"FROM {_SNAPSHOT_TABLE} WHERE quantity_on_hand = 0")
ACTIVE_SNAPSHOT_COUNT = statement(
    f"SELECT count(*) FILTER ({_ACTIVE_CONDITION}) AS row_count FROM {_SNAPSHOT_TABLE}"
)
ACTIVE_SNAPSHOT_ROWS = statement(
    f"FROM {_SNAPSHOT_TABLE} WHERE {_ACTIVE_CONDITION} ORDER BY ALL LIMIT 50"
)
LATEST_INVENTORY = statement(
    f"FROM {_SNAPSHOT_TABLE} QUALIFY date_key = max(date_key) OVER () ORDER BY quantity_on_hand"
)

INVENTORY_BY_DAY = statement(
    f"""FROM {_SNAPSHOT_TABLE} SELECT snapshot_date, sum(quantity_on_hand)::BIGINT AS total_inventory_units
        GROUP BY ALL ORDER BY ALL"""
)

STOCKOUT_SPELLS = statement(
    f"""SELECT product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
               count(*)::INT AS stockout_days, min(quantity_on_hand) AS lowest_on_hand, bool_or(last_day) AS ongoing
        FROM numbered WHERE {STOCKOUT_CONDITION} GROUP BY product_id, other_days""",
    numbered=f"""SELECT *, date_key = max(date_key) OVER () AS last_day,
                        count(*) FILTER (NOT ({STOCKOUT_CONDITION}))
                            OVER (PARTITION BY product_id ORDER BY date_key) AS other_days
                 FROM {_SNAPSHOT_TABLE}""",
)

MONTHLY_STOCK_ROLLFORWARD = statement(
    """SELECT category, month_start, lag(received - sold, 1, 0) OVER months AS opening_units,
              received - lag(received, 1, 0) OVER months AS received_units,
              sold - lag(sold, 1, 0) OVER months AS sold_units, received - sold AS closing_units
       FROM month_ends WINDOW months AS (PARTITION BY category ORDER BY month_start)""",
    month_ends=f"""SELECT category, date_trunc('month', snapshot_date)::DATE AS month_start,
                          sum(cumulative_received_qty)::BIGINT AS received, sum(cumulative_sold_qty)::BIGINT AS sold
                   FROM {_SNAPSHOT_TABLE} JOIN dim_product USING (product_id)
                   WHERE snapshot_date IN (last_day(snapshot_date), (SELECT max(snapshot_date) FROM {_SNAPSHOT_TABLE}))
                   GROUP BY ALL""",
)
