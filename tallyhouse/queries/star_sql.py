"""DuckDB SQL definitions of the star schema over the staging tables.

The `*_sql` modules are reference implementations of the queries. They favor simplicity over
scalability, using one row per product and day. The tests compare the Spark results against them.
"""

from __future__ import annotations

import re

from tallyhouse.model import LOADED_TABLES, SALES_UPDATES, Table

STOCKOUT_CONDITION = "quantity_on_hand <= 0 AND greatest(cumulative_received_qty, cumulative_sold_qty) > 0"


def amount(raw_expr: str, sql_type: str) -> str:
    cleaned = f"trim(regexp_replace({raw_expr}, '[$,]', '', 'g'), ' ')"
    return rf"if(regexp_full_match({cleaned}, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast({cleaned} AS {sql_type}), NULL)"


def day(raw_expr: str, day_first: bool) -> str:
    pattern, date_format = (
        (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")
        if day_first
        else (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")
    )
    trimmed = f"trim({raw_expr}, ' ')"
    format_check = (
        f"regexp_full_match({trimmed}, '{pattern}') AND NOT contains({trimmed}, '0000')"
    )
    return f"if({format_check}, try_strptime({trimmed}, '{date_format}')::DATE, NULL)"


def typed(table: Table, column: str, raw_expr: str | None = None) -> str:
    """Build an expression that converts a staging column to its declared type."""
    if column not in table.converted:
        return column
    sql_type = table.columns[column]
    return (
        day(raw_expr or column, column in table.day_first)
        if sql_type == "date"
        else amount(raw_expr or column, sql_type)
    )


def ratio_expr(numerator: str, denominator: str) -> str:
    """Build an exact division expression, rounded half away from zero to two decimal places."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif({denominator}, 0)::HUGEINT"
    thousandths = f"1000 * abs({numerator}) // abs({denominator})"
    return f"(sign({numerator}) * sign({denominator}) * (({thousandths} + 5) // 10) * 0.01)::DECIMAL(18,2)"


def date_keys(table: Table) -> str:
    """Build the SELECT list for a fact table's date keys."""
    return ", ".join(
        f"(SELECT date_key FROM dim_date WHERE full_date = {date_column}) AS {key_column}"
        for key_column, date_column in table.date_keys.items()
    )


def build_snapshot_sql(
    product_id: str = "trim(product_id, ' ')",
    last_day: str = "2018-12-31",
    sales: str = "fact_sales",
) -> str:
    """Build the daily inventory snapshot query for a product ID expression, calendar end date and sales table."""
    return f"""
    WITH moves AS (
        SELECT {product_id} AS product_id, receipt_date AS snapshot_date, received_quantity AS received
        FROM fact_receipt
        UNION ALL BY NAME
        SELECT {product_id} AS product_id, order_date AS snapshot_date, actual_qty_sold AS sold FROM {sales}
    ), horizon AS (
        SELECT generate_series(greatest(min(snapshot_date), DATE '2014-01-01'),
                               least(max(snapshot_date), DATE '{last_day}'), INTERVAL 1 DAY)::DATE[] AS days
        FROM moves HAVING count(snapshot_date) > 0
    ), flows AS (
        SELECT snapshot_date, product_id, coalesce(sum(received), 0) AS received, coalesce(sum(sold), 0) AS sold
        FROM (SELECT DISTINCT {product_id} AS product_id, unnest((FROM horizon)) AS snapshot_date FROM dim_product)
        LEFT JOIN moves USING (product_id, snapshot_date) GROUP BY ALL
    )
    SELECT snapshot_date, strftime(snapshot_date, '%Y%m%d')::INT AS date_key, product_id,
           (sum(received) OVER to_date)::BIGINT AS cumulative_received_qty,
           (sum(sold) OVER to_date)::BIGINT AS cumulative_sold_qty,
           cumulative_received_qty - cumulative_sold_qty AS quantity_on_hand
    FROM flows WINDOW to_date AS (PARTITION BY product_id ORDER BY snapshot_date)"""


def _build_valid_rows_sql(table: Table) -> str:
    columns = ", ".join(
        f"{typed(table, name, f'staged.{name}')} AS {name}" for name in table.columns
    )
    not_null_checks = [f"staged.{name} IS NOT NULL" for name in table.never_null]
    parse_checks = [
        f"(staged.{name} IS NULL) = ({typed(table, name, f'staged.{name}')} IS NULL)"
        for name in table.converted
    ]
    return f"SELECT {columns} FROM {table.staging_name} staged WHERE {' AND '.join(not_null_checks + parse_checks)}"


def _build_accepted_rows_sql(table: Table) -> str:
    key_columns = ", ".join(table.key)
    return f"FROM (SELECT DISTINCT * FROM valid_{table.name}) QUALIFY count(*) OVER (PARTITION BY {key_columns}) = 1"


_SALES_VERSIONS_SQL = "(FROM fact_sales UNION ALL BY NAME FROM fact_sales_update)"

# Listed in dependency order: each CTE may reference earlier ones.
_CTE_DEFINITIONS = {
    **{
        f"valid_{table.name}": _build_valid_rows_sql(table)
        for table in (*LOADED_TABLES, SALES_UPDATES)
    },
    **{
        table.name: _build_accepted_rows_sql(table)
        for table in (*LOADED_TABLES, SALES_UPDATES)
    },
    "appended_sales": f"SELECT DISTINCT ON (row_id) * FROM {_SALES_VERSIONS_SQL} ORDER BY delivery_no NULLS FIRST",
    "merged_sales": f"SELECT DISTINCT ON (row_id) * FROM {_SALES_VERSIONS_SQL} ORDER BY delivery_no DESC NULLS LAST",
    "dim_date": """
    SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year_num,
           quarter(full_date)::INT AS quarter_num, month(full_date)::INT AS month_num,
           monthname(full_date) AS month_name, day(full_date)::INT AS day_num, dayname(full_date) AS day_name,
           week(full_date)::INT AS week_of_year, isodow(full_date) > 5 AS is_weekend
    FROM (SELECT unnest(range(DATE '2014-01-01', DATE '2019-01-18', INTERVAL 1 DAY))::DATE AS full_date)""",
    "fact_inventory_snapshot": build_snapshot_sql(),
}


def statement(select: str, **tables: str) -> str:
    """Build a complete SQL statement by prepending the CTEs that `select` depends on.

    `tables` defines additional CTEs, which may reference the star schema tables and earlier CTEs.
    """
    ctes, combined_sql = [], select
    for name, definition in reversed({**_CTE_DEFINITIONS, **tables}.items()):
        if re.search(rf"(?<![\w']){name}\b", combined_sql):
            ctes.insert(0, f"{name} AS ({definition})")
            combined_sql += f" {definition}"
    return "WITH " + ",\n".join(ctes) + f"\n{select}" if ctes else select
