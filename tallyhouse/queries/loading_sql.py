"""DuckDB reference SQL for the queries in `loading`."""

from tallyhouse.model import LOADED_TABLES, RECEIPTS, SALES, Table
from tallyhouse.queries.star_sql import date_keys, statement, typed


def _build_parsed_strings_sql(
    type_prefix: str, output_column: str, sql_type: str
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table.staging_name}' AS table_name, '{name}' AS column_name, {name} AS raw_text,
                   {typed(table, name)}::{sql_type} AS {output_column}, count(*) AS row_count
            FROM {table.staging_name} WHERE {name} IS NOT NULL GROUP BY {name}"""
        for table in LOADED_TABLES
        for name in table.converted
        if table.columns[name].startswith(type_prefix)
    )


def _build_load_reconciliation_sql(table: Table) -> str:
    accepted_count = f"(SELECT count(*) FROM valid_{table.name} SEMI JOIN {table.name} USING ({table.key[0]}))"
    staged_count = f"(SELECT count(*) FROM {table.staging_name})"
    total_units = f"coalesce(sum({table.units}), 0)" if table.units else "NULL"
    return f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, {staged_count} AS staged_rows,
                      {staged_count} - {accepted_count} AS rejected_rows, {accepted_count} - count(*) AS repeated_rows, {total_units}::BIGINT AS units
               FROM {table.name}"""


def _build_rejections_sql(table: Table) -> str:
    (key,) = table.key
    reason_exprs = [
        *(f"if({name} IS NULL, 'missing {name}', NULL)" for name in table.never_null),
        *(
            f"if({name} NOTNULL AND {typed(table, name)} ISNULL, 'unreadable {name}', NULL)"
            for name in table.converted
        ),
    ]
    return f"""SELECT '{table.staging_name}' AS table_name, if(flaws = '', 'conflicting key', flaws) AS reject_reason,
                      count(*) AS row_count
               FROM (SELECT {key}, concat_ws(', ', {", ".join(reason_exprs)}) AS flaws FROM {table.staging_name})
               WHERE flaws != '' OR {key} NOT IN (SELECT {key} FROM {table.name}) GROUP BY 1, 2"""


LOAD_DIM_SUPPLIER = statement("FROM dim_supplier")
LOAD_DIM_CUSTOMER = statement("FROM dim_customer")
LOAD_DIM_PRODUCT = statement("FROM dim_product")
LOAD_FACT_PURCHASE = statement("FROM fact_purchase")
LOAD_FACT_RECEIPT = statement("FROM fact_receipt")
LOAD_FACT_SALES = statement("FROM fact_sales")
PREVIEW_SALES = statement("FROM fact_sales ORDER BY row_id LIMIT 10")

CLEAN_CURRENCY = _build_parsed_strings_sql("decimal", "amount", "DECIMAL(14,2)")
PARSE_DATES = _build_parsed_strings_sql("date", "parsed_date", "DATE")
REJECTION_REASONS = statement(
    " UNION ALL ".join(map(_build_rejections_sql, LOADED_TABLES))
)

SALES_DATE_KEYS = statement(f"SELECT *, {date_keys(SALES)} FROM fact_sales")
RECEIPT_DATE_KEYS = statement(f"SELECT *, {date_keys(RECEIPTS)} FROM fact_receipt")

BUILD_WAREHOUSE = statement(
    " UNION ALL BY NAME ".join(
        [
            *map(_build_load_reconciliation_sql, LOADED_TABLES),
            "SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date",
            """SELECT 'fact_inventory_snapshot' AS table_name, count(*) AS row_count,
                      coalesce(sum(quantity_on_hand), 0)::BIGINT AS units FROM fact_inventory_snapshot""",
        ]
    )
)

LINK_FACTS_TO_CALENDAR = statement(
    " UNION ALL ".join(
        f"""SELECT '{key_column}' AS key_column, count(date_key) AS keyed_rows,
                   count(*) FILTER (year_num > 2018) AS keyed_by_extension,
                   count(*) - count({date_column}) AS undated_rows, count({date_column}) - count(date_key) AS uncovered_rows,
                   min(date_key) AS min_key, max(date_key) AS max_key
            FROM {table.name} LEFT JOIN dim_date ON full_date = {date_column}"""
        for table in (SALES, RECEIPTS)
        for key_column, date_column in table.date_keys.items()
    )
)

CALENDAR_ACTIVITY = statement(
    """SELECT *, (SELECT count(*) FROM fact_sales WHERE order_date = full_date) AS lines_ordered,
              (SELECT count(*) FROM fact_sales WHERE actual_ship_date = full_date) AS lines_shipped,
              (SELECT count(*) FROM fact_purchase WHERE order_date = full_date) AS purchases_placed,
              (SELECT count(*) FROM fact_receipt WHERE receipt_date = full_date) AS receipts_booked
       FROM dim_date ORDER BY full_date"""
)
