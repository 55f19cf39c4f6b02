"""What the queries in `audits` return, in DuckDB SQL."""

from tallyhouse.model import (
    CALENDAR,
    FOREIGN_KEYS,
    LOADED_TABLES,
    RECEIPTS,
    SALES,
    SNAPSHOT,
    STAR_TABLES,
)
from tallyhouse.queries.inventory_sql import NEGATIVE_INVENTORY
from tallyhouse.queries.star_sql import date_keys, build_snapshot_sql, statement

_UNION_ALL = " UNION ALL ".join
_FACTS_WITH_DATE_KEYS = {
    table: f"(SELECT *, {date_keys(table)} FROM {table.name})"
    for table in (SALES, RECEIPTS)
}
_SOURCE_TABLE_NAMES = {
    table: table.staging_name if table in LOADED_TABLES else table.name
    for table in STAR_TABLES
}
_UNIQUE_KEYS = [
    *((name, table.key) for table, name in _SOURCE_TABLE_NAMES.items()),
    (CALENDAR.name, ["full_date"]),
]


def _build_orphans_sql(child: str, parent: str, key: str) -> str:
    return statement(
        f"SELECT DISTINCT {key} FROM {child} ANTI JOIN {parent} USING ({key})"
    )


def _build_duplicates_sql(table: str, columns: str) -> str:
    return statement(
        f"FROM {table} SELECT {columns}, count(*) AS row_count GROUP BY ALL HAVING row_count > 1"
    )


ORPHAN_SALES_CUSTOMERS = _build_orphans_sql("fact_sales", "dim_customer", "customer_id")
ORPHAN_SALES_PRODUCTS = _build_orphans_sql("fact_sales", "dim_product", "product_id")
ORPHAN_PURCHASE_SUPPLIERS = _build_orphans_sql(
    "fact_purchase", "dim_supplier", "supplier_id"
)
ORPHAN_PURCHASE_PRODUCTS = _build_orphans_sql(
    "fact_purchase", "dim_product", "product_id"
)
ORPHAN_RECEIPT_PURCHASES = _build_orphans_sql(
    "fact_receipt", "fact_purchase", "purchase_order_id"
)
ORPHAN_RECEIPT_PRODUCTS = _build_orphans_sql(
    "fact_receipt", "dim_product", "product_id"
)
ORPHAN_PRODUCT_SUPPLIERS = _build_orphans_sql(
    "dim_product", "dim_supplier", "supplier_id"
)
ORPHAN_SNAPSHOT_PRODUCTS = _build_orphans_sql(
    "fact_inventory_snapshot", "dim_product", "product_id"
)
ORPHAN_SNAPSHOT_DATES = statement(
    "SELECT DISTINCT date_key FROM rolled_forward WHERE date_key NOT BETWEEN 20140101 AND 20181231",
    rolled_forward=build_snapshot_sql(last_day="2019-01-17"),
)

DUPLICATE_SALES_LINES = _build_duplicates_sql("fact_sales", "order_id, product_id")
DUPLICATE_PURCHASES = _build_duplicates_sql(
    "raw_fact_purchase", "purchase_order_id, product_id"
)
DUPLICATE_RECEIPTS = _build_duplicates_sql("raw_fact_receipt", "receipt_id, product_id")
DUPLICATE_PRODUCTS = _build_duplicates_sql("raw_dim_product", "product_id, supplier_id")
DUPLICATE_DRILLDOWN = statement(
    f"FROM {_FACTS_WITH_DATE_KEYS[SALES]} QUALIFY count(*) OVER (PARTITION BY order_id, product_id) > 1"
)

MISSING_DATE_KEYS = statement(
    f"""SELECT count(*) - count(order_date_key) AS missing_order_date_key,
               count(actual_ship_date) - count(ship_date_key) AS missing_ship_date_key,
               (SELECT count(*) - count(receipt_date_key) FROM {_FACTS_WITH_DATE_KEYS[RECEIPTS]}) AS missing_receipt_date_key
        FROM {_FACTS_WITH_DATE_KEYS[SALES]}"""
)

DATE_RANGES = statement(
    _UNION_ALL(
        f"""SELECT '{table}' AS table_name, '{day}' AS column_name, min({day}) AS min_date, max({day}) AS max_date
            FROM {table}"""
        for table, day in (
            ("dim_date", "full_date"),
            ("fact_inventory_snapshot", "snapshot_date"),
            ("fact_sales", "order_date"),
            ("fact_sales", "actual_ship_date"),
            ("fact_receipt", "receipt_date"),
        )
    )
)

RAW_TEXT_RANGE = "FROM raw_fact_sales SELECT min(order_date) AS min_value, max(order_date) AS max_value"

KEY_VIOLATIONS = statement(
    _UNION_ALL(
        [
            *(
                f"""SELECT '{name}' AS table_name, '{column}' AS column_name, 'not_null' AS rule,
                           count(*) - count({column}) AS violations FROM {name}"""
                for table, name in _SOURCE_TABLE_NAMES.items()
                for column in table.never_null
            ),
            *(f"""SELECT '{name}', '{",".join(key)}', 'unique', count(*)
                    FROM (SELECT {", ".join(key)} FROM {name} GROUP BY {", ".join(key)} HAVING count(*) > 1)
                    WHERE COLUMNS(*) IS NOT NULL""" for name, key in _UNIQUE_KEYS),
        ]
    )
)

FOREIGN_KEY_VIOLATIONS = statement(
    _UNION_ALL(
        f"""SELECT '{relation.name}' AS constraint_name, count({relation.column}) AS violations
            FROM {_FACTS_WITH_DATE_KEYS.get(relation.child, relation.child.name)}
            WHERE {relation.column} NOT IN (SELECT {relation.parent.key[0]} FROM {relation.parent.name})"""
        for relation in FOREIGN_KEYS
    )
)

ROW_COUNTS = statement(
    _UNION_ALL(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in [
            *(
                name
                for table in LOADED_TABLES
                for name in (table.staging_name, table.name)
            ),
            SNAPSHOT.name,
        ]
    )
)

SALES_ATTRIBUTE_DRIFT = statement(
    _UNION_ALL(
        f"""SELECT '{name}' AS attribute, count(*) AS compared_lines, count(*) FILTER (differs) AS differing_lines,
                   count(DISTINCT {key}) FILTER (differs) AS affected_ids,
                   coalesce(sum(sales) FILTER (differs), 0)::DECIMAL(22,2) AS differing_sales
            FROM (SELECT {key}, sales, line.{name} IS DISTINCT FROM listed.{name} AS differs
                  FROM fact_sales line JOIN {dimension} listed USING ({key}))"""
        for dimension, key, names in (
            (
                "dim_customer",
                "customer_id",
                ("customer_name", "segment", "region", "city", "state", "country"),
            ),
            ("dim_product", "product_id", ("product_name", "category", "sub_category")),
        )
        for name in names
    )
)

PRODUCT_IDENTITY_GROUPS = statement(
    "SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY ALL",
    named="""SELECT trim(product_id, ' ') AS id, product_name FROM dim_product
             UNION SELECT trim(product_id, ' '), product_name FROM fact_sales""",
    connected="""WITH RECURSIVE reached AS (
                     SELECT id AS product_id, id AS other FROM named
                     UNION
                     SELECT product_id, b.id FROM reached JOIN named a ON a.id = other
                     JOIN named b ON b.product_name = nullif(a.product_name, '')
                 ) FROM reached""",
)

AUDIT_WAREHOUSE = """SELECT *, findings = 0 OR check_name = 'duplicate_sales_lines' AS passed FROM ({})""".format(
    _UNION_ALL(
        [
            f"FROM (UNPIVOT ({MISSING_DATE_KEYS}) ON COLUMNS(*) INTO NAME check_name VALUE findings)",
            *(
                f"SELECT '{name}', count(*) FROM ({rows})"
                for name, rows in {
                    "orphan_sales_customers": ORPHAN_SALES_CUSTOMERS,
                    "orphan_sales_products": ORPHAN_SALES_PRODUCTS,
                    "orphan_purchase_suppliers": ORPHAN_PURCHASE_SUPPLIERS,
                    "orphan_purchase_products": ORPHAN_PURCHASE_PRODUCTS,
                    "orphan_receipt_purchases": ORPHAN_RECEIPT_PURCHASES,
                    "orphan_receipt_products": ORPHAN_RECEIPT_PRODUCTS,
                    "orphan_snapshot_dates": _build_orphans_sql(
                        "fact_inventory_snapshot", "dim_date", "date_key"
                    ),
                    "orphan_snapshot_products": ORPHAN_SNAPSHOT_PRODUCTS,
                    "orphan_product_suppliers": ORPHAN_PRODUCT_SUPPLIERS,
                    "duplicate_sales_lines": DUPLICATE_SALES_LINES,
                    "duplicate_purchases": DUPLICATE_PURCHASES,
                    "duplicate_receipts": DUPLICATE_RECEIPTS,
                    "duplicate_products": DUPLICATE_PRODUCTS,
                    "negative_inventory": NEGATIVE_INVENTORY,
                }.items()
            ),
        ]
    )
)

RECONCILE_STOCK_MOVEMENTS = statement("""SELECT product_id, movement,
              CASE WHEN product_id NOT IN (SELECT trim(product_id, ' ') FROM dim_product) THEN 'unknown_product'
                   WHEN moved_on IS NULL THEN 'undated' WHEN year(moved_on) < 2014 THEN 'before_calendar'
                   WHEN year(moved_on) > 2018 THEN 'after_calendar' ELSE 'counted' END AS outcome,
              count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
              min(moved_on) AS first_date, max(moved_on) AS last_date
       FROM (SELECT trim(product_id, ' '), 'receipt', receipt_date, received_quantity FROM fact_receipt UNION ALL
             SELECT trim(product_id, ' '), 'sale', order_date, actual_qty_sold FROM fact_sales
       ) moves(product_id, movement, moved_on, quantity) GROUP BY 1, 2, 3""")

# The profile of the warehouse, with exact counts where the query estimates.
EXACT_COLUMN_PROFILE = statement(
    " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
                   count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS approx_distinct,
                   min({name})::TEXT AS min_value, max({name})::TEXT AS max_value FROM dated_{table.name}"""
        for table in STAR_TABLES
        for name in (*table.columns, *table.date_keys)
    ),
    **{
        f"dated_{table.name}": f"SELECT *, {date_keys(table)} FROM {table.name}"
        for table in STAR_TABLES
    },
)
