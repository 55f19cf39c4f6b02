"""Star schema definitions: tables, primary keys, foreign keys and the default calendar range."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from tallyhouse.errors import MissingTableError


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range. It is empty (and falsy) if `first` is after `last`."""

    first: date
    last: date

    def __len__(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    def __and__(self, other: DateSpan) -> DateSpan:
        return DateSpan(max(self.first, other.first), min(self.last, other.last))

    def following(self, end_date: date) -> DateSpan:
        """Return the range from the day after this one ends through `end_date`."""
        return DateSpan(self.last + timedelta(days=1), end_date)


EMPTY_DATE_RANGE = DateSpan(date.max, date.min)

# The inventory snapshot covers TRADING_DAYS. The calendar is then extended to CALENDAR_END so
# that shipments and receipts for the final orders also get a date key.
TRADING_DAYS = DateSpan(date(2014, 1, 1), date(2018, 12, 31))
CALENDAR_END = date(2019, 1, 17)
CALENDAR_DAYS = DateSpan(TRADING_DAYS.first, CALENDAR_END)


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table's schema and constraints.

    Attributes:
        name: The table name. Its staging table has the prefix `raw_`.
        columns: Ordered mapping of column name to Spark SQL type. Decimals and dates are strings in staging.
        key: The primary key columns.
        required: Non-nullable columns in addition to the primary key.
        day_first: Date columns staged as day/month/year rather than year-month-day.
        date_keys: Date key columns added after the load, each mapped to its source date column.
        units: The quantity column summed for the table's control total.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    day_first: tuple[str, ...] = ()
    date_keys: Mapping[str, str] = field(default_factory=dict)
    units: str | None = None

    @property
    def staging_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def quarantine_name(self) -> str:
        return f"quarantine_{self.name}"

    @property
    def never_null(self) -> tuple[str, ...]:
        return self.key + self.required

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def converted(self) -> list[str]:
        """The decimal and date columns, which are parsed from strings during the load."""
        return [
            name
            for name, data_type in self.columns.items()
            if data_type.startswith(("date", "decimal"))
        ]

    @property
    def staging_columns(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(self.converted, "string")}

    @property
    def schema(self) -> str:
        return ddl(self.columns)

    @property
    def staging_schema(self) -> str:
        return ddl(self.staging_columns)


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column name to type."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


SUPPLIERS = Table(
    "dim_supplier",
    {"supplier_id": "string", "supplier_name": "string", "lead_time_days": "int"},
    key=("supplier_id",),
    required=("supplier_name",),
)

CUSTOMERS = Table(
    "dim_customer",
    {
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
        "region": "string",
        "city": "string",
        "state": "string",
        "country": "string",
    },
    key=("customer_id",),
    required=("customer_name",),
)

PRODUCTS = Table(
    "dim_product",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "supplier_id": "string",
        "supplier_name": "string",
        "default_warehouse_id": "string",
        "lead_time_days": "int",
        "avg_unit_price": "decimal(12,2)",
        "standard_unit_cost": "decimal(12,2)",
        "reorder_point_qty": "int",
        "target_stock_qty": "int",
    },
    key=("product_id",),
    required=("product_name",),
)

PURCHASES = Table(
    "fact_purchase",
    {
        "purchase_order_id": "string",
        "product_id": "string",
        "supplier_id": "string",
        "supplier_name": "string",
        "order_date": "date",
        "expected_delivery_date": "date",
        "order_quantity": "int",
        "unit_cost": "decimal(12,2)",
        "total_cost": "decimal(14,2)",
        "status": "string",
    },
    key=("purchase_order_id",),
    required=("product_id", "supplier_id"),
    units="order_quantity",
)

RECEIPTS = Table(
    "fact_receipt",
    {
        "receipt_id": "string",
        "purchase_order_id": "string",
        "product_id": "string",
        "warehouse_id": "string",
        "receipt_date": "date",
        "received_quantity": "int",
        "receipt_status": "string",
    },
    key=("receipt_id",),
    required=("purchase_order_id", "product_id"),
    date_keys={"receipt_date_key": "receipt_date"},
    units="received_quantity",
)

SALES = Table(
    "fact_sales",
    {
        "row_id": "bigint",
        "order_id": "string",
        "order_date": "date",
        "ship_date": "date",
        "ship_mode": "string",
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
        "country": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "region": "string",
        "product_id": "string",
        "category": "string",
        "sub_category": "string",
        "product_name": "string",
        "sales": "decimal(12,2)",
        "quantity": "int",
        "actual_qty_sold": "int",
        "actual_ship_date": "date",
    },
    key=("row_id",),
    required=("order_id", "customer_id", "product_id"),
    day_first=("order_date",),
    date_keys={"order_date_key": "order_date", "ship_date_key": "actual_ship_date"},
    units="actual_qty_sold",
)

# Incremental batches of order lines. A row_id is unique only within one batch (delivery_no).
SALES_UPDATES = Table(
    "fact_sales_update",
    {**SALES.columns, "delivery_no": "int"},
    key=("row_id", "delivery_no"),
    required=SALES.required,
    day_first=SALES.day_first,
)

CALENDAR = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year_num": "int",
        "quarter_num": "int",
        "month_num": "int",
        "month_name": "string",
        "day_num": "int",
        "day_name": "string",
        "week_of_year": "int",
        "is_weekend": "boolean",
    },
    key=("date_key",),
    required=(
        "full_date",
        "year_num",
        "quarter_num",
        "month_num",
        "month_name",
        "day_num",
        "day_name",
        "week_of_year",
        "is_weekend",
    ),
)

SNAPSHOT = Table(
    "fact_inventory_snapshot",
    {
        "snapshot_date": "date",
        "date_key": "int",
        "product_id": "string",
        "cumulative_received_qty": "bigint",
        "cumulative_sold_qty": "bigint",
        "quantity_on_hand": "bigint",
    },
    key=("snapshot_date", "product_id"),
    required=(
        "date_key",
        "cumulative_received_qty",
        "cumulative_sold_qty",
        "quantity_on_hand",
    ),
    units="quantity_on_hand",
)

LOADED_TABLES = (SUPPLIERS, CUSTOMERS, PRODUCTS, PURCHASES, RECEIPTS, SALES)
STAR_TABLES = (
    SUPPLIERS,
    CUSTOMERS,
    PRODUCTS,
    CALENDAR,
    PURCHASES,
    RECEIPTS,
    SALES,
    SNAPSHOT,
)


def get_star_table(name: str) -> Table:
    """Look up a star schema table by name."""
    tables_by_name = {table.name: table for table in STAR_TABLES}
    if name not in tables_by_name:
        raise MissingTableError(f"{name} is none of {', '.join(tables_by_name)}")
    return tables_by_name[name]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: every non-null `column` value in `child` should match a primary key in `parent`."""

    name: str
    child: Table
    column: str
    parent: Table


# The product-to-supplier foreign key is deliberately omitted: products may reference an unknown supplier.
FOREIGN_KEYS = (
    ForeignKey("fk_fact_sales_customer", SALES, "customer_id", CUSTOMERS),
    ForeignKey("fk_fact_sales_product", SALES, "product_id", PRODUCTS),
    ForeignKey("fk_sales_order_date_key", SALES, "order_date_key", CALENDAR),
    ForeignKey("fk_sales_ship_date_key", SALES, "ship_date_key", CALENDAR),
    ForeignKey("fk_fact_purchase_supplier", PURCHASES, "supplier_id", SUPPLIERS),
    ForeignKey("fk_fact_purchase_product", PURCHASES, "product_id", PRODUCTS),
    ForeignKey(
        "fk_fact_receipt_purchase_order", RECEIPTS, "purchase_order_id", PURCHASES
    ),
    ForeignKey("fk_fact_receipt_product", RECEIPTS, "product_id", PRODUCTS),
    ForeignKey("fk_receipt_date_key", RECEIPTS, "receipt_date_key", CALENDAR),
    ForeignKey("fk_fact_inventory_snapshot_date", SNAPSHOT, "date_key", CALENDAR),
    ForeignKey("fk_fact_inventory_snapshot_product", SNAPSHOT, "product_id", PRODUCTS),
)
