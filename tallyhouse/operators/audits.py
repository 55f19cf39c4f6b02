"""Data quality checks. Parquet enforces no constraints, so primary and foreign keys are audited instead.

Child rows are reduced to their distinct keys before any join, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.rows import unpivot_sql
from tallyhouse.model import FOREIGN_KEYS, SNAPSHOT, ForeignKey, Table
from tallyhouse.operators.combining import join_lookup, union_all
from tallyhouse.operators.sizing import rebalance_for_write
from tallyhouse.operators.stock import (
    INTERVAL_DAYS_EXPR,
    QUANTITY_COLUMNS,
    StockBalances,
)

# Each check name maps to its missing-key predicate, followed by the columns to report.
_SALES_KEY_CHECKS = {
    "missing_order_date_key": ("order_date_key IS NULL", "row_id", "order_date"),
    "missing_ship_date_key": (
        "actual_ship_date IS NOT NULL AND ship_date_key IS NULL",
        "row_id",
        "actual_ship_date",
    ),
}
_RECEIPT_KEY_CHECKS = {
    "missing_receipt_date_key": (
        "receipt_date_key IS NULL",
        "receipt_id",
        "receipt_date",
    )
}


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the distinct keys in `child_df` with no match in `parent_df`. A null key counts as an orphan."""
    return (
        child_df.select(join_key)
        .distinct()
        .join(parent_df.select(join_key), join_key, "left_anti")
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*key_columns)
        .agg(F.expr("count(*) AS row_count"))
        .where("row_count > 1")
    )


def get_duplicate_rows(duplicate_keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the full rows for the keys reported by `find_duplicate_keys`."""
    keys_df = duplicate_keys_df.drop("row_count")
    return join_lookup(df, keys_df, keys_df.columns, "left_semi").selectExpr(
        *df.columns
    )


def find_rows_missing_date_keys(
    sales_df: DataFrame, receipts_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the id and date of rows missing a date key, by check name. Unshipped lines need no ship date key."""
    return {
        name: rebalance_for_write(fact_df.where(condition).select(*columns))
        for fact_df, checks in (
            (sales_df, _SALES_KEY_CHECKS),
            (receipts_df, _RECEIPT_KEY_CHECKS),
        )
        for name, (condition, *columns) in checks.items()
    }


def count_missing_date_keys(sales_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Return one row of counts for the `find_rows_missing_date_keys` checks, scanning each fact table once."""
    sales_flags_df, receipt_flags_df = (
        fact_df.selectExpr(
            *(f"{condition} AS {name}" for name, (condition, *_) in checks.items())
        )
        for fact_df, checks in (
            (sales_df, _SALES_KEY_CHECKS),
            (receipts_df, _RECEIPT_KEY_CHECKS),
        )
    )
    flags_df = sales_flags_df.unionByName(receipt_flags_df, allowMissingColumns=True)
    return flags_df.selectExpr(
        *(f"count_if({name}) AS {name}" for name in flags_df.columns)
    )


def date_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the minimum and maximum date of every column in the given DataFrames, by table name."""

    def build_min_max_sql(table_name: str, column: str) -> str:
        return f"'{table_name}' AS table_name, '{column}' AS column_name, min({column}) AS min_date, max({column}) AS max_date"

    return union_all(
        df.selectExpr(
            unpivot_sql(build_min_max_sql(table_name, column) for column in df.columns)
        )
        for table_name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    return compute_control_totals(tables, {}, "bigint").select(
        "table_name", "row_count"
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame],
    value_columns: Mapping[str, str | None],
    total_type: str,
) -> DataFrame:
    """Return each table's `row_count`, plus the `null_values` and `total` of its value column, if it has one."""

    def aggregate_table(table_name: str) -> DataFrame:
        value_expr = value_columns.get(table_name) or "bigint(NULL)"
        return tables[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"count(*) - count({value_expr}) AS null_values",
            f"CAST(sum({value_expr}) AS {total_type}) AS total",
        )

    return union_all(map(aggregate_table, tables))


def count_key_violations(
    df: DataFrame,
    table_name: str,
    key_columns: Sequence[str],
    not_null_columns: Sequence[str] = (),
) -> DataFrame:
    """Count the nulls in each of `not_null_columns`, and the non-null keys that have duplicates."""
    key_counts_df = df.groupBy(*key_columns).agg(
        F.expr("count(*) AS copies"),
        *(
            F.expr(f"count_if({name} IS NULL) AS null_{name}")
            for name in not_null_columns
        ),
    )
    duplicate_condition = " AND ".join(
        ["copies > 1", *(f"{name} IS NOT NULL" for name in key_columns)]
    )
    violation_exprs = [
        _violation_sql(table_name, name, "not_null", f"sum(null_{name})")
        for name in not_null_columns
    ]
    violation_exprs.append(
        _violation_sql(
            table_name,
            ",".join(key_columns),
            "unique",
            f"count_if({duplicate_condition})",
        )
    )
    return key_counts_df.selectExpr(unpivot_sql(violation_exprs))


def count_snapshot_key_violations(stock: StockBalances) -> DataFrame:
    """Compute `count_key_violations` for the snapshot without expanding its intervals into daily rows.

    A (product, day) key is duplicated exactly where two of the product's intervals overlap.
    """
    source_exprs = {
        "snapshot_date": INTERVAL_DAYS_EXPR,
        "date_key": INTERVAL_DAYS_EXPR,
        **{name: name for name in ("product_id", *QUANTITY_COLUMNS)},
    }
    null_count_exprs = (
        _violation_sql(
            SNAPSHOT.name,
            name,
            "not_null",
            f"sum(IF({source_expr} IS NULL, nvl({INTERVAL_DAYS_EXPR}, 1), 0))",
        )
        for name, source_expr in source_exprs.items()
    )
    null_counts_df = stock.intervals.selectExpr(unpivot_sql(null_count_exprs))

    boundaries_df = stock.intervals.dropna(
        subset=["product_id", "valid_from", "valid_to"]
    ).selectExpr(
        "product_id",
        unpivot_sql(
            ["valid_from AS day, 1 AS step", "valid_to + 1 AS day, -1 AS step"]
        ),
    )
    window_sql = "OVER (PARTITION BY product_id ORDER BY day)"
    coverage_df = boundaries_df.selectExpr(
        f"sum(step) {window_sql} AS copies",
        f"datediff(lead(day) {window_sql}, day) AS days",
    )
    duplicate_count_expr = _violation_sql(
        SNAPSHOT.name, ",".join(SNAPSHOT.key), "unique", "sum(IF(copies > 1, days, 0))"
    )
    return null_counts_df.unionByName(
        coverage_df.selectExpr(unpivot_sql([duplicate_count_expr]))
    )


def snapshot_keys(stock: StockBalances) -> DataFrame:
    """Return the snapshot's product and date keys with their `row_count`, as a child table for `foreign_key_violations`."""
    product_counts_df = stock.intervals.selectExpr(
        "product_id", f"bigint({INTERVAL_DAYS_EXPR}) AS row_count"
    )
    return product_counts_df.unionByName(
        stock.daily_total("1", "row_count"), allowMissingColumns=True
    )


def foreign_key_violations(
    tables: Mapping[Table, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the child rows with a non-null key and no matching parent, per foreign key.

    All constraints are checked in a single join on keys cast to strings, so each child table is scanned
    once however many foreign keys it has. Child rows are weighted by `row_count`, if present. To add or
    drop a constraint, pass different `foreign_keys`.
    """

    def select_child_keys(child: Table) -> DataFrame:
        weight = "row_count" if "row_count" in tables[child].columns else "1L"
        fk_columns = (
            (index, fk.column)
            for index, fk in enumerate(foreign_keys)
            if fk.child is child
        )
        keys_expr = unpivot_sql(
            f"{index} AS relation, string({column}) AS key"
            for index, column in fk_columns
        )
        return (
            tables[child]
            .selectExpr(keys_expr, f"{weight} AS rows")
            .where("key IS NOT NULL")
        )

    def select_parent_keys(parent: Table) -> DataFrame:
        return tables[parent].selectExpr(
            f"'{parent.name}' AS parent", f"string({parent.key[0]}) AS key"
        )

    constraint_name = F.lit([fk.name for fk in foreign_keys])[F.col("relation")]
    parent_name = F.lit([fk.parent.name for fk in foreign_keys])[F.col("relation")]
    child_keys_df = union_all(
        map(select_child_keys, dict.fromkeys(fk.child for fk in foreign_keys))
    )
    parent_keys_df = union_all(
        map(select_parent_keys, dict.fromkeys(fk.parent for fk in foreign_keys))
    )

    key_counts_df = (
        child_keys_df.groupBy("relation", "key")
        .agg(F.expr("sum(rows) AS rows"))
        .withColumn("parent", parent_name)
    )
    orphans_df = key_counts_df.join(
        parent_keys_df, ["parent", "key"], "left_anti"
    ).select("relation", "rows")
    zero_counts_df = child_keys_df.sparkSession.range(
        0, len(foreign_keys), 1, 1
    ).selectExpr("int(id) AS relation", "0L AS rows")
    return (
        orphans_df.unionByName(zero_counts_df)
        .groupBy(constraint_name.alias("constraint_name"))
        .agg(F.expr("sum(rows) AS violations"))
    )


def require_foreign_keys(violations_df: DataFrame) -> None:
    """Raise `DataQualityError` if the result of `foreign_key_violations` contains any violations."""
    violation_counts = dict(violations_df.where("violations > 0").collect())
    if violation_counts:
        raise DataQualityError(
            f"rows without a parent, by foreign key: {violation_counts}"
        )


def _violation_sql(table_name: str, column: str, rule: str, count_expr: str) -> str:
    return f"'{table_name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, nvl({count_expr}, 0) AS violations"
