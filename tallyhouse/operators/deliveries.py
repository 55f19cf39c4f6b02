"""Resolve which version of each order line from incremental deliveries goes into the sales fact table.

`versions` holds the deliveries' accepted rows, unique by `row_id` and `delivery_no`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import CUSTOMERS, FOREIGN_KEYS, PRODUCTS, SALES
from tallyhouse.operators.audits import find_orphan_keys
from tallyhouse.operators.combining import join_lookup, semi_join, union_all


def key_owners(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Flag whether each version's `row_id` is absent from `sales` (`is_new`) and whether it owns that key (`is_owner`).

    A key is owned by the existing row if there is one, otherwise by the earliest delivery that contains it.
    """
    first_deliveries = versions.groupBy("row_id").agg(
        F.min("delivery_no").alias("first_no")
    )
    existing = get_matched_sales(versions, sales).selectExpr(
        "row_id", "delivery_no AS stored_no", "true AS stored"
    )
    owners = first_deliveries.join(existing, "row_id", "left").selectExpr(
        "row_id",
        "stored IS NULL AS is_new",
        "IF(stored, stored_no, first_no) AS owner_no",
    )
    with_owners = join_lookup(
        versions.select("row_id", "delivery_no"), owners, ["row_id"]
    )
    return with_owners.selectExpr(
        "row_id", "delivery_no", "is_new", "delivery_no <=> owner_no AS is_owner"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the version with the highest delivery number for each order line."""
    non_key_cols = ", ".join(name for name in versions.columns if name != "row_id")
    latest = versions.groupBy("row_id").agg(
        F.expr(f"max_by(struct({non_key_cols}), delivery_no) AS version")
    )
    return latest.select("row_id", "version.*")


def get_versions_to_upsert(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest versions that are absent from `sales` or come from a later delivery than the existing row."""
    latest = get_latest_versions(versions)
    if "delivery_no" not in sales.columns:
        return latest
    applied = get_matched_sales(versions, sales.where("delivery_no IS NOT NULL"))
    joined = latest.join(
        applied.selectExpr("row_id", "delivery_no AS applied_no"), "row_id", "left"
    )
    return joined.where("applied_no IS NULL OR applied_no < delivery_no").drop(
        "applied_no"
    )


def upsert_sales(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Return `sales` with `versions` upserted by `row_id`."""
    changes = get_versions_to_upsert(sales, versions)
    return sales.join(changes, "row_id", "left_anti").unionByName(
        changes, allowMissingColumns=True
    )


def find_versions_with_invalid_foreign_keys(
    versions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find versions with an unknown customer or product, listing the violated foreign keys in `reject_reason`."""
    parents = {CUSTOMERS: customers, PRODUCTS: products}
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.child is SALES and fk.parent in parents
    ]
    order_lines = versions.select(
        "row_id", "delivery_no", *(fk.column for fk in foreign_keys)
    )
    violations = union_all(
        join_lookup(
            order_lines,
            find_orphan_keys(order_lines, parents[fk.parent], fk.column),
            [fk.column],
            "left_semi",
        ).select("row_id", "delivery_no", F.lit(f"breaks {fk.name}").alias("reason"))
        for fk in foreign_keys
    )
    reasons = F.array_join(F.sort_array(F.collect_list("reason")), ", ")
    return violations.groupBy("row_id", "delivery_no").agg(
        reasons.alias("reject_reason")
    )


def compute_version_deltas(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each version's `sales_change` and whether it `replaces` a row, applying versions in delivery order."""
    existing = get_matched_sales(versions, sales).selectExpr(
        "row_id", "int(NULL) AS delivery_no", "sales"
    )
    window_clause = "OVER (PARTITION BY row_id ORDER BY delivery_no NULLS FIRST)"
    deltas = existing.unionByName(versions.select(existing.columns)).selectExpr(
        "delivery_no",
        f"row_number() {window_clause} > 1 AS replaces",
        f"nvl(sales, 0) - nvl(lag(sales) {window_clause}, 0) AS sales_change",
    )
    return deltas.where("delivery_no IS NOT NULL")


def get_matched_sales(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the rows of `sales` whose `row_id` appears in `versions`.

    The semi-join avoids shuffling unmatched rows, whereas an outer join would shuffle all existing keys.
    """
    return semi_join(sales, versions.select("row_id"))
