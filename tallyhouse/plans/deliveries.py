"""Incrementally load deliveries (batches of order lines) into the sales fact table.

Each job processes any number of deliveries in one pass, writes only changed lines, and is idempotent.
Along with the fact table, it publishes the quarantine table, the foreign key violation counts, and
the products whose stock needs to be restated.

With `strict`, a job fails without publishing if a row is rejected or a line references a customer or
product that is missing from the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.model import CUSTOMERS, FOREIGN_KEYS, PRODUCTS, SALES, SALES_UPDATES
from tallyhouse.operators.audits import foreign_key_violations
from tallyhouse.operators.calendar import with_date_keys
from tallyhouse.operators.cleaning import StagingValidation
from tallyhouse.operators.combining import union_all
from tallyhouse.operators.deliveries import (
    find_versions_with_invalid_foreign_keys,
    compute_version_deltas,
    key_owners,
    get_matched_sales,
    get_versions_to_upsert,
)
from tallyhouse.plans.audit import FOREIGN_KEY_VIOLATIONS_TABLE
from tallyhouse.plans.loads import get_linked_calendar
from tallyhouse.plans.snapshot import mark_stock_stale
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, observe_metrics
from tallyhouse.sources.warehouse import Release, Warehouse

REASON_KEY_EXISTS = "key already stored"

_VERSION_KEY = list(SALES_UPDATES.key)


def append_sales_lines(
    staged_updates: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Append lines with a new `row_id`. Existing rows are never updated, so the first version is kept.

    Other versions of the same key are quarantined along with the rejected rows.
    """
    validation, versions = _validate_updates(staged_updates)
    with warehouse.release() as release:
        if strict:
            _require_no_rejected_rows(
                validation.rejected(), _find_orphan_lines(release, versions)
            )
        version_flags = materialize(
            key_owners(_read_stored_sales(release, versions), versions), "key-owners"
        )
        inserts = versions.join(
            version_flags.where("is_new AND is_owner"), _VERSION_KEY, "left_semi"
        )
        conflicts = version_flags.where("NOT is_owner").select(
            *_VERSION_KEY, F.lit(REASON_KEY_EXISTS).alias("reject_reason")
        )
        _write_sales_and_quarantine(
            release,
            inserts,
            validation.rejected().unionByName(validation.refused(conflicts)),
            release.append,
        )


def merge_sales_updates(
    staged_updates: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Upsert order lines, replacing matched rows in full with the version that has the highest delivery number.

    Deliveries may arrive out of order, since a line is never replaced by an older version.
    """
    validation, versions = _validate_updates(staged_updates)
    with warehouse.release() as release:
        if strict:
            _require_no_rejected_rows(
                validation.rejected(), _find_orphan_lines(release, versions)
            )
        _upsert_latest_versions(release, versions, validation.rejected())


def merge_valid_sales_deliveries(
    staged_updates: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Upsert lines with valid customer and product keys, and quarantine the rest.

    The fact table's foreign key violation counts are then recomputed against the current dimensions.

    Returns a breakdown of `staged_rows` per `delivery_no`: `rejected_rows`, `repeated_rows`,
    `orphan_lines`, `inserted_lines` and `replaced_lines`. `sales_change` is the delivery's net
    change to revenue when deliveries are applied in ascending order.
    """
    validation, versions = _validate_updates(staged_updates)
    with warehouse.release() as release:
        orphans = materialize(_find_orphan_lines(release, versions), "orphan-lines")
        if strict:
            _require_no_rejected_rows(validation.rejected(), orphans)
        existing_df = _read_stored_sales(release, versions)
        valid_df = versions.join(orphans, _VERSION_KEY, "left_anti")
        _upsert_latest_versions(
            release,
            valid_df,
            validation.rejected().unionByName(validation.refused(orphans)),
        )
        violation_counts = _count_foreign_key_violations(
            release, release.read(SALES.name)
        )
        release.upsert(
            FOREIGN_KEY_VIOLATIONS_TABLE, violation_counts, ["constraint_name"]
        )

    metric_sources = [
        (validation.rejected(), {"staged_rows": "1", "rejected_rows": "1"}),
        (versions, {"staged_rows": "copies", "repeated_rows": "copies - 1"}),
        (orphans, {"orphan_lines": "1"}),
        (
            compute_version_deltas(existing_df, valid_df),
            {
                "inserted_lines": "int(NOT replaces)",
                "replaced_lines": "int(replaces)",
                "sales_change": "sales_change",
            },
        ),
    ]
    metric_names = list(
        dict.fromkeys(name for _, exprs in metric_sources for name in exprs)
    )
    metrics_df = union_all(
        df.selectExpr(
            "delivery_no", *(f"{exprs.get(name, 0)} AS {name}" for name in metric_names)
        )
        for df, exprs in metric_sources
    )
    totals = metrics_df.groupBy("delivery_no").agg(
        *(F.sum(name).alias(name) for name in metric_names)
    )
    return totals.withColumn(
        "sales_change", F.col("sales_change").cast("decimal(22,2)")
    )


def _validate_updates(staged_updates: DataFrame) -> tuple[StagingValidation, DataFrame]:
    validation = StagingValidation(staged_updates, SALES_UPDATES)
    return validation, materialize(validation.accepted(), "sales-versions")


def _read_stored_sales(release: Release, versions: DataFrame) -> DataFrame:
    """Return the sales fact table, or an empty DataFrame if absent. `delivery_no` is null for the initial load."""
    existing_df = (
        release.read(SALES.name) if SALES.name in release else versions.limit(0)
    )
    return (
        existing_df
        if "delivery_no" in existing_df.columns
        else existing_df.selectExpr("*", "int(NULL) AS delivery_no")
    )


def _find_orphan_lines(release: Release, versions: DataFrame) -> DataFrame:
    return find_versions_with_invalid_foreign_keys(
        versions, release.read(CUSTOMERS.name), release.read(PRODUCTS.name)
    )


def _require_no_rejected_rows(*rejected_dfs: DataFrame) -> None:
    reason_counts = (
        union_all(df.select("reject_reason") for df in rejected_dfs)
        .groupBy("reject_reason")
        .count()
        .collect()
    )
    if reason_counts:
        raise DataQualityError(f"the deliveries have bad rows: {dict(reason_counts)}")


def _upsert_latest_versions(
    release: Release, versions: DataFrame, rejected_df: DataFrame
) -> None:
    changes = get_versions_to_upsert(_read_stored_sales(release, versions), versions)
    _write_sales_and_quarantine(
        release,
        changes,
        rejected_df,
        lambda name, df: release.upsert(name, df, SALES.key),
    )


def _write_sales_and_quarantine(
    release: Release,
    lines: DataFrame,
    rejected_df: DataFrame,
    write_fn: Callable[[str, DataFrame], None],
) -> None:
    run_concurrently(
        release.spark,
        [
            lambda: _write_sales_lines(release, lines, write_fn),
            lambda: _quarantine(release, rejected_df),
        ],
    )


def _write_sales_lines(
    release: Release, lines: DataFrame, write_fn: Callable[[str, DataFrame], None]
) -> None:
    """Write lines with `write_fn`, mark the affected stock stale, and update the violation counts.

    Date keys are added if the existing fact table has them.
    """
    lines, calendar = lines.selectExpr(*SALES_UPDATES.columns), get_linked_calendar(
        release, SALES
    )
    if calendar is not None:
        lines = with_date_keys(lines, calendar, SALES.date_keys)
    lines, observation = observe_metrics(lines, rows="count(*)")
    lines = materialize(lines, "sales-changes")
    existing_df = _read_stored_sales(release, lines)
    if (
        not observation.get["rows"]
        and SALES.name in release
        and "delivery_no" in release.versions[SALES.name].columns
    ):
        return

    replaced_df = get_matched_sales(lines, existing_df).selectExpr(
        *lines.columns, "-1L AS row_count"
    )
    net_change = lines.selectExpr("*", "1L AS row_count").unionByName(replaced_df)
    run_concurrently(
        release.spark,
        [
            lambda: write_fn(SALES.name, lines),
            lambda: mark_stock_stale(release, net_change),
            lambda: _update_violation_counts(release, net_change),
        ],
    )


def _update_violation_counts(release: Release, net_change: DataFrame) -> None:
    """Update the stored counts incrementally: add violations in new lines and subtract those in replaced lines."""
    if FOREIGN_KEY_VIOLATIONS_TABLE not in release:
        return
    combined_counts = release.read(FOREIGN_KEY_VIOLATIONS_TABLE).unionByName(
        _count_foreign_key_violations(release, net_change)
    )
    release.replace(
        FOREIGN_KEY_VIOLATIONS_TABLE,
        combined_counts.groupBy("constraint_name").agg(
            F.sum("violations").alias("violations")
        ),
    )


def _count_foreign_key_violations(release: Release, lines: DataFrame) -> DataFrame:
    foreign_keys = [
        fk for fk in FOREIGN_KEYS if fk.child is SALES and fk.column in lines.columns
    ]
    parent_tables = {fk.parent: release.read(fk.parent.name) for fk in foreign_keys}
    return foreign_key_violations({SALES: lines, **parent_tables}, foreign_keys)


def _quarantine(release: Release, rejected_df: DataFrame) -> None:
    """Upsert deduplicated rejected rows with a `copies` count, so that redelivery adds no duplicates."""
    deduplicated_df = (
        rejected_df.groupBy(*rejected_df.columns)
        .count()
        .withColumnRenamed("count", "copies")
    )
    release.upsert(
        SALES_UPDATES.quarantine_name, deduplicated_df, list(SALES_UPDATES.columns)
    )
