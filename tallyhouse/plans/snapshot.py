"""Write and incrementally maintain the daily stock snapshot.

The daily rows serve dashboards and SQL users. The same balances are always published alongside
them in the much smaller `stock_intervals` table. KPIs and the jobs in this module read the
intervals, so change detection never joins daily rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.model import PRODUCTS, RECEIPTS, SALES, SNAPSHOT, DateSpan
from tallyhouse.operators.stock import (
    INTERVAL_DAYS_EXPR,
    StockBalances,
    roll_stock_forward,
    derive_stock,
    derive_stock_for_products,
    explode_intervals_balanced,
    get_movement_date_span,
    get_distinct_product_ids,
    stock_differences,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, observe_metrics
from tallyhouse.sources.warehouse import Release, TableSet, Warehouse

INTERVALS_TABLE = "stock_intervals"

# Products whose movements have changed since the last snapshot refresh.
STALE_PRODUCTS_TABLE = "stale_stock_products"


def read_stored_stock(tables: TableSet) -> StockBalances:
    """Read the published snapshot as intervals."""
    metadata = tables.notes(INTERVALS_TABLE)
    days, calendar = (
        DateSpan(*map(date.fromisoformat, metadata[name]))
        for name in ("days", "calendar")
    )
    return StockBalances(
        tables.read(INTERVALS_TABLE), days, calendar, metadata["ids_trimmed"]
    )


def write_snapshot(release: Release, stock: StockBalances) -> None:
    """Write the snapshot to a release, overwriting any existing snapshot."""
    _write(stock, release.replace)
    _record_stock_metadata(release, stock)


def mark_stock_stale(release: Release, movements: DataFrame | None = None) -> None:
    """Record for `restate_stale_stock` that the stock of these movements' products, or else of all, may be wrong."""
    if INTERVALS_TABLE not in release:
        return
    if movements is None:
        release.note(INTERVALS_TABLE, all_stale=True)
    else:
        release.upsert(
            STALE_PRODUCTS_TABLE,
            movements.select("product_id").distinct(),
            ["product_id"],
        )


def store_snapshot(stock: StockBalances, warehouse: Warehouse) -> None:
    """Publish the snapshot, overwriting any existing snapshot."""
    with warehouse.release() as release:
        write_snapshot(release, stock)


def reload_snapshot(stock: StockBalances, warehouse: Warehouse) -> DataFrame:
    """Truncate the stored snapshot and reload it from `stock`, preserving its schema.

    Returns one row per changed product, with its number of changed days and its closing stock
    before and after the reload.
    """
    with warehouse.release() as release:
        previous_stock = read_stored_stock(release)
        _write(stock, release.reload)
        _record_stock_metadata(release, stock)

    changed_products = (
        stock_differences(previous_stock, stock)
        .groupBy("product_id")
        .agg(F.expr(f"sum({INTERVAL_DAYS_EXPR}) AS changed_days"))
    )
    for prefix, balances in (("old", previous_stock), ("new", stock)):
        closing_stock = balances.on(balances.days.last).selectExpr(
            "product_id", f"quantity_on_hand AS {prefix}_on_hand"
        )
        changed_products = changed_products.join(closing_stock, "product_id", "left")
    return changed_products


def extend_snapshot(
    products: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
    calendar: DateSpan,
    warehouse: Warehouse,
) -> DataFrame:
    """Append the `calendar` dates after the end of the stored snapshot and return the new rows.

    Running totals continue from the last stored date, and existing files are not rewritten. Newly
    loaded products are backfilled over the stored dates. For existing products, late-arriving
    movements on stored dates require a restatement.
    """
    with warehouse.release() as release:
        stored_stock = read_stored_stock(release)
        if stored_stock.days:
            backfill_intervals = _add_new_products(release, products, receipts, sales)
            new_stock = roll_stock_forward(
                read_stored_stock(release), receipts, sales, calendar.last
            )
        else:
            backfill_intervals = stored_stock.intervals
            new_stock = derive_stock(
                products, receipts, sales, calendar, trim_ids=stored_stock.ids_trimmed
            )
        if new_stock.days:
            _write(new_stock, release.append)
            stored_stock = replace(
                stored_stock,
                days=DateSpan(
                    (stored_stock.days or new_stock.days).first, new_stock.days.last
                ),
            )
        extended_calendar = DateSpan(
            stored_stock.calendar.first, max(stored_stock.calendar.last, calendar.last)
        )
        _record_stock_metadata(
            release, replace(stored_stock, calendar=extended_calendar)
        )
    return explode_intervals_balanced(
        new_stock.intervals.unionByName(backfill_intervals)
    )


def restate_snapshot(stock: StockBalances, warehouse: Warehouse) -> DataFrame:
    """Update the stored snapshot to match `stock`, which was derived from corrected facts.

    Returns the new or changed rows with their `previous_on_hand`. Only those rows are upserted, unless
    a removed date or product forces a full overwrite. No rows are written if nothing changed.
    """
    with warehouse.release() as release:
        return _restate(release, stock)


def restate_products(
    changed_products: DataFrame,
    products: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Like `restate_snapshot`, from facts where only movements of the `product_id`s in `changed_products` differ.

    Products marked stale by merges and loads are also restated.
    """
    with warehouse.release() as release:
        return _restate_from_facts(release, changed_products, products, receipts, sales)


def restate_stale_stock(warehouse: Warehouse) -> DataFrame:
    """Like `restate_snapshot`, from the stored facts, for products marked stale by merges and loads."""
    with warehouse.release() as release:
        products, receipts, sales = (
            release.read(table.name) for table in (PRODUCTS, RECEIPTS, SALES)
        )
        restated_rows = _restate_from_facts(
            release, products.limit(0), products, receipts, sales
        )
        if release.notes(INTERVALS_TABLE).get("all_stale"):
            release.note(INTERVALS_TABLE, all_stale=False)
        if (
            STALE_PRODUCTS_TABLE in release
            and not release.read(STALE_PRODUCTS_TABLE).isEmpty()
        ):
            release.replace(
                STALE_PRODUCTS_TABLE, release.read(STALE_PRODUCTS_TABLE).limit(0)
            )
    return restated_rows


def compact_snapshot(release: Release) -> None:
    """Rewrite the daily rows without patches, regenerating them from the intervals to avoid joining or sorting them."""
    metadata = release.notes(SNAPSHOT.name)
    release.reload(SNAPSHOT.name, read_stored_stock(release).daily_rows())
    release.note(SNAPSHOT.name, **metadata)


def _add_new_products(
    release: Release, products: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Backfill the stored dates for products missing from the snapshot and return their intervals."""
    stored_stock = read_stored_stock(release)
    product_ids = get_distinct_product_ids(products, trim_ids=stored_stock.ids_trimmed)
    new_product_ids = product_ids.join(
        stored_stock.on(stored_stock.days.last), "product_id", "left_anti"
    )
    if new_product_ids.isEmpty():
        return stored_stock.intervals.limit(0)
    backfill_stock = derive_stock_for_products(
        stored_stock, materialize(new_product_ids, "new-products"), receipts, sales
    )
    _write(backfill_stock, release.append)
    return backfill_stock.intervals


def _restate_from_facts(
    release: Release,
    changed_products: DataFrame,
    products: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    stored_stock = read_stored_stock(release)
    trim_ids = stored_stock.ids_trimmed
    # A change to the snapshot's start or end date affects every product.
    if (
        release.notes(INTERVALS_TABLE).get("all_stale")
        or get_movement_date_span(receipts, sales) & stored_stock.calendar
        != stored_stock.days
    ):
        return _restate(
            release,
            derive_stock(
                products, receipts, sales, stored_stock.calendar, trim_ids=trim_ids
            ),
        )
    if STALE_PRODUCTS_TABLE in release:
        changed_products = changed_products.select("product_id").union(
            release.read(STALE_PRODUCTS_TABLE)
        )
    product_ids = get_distinct_product_ids(
        changed_products, trim_ids=trim_ids
    ).intersect(get_distinct_product_ids(products, trim_ids=trim_ids))
    product_ids = materialize(product_ids, "restated-products")
    return _restate(
        release,
        derive_stock_for_products(stored_stock, product_ids, receipts, sales),
        product_ids,
    )


def _restate(
    release: Release, stock: StockBalances, product_ids: DataFrame | None = None
) -> DataFrame:
    """Patch the snapshot to match `stock`, which covers all products, or only `product_ids` over the stored dates."""
    previous_stock = read_stored_stock(release)
    if product_ids is not None:
        previous_stock = replace(
            previous_stock,
            intervals=previous_stock.intervals.join(
                product_ids, "product_id", "left_semi"
            ),
        )
    differences, observation = observe_metrics(
        stock_differences(previous_stock, stock),
        any="count(*)",
        gone="count_if(new IS NULL)",
    )
    differences = materialize(differences, "stock-differences")
    restated_intervals = differences.where("new IS NOT NULL").selectExpr(
        "product_id",
        "valid_from",
        "valid_to",
        "new.*",
        "old.quantity_on_hand AS previous_on_hand",
    )
    restated_rows = explode_intervals_balanced(restated_intervals)

    if observation.get["gone"]:
        _write(stock, release.replace)
    elif observation.get["any"]:
        changed_stock = replace(
            stock,
            intervals=stock.intervals.join(differences, "product_id", "left_semi"),
        )
        write_tasks = [
            lambda: _write_intervals(
                changed_stock, lambda name, df: release.upsert(name, df, ["product_id"])
            ),
            lambda: release.upsert(
                SNAPSHOT.name, restated_rows.drop("previous_on_hand"), SNAPSHOT.key
            ),
        ]
        run_concurrently(release.spark, write_tasks)
    _record_stock_metadata(release, stock)
    return restated_rows


def _write(stock: StockBalances, write_fn: Callable[[str, DataFrame], None]) -> None:
    """Write the intervals and daily rows concurrently using `write_fn`, a `Release` write method."""
    write_tasks = [
        lambda: _write_intervals(stock, write_fn),
        lambda: write_fn(SNAPSHOT.name, stock.daily_rows()),
    ]
    run_concurrently(stock.intervals.sparkSession, write_tasks)


def _write_intervals(
    stock: StockBalances, write_fn: Callable[[str, DataFrame], None]
) -> None:
    """Write the intervals and validate that they have no nulls and add up to one row per product per day."""
    intervals, observation = observe_metrics(
        stock.intervals,
        rows=f"nvl(sum({INTERVAL_DAYS_EXPR}), 0)",
        products=f"count_if(valid_to = DATE'{stock.days.last}')",
        incomplete=f"count(*) - count({', '.join(stock.intervals.columns)})",
    )
    write_fn(INTERVALS_TABLE, intervals)
    metrics = observation.get
    if metrics["incomplete"] or metrics["rows"] != metrics["products"] * len(
        stock.days
    ):
        raise DataQualityError(
            f"the snapshot does not cover each product's {len(stock.days)} days once: {metrics}"
        )


def _record_stock_metadata(release: Release, stock: StockBalances) -> None:
    days, calendar = (
        [str(date_range.first), str(date_range.last)]
        for date_range in (stock.days, stock.calendar)
    )
    release.note(
        INTERVALS_TABLE, days=days, calendar=calendar, ids_trimmed=stock.ids_trimmed
    )
