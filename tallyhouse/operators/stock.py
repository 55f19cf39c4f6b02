"""Daily stock balances per product, stored as validity intervals.

The daily snapshot has a row for every product and day, but a balance changes only on days with a
receipt or a sale. `StockBalances` therefore stores one row per interval of constant balance. KPIs
weight intervals by their length, and daily rows are generated only when the output needs them. This
avoids joining or sorting a cross join of products and dates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, in_date_range
from tallyhouse.functions.rows import unpivot_sql
from tallyhouse.model import EMPTY_DATE_RANGE, PRODUCTS, RECEIPTS, SALES, DateSpan
from tallyhouse.sources.scratch import materialize, observe_metrics

logger = logging.getLogger(__name__)

QUANTITY_COLUMNS = (
    "cumulative_received_qty",
    "cumulative_sold_qty",
    "quantity_on_hand",
)

# The columns that stock is derived from.
STOCK_INPUT_COLUMNS = {
    PRODUCTS: ("product_id",),
    RECEIPTS: ("product_id", "receipt_date", "received_quantity"),
    SALES: ("product_id", "order_date", "actual_qty_sold"),
}

# SQL expressions for an interval's length in days and whether it is a stockout. A product
# that has never been received or sold is not out of stock.
INTERVAL_DAYS_EXPR = "(datediff(valid_to, valid_from) + 1)"
STOCKOUT_CONDITION = "(quantity_on_hand <= 0 AND greatest(cumulative_received_qty, cumulative_sold_qty) > 0)"

_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 25_000_000


@dataclass(frozen=True)
class StockBalances:
    """End-of-day balances of all products.

    Attributes:
        intervals: `product_id`, `valid_from`, `valid_to` and the three quantities. Each product's
            intervals cover every date in `days` exactly once.
        days: The date range of the snapshot.
        calendar: The widest date range the snapshot could cover, given earlier and later movements.
        ids_trimmed: Whether product ids were trimmed before matching.
    """

    intervals: DataFrame
    days: DateSpan
    calendar: DateSpan
    ids_trimmed: bool

    def daily_rows(self, condition: str = "true") -> DataFrame:
        """Return daily snapshot rows, optionally filtered by a SQL condition on product and quantities."""
        return explode_intervals_balanced(self.intervals.where(condition))

    def during(self, date_range: DateSpan) -> StockBalances:
        """Clip the balances to the intersection of `date_range` and the snapshot's date range."""
        date_range = date_range & self.days
        start = f"DATE'{date_range.first}'"
        end = f"DATE'{date_range.last}'"
        overlapping = self.intervals.where(
            f"valid_from <= {end} AND valid_to >= {start} AND {start} <= {end}"
        )
        clipped = overlapping.selectExpr(
            "product_id",
            f"greatest(valid_from, {start}) AS valid_from",
            f"least(valid_to, {end}) AS valid_to",
            *QUANTITY_COLUMNS,
        )
        return replace(self, intervals=clipped, days=date_range)

    def on(self, snapshot_date: date) -> DataFrame:
        """Return the snapshot rows for a single date."""
        return explode_intervals(
            self.during(DateSpan(snapshot_date, snapshot_date)).intervals
        )

    def on_hand_at(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up `quantity_on_hand` per distinct `product_id` and `snapshot_date`, dropping keys not in the snapshot.

        This is an as-of join by union and forward fill. A range join would pair each key with all its product's intervals.
        """
        lookups = lookup_keys.where(
            in_date_range("snapshot_date", self.days)
        ).selectExpr("product_id", "snapshot_date", "1 AS asked")
        interval_starts = self.intervals.selectExpr(
            "product_id", "valid_from AS snapshot_date", "quantity_on_hand AS balance"
        )
        running_window = "PARTITION BY product_id ORDER BY snapshot_date, asked NULLS FIRST ROWS UNBOUNDED PRECEDING"
        forward_filled = interval_starts.unionByName(
            lookups.distinct(), allowMissingColumns=True
        ).selectExpr(
            "product_id",
            "snapshot_date",
            "asked",
            f"last(balance, true) OVER ({running_window}) AS quantity_on_hand",
        )
        return forward_filled.dropna().drop("asked")

    def by_year(self) -> DataFrame:
        """Split the intervals at year boundaries and add a `year` column."""
        return _split_intervals_by_year(self.intervals)

    def daily_total(self, value_expr: str, output_column: str) -> DataFrame:
        """Sum a SQL expression across all products per `snapshot_date` and `date_key`.

        Each interval emits a positive delta on its first day and a negative one after its last. The running
        sum of these deltas processes at most one row per day, regardless of the number of products.
        """
        start_delta = f"valid_from AS day, {value_expr} AS step"
        end_delta = f"valid_to + 1 AS day, -({value_expr}) AS step"
        deltas = self.by_year().selectExpr(
            "year", unpivot_sql([start_delta, end_delta])
        )
        daily_deltas = deltas.groupBy("year", "day").agg(F.expr("sum(step) AS step"))
        window_spec = "PARTITION BY year ORDER BY day"
        totals = daily_deltas.selectExpr(
            "day AS valid_from",
            f"lead(day) OVER ({window_spec}) - 1 AS valid_to",
            f"sum(step) OVER ({window_spec}) AS {output_column}",
        )
        return explode_intervals(totals.where("valid_to IS NOT NULL"))


def explode_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per day with `snapshot_date`, `date_key`, then its other columns."""
    other_columns = [
        name for name in intervals.columns if name not in ("valid_from", "valid_to")
    ]
    exploded = intervals.selectExpr(
        *other_columns,
        "explode(sequence(unix_date(valid_from), unix_date(valid_to))) AS day",
    )
    daily_df = exploded.selectExpr(
        "date_from_unix_date(day) AS snapshot_date", *other_columns
    )
    return daily_df.select(
        "snapshot_date", date_key("snapshot_date").alias("date_key"), *other_columns
    )


def explode_intervals_balanced(
    intervals: DataFrame, *, by_product: bool = True
) -> DataFrame:
    """Run `explode_intervals` for many products, with partitions sized by output row count.

    An inactive product has one interval but produces a row for every day, so a partition that
    looks small to Spark can explode into billions of rows. Each task generates rows for one year in
    product order, so the written table can be read or overwritten by year and product. Callers that
    sort the output themselves can set `by_product=False` to skip this sort.
    """
    yearly_intervals = _split_intervals_by_year(intervals)
    rows_by_year = dict(
        yearly_intervals.groupBy("year")
        .agg(F.expr(f"sum({INTERVAL_DAYS_EXPR})"))
        .collect()
    )
    if not rows_by_year:
        return explode_intervals(intervals)
    parallelism = intervals.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(
        max(sum(rows_by_year.values()) / parallelism, _MIN_ROWS_PER_TASK),
        _MAX_ROWS_PER_TASK,
    )
    tasks_per_year = ceil(max(rows_by_year.values()) / rows_per_task)
    years = range(min(rows_by_year), max(rows_by_year) + 1)
    partition_id = F.expr(
        f"(year - {years.start}) * {tasks_per_year} + pmod(hash(product_id), {tasks_per_year})"
    )
    repartitioned = yearly_intervals.repartitionById(
        len(years) * tasks_per_year, partition_id
    ).drop("year")
    return explode_intervals(
        repartitioned.sortWithinPartitions("product_id", "valid_from")
        if by_product
        else repartitioned
    )


def movements(
    receipts: DataFrame, sales: DataFrame, *, trim_ids: bool = True
) -> DataFrame:
    """Union receipts and order lines into `product_id`, `day`, `received` and `sold`.

    Sales reduce stock on the order date, by the actual quantity sold.
    """
    id_expr = _product_id_expr(trim_ids)
    inbound = receipts.selectExpr(
        id_expr,
        "receipt_date AS day",
        "nvl(received_quantity, 0) AS received",
        "0 AS sold",
    )
    outbound = sales.selectExpr(
        id_expr, "order_date AS day", "0 AS received", "nvl(actual_qty_sold, 0) AS sold"
    )
    return inbound.unionByName(outbound)


def derive_stock(
    products: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
    calendar: DateSpan,
    *,
    trim_ids: bool = True,
) -> StockBalances:
    """Compute each product's cumulative receipts, cumulative sales and stock on hand, starting from zero.

    The date range spans the earliest to the latest movement of any product, known or not, clipped to
    `calendar`. Movements of unknown products or outside the calendar are ignored; the latter trigger
    a warning. The intervals are materialized eagerly in scratch storage.
    """
    opening_balances = products.selectExpr(
        _product_id_expr(trim_ids), "0L AS received", "0L AS sold"
    )
    intervals, movement_span = _compute_running_balances(
        opening_balances, movements(receipts, sales, trim_ids=trim_ids), calendar
    )
    if len(movement_span & calendar) < len(movement_span):
        logger.warning(
            "movements run from %s, but only those from %s count towards stock",
            movement_span,
            calendar,
        )
    return StockBalances(intervals, calendar, calendar, trim_ids).during(movement_span)


def derive_product_stock(
    product_id: str,
    products: DataFrame,
    receipts: DataFrame,
    sales: DataFrame,
    calendar: DateSpan,
) -> StockBalances:
    """Run `derive_stock` for one trimmed id. Other movements only set the date range, so they aggregate under a null id."""
    id_or_null = F.when(F.trim("product_id") == product_id, product_id)
    products, receipts, sales = (
        df.withColumn("product_id", id_or_null) for df in (products, receipts, sales)
    )
    return derive_stock(products.dropna(subset="product_id"), receipts, sales, calendar)


def derive_stock_for_products(
    stock: StockBalances, product_ids: DataFrame, receipts: DataFrame, sales: DataFrame
) -> StockBalances:
    """Compute balances for `product_ids` only, using the date range and id trimming of `stock`."""
    movements_df = movements(receipts, sales, trim_ids=stock.ids_trimmed).join(
        product_ids, "product_id", "left_semi"
    )
    intervals, _ = _compute_running_balances(
        product_ids.selectExpr("*", "0L AS received", "0L AS sold"),
        movements_df,
        stock.calendar,
    )
    return replace(stock, intervals=intervals, days=stock.calendar).during(stock.days)


def get_distinct_product_ids(df: DataFrame, *, trim_ids: bool) -> DataFrame:
    """Return the distinct `product_id` values, optionally trimmed as in stock derivation."""
    return df.selectExpr(_product_id_expr(trim_ids)).distinct()


def get_movement_date_span(receipts: DataFrame, sales: DataFrame) -> DateSpan:
    """Return the date range from the earliest to the latest movement."""
    start, end = movements(receipts, sales).selectExpr("min(day)", "max(day)").first()
    return DateSpan(start, end) if start else EMPTY_DATE_RANGE


def roll_stock_forward(
    stock: StockBalances, receipts: DataFrame, sales: DataFrame, end_date: date
) -> StockBalances:
    """Incrementally compute balances for the same products after the last day of a non-empty `stock`.

    The result runs to the latest movement, capped at `end_date`. Earlier movements are not read.
    """
    new_range = stock.days.following(end_date)
    opening_balances = stock.on(stock.days.last).selectExpr(
        "product_id",
        "cumulative_received_qty AS received",
        "cumulative_sold_qty AS sold",
    )
    movements_df = movements(receipts, sales, trim_ids=stock.ids_trimmed).where(
        f"day >= DATE'{new_range.first}'"
    )
    intervals, movement_span = _compute_running_balances(
        opening_balances, movements_df, new_range
    )
    return StockBalances(intervals, new_range, new_range, stock.ids_trimmed).during(
        DateSpan(new_range.first, movement_span.last)
    )


def stock_differences(old: StockBalances, new: StockBalances) -> DataFrame:
    """Return the intervals in which a product's balance differs between two versions of the snapshot.

    Each row has `product_id`, `valid_from`, `valid_to`, and each version's quantities in the
    structs `old` and `new`. A struct is null where that version has no row.
    """

    def get_change_points(stock: StockBalances, side: str) -> DataFrame:
        after_last_day = f"IF(valid_to = DATE'{stock.days.last}', valid_to + 1, NULL)"
        return stock.intervals.selectExpr(
            "product_id",
            f"explode(array(valid_from, {after_last_day})) AS day",
            f"struct(valid_to, struct({', '.join(QUANTITY_COLUMNS)}) AS balance) AS {side}",
        ).where("day IS NOT NULL")

    window_spec = "PARTITION BY product_id ORDER BY day"
    change_points = get_change_points(old, "old").unionByName(
        get_change_points(new, "new"), allowMissingColumns=True
    )
    forward_filled = change_points.selectExpr(
        "product_id",
        "day AS valid_from",
        f"lead(day) OVER ({window_spec}) - 1 AS valid_to",
        *(
            f"last({side}, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {side}"
            for side in ("old", "new")
        ),
    )
    balance_exprs = (
        f"IF({side}.valid_to >= valid_from, {side}.balance, NULL) AS {side}"
        for side in ("old", "new")
    )
    intervals = forward_filled.where("valid_from <= valid_to").selectExpr(
        "product_id", "valid_from", "valid_to", *balance_exprs
    )
    return intervals.where("old IS DISTINCT FROM new")


def _split_intervals_by_year(intervals: DataFrame) -> DataFrame:
    exploded = intervals.selectExpr(
        "*", "explode(sequence(year(valid_from), year(valid_to))) AS year"
    )
    return exploded.selectExpr(
        "* EXCEPT (valid_from, valid_to)",
        "greatest(valid_from, make_date(year, 1, 1)) AS valid_from",
        "least(valid_to, make_date(year, 12, 31)) AS valid_to",
    )


def _product_id_expr(trim_ids: bool) -> str:
    return "trim(product_id) AS product_id" if trim_ids else "product_id"


def _compute_running_balances(
    opening_balances: DataFrame, movements_df: DataFrame, calendar: DateSpan
) -> tuple[DataFrame, DateSpan]:
    """Return intervals covering `calendar` for the products in `opening_balances`, and the date span of `movements_df`.

    Movements are pre-aggregated by day, which limits window skew to one movement row per product
    and day. The opening row sorts first and flags its product as known, which avoids a join with
    the dimension. A product's movements outside the calendar collapse into one row that sorts last.
    """
    start = f"DATE'{calendar.first}'"
    end = f"DATE'{calendar.last}'"
    daily_totals = movements_df.groupBy(
        "product_id",
        F.expr(f"IF(day BETWEEN {start} AND {end}, day, NULL) AS valid_from"),
    ).agg(
        F.expr("sum(received) AS received"),
        F.expr("sum(sold) AS sold"),
        F.expr("min(day) AS earliest"),
        F.expr("max(day) AS latest"),
    )
    opening_rows = opening_balances.selectExpr(
        "*", f"{start} AS valid_from", "true AS opening"
    )
    window_spec = (
        "PARTITION BY product_id ORDER BY valid_from NULLS LAST, opening NULLS LAST"
    )
    running_window = f"{window_spec} ROWS UNBOUNDED PRECEDING"
    balances = daily_totals.unionByName(
        opening_rows, allowMissingColumns=True
    ).selectExpr(
        "*",
        f"nvl(lead(valid_from) OVER ({window_spec}) - 1, {end}) AS valid_to",
        f"max(opening) OVER ({running_window}) AS known",
        f"sum(received) OVER ({running_window}) AS cumulative_received_qty",
        f"sum(sold) OVER ({running_window}) AS cumulative_sold_qty",
    )
    balances, observation = observe_metrics(
        balances, earliest="min(earliest)", latest="max(latest)"
    )
    intervals = balances.where("known AND valid_from <= valid_to").selectExpr(
        "product_id",
        "valid_from",
        "valid_to",
        "cumulative_received_qty",
        "cumulative_sold_qty",
        "cumulative_received_qty - cumulative_sold_qty AS quantity_on_hand",
    )
    intervals = materialize(intervals, "stock-intervals")
    span = observation.get
    return intervals, (
        DateSpan(span["earliest"], span["latest"])
        if span["earliest"]
        else EMPTY_DATE_RANGE
    )
