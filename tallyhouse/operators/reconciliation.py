"""Two-way reconciliation between the stock snapshot and its source movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import unpivot_sql, null_safe_join_condition
from tallyhouse.model import SNAPSHOT, DateSpan
from tallyhouse.operators.audits import find_duplicate_keys
from tallyhouse.operators.combining import join_lookup
from tallyhouse.operators.sizing import can_broadcast_keys
from tallyhouse.operators.stock import (
    QUANTITY_COLUMNS,
    StockBalances,
    get_distinct_product_ids,
)
from tallyhouse.sources.scratch import materialize, observe_metrics

OUTCOME_COUNTED = "counted"

# Dates are grouped into 64-day blocks, so any set of days in a block fits in one bigint bitmap.
# Null dates map to a single bit in the null block.
_DATE_BLOCK_EXPR = "shiftright(unix_date(snapshot_date), 6)"
_DAY_BIT_EXPR = "shiftleft(1L, nvl(unix_date(snapshot_date), 0) & 63)"
_DAY_BITMAP_COLUMNS = ("stored", "derived", "incomplete", "off_calendar")

# SQL for each finding's affected days, computed from the bitmaps of one product and block.
_FINDING_BITMAPS = {
    "repeated": "repeated",
    "null_value": "incomplete",
    "unknown_product": "stored",
    "unknown_day": "off_calendar",
    "missing": "derived & ~stored",
    "surplus": "stored & ~derived",
    "wrong_quantity": "unmatched & derived",
}


def movement_outcomes(
    products: DataFrame, receipts: DataFrame, sales: DataFrame, calendar: DateSpan
) -> DataFrame:
    """Label each receipt and order line with an `outcome`: counted towards stock, or its first exclusion reason."""

    def normalize_movements(
        facts: DataFrame,
        movement_type: str,
        id_column: str,
        date_column: str,
        units_column: str,
    ) -> DataFrame:
        return facts.selectExpr(
            "trim(product_id) AS product_id",
            f"'{movement_type}' AS movement",
            f"string({id_column}) AS movement_id",
            f"{date_column} AS movement_date",
            f"{units_column} AS units",
        )

    inbound = normalize_movements(
        receipts, "receipt", "receipt_id", "receipt_date", "received_quantity"
    )
    movements_df = inbound.unionByName(
        normalize_movements(sales, "sale", "row_id", "order_date", "actual_qty_sold")
    )
    known_products = get_distinct_product_ids(products, trim_ids=True).withColumn(
        "known", F.lit(True)
    )
    return join_lookup(movements_df, known_products, ["product_id"], "left").selectExpr(
        *movements_df.columns,
        f"""CASE WHEN known IS NULL THEN 'unknown_product'
                 WHEN movement_date IS NULL THEN 'undated'
                 WHEN movement_date < DATE'{calendar.first}' THEN 'before_calendar'
                 WHEN movement_date > DATE'{calendar.last}' THEN 'after_calendar'
                 ELSE '{OUTCOME_COUNTED}' END AS outcome""",
    )


def aggregate_movement_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate `movement_outcomes` into row count, units and date range per product, movement type and outcome."""
    return outcomes.groupBy("product_id", "movement", "outcome").agg(
        F.expr("count(*) AS row_count"),
        F.expr("nvl(sum(units), 0) AS units"),
        F.expr("min(movement_date) AS first_date"),
        F.expr("max(movement_date) AS last_date"),
    )


def find_unit_discrepancies(totals: DataFrame, stock: StockBalances) -> DataFrame:
    """Find where counted units from `aggregate_movement_outcomes` differ from the snapshot's closing running totals."""
    cumulative_columns = {
        "receipt": "cumulative_received_qty",
        "sale": "cumulative_sold_qty",
    }
    unpivot_exprs = (
        f"'{movement}' AS movement, -{column} AS units"
        for movement, column in cumulative_columns.items()
    )
    closing = stock.on(stock.days.last).selectExpr(
        "product_id", unpivot_sql(unpivot_exprs)
    )
    combined = (
        totals.where(F.col("outcome") == OUTCOME_COUNTED)
        .select(closing.columns)
        .unionByName(closing)
    )
    return (
        combined.groupBy("product_id", "movement")
        .agg(F.expr("sum(units) AS units"))
        .where("units != 0")
    )


def snapshot_findings(
    stored: DataFrame, derived: StockBalances, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Validate the stored snapshot and return the affected day count and date range per `finding` and product.

    A product and day can be `repeated`, contain a `null_value`, reference an `unknown_product` or an
    `unknown_day`, be `missing` from the stored rows or `surplus` to the derived ones, or have a
    `wrong_quantity`. The comparison is exact, but each stored row is reduced to one bit: map-side aggregation
    builds day bitmaps for rows with the same product and quantities, and only those bitmaps are shuffled.
    """
    blocks = _with_duplicate_days(
        _compare_day_bitmaps(stored, derived, calendar), stored
    )
    finding_structs = ", ".join(
        f"""struct('{finding}' AS finding, sum(bit_count({bitmap})) AS day_count,
                   min({_first_date_expr(bitmap)}) AS first_date, max({_last_date_expr(bitmap)}) AS last_date)"""
        for finding, bitmap in _FINDING_BITMAPS.items()
    )
    return (
        blocks.groupBy("product_id")
        .agg(F.expr(f"array({finding_structs}) AS findings"))
        .join(
            get_distinct_product_ids(products, trim_ids=False).withColumn(
                "known", F.lit(True)
            ),
            "product_id",
            "left",
        )
        .selectExpr("product_id", "known", "inline(findings)")
        .where("day_count > 0 AND (finding != 'unknown_product' OR known IS NULL)")
        .select("finding", "product_id", "day_count", "first_date", "last_date")
    )


def _compare_day_bitmaps(
    stored: DataFrame, derived: StockBalances, calendar: DataFrame
) -> DataFrame:
    """Return the stored `row_count` and six day bitmaps per `product_id` and `block`.

    The bitmaps mark days that are `derived`, `stored` or stored an `odd` number of times, and days with a
    stored row that is `incomplete`, `off_calendar`, or `unmatched` by a derived row with the same quantities.
    """
    calendar_keys = F.broadcast(
        calendar.selectExpr("date_key", "true AS in_calendar").distinct()
    )
    null_condition = " OR ".join(f"{name} IS NULL" for name in SNAPSHOT.columns)
    actual = stored.join(calendar_keys, "date_key", "left").selectExpr(
        "product_id",
        f"{_DATE_BLOCK_EXPR} AS block",
        *QUANTITY_COLUMNS,
        f"{_DAY_BIT_EXPR} AS stored",
        f"IF({null_condition}, {_DAY_BIT_EXPR}, 0) AS incomplete",
        f"IF(date_key IS NOT NULL AND in_calendar IS NULL, {_DAY_BIT_EXPR}, 0) AS off_calendar",
    )
    start = "unix_date(valid_from)"
    end = "unix_date(valid_to)"
    start_mask = f"shiftleft(-1L, greatest({start} - block * 64, 0))"
    end_mask = f"shiftrightunsigned(-1L, greatest(block * 64 + 63 - {end}, 0))"
    expected = derived.intervals.selectExpr(
        "*", f"explode(sequence(shiftright({start}, 6), shiftright({end}, 6))) AS block"
    ).selectExpr(
        "product_id",
        "block",
        *QUANTITY_COLUMNS,
        f"{start_mask} & {end_mask} AS derived",
    )

    combined = actual.unionByName(expected, allowMissingColumns=True)
    balances = combined.groupBy("product_id", "block", *QUANTITY_COLUMNS).agg(
        F.expr("count(stored) AS row_count"),
        F.expr("nvl(bit_xor(stored), 0) AS odd"),
        *(F.expr(f"nvl(bit_or({name}), 0) AS {name}") for name in _DAY_BITMAP_COLUMNS),
    )
    return balances.groupBy("product_id", "block").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("bit_xor(odd) AS odd"),
        F.expr("bit_or(stored & ~derived) AS unmatched"),
        *(F.expr(f"bit_or({name}) AS {name}") for name in _DAY_BITMAP_COLUMNS),
    )


def _with_duplicate_days(blocks: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the `repeated` bitmap to the `_compare_day_bitmaps` output. Duplicates with an odd count get separate rows.

    A day stored an even number of times must be a duplicate. Stored rows are rescanned and counted per day
    only when one extra copy of each such day does not account for a block's row count.
    """
    blocks = blocks.selectExpr(
        "*",
        "stored & ~odd AS repeated",
        "row_count > bit_count(stored) + bit_count(stored & ~odd) AS unsettled",
    )
    blocks, observation = observe_metrics(
        blocks.drop("row_count", "odd"), unsettled="count_if(unsettled)"
    )
    blocks = materialize(blocks, "snapshot-blocks")
    if not observation.get["unsettled"]:
        return blocks

    rescan_keys = blocks.where("unsettled").select("product_id", "block")
    rescan_blocks = rescan_keys.selectExpr("block AS period").distinct()
    candidates = stored.selectExpr(*SNAPSHOT.key, f"{_DATE_BLOCK_EXPR} AS block")
    candidates = candidates.join(
        F.broadcast(rescan_blocks), F.expr("block <=> period"), "left_semi"
    )
    if can_broadcast_keys(stored.sparkSession, observation.get["unsettled"]):
        candidates = candidates.join(
            F.broadcast(rescan_keys),
            null_safe_join_condition(candidates, rescan_keys, rescan_keys.columns),
            "left_semi",
        )
    odd_duplicates = find_duplicate_keys(candidates, candidates.columns).where(
        "row_count % 2 = 1"
    )
    duplicate_bitmaps = odd_duplicates.selectExpr(
        "product_id", "block", f"{_DAY_BIT_EXPR} AS repeated"
    )
    return blocks.unionByName(duplicate_bitmaps, allowMissingColumns=True)


def _first_date_expr(bitmap: str) -> str:
    return f"IF(({bitmap}) = 0, NULL, date_from_unix_date(block * 64 + instr(reverse(bin({bitmap})), '1') - 1))"


def _last_date_expr(bitmap: str) -> str:
    return f"IF(({bitmap}) = 0, NULL, date_from_unix_date(block * 64 + length(bin({bitmap})) - 1))"
