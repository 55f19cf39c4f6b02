"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.learning.demand import FORECAST_CUTOFF
from tallyhouse.learning.stockout_risk import RISK_CUTOFF
from tallyhouse.model import (
    CALENDAR_END,
    LOADED_TABLES,
    RECEIPTS,
    SALES,
    SALES_UPDATES,
    TRADING_DAYS,
    DateSpan,
    Table,
)
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.kpis import LONG_STOCKOUT_DAYS, OVERSTOCK_YEAR
from tallyhouse.plans import (
    deliveries,
    extracts,
    inspection,
    predictions,
    publishing,
    snapshot,
)
from tallyhouse.plans.audit import audit_warehouse
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.calendar_links import link_facts_to_calendar
from tallyhouse.plans.loads import load_table
from tallyhouse.plans.refresh import refresh_warehouse
from tallyhouse.plans.star import StoredStar
from tallyhouse.queries import audits, inventory, kpis, loading, maintenance, sales
from tallyhouse.queries import predictions as prediction_queries
from tallyhouse.session import start_session
from tallyhouse.sources.staging import DatedSource, Staging
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.deliveries import start_sales_upsert
from tallyhouse.streaming.plumbing import read_landing_stream
from tallyhouse.streaming.totals import (
    start_daily_sales_stream,
    start_stock_balance_stream,
)

_TABLES = {table.name: table for table in LOADED_TABLES}
_QUERIES = {
    name: query
    for module in (
        audits,
        inventory,
        kpis,
        loading,
        maintenance,
        prediction_queries,
        sales,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _date_option(default: date, help_text: str) -> dict:
    return {
        "type": date.fromisoformat,
        "default": default,
        "help": f"{help_text} (default {default})",
    }


# A command's options are looked up here by its function's parameter names.
_OPTIONS = {
    "extracts_folder": {"required": True, "help": "folder of CSV files"},
    "staging": {"required": True, "help": "folder of the staging tables"},
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "target": {"required": True, "help": "folder to publish the results in"},
    "source": {"required": True, "help": "folder of a warehouse or of staging tables"},
    "landing": {
        "required": True,
        "help": "folder in which Parquet files arrive, with a subfolder per staging table",
    },
    "table": {"required": True, "choices": _TABLES},
    "name": {
        "required": True,
        "choices": sorted(_QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "parameter": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "such as year=2017",
    },
    "stored_table": {"required": True, "help": "name of any published table"},
    "statement": {"required": True, "help": "a query in Spark SQL"},
    "first_day": _date_option(TRADING_DAYS.first, "first day of the calendar"),
    "last_day": _date_option(TRADING_DAYS.last, "last day that the snapshot may have"),
    "calendar_end": _date_option(CALENDAR_END, "day to which the calendar is extended"),
    "forecast_cutoff": _date_option(
        FORECAST_CUTOFF, "month end up to which the model may look"
    ),
    "risk_cutoff": _date_option(
        RISK_CUTOFF, "month end up to which the model may look"
    ),
    "year": {
        "type": int,
        "default": OVERSTOCK_YEAR,
        "help": "year of the overstock ranking",
    },
    "threshold": {
        "type": int,
        "default": LONG_STOCKOUT_DAYS,
        "help": "stockout days above which a product counts",
    },
    "strict": {
        "action": "store_true",
        "help": "publish nothing if any row or key is bad",
    },
    "resume": {
        "action": "store_true",
        "help": "keep the tables that a stopped build finished",
    },
    "keep_stored": {
        "action": "store_true",
        "help": "insert new keys instead of replacing the table",
    },
    "untrimmed": {
        "action": "store_true",
        "help": "match product ids with their padding",
    },
    "files_per_batch": {
        "type": int,
        "help": "most files that one batch takes from each table",
    },
    "every": {
        "help": "time between batches, such as '5 minutes'; without it, take what has arrived and end"
    },
}
_FOLDER_TYPES = {"staging": Staging, "warehouse": Warehouse, "target": Warehouse}
_PARSERS = {"int": int, "float": float, "date": date.fromisoformat, "bool": json.loads}
_COMMANDS: dict[str, Callable] = {}


def _command(run: Callable) -> Callable:
    _COMMANDS[run.__name__.replace("_", "-")] = run
    return run


@_command
def stage(spark, extracts_folder, target):
    """Load CSV extracts into the six staging tables."""
    return extracts.stage_csv_extracts(
        extracts.read_extracts(spark, extracts_folder), target
    )


@_command
def import_sales(spark, extracts_folder, warehouse, first_day, calendar_end):
    """Overwrite the sales fact table directly from CSV extracts."""
    records = extracts.read_extracts(spark, extracts_folder)
    return extracts.import_sales_csv(
        records, warehouse, DateSpan(first_day, calendar_end)
    )


@_command
def load(spark, staging, warehouse, table, strict, keep_stored):
    """Load one table from staging."""
    return load_table(
        staging.read(_TABLES[table]),
        _TABLES[table],
        warehouse,
        strict=strict,
        keep_stored=keep_stored,
    )


@_command
def build(spark, staging, warehouse, first_day, last_day, calendar_end, strict, resume):
    """Build the full star schema from staging."""
    return build_warehouse(
        staging,
        warehouse,
        DateSpan(first_day, last_day),
        calendar_end,
        strict=strict,
        resume=resume,
    )


@_command
def link_calendar(spark, warehouse, calendar_end):
    """Extend the calendar and populate the fact tables' date keys."""
    return link_facts_to_calendar(warehouse, calendar_end)


@_command
def append_sales(spark, staging, warehouse, strict):
    """Append new order lines from incremental batches to the sales fact table."""
    deliveries.append_sales_lines(staging.read(SALES_UPDATES), warehouse, strict=strict)


@_command
def merge_sales(spark, staging, warehouse, strict):
    """Upsert corrected and new order lines from incremental batches into the sales fact table."""
    deliveries.merge_sales_updates(
        staging.read(SALES_UPDATES), warehouse, strict=strict
    )


@_command
def admit_sales(spark, staging, warehouse, strict):
    """Upsert only incoming order lines with a known customer and product, and report the rest."""
    return deliveries.merge_valid_sales_deliveries(
        staging.read(SALES_UPDATES), warehouse, strict=strict
    )


@_command
def refresh(spark, staging, warehouse, calendar_end):
    """Merge incremental batches, update the snapshot, and refresh audits, reports and KPIs."""
    return refresh_warehouse(
        staging.read(SALES_UPDATES), staging, warehouse, calendar_end
    )


@_command
def store_snapshot(spark, warehouse, first_day, last_day, untrimmed):
    """Recompute the stock snapshot from the stored fact tables and overwrite it."""
    stock = StoredStar(warehouse.tables()).fresh_stock(
        DateSpan(first_day, last_day), trim_ids=not untrimmed
    )
    snapshot.store_snapshot(stock, warehouse)


@_command
def reload_snapshot(spark, warehouse, untrimmed):
    """Truncate and reload the snapshot, and list the products that changed."""
    return snapshot.reload_snapshot(
        StoredStar(warehouse.tables()).fresh_stock(trim_ids=not untrimmed), warehouse
    )


@_command
def extend_snapshot(spark, warehouse):
    """Roll the snapshot forward to the end of the stored calendar."""
    star = StoredStar(warehouse.tables())
    return snapshot.extend_snapshot(
        star.products,
        star.receipts,
        star.sales,
        get_calendar_range(star.calendar),
        warehouse,
    )


@_command
def restate_snapshot(spark, warehouse):
    """Propagate fact table changes to the snapshot, and list the restated rows."""
    return snapshot.restate_stale_stock(warehouse)


@_command
def compact(spark, warehouse, stored_table):
    """Compact a table into evenly sized files, merging in its patches."""
    with warehouse.release() as release:
        release.compact(stored_table)


@_command
def audit(spark, staging, warehouse, target):
    """Run all data-quality checks and publish their findings."""
    return audit_warehouse(staging, StoredStar(warehouse.tables()), target)


@_command
def audit_snapshot(spark, warehouse, target):
    """Reconcile every stored daily stock row against the fact tables, and publish the findings."""
    return inspection.audit_stored_snapshot(warehouse, target)


@_command
def publish_reports(spark, warehouse, target):
    """Publish the sales reports."""
    return publishing.publish_sales_reports(StoredStar(warehouse.tables()), target)


@_command
def publish_kpis(spark, warehouse, target, year, threshold):
    """Publish the inventory KPIs."""
    return publishing.publish_inventory_kpis(
        StoredStar(warehouse.tables()), target, year, threshold
    )


@_command
def forecast(spark, warehouse, target, forecast_cutoff):
    """Publish a demand forecast for the three months after the cut-off."""
    return predictions.publish_demand_forecast(
        StoredStar(warehouse.tables()), target, forecast_cutoff
    )


@_command
def stockout_risk(spark, warehouse, target, risk_cutoff):
    """Publish each product's stockout risk for the month after the cut-off."""
    return predictions.publish_stockout_risk(
        StoredStar(warehouse.tables()), target, risk_cutoff
    )


@_command
def stream_daily_sales(spark, landing, warehouse, every, files_per_batch):
    """Run the streaming aggregation of revenue by day and category."""
    start_daily_sales_stream(
        _read_landing_stream(spark, landing, SALES, files_per_batch), warehouse, every
    ).awaitTermination()


@_command
def stream_stock_balance(spark, landing, warehouse, every, files_per_batch):
    """Run the streaming aggregation of stock balances by product."""
    streams = (
        _read_landing_stream(spark, landing, table, files_per_batch)
        for table in (RECEIPTS, SALES)
    )
    start_stock_balance_stream(*streams, warehouse, every).awaitTermination()


@_command
def stream_sales_upsert(spark, landing, warehouse, every):
    """Upsert incremental batches into the sales fact table as they arrive."""
    start_sales_upsert(
        _read_landing_stream(spark, landing, SALES_UPDATES), warehouse, every
    ).awaitTermination()


@_command
def query(spark, name, source, parameter, first_day, last_day, calendar_end):
    """Show a report, KPI or check by name. The calendar options apply to staging tables."""
    _, _, *query_params = inspect.signature(_QUERIES[name]).parameters.values()
    parsers = {
        param.name: _PARSERS.get(param.annotation.removesuffix(" | None"), str)
        for param in query_params
    }
    try:
        kwargs = {
            key: parsers[key](raw_value)
            for key, raw_value in (setting.split("=", 1) for setting in parameter)
        }
    except (KeyError, ValueError):
        defaults = ", ".join(f"{param.name}={param.default}" for param in query_params)
        raise SystemExit(
            f"tallyhouse: {name} takes {defaults or 'no parameters'}"
        ) from None
    return _QUERIES[name](
        spark,
        DatedSource(source, DateSpan(first_day, last_day), calendar_end),
        **kwargs,
    )


@_command
def sql(spark, warehouse, statement):
    """Run Spark SQL over the published tables."""
    warehouse.create_views()
    return spark.sql(statement)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the job aborted without publishing."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = start_session(options.pop("master"))
    run = _COMMANDS[options.pop("command")]
    max_rows = options.pop("show")
    stores = {
        name: _FOLDER_TYPES[name](spark, options[name])
        for name in _FOLDER_TYPES
        if name in options
    }
    try:
        result = run(spark, **(options | stores))
    except WarehouseError as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=False)
    elif result is not None:
        print(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A retail stock and sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows of the result to print (default 50)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, run in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for option in list(inspect.signature(run).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser


def _read_landing_stream(
    spark: SparkSession, landing: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    return read_landing_stream(
        spark, f"{landing}/{table.staging_name}", table, files_per_batch
    )
