"""Ingestion jobs for CSV extracts. Both jobs take the output of `read_extracts`."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import (
    CALENDAR,
    CALENDAR_DAYS,
    CUSTOMERS,
    LOADED_TABLES,
    PRODUCTS,
    SALES,
    DateSpan,
)
from tallyhouse.operators.audits import find_orphan_keys
from tallyhouse.operators.calendar import build_dim_date, extend_dim_date
from tallyhouse.operators.extracts import (
    summarize_files,
    get_malformed_records,
    parse_records,
    staged_rows,
)
from tallyhouse.plans.loads import LoadCounts, write_load
from tallyhouse.plans.snapshot import mark_stock_stale
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_extracts import read_lines, list_skipped_files
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MALFORMED_RECORDS_TABLE = "quarantine_csv_records"


def read_extracts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read and parse all CSV files with headers under `input_dir`.

    Every file is accounted for. An empty file has no records. A file that Spark skips because of its
    name counts as one malformed record, so that it appears in the summary and the quarantine table.
    """
    records = parse_records(read_lines(spark, input_dir))
    skipped_files = list_skipped_files(spark, input_dir)
    if not skipped_files:
        return records
    logger.warning(
        "%d files in %s are empty or have hidden names, such as %s",
        len(skipped_files),
        input_dir,
        skipped_files[0][0],
    )
    skipped_df = spark.createDataFrame(
        skipped_files, "file_name string, reject_reason string"
    )
    return records.unionByName(
        skipped_df.selectExpr("*", "reject_reason IS NULL AS is_header"),
        allowMissingColumns=True,
    )


def stage_csv_extracts(records: DataFrame, target: Warehouse) -> DataFrame:
    """Overwrite the six staging tables in `target`, quarantine malformed records, and return a per-file summary.

    The target can then be used as the staging directory of any job.
    """
    staging_tables = {
        table.staging_name: staged_rows(records, table) for table in LOADED_TABLES
    }
    with target.release() as release:
        release.replace_all(
            {**staging_tables, MALFORMED_RECORDS_TABLE: get_malformed_records(records)}
        )
    return summarize_files(records)


def import_sales_csv(
    records: DataFrame, warehouse: Warehouse, date_range: DateSpan = CALENDAR_DAYS
) -> LoadCounts:
    """Overwrite the sales fact table with the order lines from the extracts.

    Date keys come from a date dimension covering `date_range`. Also publishes malformed records,
    rejected rows, and the IDs missing from the extracts' own customer and product files.
    """
    with warehouse.release() as release:
        if CALENDAR.name in release:
            calendar = extend_dim_date(release.read(CALENDAR.name), date_range)
        else:
            calendar = build_dim_date(release.spark, date_range)
        counts, _ = run_concurrently(
            release.spark,
            [
                partial(
                    write_load, release, staged_rows(records, SALES), SALES, calendar
                ),
                partial(
                    release.replace_all,
                    {
                        CALENDAR.name: calendar,
                        MALFORMED_RECORDS_TABLE: get_malformed_records(records),
                    },
                ),
            ],
        )
        mark_stock_stale(release)
        sales = release.read(SALES.name)
        release.replace_all(
            {
                "orphan_sales_customers": find_orphan_keys(
                    sales, staged_rows(records, CUSTOMERS), "customer_id"
                ),
                "orphan_sales_products": find_orphan_keys(
                    sales, staged_rows(records, PRODUCTS), "product_id"
                ),
            }
        )
    return counts
