"""Parse the lines of CSV extracts with headers into staging rows.

A file's header, not its name, determines its staging table. Multiline fields are not supported.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import parse_integer
from tallyhouse.functions.csv_fields import parse_csv_fields
from tallyhouse.model import LOADED_TABLES, Table
from tallyhouse.operators.combining import join_lookup
from tallyhouse.operators.sizing import rebalance_for_write
from tallyhouse.sources.scratch import materialize


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the output of `read_lines` once and materialize it in scratch storage. Empty lines are skipped.

    The columns are `file_name` (the full path), `staging_table`, `is_header`, and either the
    record's `fields` or its `reject_reason` and `line_text`.
    """
    headers = (
        lines.where("first_block")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by("line_text", "position").alias("header"))
    )
    header_cases = " ".join(
        f"WHEN '{','.join(table.columns)}' THEN '{table.staging_name}'"
        for table in LOADED_TABLES
    )
    files = headers.selectExpr("*", f"CASE header {header_cases} END AS staging_table")
    parsed_lines = (
        join_lookup(lines, files, ["file_path"])
        .withColumn("like_header", F.expr("first_block AND line_text = header"))
        .where("like_header OR line_text != ''")
        .withColumn("fields", parse_csv_fields("line_text"))
    )
    records = materialize(
        parsed_lines.withColumn("reject_reason", _reject_reason()).selectExpr(
            "file_path AS file_name",
            "staging_table",
            "like_header",
            "IF(reject_reason IS NULL, fields, NULL) AS fields",
            "reject_reason",
            "IF(reject_reason IS NULL, NULL, line_text) AS line_text",
        ),
        "csv-records",
    )

    # Input splits have no line numbers, and a data record may be identical to the header. Treat
    # one matching line per file as the header and any others as data.
    is_first_match = (
        F.row_number().over(Window.partitionBy("file_name").orderBy("like_header")) == 1
    )
    header_candidates = records.where("like_header").withColumn(
        "is_header", is_first_match
    )
    data_records = records.where("NOT like_header").withColumn(
        "is_header", F.lit(False)
    )
    return data_records.unionByName(
        header_candidates.where("is_header OR line_text IS DISTINCT FROM ''")
    ).drop("like_header")


def staged_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return the well-formed records for `table`, cast to its staging schema."""
    table_records = records.where(
        f"staging_table = '{table.staging_name}' AND reject_reason IS NULL AND NOT is_header"
    )
    columns = enumerate(table.staging_columns.items())
    return table_records.selectExpr(
        *(
            f"CAST(fields[{index}] AS {dtype}) AS {name}"
            for index, (name, dtype) in columns
        )
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the records that cannot be staged, with their source file and reject reason."""
    malformed = records.where("reject_reason IS NOT NULL AND NOT is_header")
    return rebalance_for_write(
        malformed.select("file_name", "staging_table", "line_text", "reject_reason")
    )


def summarize_files(records: DataFrame) -> DataFrame:
    """Count staged and malformed records per file, plus the null fields and text characters in staged records."""

    def count_text_chars(table: Table) -> Column:
        string_fields = (
            f"fields[{index}]"
            for index, dtype in enumerate(table.staging_columns.values())
            if dtype == "string"
        )
        return F.expr(f"length(concat_ws('', {', '.join(string_fields)}))")

    with_metrics = records.withColumns(
        {
            "staged": F.expr("reject_reason IS NULL AND NOT is_header"),
            "chars": _case_by_staging_table(count_text_chars),
        }
    )
    return with_metrics.groupBy("file_name", "staging_table").agg(
        F.expr("count_if(staged) AS staged_rows"),
        F.expr("count_if(NOT staged AND NOT is_header) AS bad_rows"),
        F.expr(
            "sum(IF(staged, size(fields) - size(array_compact(fields)), 0)) AS null_fields"
        ),
        F.expr("sum(IF(staged, chars, 0)) AS text_chars"),
    )


def _case_by_staging_table(build_expr: Callable[[Table], Column]) -> Column:
    """Build a CASE expression that evaluates `build_expr(table)` for each record's staging table."""
    cases = F
    for table in LOADED_TABLES:
        cases = cases.when(
            F.expr(f"staging_table = '{table.staging_name}'"), build_expr(table)
        )
    return cases


def _reject_reason() -> Column:
    def get_field_error(table: Table) -> Column:
        parse_failures = (
            F.expr(f"fields[{index}] IS NOT NULL")
            & parse_integer(f"fields[{index}]", dtype).isNull()
            for index, dtype in enumerate(table.staging_columns.values())
            if dtype != "string"
        )
        field_count_error = F.when(
            F.expr(f"size(fields) != {len(table.columns)}"), "wrong number of fields"
        )
        return field_count_error.when(
            reduce(operator.or_, parse_failures, F.lit(False)), "unreadable integer"
        )

    return (
        F.when(F.isnull("staging_table"), "unknown header")
        .when(F.isnull("fields"), "malformed quotes")
        .otherwise(_case_by_staging_table(get_field_error))
    )
