"""Data profiling for raw staging strings and loaded tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import converted
from tallyhouse.functions.rows import unpivot_sql
from tallyhouse.model import Table
from tallyhouse.operators.combining import union_all

# 2^14 buckets give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_currency_strings(staging_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return distinct currency strings per table and column with the parsed `amount`, null if it would fail a load."""
    return union_all(
        _profile_distinct_strings(df, table, "amount", "decimal(14,2)")
        for table, df in staging_dfs.items()
    )


def profile_date_strings(staging_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return distinct date strings per table and column with the `parsed_date`, null if it would fail a load."""
    return union_all(
        _profile_distinct_strings(df, table, "parsed_date", "date")
        for table, df in staging_dfs.items()
    )


def get_string_range(staging_df: DataFrame, column: str) -> DataFrame:
    """Return the minimum and maximum of a string column in code point order."""
    return staging_df.agg(
        F.min(column).alias("min_value"), F.max(column).alias("max_value")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column in one pass: row count, null count, approximate distinct count, and min/max as strings."""

    def build_metrics_sql(name: str) -> str:
        sketch = (
            f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_HLL_LG_CONFIG_K})"
        )
        return f"""'{table_name}' AS table_name, '{name}' AS column_name,
                   count(*) AS row_count, count_if({name} IS NULL) AS null_count,
                   hll_sketch_estimate({sketch}) AS approx_distinct,
                   string(min({name})) AS min_value, string(max({name})) AS max_value"""

    return df.selectExpr(unpivot_sql(map(build_metrics_sql, df.columns)))


def _profile_distinct_strings(
    staging_df: DataFrame, table: Table, output_column: str, data_type: str
) -> DataFrame:
    """Count and parse distinct strings. Aggregating first means each is parsed once rather than once per row."""
    columns = [
        name
        for name in table.converted
        if (table.columns[name] == "date") == (data_type == "date")
    ]
    raw_values = staging_df.unpivot([], columns, "column_name", "raw_text").where(
        "raw_text IS NOT NULL"
    )
    value_counts = raw_values.groupBy("column_name", "raw_text").agg(
        F.expr("count(*) AS row_count")
    )
    parsed = F.coalesce(
        *(
            F.when(F.col("column_name") == name, converted(table, name, "raw_text"))
            for name in columns
        )
    )
    table_name = F.lit(table.staging_name).alias("table_name")
    return value_counts.select(
        table_name,
        "column_name",
        "raw_text",
        parsed.cast(data_type).alias(output_column),
        "row_count",
    )
