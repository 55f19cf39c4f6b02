"""Tests for the query plan and partitioning properties that let jobs scale to large, skewed data."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.model import SUPPLIERS
from tallyhouse.operators import identity
from tallyhouse.operators.combining import join_lookup
from tallyhouse.operators.deliveries import get_matched_sales
from tallyhouse.operators.sales import estimate_distinct_buyers
from tallyhouse.plans.loads import LoadCounts, load_table
from tallyhouse.plans.star import open_star_schema
from tallyhouse.queries import audits, audits_sql, inventory, loading, sales, sales_sql
from tests.builders import (
    assert_tables_equal,
    collect_row_counts,
    collect_rows,
    run_duckdb_sql,
    count_shuffled_rows,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame (one third duplicates with key 0, one third null keys) and its lookup table."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 9_000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id % 3 AS value"
    )
    return skewed_df, spark.range(0, 5_000).selectExpr("id AS key", "-id AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert collect_row_counts(
        join_lookup(skewed_df, lookup_df, ["key"], how)
    ) == collect_row_counts(skewed_df.join(lookup_df, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(skewed):
    partition_ids_df = join_lookup(*skewed, ["key"], "left").select(
        F.spark_partition_id()
    )
    assert max(collect_row_counts(partition_ids_df).values()) < 9_000 / 10


def test_full_lookup_is_broadcast_only_within_threshold(skewed, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "10MB")
    assert "hashpartitioning" not in get_query_plan(
        join_lookup(*skewed, ["key"]), capsys
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert "hashpartitioning" in get_query_plan(join_lookup(*skewed, ["key"]), capsys)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(sales.sales_lines, sales_sql.SALES_LINES, id="lines"),
        pytest.param(
            audits.duplicate_drilldown, audits_sql.DUPLICATE_DRILLDOWN, id="drilldown"
        ),
        pytest.param(
            audits.sales_attribute_drift, audits_sql.SALES_ATTRIBUTE_DRIFT, id="drift"
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, messy_staging, configure, query, statement
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_tables_equal(
        query(spark, messy_staging).toArrow(), run_duckdb_sql(statement, messy_staging)
    )


def test_staging_report_scans_once_and_shuffles_only_required_columns(
    spark, messy_staging, capsys
):
    plan = get_query_plan(sales.sales_by_region(spark, messy_staging), capsys)
    assert plan.count("ReadSchema") == 1
    assert "partial_max(region" in plan
    assert "partial_max(product_name" not in plan


def test_order_lookup_uses_predicate_pushdown(spark, sample_data, capsys):
    assert "PushedFilters: [In(row_id" in get_query_plan(
        sales.order_lookup(spark, str(sample_data / "sf0.01")), capsys
    )


def test_load_scans_staging_twice_and_shuffles_full_rows_once(
    spark, messy_staging, warehouse, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    loading.load_fact_sales(spark, messy_staging, warehouse.root)

    keys_plan, rows_plan = (plan for plan in written_plans if "raw_fact_sales" in plan)
    assert keys_plan.count("raw_fact_sales") == rows_plan.count("raw_fact_sales") == 1
    assert keys_plan.count("Exchange") == 1 and "max(product_name" not in keys_plan
    assert rows_plan.count("Exchange") == 2 and rows_plan.count("Join") == 1


def test_load_validates_hot_key_with_broadcast_join(
    spark, warehouse, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    suppliers_df = spark.range(0, 9_000, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN string(id) END AS supplier_id",
        "string(id) AS supplier_name",
        "1 AS lead_time_days",
    )
    assert load_table(suppliers_df, SUPPLIERS, warehouse) == LoadCounts(
        9_000, 3_000, 6_000, 0
    )
    assert any(
        "SortMergeJoin" in plan and "BroadcastHashJoin" in plan
        for plan in written_plans
    )


@pytest.mark.parametrize(
    "query",
    [sales.sales_lines, audits.duplicate_drilldown, audits.sales_attribute_drift],
)
def test_report_reusing_sales_scans_staging_once(
    spark, messy_staging, configure, written_plans, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    query(spark, messy_staging).write.format("noop").mode("append").save()
    assert sum(plan.count("raw_fact_sales") for plan in written_plans) == 1


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["sparse filter", "crowded filter"]
)
def test_patches_too_large_to_broadcast_avoid_shuffling_unmatched_rows(
    spark, warehouse, configure, monkeypatch, crowded
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    if crowded:
        monkeypatch.setattr("tallyhouse.operators.combining._FILTER_WORDS", 8)
    existing_df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS row_id", "'old' AS name"
    )
    updates_df = spark.range(0, 10_100, 100).selectExpr(
        "nullif(id, 0) AS row_id", "'new' AS name"
    )
    with warehouse.release() as release:
        release.replace("t", existing_df)
        release.upsert("t", updates_df, ["row_id"])

    def check_merged_rows():
        assert collect_row_counts(warehouse.read("t"), "name") == {
            ("old",): 9_900,
            ("new",): 101,
        }

    def check_matched_rows():
        assert collect_row_counts(
            get_matched_sales(updates_df, existing_df), "row_id"
        ) == {(row_id,): 1 for row_id in range(100, 10_000, 100)}

    assert count_shuffled_rows(spark, check_merged_rows) < 2_000
    assert count_shuffled_rows(spark, check_matched_rows) < 2_000


def test_negative_inventory_sorts_once(spark, messy_staging, capsys):
    assert (
        get_query_plan(
            inventory.negative_inventory(spark, messy_staging), capsys
        ).count(") Sort\n")
        == 1
    )


def test_product_stock_derives_one_product_over_full_date_range(spark, messy_staging):
    star = open_star_schema(spark, messy_staging)
    stock = star.product_stock("Idle")
    assert stock.days == star.stock.days
    assert collect_rows(
        spark.read.parquet(*stock.intervals.inputFiles()), "product_id"
    ) == [("Idle",)]


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    nodes = list(range(400))
    random.Random(5).shuffle(nodes)
    chain, star = nodes[:250], nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star[1:]),
        (star[1], star[2]),
    ]
    calls, original_fn = [], identity._settled
    monkeypatch.setattr(
        identity, "_settled", lambda edges_df: calls.append(1) or original_fn(edges_df)
    )

    components_df = identity.connected_components(
        spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges], "high int, low int"
        )
    )

    assert sorted(collect_rows(components_df)) == sorted(
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    )
    assert len(calls) <= 24


def test_distinct_estimates_are_within_tolerance_for_small_and_large_groups(spark):
    sales_df = spark.range(400_000).selectExpr(
        "IF(id = 9, NULL, DATE'2016-01-01') AS order_date",
        "nullif(string(int(log10(id + 1))), '0') AS category",
        "IF(id % 7 = 0, '', string(id % 90000)) AS customer_id",
        "string(id div 2) AS order_id",
    )
    exact_df = (
        sales_df.dropna(subset="order_date")
        .groupBy("category")
        .agg(
            F.count("*"), F.count_distinct("customer_id"), F.count_distinct("order_id")
        )
    )
    estimates = {
        category: metrics
        for _, category, *metrics in collect_rows(estimate_distinct_buyers(sales_df))
    }
    for category, line_count, *distinct_counts in collect_rows(exact_df):
        assert estimates.pop(category) == [
            line_count,
            *(pytest.approx(count, rel=0.03) for count in distinct_counts),
        ]
    assert not estimates
