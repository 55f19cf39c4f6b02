"""Entity resolution for products whose ids and names change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combining import join_lookup
from tallyhouse.sources.scratch import materialize, observe_metrics


def resolve_product_identities(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Every trimmed product id with the smallest id and the size of its group.

    Two ids are linked if they ever carry the same non-empty name, and a group is whatever a chain
    of links connects. Each id is linked only to the smallest id of a name, never to all the others.
    """
    id_name_exprs = (
        "trim(product_id) AS product_id",
        "nullif(product_name, '') AS product_name",
    )
    product_names = materialize(
        products.selectExpr(*id_name_exprs)
        .unionByName(sales.selectExpr(*id_name_exprs))
        .distinct(),
        "product-names",
    )
    shared_names = (
        product_names.dropna()
        .groupBy("product_name")
        .agg(F.expr("min(product_id) AS low"), F.expr("count(*) AS ids"))
        .where("ids > 1")
        .drop("ids")
    )
    links = join_lookup(
        product_names.dropna(), shared_names, ["product_name"]
    ).selectExpr("product_id AS high", "low")
    members = connected_components(links.where("high > low")).selectExpr(
        "high AS product_id", "low AS group_id"
    )

    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    all_products = (
        product_names.select("product_id")
        .distinct()
        .join(members, "product_id", "left")
    )
    with_group_id = all_products.withColumn(
        "group_id", F.coalesce("group_id", "product_id")
    )
    with_group_size = join_lookup(with_group_id, group_sizes, ["group_id"], "left")
    return with_group_size.selectExpr(
        "product_id", "group_id", "nvl(group_size, 1) AS group_size"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Rewrite edges (`high` > `low`) until each node points directly to the minimum node in its component.

    Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and each iteration halves the length of a path.
    """
    links = materialize(links.distinct(), "links")
    while True:
        links, large_star_changed = _settled(_large_star(links))
        links, small_star_changed = _settled(_small_star(links))
        if not (large_star_changed or small_star_changed):
            return links


def _min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Apply the large-star step: replace each edge's `low` node with that node's minimum neighbour."""
    joined = join_lookup(links, _min_neighbours(links, "low"), ["low"], "left")
    return joined.selectExpr(
        "high", "nvl(lowest, low) AS low", "lowest IS NOT NULL AS changed"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_lookup(links, _min_neighbours(links, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "low != lowest AS changed",
    )


def _settled(links: DataFrame) -> tuple[DataFrame, bool]:
    """Deduplicate and materialize the edges, returning them and whether the step changed any."""
    deduplicated = links.groupBy("high", "low").agg(F.max("changed").alias("changed"))
    deduplicated, metrics = observe_metrics(deduplicated, changed="max(changed)")
    return materialize(deduplicated.drop("changed"), "links"), bool(
        metrics.get["changed"]
    )
