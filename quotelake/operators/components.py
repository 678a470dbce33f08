"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the longest path length, and the edge count never grows.
Edges always point from a `node` to a smaller `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import lookup
from quotelake.session import materialize


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Point every node directly at its component's root (the minimum node). Roots have no outgoing edge."""
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_merge_parents(materialize(_compress_paths(edges))))
    return edges


def connected_components(symbols: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each symbol with its component's minimum symbol and size, given `edges` from `symbol` to `parent`."""
    edges = contract_to_stars(
        edges.withColumnRenamed("symbol", "node")
    ).withColumnRenamed("node", "symbol")
    members = symbols.join(edges, "symbol", "left").selectExpr(
        "symbol", "coalesce(parent, symbol) AS group_symbol"
    )
    component_sizes = edges.groupBy(F.col("parent").alias("group_symbol")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    joined = lookup(
        members, component_sizes, ["group_symbol"], spread_by="symbol", how="left"
    )
    return joined.selectExpr(
        "symbol", "group_symbol", "coalesce(group_size, 1) AS group_size"
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, ["parent"], spread_by="node", how="left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and attach its other parents to that parent."""
    joined = lookup(edges, _min_parents(edges), ["node"], spread_by="parent")
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
