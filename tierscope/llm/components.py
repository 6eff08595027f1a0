"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tierscope.operators.skew import balanced_join
from tierscope.storage.workspace import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edge_list`` has two columns of node ids. No iteration increases the edge count or collects a node's
    neighbours in one task, and the number of iterations is logarithmic in the longest path length.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(oriented.filter(col("node") != col("root")), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min_root = balanced_join(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), "root"
    )
    return with_min_root.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = balanced_join(edges, _min_root_per_node(edges), "node")
    return with_min_root.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    is_unresolved = (F.max("has_root") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unresolved.alias("open"))
        .filter("open")
        .isEmpty()
    )
