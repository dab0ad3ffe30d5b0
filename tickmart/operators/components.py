"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from tickmart.operators.joins import salted_join
from tickmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column undirected ``edges`` with the smallest node in its ``component``.

    The smallest node itself is omitted. The number of steps is logarithmic in the longest path, and edges
    of high-degree nodes are salted across tasks. Each step is materialized to shared storage.
    """
    endpoint_columns = edges.columns
    parent_edges = edges.select(
        greatest(*endpoint_columns).alias("child"),
        least(*endpoint_columns).alias("parent"),
    )
    parent_edges = materialize(
        parent_edges.filter(col("child") != col("parent")).distinct()
    )
    while not _is_star_forest(nodes := _summarize_nodes(parent_edges)):
        parent_edges = materialize(_large_star(parent_edges, nodes).distinct())
        parent_edges = materialize(
            _small_star(parent_edges, _summarize_nodes(parent_edges)).distinct()
        )
    return parent_edges.select(
        col("child").alias("node"), col("parent").alias("component")
    )


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the minimum of itself and its parents as ``smallest``."""
    endpoints = edges.select(explode(array("child", "parent")).alias("node"), "parent")
    return materialize(
        endpoints.groupBy("node").agg(
            F.min("parent").alias("smallest"), count("*").alias("degree")
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    joined = salted_join(
        edges,
        nodes.withColumnRenamed("node", "parent"),
        "parent",
        size="degree",
        spread_by="child",
    )
    return joined.select("child", col("smallest").alias("parent"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    new_child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    joined = salted_join(
        edges,
        nodes.withColumnRenamed("node", "child"),
        "child",
        size="degree",
        spread_by="parent",
    )
    return joined.select(new_child.alias("child"), col("smallest").alias("parent"))


def _is_star_forest(nodes: DataFrame) -> bool:
    """Return whether every child has degree 1, meaning one parent and no children."""
    return nodes.filter((col("smallest") < col("node")) & (col("degree") > 1)).isEmpty()
