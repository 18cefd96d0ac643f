"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from claimsift.functions.basic import explode_structs, record
from claimsift.operators.skew import lookup
from claimsift.sources.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest node in its component.

    ``pairs`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until the graph is a star forest. The edge count never grows, the iteration count is
    roughly logarithmic in component size, and no task has to collect all of a node's neighbours.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "parent"
    )
    edges = materialize(pairs.select(*endpoints).filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node has exactly one edge."""
    endpoints = (
        record(end=col(name), is_child=name == "node") for name in ("node", "parent")
    )
    by_endpoint = edges.select(explode_structs(*endpoints)).groupBy("end")
    not_converged = bool_or("is_child") & (count("*") > 1)
    return (
        by_endpoint.agg(not_converged.alias("unsettled")).filter("unsettled").count()
        == 0
    )
