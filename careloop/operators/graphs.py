"""Graph traversal to any depth, with an iteration count logarithmic in that depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from careloop.operators.keyed import salted_join
from careloop.sources.scratch import IterationScratch


def ancestors(parents: DataFrame) -> DataFrame:
    """Compute the transitive closure ``(node, ancestor)`` of a table with one ``(node, parent)`` row per node.

    A path ends at a null or unknown parent, or at a cycle. Each iteration doubles the distance covered.
    """
    scratch = IterationScratch()
    known_nodes = parents.selectExpr("node AS ancestor")
    edges = parents.where("node <> parent").selectExpr(
        "node", "parent AS ancestor", "1L AS distance"
    )
    pairs = scratch.materialize(edges.join(known_nodes, "ancestor", "left_semi"))
    max_distance = 1
    while not (frontier := pairs.where(col("distance") == max_distance)).isEmpty():
        extended = (
            frontier.selectExpr("node", "ancestor AS via")
            .join(pairs.withColumnRenamed("node", "via"), "via")
            .where("node <> ancestor")
            .selectExpr("node", "ancestor", f"distance + {max_distance} AS distance")
        )
        shortest = (
            pairs.unionByName(extended)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        pairs = scratch.materialize(shortest)
        max_distance = 2 * max_distance
    return pairs.select("node", "ancestor")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from edges ``(node, other)``, labelling each component by its minimum node.

    The minimum node itself is omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
    the edge count or collects a node's neighbours in a single task.
    """
    scratch = IterationScratch()
    oriented = input_edges.where("node <> other").selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = scratch.materialize(oriented.distinct())
    while not _is_star_forest(edges):
        edges = scratch.materialize(_small_star(_large_star(edges), like=edges))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"], "left", by="high").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _min_neighbours(edges), ["high"], "inner", by="low", like=like
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, links_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND bool_or(links_down)").alias("unsettled")
    )
    return degrees.where("unsettled").isEmpty()
