"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.operators.joins import enrich
from smeltline.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the smallest node in its connected component.

    ``edges`` must have two columns of the same type. The smallest node of each component has no
    row in the output.

    Uses the large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never increases, a chain converges in about log(length)
    iterations, and a node's neighbours are aggregated to their minimum rather than collected.
    """
    canonical_edges = materialize(
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(_small_star(_large_star(canonical_edges)))
    return canonical_edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return enrich(edges, _find_min_neighbours(edges), {"low": "node"}).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        enrich(edges, _find_min_neighbours(edges), {"high": "node"})
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, has_lesser)")
        .groupBy("node")
        .agg(F.expr("bool_or(has_lesser) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
