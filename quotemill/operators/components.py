"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the component size, even for a long chain, and no step collects a node's full adjacency list
in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import salted_join
from quotemill.workspace import materialize


def component_roots(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one edge per node, linking it to its root: the minimum node in its component.

    Input edges must satisfy `parent` < `node`. Roots have no output row. Each `keys` group is a separate graph.
    """
    edges = materialize(edges.select(*keys, "node", "parent").distinct(), "components")
    while not _is_star_forest(edges, keys):
        edges = materialize(_large_stars(edges, keys), "components")
        edges = materialize(_small_stars(edges, keys), "components")
    return edges


def _symmetrize_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.unionByName(
        edges.select(
            *keys, F.col("parent").alias("node"), F.col("node").alias("parent")
        )
    )


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges, keys).groupBy(*keys, "node")
    neighbour_stats = by_node.agg(
        F.min("parent").alias("least"), F.count("*").alias("n")
    )
    return neighbour_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()


def _large_stars(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy(*keys, "node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    joined = salted_join(edges, min_neighbours, [*keys, "parent"], spread_by="node")
    return joined.select(
        *keys, "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_stars(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(*keys, "node").agg(F.min("parent").alias("least"))
    source_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = salted_join(edges, min_neighbours, [*keys, "node"], spread_by="parent")
    return joined.select(
        *keys, source_node.alias("node"), F.col("least").alias("parent")
    ).distinct()
