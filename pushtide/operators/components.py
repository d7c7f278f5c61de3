"""Connected components using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and the edge count never increases.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from pushtide.operators.grouped import with_group_aggregates
from pushtide.storage import checkpoint, staged


def find_component_roots(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Map each connected `node` to `root`, the minimum node in its component. Roots have no row."""
    edges = pairs.filter(col(left) != col(right)).select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    with ExitStack() as stack:
        edges = stack.enter_context(staged(edges.distinct()))
        while not _is_star_forest(edges):
            edges = stack.enter_context(staged(_small_star(_large_star(edges))))
        return checkpoint(edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(lit(2), "node", "root", "root", "node").alias("centre", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], "other", least=(F.min, "other")
    )
    larger_neighbours = neighbours.filter(col("other") > col("centre"))
    return larger_neighbours.select(
        col("other").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, ["node"], "root", least=(F.min, "root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("centre")
    degrees = nodes.agg(count("*").alias("degree"), F.min("other").alias("least"))
    return degrees.filter(
        (col("least") < col("centre")) & (col("degree") > 1)
    ).isEmpty()
