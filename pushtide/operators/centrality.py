"""Weighted PageRank on undirected graphs, iterated until its error bound is within tolerance.

The scores solve `score(a) = 0.15 + 0.85 * sum(score(b) * weight(a, b) / strength(b))` over the
neighbours b of a, where a node's strength is the sum of its edge weights. An undirected graph has
real eigenvalues, so Chebyshev acceleration applies; it reduces the error by 44% per iteration
instead of 15%.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    cosh,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    stack,
    when,
    xxhash64,
)

from pushtide.operators.grouped import with_group_aggregates
from pushtide.operators.joins import fits_broadcast, broadcast_if_small, ready_to_join
from pushtide.storage import checkpoint

DAMPING = 0.85

# Nodes with more neighbours than this are salted to spread their edges over several tasks.
EDGES_PER_PART = 50_000

_STEPS_PER_CHECKPOINT = 6


def centrality(edges: DataFrame, graph_col: str, tolerance: float = 0.01) -> DataFrame:
    """Return each `node`, its number of `neighbours` and its PageRank `score` within `tolerance`.

    `edges` has one row per pair of distinct nodes `left` and `right`, with their `weight`.
    `graph_col` identifies independent graphs.
    """
    directed_edges = edges.select(
        graph_col,
        "weight",
        stack(lit(2), "left", "right", "right", "left").alias("node", "target"),
    )
    arcs = checkpoint(
        with_group_aggregates(
            directed_edges,
            [graph_col, "node"],
            "target",
            strength=(F.sum, "weight"),
            neighbours=(F.sum, lit(1)),
        )
    )
    nodes = arcs.select(graph_col, "node", "neighbours", "strength").distinct()
    scores = checkpoint(_initialize_scores(nodes, graph_col))
    transitions = checkpoint(_build_transitions(arcs, scores, graph_col))
    join_hint = "broadcast" if fits_broadcast(scores) else "merge"
    with ready_to_join(
        transitions, [graph_col, "node", "part"], join_hint
    ) as transitions:
        step = _make_iteration_step(transitions, graph_col, join_hint)
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = step(scores)
            scores = checkpoint(scores)
            if _has_converged(scores, graph_col, tolerance):
                return scores.select(graph_col, "node", "neighbours", "score")


def _initialize_scores(nodes: DataFrame, graph_col: str) -> DataFrame:
    """Initialize scores to a mean of 1 from node strength, which approximates undirected PageRank."""
    means = nodes.groupBy(graph_col).agg(avg("strength").alias("mean"))
    initial_score = 1 - DAMPING + DAMPING * col("strength") / col("mean")
    return nodes.join(broadcast_if_small(means), graph_col).withColumns(
        {"guess": initial_score, "last_guess": initial_score, "steps": lit(0)}
    )


def _num_edge_chunks() -> Column:
    return ceil(col("neighbours") / EDGES_PER_PART)


def _build_transitions(arcs: DataFrame, nodes: DataFrame, graph_col: str) -> DataFrame:
    """Compute the transition probability (`share`) from each node to each of its neighbours.

    Every node also gets a self-loop with a null share. This preserves the node's own columns
    through the aggregation, so each iteration reads the previous result only once.
    """
    out_edges = arcs.select(
        graph_col,
        "node",
        pmod(xxhash64("target"), _num_edge_chunks()).alias("part"),
        "target",
        (col("weight") / col("strength")).alias("share"),
    )
    return out_edges.union(nodes.select(graph_col, "node", lit(0), "node", lit(None)))


def _make_iteration_step(
    transitions: DataFrame, graph_col: str, join_hint: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that computes `score` from `guess` and extrapolates the next `guess`.

    The iteration number is a column so that every iteration reuses the same generated code.
    """

    def get_self_value(name: str) -> Column:
        return F.max(when(col("share").isNull(), col(name)))

    iteration = get_self_value("steps")
    rate = math.acosh(1 / DAMPING)
    chebyshev = 2 / DAMPING * cosh(iteration * rate) / cosh((iteration + 1) * rate)
    factor = when(iteration > 0, chebyshev).otherwise(1.0)
    score = 1 - DAMPING + DAMPING * F.sum(col("guess") * col("share"))
    aggregates = [
        get_self_value("neighbours").alias("neighbours"),
        get_self_value("strength").alias("strength"),
        score.alias("score"),
        (factor * score + (1 - factor) * get_self_value("last_guess")).alias("guess"),
        get_self_value("guess").alias("last_guess"),
        (iteration + 1).alias("steps"),
    ]
    salt = explode(sequence(lit(0), _num_edge_chunks() - 1))

    def step(scores: DataFrame) -> DataFrame:
        salted_scores = scores.withColumn("part", salt)
        contributions = transitions.join(
            salted_scores.hint(join_hint), [graph_col, "node", "part"]
        )
        return contributions.groupBy(graph_col, col("target").alias("node")).agg(
            *aggregates
        )

    return step


def _has_converged(scores: DataFrame, graph_col: str, tolerance: float) -> bool:
    """Return whether the residuals bound every score's relative error by `tolerance`.

    A residual of 0.15 at every node would shift each score by its exact value, and a residual of
    0.15 times the strengths would shift it by its strength. With strengths scaled to lie below the
    estimates, a residual below `epsilon` times the sum of the two gives an error below
    `epsilon * (exact + estimate)`.
    """
    epsilon = tolerance / (2 + tolerance)
    residual = F.abs(col("score") - col("last_guess")) / (epsilon * (1 - DAMPING))
    scale_bounds = scores.groupBy(graph_col).agg(
        F.max((residual - 1) / col("strength")).alias("needed"),
        F.min(col("last_guess") / col("strength")).alias("allowed"),
    )
    return scale_bounds.filter(col("needed") > greatest("allowed", lit(0.0))).isEmpty()
