"""Weighted PageRank, solved as a linear system.

With A the damped transition matrix, the scores are proportional to the solution of x = 1 + A x, so
dangling nodes need no special handling (Del Corso, Gullí and Romani, 2005). Each cycle runs a few
fixed-point iterations, each of which shuffles at most one value per edge. The next cycle starts from the
combination of recent results that minimizes the residual (Anderson acceleration; Anderson, 1965). On cyclic
graphs this takes about half as many passes over the edges as plain iteration.
"""

from __future__ import annotations

from itertools import count, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.operators.joins import join_aggregate
from stagebook.operators.ordering import has_large_group
from stagebook.sources.folders import materialize

STEPS_PER_CYCLE = 6
MAX_HISTORY_CYCLES = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each node's weight_out, weight_in and score from edges with source, target and a positive weight.

    Scores sum to 1. They have converged once no score's relative change over a full cycle exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    nodes = materialize(_compute_node_weights(edges))
    transitions = materialize(_build_transitions(edges, nodes, damping))
    has_hub = has_large_group(edges, ["source"])

    state, history, min_residual_norm, inner_products = (
        nodes.withColumn("x", F.lit(1.0)),
        [],
        float("inf"),
        {},
    )
    for cycle in count():
        result, residual = F.col(f"result{cycle}"), F.col(f"change{cycle}")
        scores = state.select("node", "x")
        for _ in range(STEPS_PER_CYCLE):
            scores = propagate_scores(scores, transitions, has_hub)
        state = state.join(scores.toDF("node", f"result{cycle}"), "node")
        state = materialize(state.withColumn(f"change{cycle}", result - F.col("x")))
        history = [*history, cycle][-MAX_HISTORY_CYCLES:]
        residual_norm, max_relative_change, score_sum, *new_products = state.agg(
            F.sum(F.abs(residual)),
            F.max(F.abs(residual) / F.greatest(result, F.lit(1.0))),
            F.sum(result),
            *(F.sum(residual * F.col(f"change{i}")) for i in history),
        ).first()
        if max_relative_change is None or max_relative_change <= tolerance:
            return state.select(
                *nodes.columns, (result / F.lit(score_sum)).alias("score")
            )

        inner_products |= {
            frozenset({i, cycle}): value for i, value in zip(history, new_products)
        }
        # Plain iteration always reduces the residual. If acceleration didn't, restart with a plain cycle.
        if residual_norm >= min_residual_norm:
            history = [cycle]
        min_residual_norm = min(residual_norm, min_residual_norm)
        weights = _solve_min_norm_weights(
            np.array(
                [[inner_products[frozenset({i, j})] for i in history] for j in history]
            )
        )
        next_x = sum(
            F.col(f"result{i}") * weight for i, weight in zip(history, weights)
        )
        history_cols = (
            f"{prefix}{i}" for prefix, i in product(("result", "change"), history)
        )
        state = state.select(*nodes.columns, *history_cols, next_x.alias("x"))


def propagate_scores(
    scores: DataFrame, transitions: DataFrame, has_hub: bool
) -> DataFrame:
    """Run one iteration, updating each ``node``'s ``x`` to 1 + A x."""
    # A plain join reuses the previous iteration's partitioning; skew from a hub node justifies an extra shuffle.
    joined = (
        join_aggregate(transitions, scores, ["node"])
        if has_hub
        else transitions.join(scores, "node")
    )
    return joined.groupBy(F.col("target").alias("node")).agg(
        F.expr("1 + sum(share * x) AS x")
    )


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    weight, zero = F.col("weight"), F.lit(0)
    outgoing = edges.select("source", weight, zero).toDF(
        "node", "weight_out", "weight_in"
    )
    return (
        outgoing.union(edges.select("target", zero, weight))
        .groupBy("node")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        )
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the entries of A, plus zero-weight self-loops so nodes without incoming edges aren't dropped."""
    out_edges = edges.withColumnRenamed("source", "node").join(nodes, "node")
    share = damping * F.col("weight") / F.col("weight_out")
    self_loops = nodes.where(F.col("weight_in") == 0).select("node", "node", F.lit(0.0))
    return out_edges.select("node", "target", share.alias("share")).union(self_loops)


def _solve_min_norm_weights(gram: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, of the minimum-norm combination of the vectors with this Gram matrix."""
    norms = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(
            gram / np.outer(norms, norms) + 1e-14 * np.eye(len(gram)), 1 / norms
        )
        / norms
    )
    return (weights / weights.sum()).tolist()
