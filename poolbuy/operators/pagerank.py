"""Weighted PageRank with a guaranteed relative error bound for every node.

Up to a scale factor, the scores solve ``x = 1 + flow(x)``, where ``flow`` propagates each node's damped score
along its edges. Dangling nodes (no outgoing edges) affect only that factor. Nodes without incoming edges score 1,
so their contributions are added once to ``base``, and only edges between the remaining nodes are iterated.

The solver tracks a partial ``score`` and a residual that has yet to be accumulated and propagated. If every
residual is within a given fraction of its node's base, that fraction also bounds every score's relative error.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from poolbuy.operators.frames import clear_partitioning, union_all
from poolbuy.sources.scratch import materialize, materialize_with_metrics

# Iterations between materializations of the state: plain ones first, then those whose residuals are extrapolated.
PLAIN_ITERATIONS = 6
EXTRAPOLATION_ITERATIONS = 6
_RESIDUAL_COLUMNS = [f"residual_{i}" for i in range(EXTRAPOLATION_ITERATIONS + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``in_degree`` and ``score`` for each ``node`` with incoming edges. Scores average 1 over all graph nodes.

    ``edges`` must have one row per ``source`` and ``target``, with a positive ``weight``.
    """
    # Normalized weights sum to 1 per source, so summing them over nodes without incoming edges counts those nodes.
    source_only_weight = F.expr("coalesce(sum(IF(is_inner, 0, share)), 0)")
    normalized_edges, source_only_metrics = materialize_with_metrics(
        _normalize_edge_weights(materialize(edges)), count=source_only_weight
    )
    target_nodes, target_metrics = materialize_with_metrics(
        normalized_edges.groupBy(col("target").alias("node")).agg(
            count("*").alias("in_degree"),
            (1 + damping * source_only_weight).alias("base"),
        ),
        count=count("*"),
    )
    inner_edges = normalized_edges.filter("is_inner").select(
        "source", "target", (damping * col("share")).alias("share")
    )

    # Tighten the tolerance: normalizing divides by a sum with the same relative error, which can double the error.
    scores = _solve(target_nodes, inner_edges, tolerance / (2 + tolerance))
    score_sum = scores.agg(F.sum("score")).first()[0] or 1.0
    scale = (source_only_metrics["count"] + target_metrics["count"]) / (
        source_only_metrics["count"] + score_sum
    )
    return scores.select("node", "in_degree", (col("score") * scale).alias("score"))


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Normalize weights per source into ``share``, and set ``is_inner`` if the edge's source has incoming edges."""
    sources = (
        edges.selectExpr(
            "stack(2, source, weight, false, target, NULL, true) AS (source, weight, receives)"
        )
        .groupBy("source")
        .agg(F.sum("weight").alias("out_weight"), F.max("receives").alias("is_inner"))
    )
    return edges.join(clear_partitioning(sources, "source"), "source").selectExpr(
        "source", "target", "weight / out_weight AS share", "is_inner"
    )


def _solve(nodes: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Add ``score`` to ``nodes`` by propagating residuals until all are within the relative ``tolerance``."""
    edges_with_self_loops = union_all(
        [edges, nodes.selectExpr("node AS source", "node AS target")]
    )
    residual_col = _RESIDUAL_COLUMNS[0]
    state = nodes.selectExpr("*", "0D AS score", f"base AS {residual_col}")
    while True:
        for _ in range(PLAIN_ITERATIONS):
            state = _propagate(
                state,
                edges_with_self_loops,
                kept={"score": f"score + {residual_col}"},
                sent=residual_col,
                received=residual_col,
            )
        for input_col, output_col in pairwise(_RESIDUAL_COLUMNS):
            state = _propagate(
                state,
                edges_with_self_loops,
                {column: column for column in state.columns[1:]},
                input_col,
                output_col,
            )
        state = materialize(state.join(nodes, "node"))

        weights, error = _fit_extrapolation_weights(state)
        # To restart from the combined residual, add each residual to the score, scaled by the sum of the later weights.
        updated_score = col("score") + _combine_residuals(1 - np.cumsum(weights))
        state = state.select(
            *nodes.columns,
            updated_score.alias("score"),
            _combine_residuals(weights).alias(residual_col),
        )
        if error <= tolerance:
            return state


def _propagate(
    state: DataFrame, edges: DataFrame, kept: dict[str, str], sent: str, received: str
) -> DataFrame:
    """Propagate the ``sent`` column along the edges, summing the weighted values into ``received``.

    Each node's self-loop with a null ``share`` carries the ``kept`` expressions through the aggregation. This way
    ``state`` is read once, and chained iterations form a single plan that shuffles the edges only once.
    """
    passthrough_cols = (
        F.expr(f"sum(IF(share IS NULL, {expr}, 0)) AS {name}")
        for name, expr in kept.items()
    )
    return (
        edges.join(clear_partitioning(state, "node"), F.expr("source = node"))
        .groupBy(F.expr("target AS node"))
        .agg(
            *passthrough_cols, F.expr(f"coalesce(sum(share * {sent}), 0) AS {received}")
        )
    )


def _fit_extrapolation_weights(state: DataFrame) -> tuple[np.ndarray, float]:
    """Return residual weights that sum to 1, and the maximum relative residual after applying them.

    Residuals in short cycles decay only by the damping factor. A least-squares combination cancels them
    (reduced rank extrapolation), saving over half the iterations. It is used only if its L1 norm is lower
    than that of the last residual, which preserves the convergence guarantee of plain iteration.
    """
    candidates = [np.eye(len(_RESIDUAL_COLUMNS))[-1]]
    gram = _gram_matrix(state)
    if (norms := np.sqrt(np.diag(gram))).all():
        weights = (
            np.linalg.solve(
                gram / np.outer(norms, norms) + 1e-13 * np.eye(len(norms)), 1 / norms
            )
            / norms
        )
        candidates.append(weights / weights.sum())

    abs_residuals = [F.abs(_combine_residuals(weights)) for weights in candidates]
    errors = state.agg(
        *(
            struct(F.sum(residual), F.max(residual / col("base")))
            for residual in abs_residuals
        )
    ).first()
    weights, (_, max_error) = min(
        zip(candidates, errors), key=lambda candidate: candidate[1][0] or 0.0
    )
    return weights, max_error or 0.0


def _gram_matrix(state: DataFrame) -> np.ndarray:
    """Compute the pairwise inner products of the residual columns, each divided by the node's base."""
    products = (
        f"sum({x} * {y} / (base * base))"
        for x, y in combinations_with_replacement(_RESIDUAL_COLUMNS, 2)
    )
    gram = np.zeros((len(_RESIDUAL_COLUMNS), len(_RESIDUAL_COLUMNS)))
    gram[np.triu_indices_from(gram)] = [
        product or 0.0 for product in state.selectExpr(*products).first()
    ]
    return gram + np.triu(gram, 1).T


def _combine_residuals(weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{weight:.17e}D * {column}"
            for weight, column in zip(weights, _RESIDUAL_COLUMNS)
        )
    )
