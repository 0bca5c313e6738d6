"""Graph algorithms built on iterative joins. Each iteration is materialized to keep plans short and recovery cheap."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import (
    LookupTable,
    broadcast_limit,
    repeated_lookup,
    row_size_sql,
)
from ledgerflow.operators.union_find import find_roots, union_sets
from ledgerflow.storage import materialize, materialize_with_metrics

MAX_ITERATIONS = 200
SIDES = ("left", "right")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`a`, `b`) edges with a representative node as its `component`, ignoring self-loops.

    Uses randomised contraction (Boegeholz et al., "In-database connected component analysis",
    2020). Each node is merged into its neighbour with the lowest hash and the edges are relabelled. The graph
    shrinks by a constant factor per iteration, regardless of its diameter. Once the remainder is small enough
    to broadcast, and so fits in any task, a single task finishes it with union-find to save the last iterations.
    """
    mappings: list[LookupTable] = []
    for iteration in count():
        canonical_edges = edges.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        canonical_edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(),
            n_bytes=F.expr(f"sum({row_size_sql(canonical_edges)})"),
        )
        if not metrics["n_bytes"]:
            break
        if metrics["n_bytes"] < broadcast_limit(edges.sparkSession):
            remaining_edges = canonical_edges.toDF("node", "component")
            mappings.append(
                LookupTable(
                    remaining_edges.coalesce(1).mapInArrow(
                        _find_local_components, remaining_edges.schema
                    ),
                    ["node"],
                )
            )
            break
        endpoints = canonical_edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(
                _random_priority("a", iteration), _random_priority("b", iteration)
            ).alias("draw"),
        )
        mapping = LookupTable(
            endpoints.groupBy("node").agg(F.min("draw")["node"].alias("component")),
            ["node"],
        )
        mappings.append(mapping)
        edges = mapping.join(canonical_edges.selectExpr("a AS node", "b")).selectExpr(
            "component AS a", "b AS node"
        )
        edges = mapping.join(edges).selectExpr("a", "component AS b")
    if not mappings:
        return canonical_edges.selectExpr("a AS node", "a AS component")

    # Compose the mappings in reverse order to keep each join as small as that iteration's graph.
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = components.join(
            mapping.table.selectExpr("node AS origin", "component AS node"), "left"
        )
        composed = joined.selectExpr(
            "origin AS node", "coalesce(component, node) AS component"
        )
        components = LookupTable(composed, ["node"])
    return components.table


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        [chunk for column in edges.columns for chunk in column.chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    parents = np.arange(len(endpoints.dictionary))
    union_sets(parents, *np.split(endpoints.indices.to_numpy(), 2))
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes.take(find_roots(parents, np.arange(len(nodes)))),
        }
    )


def _random_priority(node_column: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(node_column, F.lit(iteration)).alias("hash"),
        F.col(node_column).alias("node"),
    )


def bipartite_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank on an undirected graph with one row per edge: `left`, `right` and a positive `weight`.

    Returns `side`, `node`, `n_neighbours` and `score`. Each score has a relative error of at most
    `tolerance`.

    Right scores are derived from left scores, so only the left side is iterated. With Chebyshev
    acceleration this takes about eight sweeps, compared with thirty for plain iteration.
    """
    edges = materialize(edges)
    endpoints = F.array(
        *[
            F.struct(F.lit(side).alias("side"), F.col(side).alias("node"))
            for side in SIDES
        ]
    )
    nodes = (
        edges.select(F.inline(endpoints), "weight")
        .groupBy("side", "node")
        .agg(*_degree_aggregates())
    )
    bytes_by_side = {
        side: F.sum(F.when(F.col("side") == side, F.expr(row_size_sql(nodes))))
        for side in SIDES
    }
    nodes, metrics = materialize_with_metrics(nodes, n=F.count("*"), **bytes_by_side)
    if not metrics["n"]:
        return nodes.withColumnRenamed("strength", "score")
    teleport_score = (1 - damping) / metrics["n"]

    with ExitStack() as stack:
        edge_joins = {
            side: stack.enter_context(repeated_lookup(edges, [side], metrics[side]))
            for side in SIDES
        }

        def propagate_scores(scores: DataFrame, source: str, target: str) -> DataFrame:
            """Compute the scores of the `target` side from those of the `source` side."""
            contributions = edge_joins[source](
                scores.selectExpr(f"node AS {source}", "score / strength AS rate")
            )
            score = teleport_score + damping * F.sum(F.col("weight") * F.col("rate"))
            return contributions.groupBy(F.col(target).alias("node")).agg(
                *_degree_aggregates(), score.alias("score")
            )

        left_scores = _solve_fixed_point(
            lambda scores: propagate_scores(
                propagate_scores(scores, "left", "right"), "right", "left"
            ),
            propagate_scores(
                nodes.filter("side = 'right'").withColumn(
                    "score", F.lit(teleport_score)
                ),
                "right",
                "left",
            ),
            damping**2,
            tolerance,
        )
        right_scores = materialize(propagate_scores(left_scores, "left", "right"))
    columns = ["node", "n_neighbours", "score"]
    return left_scores.selectExpr("'left' AS side", *columns).union(
        right_scores.selectExpr("'right' AS side", *columns)
    )


def _degree_aggregates() -> list[Column]:
    return [F.count("*").alias("n_neighbours"), F.sum("weight").alias("strength")]


def _solve_fixed_point(
    sweep: Callable[[DataFrame], DataFrame],
    constant: DataFrame,
    contraction: float,
    tolerance: float,
) -> DataFrame:
    """Solve x = `sweep`(x) = Gx + `constant` for the `score` of each `node` using Chebyshev iteration.

    G must be non-negative with eigenvalues between 0 and `contraction`. If every node's residual, relative
    to its constant term, is within `tolerance`, then so is the relative error of every score.
    """
    score = F.col("score")
    state = materialize(
        constant.withColumns(
            {"constant": score, "score": score / (1 - contraction), "step": F.lit(0.0)}
        )
    )
    centre = 1 - contraction / 2
    radius = contraction / 2
    residual = F.col("swept") - score
    ratio, step = radius / centre, residual / centre
    for _ in range(MAX_ITERATIONS):
        joined = state.join(sweep(state).selectExpr("node", "score AS swept"), "node")
        next_state = joined.withColumns(
            {
                "score": score + step,
                "step": step,
                "error": F.abs(residual) / F.col("constant"),
            }
        )
        state, metrics = materialize_with_metrics(next_state, error=F.max("error"))
        if metrics["error"] <= tolerance:
            # One plain sweep from the scores that just met the tolerance reduces the error further.
            return state.withColumn("score", F.col("swept"))
        state = state.drop("swept", "error")
        ratio, previous_ratio = 1 / (2 * centre / radius - ratio), ratio
        step = ratio * previous_ratio * F.col("step") + 2 * ratio / radius * residual
    raise ArithmeticError(f"no convergence in {MAX_ITERATIONS} sweeps")
