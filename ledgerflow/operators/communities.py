"""Community detection in bipartite graphs using modularity-based label propagation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import (
    LookupTable,
    broadcast_limit,
    lookup_join,
    repeated_lookup,
    row_size_sql,
)
from ledgerflow.storage import materialize_with_metrics

ONE_WAY_EVERY = 3
# Round gains so that the order in which partial sums are merged can't affect tie-breaking.
GAIN_DIGITS = 6


def propagate_communities(
    edges: DataFrame,
    min_weight_share: float = 0.05,
    tolerance: float = 1e-3,
    max_sweeps: int = 200,
) -> DataFrame:
    """Assign a `community` to every `left` node, given one row per (`left`, `right`) pair with a count as `weight`.

    Each left node starts in a singleton community. In each sweep, right nodes propagate their adjacent
    communities to their neighbours, and each left node joins the one with the highest gain (observed minus
    expected reach). Its current community is always a candidate. Modularity is computed over all edges.

    With singleton communities, propagating every label would pair up all clients of a supplier. So in the
    first phase a right node propagates only communities with at least `min_weight_share` of its weight, or
    else its top community, which is linear in the number of edges. The second phase considers all communities:
    an exact bound on the gain prunes those that can't beat the current one, and only the rest are scored.

    Each phase ends when no node prefers another community, or when `ONE_WAY_EVERY` consecutive sweeps fail to
    improve modularity by `tolerance`, and keeps the best labels found. Raises ArithmeticError if modularity
    is still rising after `max_sweeps`.
    """
    edges = lookup_join(
        edges,
        edges.groupBy("right").agg(F.sum("weight").alias("right_total")),
        ["right"],
    )
    edges, edge_metrics = materialize_with_metrics(
        edges, weight=F.sum("weight"), n_bytes=F.expr(f"sum({row_size_sql(edges)})")
    )
    nodes = (
        edges.groupBy("left")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("community", F.col("left"))
    )
    nodes, node_metrics = materialize_with_metrics(
        nodes, n=F.count("*"), longest=F.max(F.expr(row_size_sql(nodes)))
    )
    if not node_metrics["n"]:
        return nodes.select("left", "community")
    node_bytes = node_metrics["n"] * node_metrics["longest"]

    with repeated_lookup(
        edges.filter("weight < right_total"), ["left"], node_bytes
    ) as join_edges:
        sweeps = iter(range(max_sweeps))

        def run_phase(nodes: DataFrame, min_share: float) -> DataFrame:
            """Propagate labels from `nodes`, pruning candidates by `min_share`, and return the best labels found."""
            best_nodes = nodes
            best_modularity = -math.inf
            n_stalled = 0
            for sweep in sweeps:
                labelled_edges = join_edges(nodes)
                community_weights, weight_metrics = materialize_with_metrics(
                    sum_community_weights(labelled_edges),
                    total=F.expr("sum(pow(held, 2) / right_total)"),
                )
                volumes = nodes.groupBy(F.col("community").alias("offer")).agg(
                    F.sum("strength").alias("volume")
                )
                volumes, volume_metrics = materialize_with_metrics(
                    volumes, total=F.expr("sum(pow(volume, 2))")
                )
                expected_weight = volume_metrics["total"] / edge_metrics["weight"]
                modularity = round(
                    ((weight_metrics["total"] or 0) - expected_weight)
                    / edge_metrics["weight"],
                    9,
                )
                n_stalled = (
                    0 if modularity > best_modularity + tolerance else n_stalled + 1
                )
                if modularity > best_modularity:
                    best_nodes, best_modularity = nodes, modularity
                if n_stalled == ONE_WAY_EVERY:
                    return best_nodes

                candidates = CandidateMoves(
                    labelled_edges,
                    community_weights,
                    volumes,
                    edge_metrics["weight"],
                    node_bytes,
                    2 * edge_metrics["n_bytes"],
                    max_sweeps,
                )
                best_moves = candidates.best(
                    candidates.with_stake(min_share)
                    if min_share
                    else candidates.contenders()
                )

                # Groups that choose each other would oscillate forever, so periodically allow moves in one direction only.
                candidate = F.col("offer")
                community = F.col("community")
                should_move = (
                    candidate < community
                    if sweep % ONE_WAY_EVERY == 0
                    else candidate.isNotNull()
                )
                updated_nodes = nodes.join(best_moves, "left", "left").select(
                    "left",
                    "strength",
                    F.when(should_move, candidate)
                    .otherwise(community)
                    .alias("community"),
                    (candidate != community).alias("restless"),
                )
                nodes, move_metrics = materialize_with_metrics(
                    updated_nodes, n_restless=F.count_if("restless")
                )
                nodes = nodes.drop("restless")
                if not move_metrics["n_restless"]:
                    return best_nodes
            raise ArithmeticError(
                f"modularity is still rising after {max_sweeps} sweeps"
            )

        if min_weight_share:
            nodes = run_phase(nodes, min_weight_share)
        return run_phase(nodes, 0).select("left", "community")


def sum_community_weights(labelled_edges: DataFrame) -> DataFrame:
    """Sum the edge weights per right node and community."""
    return labelled_edges.groupBy(
        "right", "right_total", F.col("community").alias("offer")
    ).agg(F.sum("weight").alias("held"))


class CandidateMoves:
    """Candidate moves for one sweep: edges paired with a community (`offer`) and its weight at the right node (`held`).

    `labelled_edges` carry their left node's `community` and `strength`. `node_bytes` bounds the size of a table with one
    row per left node, and `edge_bytes` that of a table with one row per edge. Per-edge tables are rebuilt in each of up
    to `n_sweeps` sweeps, and are broadcast only if all copies combined fit within the broadcast limit.
    """

    def __init__(
        self,
        labelled_edges: DataFrame,
        community_weights: DataFrame,
        volumes: DataFrame,
        total_weight: int,
        node_bytes: int,
        edge_bytes: int,
        n_sweeps: int = 1,
    ):
        self._placed = labelled_edges
        self._holdings = community_weights
        self._total_weight = total_weight
        self._node_bytes = node_bytes
        self._edge_bytes = edge_bytes
        self._n_sweeps = n_sweeps
        self._volumes = LookupTable(volumes, ["offer"], node_bytes)
        self._own = self._with_held(
            labelled_edges.withColumn("offer", F.col("community"))
        )

    def with_stake(self, min_weight_share: float) -> DataFrame:
        """Return candidates with at least `min_weight_share` of a right node's weight, or else its top community."""
        top_communities = self._holdings.groupBy("right", "right_total").agg(
            F.min(F.struct(-F.col("held"), "offer"))["offer"].alias("offer"),
            F.max("held").alias("held"),
        )
        has_min_share = F.col("held") >= min_weight_share * F.col("right_total")
        eligible = (
            self._holdings.filter(has_min_share)
            .union(top_communities.filter(~has_min_share))
            .drop("right_total")
        )
        return self._join(self._placed, eligible, ["right"], self._edge_bytes).filter(
            "offer != community"
        )

    def above_bar(self) -> DataFrame:
        """Return candidates whose share of the right node's weight, excluding this edge, meets the threshold `bar`.

        There are at most 1 / `bar` per edge. A community with exactly that share at every neighbour would reach only
        half of the node's current `gain`, so a better one must exceed the threshold at some neighbour. The threshold
        is zero for a node with no gain in its current community.
        """
        # Subtract the rounding margin, since a tie may be resolved in favour of the other community.
        gain = F.col("reach") - self._chance() - 10.0**-GAIN_DIGITS
        threshold = F.greatest(gain, F.lit(0.0)) / (2 * F.col("span"))
        thresholds = self._volumes.join(self._reaches(self._own)).select(
            "left",
            gain.alias("gain"),
            threshold.alias("bar"),
            F.col("span").alias("whole_span"),
        )
        edges = LookupTable(thresholds, ["left"], 2 * self._node_bytes).join(
            self._placed
        )
        edges = edges.withColumn(
            "needed", F.expr("greatest(bar * (right_total - weight), 1)")
        )

        # Add the share's log2 bucket to the join key, so that shares far below the threshold never match.
        def bucket_sql(weight_column: str) -> str:
            return f"floor(log2(right_total / {weight_column}))"

        bucketed_edges = edges.selectExpr(
            "*", f"explode(sequence(0L, {bucket_sql('needed')})) AS level"
        )
        bucketed_weights = self._holdings.selectExpr(
            "right", "offer", "held", f"{bucket_sql('held')} AS level"
        )
        joined = self._join(
            bucketed_edges, bucketed_weights, ["right", "level"], self._edge_bytes
        )
        return joined.filter("offer != community AND held >= needed")

    def contenders(self) -> DataFrame:
        """Return all candidate rows for the communities that could be a left node's best.

        Candidates above the threshold give a lower bound on the gain; assuming the threshold at the other neighbours
        gives an upper bound (Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004).
        """
        partial_scores = self._volumes.join(
            self._reaches(self.above_bar(), "gain", "bar", "whole_span")
        )
        lower_bound = F.col("reach") - self._chance()
        upper_bound = lower_bound + F.expr("bar * (whole_span - span)")
        bounds = partial_scores.filter(upper_bound >= F.col("gain")).select(
            "left", _rank(upper_bound).alias("hope"), _rank(lower_bound).alias("sure")
        )
        bounds = LookupTable(bounds, ["left"])
        best_lower_bounds = bounds.table.groupBy("left").agg(
            F.min("sure").alias("lead")
        )
        bounds_with_best = LookupTable(
            best_lower_bounds, ["left"], min(bounds.n_bytes, 2 * self._node_bytes)
        ).join(bounds.table)
        candidates = LookupTable(
            bounds_with_best.filter("hope <= lead").select("left", "hope.offer"),
            ["left"],
        )
        return self._with_held(
            self._join(self._placed, candidates.table, ["left"], candidates.n_bytes)
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        """Select the highest-gain community for each left node from `candidates` and its current community."""
        scores = self._reaches(candidates.unionByName(self._own)).filter(
            "reach > 0 OR offer = community"
        )
        sort_key = _rank(F.col("reach") - self._chance())
        return (
            self._volumes.join(scores)
            .groupBy("left")
            .agg(F.min(sort_key)["offer"].alias("offer"))
        )

    def _with_held(self, candidates: DataFrame) -> DataFrame:
        return self._join(
            candidates,
            self._holdings.drop("right_total"),
            ["right", "offer"],
            self._edge_bytes,
        )

    def _join(
        self, rows: DataFrame, table: DataFrame, on: list[str], n_bytes: int
    ) -> DataFrame:
        """Join a table whose size scales with the edge count. Adaptive query execution splits skewed partitions."""
        # Without a hint, Spark would re-broadcast any table that looks small on disk in every sweep.
        can_broadcast = n_bytes * self._n_sweeps < broadcast_limit(rows.sparkSession)
        return rows.join(
            table.hint("broadcast" if can_broadcast else "shuffle_hash"), on
        )

    @staticmethod
    def _reaches(candidates: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute `reach`, the weight of two-step walks ending in a community, and `span`, the weight of the edges used."""
        # Exclude the node's own weight, which would bias it towards its current community.
        return candidates.groupBy(
            "left", "strength", "community", "offer", *extra_keys
        ).agg(
            F.expr(
                "sum(weight * (held - IF(offer = community, weight, 0)) / (right_total - weight)) AS reach"
            ),
            F.sum("weight").alias("span"),
        )

    def _chance(self) -> Column:
        return (
            F.col("strength")
            / self._total_weight
            * F.expr("volume - IF(offer = community, strength, 0)")
        )


def _rank(gain: Column) -> Column:
    """Build a sort key that orders by gain descending, then by community ascending."""
    return F.struct(F.round(-gain, GAIN_DIGITS).alias("loss"), "offer")
