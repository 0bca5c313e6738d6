"""k-means for sparse points whose centroids are too large to hold in memory or broadcast.

Points are stored as rows of `point`, `place` (feature index) and `value`. Centroids are a DataFrame with one row per
feature and one column per cluster. Each iteration runs two joins and two aggregations and collects a few metrics per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import LookupTable, lookup_join, row_size_sql
from ledgerflow.storage import materialize_with_metrics

# Round distances before comparing, so that summation order can't put identical points in different clusters.
DECIMALS = 14
_SAMPLING_RESOLUTION = 1 << 52


class ClusteringResult(NamedTuple):
    """`assigned` holds each `point`, its `cluster_no` and its `squared` distance; `cost` sums those distances."""

    assigned: DataFrame
    sizes: list[int]
    cost: float


def k_means(entries: DataFrame, k: int, seed: int = 0) -> ClusteringResult | None:
    """Run k-means to convergence on at least `k` distinct points. Return None if a cluster becomes empty."""
    result = _assign_clusters(entries, _init_centroids(entries, k, seed), [1] * k)
    while min(result.sizes):
        previous = result
        result = _assign_clusters(entries, result.assigned, result.sizes)
        # The cost decreases whenever a centroid moves, so no decrease means convergence.
        if result.cost >= previous.cost * (1 - 1e-12) and min(result.sizes):
            return result
    return None


def _init_centroids(entries: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample initial centroids with k-means++, weighting points by squared distance to the nearest one already chosen."""
    weighted_points = entries.select("point", F.lit(1.0).alias("squared"))
    initial_centroids = None
    for i in range(k):
        if i:
            weighted_points = _assign_clusters(
                entries, initial_centroids, [1] * i
            ).assigned
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(i), "point"), F.lit(_SAMPLING_RESOLUTION)
            )
            + 0.5
        ) / _SAMPLING_RESOLUTION
        (sampled_point,) = weighted_points.agg(
            F.max_by("point", F.col("squared") / -F.log(uniform))
        ).first()
        centroid_row = entries.sparkSession.range(1).select(
            F.lit(sampled_point).alias("point"), F.lit(i).alias("cluster_no")
        )
        initial_centroids = initial_centroids.union(centroid_row) if i else centroid_row
    return initial_centroids


def _assign_clusters(
    entries: DataFrame, assignments: DataFrame, sizes: Sequence[int]
) -> ClusteringResult:
    """Compute centroids from `assignments` and assign each point to the nearest, breaking ties by lowest cluster number."""
    cluster_ids = range(len(sizes))
    value = F.col("value")
    means = [
        (F.sum(F.when(F.col("cluster_no") == i, value).otherwise(0)) / sizes[i]).alias(
            f"c{i}"
        )
        for i in cluster_ids
    ]
    centroids = (
        lookup_join(entries, assignments.select("point", "cluster_no"), ["point"])
        .groupBy("place")
        .agg(*means)
    )
    squared_norms = {f"c{i}": F.sum(F.col(f"c{i}") ** 2) for i in cluster_ids}
    centroids, metrics = materialize_with_metrics(
        centroids, n_bytes=F.expr(f"sum({row_size_sql(centroids)})"), **squared_norms
    )

    squared_distances = [
        metrics[name] + F.sum(value * (value - 2 * F.zeroifnull(name)))
        for name in squared_norms
    ]
    candidates = [
        F.struct(
            F.round(squared_distances[i], DECIMALS).alias("squared"),
            F.lit(i).alias("cluster_no"),
        )
        for i in cluster_ids
    ]
    joined = LookupTable(centroids, ["place"], metrics["n_bytes"]).join(entries, "left")
    nearest = joined.groupBy("point").agg(
        F.array_min(F.array(*candidates)).alias("nearest")
    )
    counts = {f"n{i}": F.count_if(F.col("cluster_no") == i) for i in cluster_ids}
    new_assignments, metrics = materialize_with_metrics(
        nearest.select("point", "nearest.*"), cost=F.sum(F.abs("squared")), **counts
    )
    return ClusteringResult(
        new_assignments, [metrics[name] for name in counts], metrics["cost"]
    )
