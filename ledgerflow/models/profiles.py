"""Cluster members by spending profile: the distribution of their claims across categories.

Profiles are sparse, so their size depends on the categories a member uses, not the total number of categories.
Centroids are dense, so MLlib is used only if they are small enough to broadcast. Otherwise they stay in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerflow.models.sparse_means import k_means
from ledgerflow.operators.joins import broadcast_limit, lookup_join
from ledgerflow.operators.keys import number_rows
from ledgerflow.storage import materialize, materialize_with_metrics

MEMBER_CARD_COLUMN = "nucarteiraparlamentar"
# Effectively unlimited: every k-means iteration lowers the cost, so it terminates once assignments are stable.
MAX_ITERATIONS = 2**31 - 1
MAX_STARTS = 20
_DOUBLE_BYTES = 8

Fit = TypeVar("Fit")


def cluster_members(curated: DataFrame, k: int = 5, starts: int = 3) -> DataFrame:
    """Return each member's `n_expenses`, `cluster_no` and `distance` to the cluster centroid.

    Runs k-means to convergence from `starts` initialisations and keeps the lowest-cost result.
    """
    members, metrics = materialize_with_metrics(
        _build_spending_profiles(curated), last=F.max(F.array_max("profile.place"))
    )
    distinct_profiles = members.select("profile").distinct()
    if distinct_profiles.limit(k + 1).count() <= k:
        numbered = lookup_join(
            members,
            number_rows(distinct_profiles, ["profile"], "number", after=-1),
            ["profile"],
        )
        return numbered.selectExpr(
            MEMBER_CARD_COLUMN,
            "n_expenses",
            "int(number) AS cluster_no",
            "0D AS distance",
        )

    shares = members.select(MEMBER_CARD_COLUMN, "n_expenses", F.inline("profile"))
    n_features = metrics["last"] + 1
    if k * n_features * _DOUBLE_BYTES < broadcast_limit(curated.sparkSession):
        assignments = _assign_clusters(
            shares, _fit_centroids(_to_sparse_vectors(members, n_features), k, starts)
        )
    else:
        assignments = _cluster_by_joins(shares, k, starts)
    clustered_shares = materialize(shares.join(assignments, MEMBER_CARD_COLUMN))
    sizes = clustered_shares.groupBy("cluster_no").agg(
        F.countDistinct(MEMBER_CARD_COLUMN).alias("n_members")
    )
    totals = clustered_shares.groupBy("cluster_no", "place").agg(
        F.sum("share").alias("total")
    )
    # Safe to broadcast: `sizes` and `squared_norms` have only `k` rows.
    centroids = totals.join(F.broadcast(sizes), "cluster_no").selectExpr(
        "cluster_no", "place", "total / n_members AS mean"
    )
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.expr("sum(mean * mean) AS norm"), F.count("*").alias("n_places")
    )
    distance_terms = (
        lookup_join(clustered_shares, centroids, ["cluster_no", "place"])
        .groupBy(MEMBER_CARD_COLUMN, "n_expenses", "cluster_no")
        .agg(
            F.expr("sum(pow(share - mean, 2)) AS inside"),
            F.expr("sum(mean * mean) AS covered"),
            F.count("*").alias("n"),
        )
    )
    # For categories missing from a member's profile, the difference is the centroid value itself.
    distance_sql = (
        "sqrt(inside + IF(n = n_places, 0, greatest(norm - covered, 0))) AS distance"
    )
    return distance_terms.join(F.broadcast(squared_norms), "cluster_no").selectExpr(
        MEMBER_CARD_COLUMN, "n_expenses", "cluster_no", distance_sql
    )


def _build_spending_profiles(curated: DataFrame) -> DataFrame:
    """Build each member's sparse profile: the `share` of their positive claims per category index (`place`)."""
    counts = materialize(
        curated.filter(f"{MEMBER_CARD_COLUMN} != 0 AND vlrliquido > 0")
        .groupBy(MEMBER_CARD_COLUMN, "txtdescricao")
        .count()
    )
    categories = number_rows(
        counts.select("txtdescricao").distinct(), ["txtdescricao"], "place", after=-1
    )
    members = (
        lookup_join(counts, categories, ["txtdescricao"])
        .groupBy(MEMBER_CARD_COLUMN)
        .agg(
            F.sum("count").alias("n_expenses"),
            F.sort_array(F.collect_list(F.struct("place", "count"))).alias("counts"),
        )
    )
    shares_sql = "transform(counts, used -> struct(used.place AS place, used.count / n_expenses AS share))"
    return members.selectExpr(
        MEMBER_CARD_COLUMN, "n_expenses", f"{shares_sql} AS profile"
    )


def _to_sparse_vectors(members: DataFrame, size: int) -> DataFrame:
    """Convert profiles to MLlib sparse vectors via JSON, since no SQL function builds them directly."""
    vector_sql = f"named_struct('type', 0, 'size', {size}, 'indices', profile.place, 'values', profile.share)"
    vector_json = F.expr(f"to_json(named_struct('features', {vector_sql}))")
    parsed = F.from_json(
        vector_json, StructType([StructField("features", VectorUDT())])
    )
    return members.select(parsed["features"].alias("features"))


def _assign_clusters(shares: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each member the `cluster_no` of the centroid c that minimises |c|^2 - 2 * dot(c, profile)."""
    centroid_table = pa.table(
        {
            "place": np.arange(centroids.shape[1]),
            **{f"c{i}": centroid for i, centroid in enumerate(centroids)},
        }
    )
    joined = lookup_join(
        shares, shares.sparkSession.createDataFrame(centroid_table), ["place"]
    )
    candidates = [
        F.struct(
            F.round(
                float(centroid @ centroid) - 2 * F.sum(F.col("share") * F.col(f"c{i}")),
                14,
            ),
            F.lit(i).alias("n"),
        )
        for i, centroid in enumerate(centroids)
    ]
    return joined.groupBy(MEMBER_CARD_COLUMN).agg(
        F.array_min(F.array(*candidates))["n"].alias("cluster_no")
    )


def _fit_centroids(points: DataFrame, k: int, starts: int) -> np.ndarray:
    def fit(seed: int) -> tuple[float, list[list[float]]] | None:
        model = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-9, initSteps=3
        ).fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) < k or not min(sizes):
            return None
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    points = points.persist()
    try:
        return np.array(min(_fit_without_empty_clusters(fit, starts))[1])
    finally:
        points.unpersist()


def _cluster_by_joins(shares: DataFrame, k: int, starts: int) -> DataFrame:
    entries = shares.selectExpr(
        f"{MEMBER_CARD_COLUMN} AS point", "place", "share AS value"
    )
    best_result = min(
        _fit_without_empty_clusters(partial(k_means, entries, k), starts),
        key=lambda result: result.cost,
    )
    return best_result.assigned.selectExpr(
        f"point AS {MEMBER_CARD_COLUMN}", "cluster_no"
    )


def _fit_without_empty_clusters(
    fit: Callable[[int], Fit | None], starts: int
) -> list[Fit]:
    """Try seeds in order and return up to `starts` fits that have no empty clusters."""
    if valid_fits := list(islice(filter(None, map(fit, range(MAX_STARTS))), starts)):
        return valid_fits
    raise ArithmeticError("no start gave clusters that all have members")
