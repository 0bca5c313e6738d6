"""Tests that join-based fitting of models too large to broadcast matches the standard algorithms."""

import itertools

import numpy as np
import pytest

from ledgerflow.models import disallowance, profiles
from ledgerflow.models.effects import backfit
from ledgerflow.models.sparse_means import k_means
from tests.test_models import make_export_df, generate_typical_claims


def newton_log_odds(design, positives, negatives, reg_param):
    """Return the log-odds fitted by L2-regularised logistic regression. The first design column is the intercept."""
    effects = np.zeros(design.shape[1])
    penalty = np.diag([0] + [reg_param] * (design.shape[1] - 1))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ effects))
        hessian = (
            design.T * ((positives + negatives) * probs * (1 - probs)) @ design
            + penalty
        )
        effects += np.linalg.solve(
            hessian,
            design.T @ (positives - (positives + negatives) * probs)
            - penalty @ effects,
        )
    return design @ effects


def test_backfitting_matches_newtons_method(spark):
    rng = np.random.default_rng(0)
    cells = list(itertools.product(range(12), range(3)))
    positives = rng.integers(0, 9, len(cells)).astype(float)
    negatives = rng.integers(0, 90, len(cells)).astype(float)
    # One level has zero weight and another has only negative outcomes.
    positives[:6] = negatives[:3] = 0
    design = np.array(
        [[1, *(np.arange(12) == a), *(np.arange(3) == b)] for a, b in cells], float
    )
    rows = [
        (*cell, *weights)
        for cell, weights in zip(cells, zip(positives.tolist(), negatives.tolist()))
    ]
    fitted_df = backfit(
        spark.createDataFrame(rows, "a int, b int, yes double, no double").coalesce(2),
        ["a", "b"],
        2.0,
    )
    expected = newton_log_odds(design, positives, negatives, 2.0)
    assert [row.log_odds for row in sorted(fitted_df.collect())] == pytest.approx(
        expected, abs=2e-3
    )


def test_high_cardinality_features_bypass_mllib_with_same_probabilities(
    spark, monkeypatch
):
    def predict_probabilities():
        return dict(
            disallowance.score_disallowance(export_df)
            .select("row_no", "probability")
            .collect()
        )

    export_df = make_export_df(spark, generate_typical_claims())
    expected = predict_probabilities()
    monkeypatch.setattr(disallowance, "broadcast_limit", lambda spark: 100)
    monkeypatch.delattr(disallowance, "CountVectorizer")
    assert predict_probabilities() == pytest.approx(expected, abs=5e-3)


def test_k_means_assigns_each_point_to_nearest_centroid(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.random((40, 9)) * (rng.random((40, 9)) < 0.4) + np.eye(9)[np.arange(40) % 4]
    )
    points = np.concatenate([points, points[:5]])
    rows = [
        (int(point), int(dim), float(points[point, dim]))
        for point, dim in zip(*points.nonzero())
    ]
    clusters = k_means(
        spark.createDataFrame(rows, "point int, place int, value double").coalesce(2),
        k=3,
    )
    labels = np.array(
        [row.cluster_no for row in clusters.assigned.orderBy("point").collect()]
    )
    sq_distances = np.array(
        [
            ((points - points[labels == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(3)
        ]
    )
    assert (
        labels.tolist() == sq_distances.argmin(axis=0).tolist()
        and clusters.sizes == np.bincount(labels).tolist()
    )
    assert clusters.cost == pytest.approx(sq_distances.min(axis=0).sum())


def test_centroids_over_broadcast_limit_bypass_mllib(spark, monkeypatch):
    monkeypatch.setattr(profiles, "broadcast_limit", lambda spark: 10_000)
    monkeypatch.delattr(profiles, "KMeans")
    curated_df = spark.range(20_000).selectExpr(
        "int(1 + id % 30) AS nucarteiraparlamentar",
        "IF(id < 10000, string(id), concat('style', id % 3)) AS txtdescricao",
        "1 AS vlrliquido",
    )
    members = profiles.cluster_members(curated_df, k=3, starts=1).collect()
    assert len(members) == 30 and len({row.cluster_no for row in members}) == 3
    assert (
        len({(row.cluster_no, row.nucarteiraparlamentar % 3) for row in members}) == 3
    )
