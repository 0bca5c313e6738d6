"""Tests that pruning candidate communities by their gain bound saves work without changing any node's best move."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from ledgerflow.operators.communities import CandidateMoves, sum_community_weights

LABELED_EDGE_SCHEMA = (
    "left int, right int, weight long, right_total long, strength long, community int"
)


def totals(edges, key_fn):
    weight_by_key = Counter()
    for edge, weight in edges.items():
        weight_by_key[key_fn(*edge)] += weight
    return weight_by_key


def build_offers(spark, edges, labels):
    strength = totals(edges, lambda left, _: left)
    right_total = totals(edges, lambda _, right: right)
    rows = [
        (left, right, n, right_total[right], strength[left], labels[left])
        for (left, right), n in edges.items()
    ]
    edges_df = spark.createDataFrame(rows, LABELED_EDGE_SCHEMA).filter(
        "weight < right_total"
    )
    volumes_df = spark.createDataFrame(
        totals(edges, lambda left, _: labels[left]).items(), "offer int, volume long"
    )
    return CandidateMoves(
        edges_df,
        sum_community_weights(edges_df),
        volumes_df,
        edges.total(),
        1 << 20,
        1 << 20,
    )


def brute_force_best_offers(edges, labels):
    """Return each node's best community by enumerating all two-hop paths with exact arithmetic."""
    strength = totals(edges, lambda left, _: left)
    right_total = totals(edges, lambda _, right: right)
    volume = totals(edges, lambda left, _: labels[left])
    link_weights = {}
    for (left, right), weight in edges.items():
        for (other_left, other_right), other_weight in edges.items():
            if other_right == right and other_left != left:
                community_weights = link_weights.setdefault(
                    left, Counter({labels[left]: 0})
                )
                community_weights[labels[other_left]] += Fraction(
                    weight * other_weight, right_total[right] - weight
                )

    def loss(left, community):
        other_volume = volume[community] - strength[left] * (community == labels[left])
        return (
            Fraction(strength[left] * other_volume, edges.total())
            - link_weights[left][community]
        )

    return {
        left: min(
            (loss(left, community), community) for community in link_weights[left]
        )[1]
        for left in link_weights
    }


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_best_moves_match_brute_force(request, session):
    rng, edges = random.Random(4), Counter()
    for member in range(90):
        in_group_probability = rng.random()
        for _ in range(rng.randrange(1, 15)):
            group = (
                member // 10
                if rng.random() < in_group_probability
                else rng.randrange(9)
            )
            edges[member, 6 * group + rng.randrange(6)] += rng.choice([1, 1, 2, 30])
        edges[member, -1] += 1
    labels = {
        member: rng.choice([member // 10] * 4 + [rng.randrange(9), 100 + member])
        for member in range(90)
    }
    # Identical nodes in singleton communities exercise the tie-breaking rule.
    edges.update({(member, 99): 4 for member in range(200, 204)})
    labels |= {member: member for member in range(200, 204)}
    moves = build_offers(request.getfixturevalue(session), edges, labels)
    assert dict(moves.best(moves.contenders()).collect()) == brute_force_best_offers(
        edges, labels
    )


def test_hub_supplier_adds_no_candidates_between_converged_communities(spark):
    edges = Counter(
        {
            (member, supplier): 5
            for member in range(1200)
            for supplier in (-1, member // 4)
        }
    )
    labels = {member: member // 4 for member in range(1200)}
    moves = build_offers(spark, edges, labels)
    assert moves.above_bar().count() == 0
    assert dict(moves.best(moves.contenders()).collect()) == labels


def test_edge_tables_are_not_broadcast_in_every_sweep(spark):
    edges = Counter(
        {
            (member, supplier): 2
            for member in range(40)
            for supplier in (member // 4, 50 + member % 7)
        }
    )
    labels = {member: member // 4 for member in range(40)}
    base = build_offers(spark, edges, labels)
    multi_sweep = CandidateMoves(
        base._placed,
        base._holdings,
        base._volumes.table,
        edges.total(),
        1 << 20,
        1 << 20,
        n_sweeps=200,
    )
    for candidates_df in (multi_sweep.with_stake(0.05), multi_sweep.contenders()):
        best_df = multi_sweep.best(candidates_df)
        best_df.collect()
        plan = best_df._jdf.queryExecution().executedPlan().toString()
        assert not [
            line for line in plan.splitlines() if "BroadcastHashJoin [right" in line
        ]
    assert dict(best_df.collect()) == brute_force_best_offers(edges, labels)
