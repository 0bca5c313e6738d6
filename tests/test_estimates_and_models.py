"""Tests for approximate and model-based queries against error bounds, exact solutions or held-out data."""

from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest

from ledgerflow.queries import sql
from tests.support import (
    assert_same_rows,
    run_sql,
    run_reference_query,
    read_table_rows,
)

ALL_DATASETS = ["sample", "awkward", "empty"]


def on(query, datasets=ALL_DATASETS):
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, dataset) for dataset in datasets]
    )


def select(run, statement):
    return run_sql(run.folder, sql.expand_template(statement)).to_pylist()


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return (differences > 0).mean() + (differences == 0).mean() / 2


@on("approx_distinct_suppliers")
def test_distinct_supplier_estimates_are_within_tolerance(run):
    exact_rows = select(
        run,
        """SELECT year AS numano, party, count(*) AS n_claims, count(DISTINCT tax_id) AS n_suppliers
           FROM (SELECT *, coalesce(sgpartido, '') AS party FROM claims WHERE month IS NOT NULL AND tax_id IS NOT NULL)
           GROUP BY ROLLUP (year, party) HAVING count(*) > 0""",
    )
    estimates = {(row["numano"], row["party"]): row for row in run.rows}
    assert len(run.rows) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["numano"], row["party"]]
        assert estimate["depth"] == (row["numano"] is not None) + (
            row["party"] is not None
        )
        assert estimate["n_claims"] == row["n_claims"]
        assert estimate["n_suppliers"] == pytest.approx(
            row["n_suppliers"], rel=0.05, abs=2
        )


@on("approx_amount_quantiles")
def test_quantile_rank_error_is_within_half_a_percentile(run):
    groups = group_rows(read_table_rows(run.folder, "curated_expenses"), "txtdescricao")
    assert Counter(row["pct"] for row in run.rows) == Counter(
        {pct: len(groups) for pct in (25, 50, 75, 90, 99)}
    )
    for row in run.rows:
        amounts = [expense["vlrliquido"] for expense in groups[row["txtdescricao"],]]
        assert row["n_expenses"] == len(amounts) and row["amount"] in amounts
        assert (
            100 * mean(amount < row["amount"] for amount in amounts) <= row["pct"] + 0.5
        )
        assert (
            100 * mean(amount <= row["amount"] for amount in amounts)
            >= row["pct"] - 0.5
        )


@on("stream_frequent_suppliers")
def test_finds_frequent_suppliers_within_error_bound(run):
    messages = select(
        run,
        "SELECT tax_digits() AS tax_id FROM accepted_messages WHERE tax_id IS NOT NULL",
    )
    counts = Counter(row["tax_id"] for row in messages)
    estimates = {row["tax_id"]: row for row in run.rows}
    assert len(estimates) == len(run.rows)
    assert {tax_id for tax_id, n in counts.items() if n >= 0.01 * len(messages)} <= set(
        estimates
    )
    for tax_id, row in estimates.items():
        assert row["n_total"] == len(messages) and counts[tax_id] >= 0.005 * len(
            messages
        )
        assert abs(row["n_estimate"] - counts[tax_id]) <= 0.005 * len(messages)


@on("audit_sample")
def test_stratified_sample_is_complete_weighted_and_unbiased(run):
    strata = group_rows(
        read_table_rows(run.folder, "curated_expenses"), "numano", "sguf"
    )
    samples = group_rows(run.rows, "numano", "sguf")
    assert set(samples) == set(strata)
    relative_ranks = []
    for key, stratum in strata.items():
        amounts, sample = (
            {row["id"]: row["vlrliquido"] for row in stratum},
            sorted(samples[key], key=lambda row: row["id"]),
        )
        assert [row["draw_no"] for row in sample] == list(
            range(1, min(len(stratum), 25) + 1)
        )
        assert len({row["id"] for row in sample}) == len(sample)
        for row in sample:
            assert (row["vlrliquido"], row["stratum_size"], row["weight"]) == (
                amounts[row["id"]],
                len(stratum),
                len(stratum) / len(sample),
            )
            relative_ranks.append(
                (sorted(amounts).index(row["id"]) + 0.5) / len(stratum)
            )
    assert (
        not relative_ranks
        or abs(mean(relative_ranks) - 0.5) < 4 / (12 * len(relative_ranks)) ** 0.5
    )


@on("payment_network_rank")
def test_scores_match_exact_pagerank(run):
    edges = select(run, "SELECT * FROM payments")
    nodes = sorted(
        {("member", edge["member"]) for edge in edges}
        | {("supplier", edge["tax_id"]) for edge in edges}
    )
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for edge in edges:
        weights[
            node_index["member", edge["member"]], node_index["supplier", edge["tax_id"]]
        ] = edge["paid"]
    weights += weights.T
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15) / len(nodes),
    )
    assert sorted((row["kind"], row["node"]) for row in run.rows) == nodes
    for row in run.rows:
        index = node_index[row["kind"], row["node"]]
        assert row["n_neighbours"] == np.count_nonzero(weights[index])
        assert row["score"] == pytest.approx(exact_scores[index], rel=1e-3)
    assert not nodes or sum(row["score"] for row in run.rows) == pytest.approx(
        1, abs=1e-9
    )


@on("member_communities")
def test_each_member_and_supplier_is_assigned_once(run):
    edges = select(
        run,
        "SELECT member, tax_id FROM claims WHERE member IS NOT NULL AND tax_id IS NOT NULL",
    )
    n_claims = Counter((True, edge["member"]) for edge in edges) + Counter(
        (False, edge["tax_id"]) for edge in edges
    )
    assert sorted(
        ((row["kind"] == "member", row["node"]), row["n_claims"]) for row in run.rows
    ) == sorted(n_claims.items())
    for (community_id,), rows in group_rows(run.rows, "community_id").items():
        members = [row["node"] for row in rows if row["kind"] == "member"]
        if community_id is None:
            assert {row["kind"] for row in rows} == {"national_supplier"}
        else:
            assert community_id == min(members)
            assert {
                (row["community_members"], row["community_suppliers"]) for row in rows
            } == {(len(members), len(rows) - len(members))}


@on("member_communities", ["sample"])
def test_communities_have_high_modularity(run):
    labels = {
        (row["kind"] == "member", row["node"]): row["community_id"] for row in run.rows
    }
    edges = select(
        run,
        "SELECT member, tax_id FROM claims WHERE member IS NOT NULL AND tax_id IS NOT NULL",
    )
    label_pairs = [
        (labels[True, edge["member"]], labels[False, edge["tax_id"]])
        for edge in edges
        if labels[False, edge["tax_id"]]
    ]
    out_degree = Counter(a for a, _ in label_pairs)
    in_degree = Counter(b for _, b in label_pairs)
    chance_rate = (
        sum(out_degree[community] * in_degree[community] for community in out_degree)
        / len(label_pairs) ** 2
    )
    assert mean(a == b for a, b in label_pairs) - chance_rate > 0.3


@on("predict_category")
def test_predicts_known_category_for_every_non_training_claim(run):
    claims = select(
        run,
        "SELECT row_no, category, coalesce(category <> '' AND year BETWEEN 1 AND 2022, false) AS trains FROM claims",
    )
    labels = {claim["category"] for claim in claims if claim["trains"]}
    expected = [
        {"row_no": claim["row_no"], "actual": claim["category"] or None}
        for claim in claims
        if not claim["trains"]
    ]
    assert_same_rows(
        [{"row_no": row["row_no"], "actual": row["actual"]} for row in run.rows],
        expected,
    )
    assert all(
        row["predicted"] in labels and 0 <= row["confidence"] <= 1 for row in run.rows
    )


@on("predict_category", ["sample"])
def test_category_predictions_are_accurate_on_held_out_claims(run):
    labelled_rows = [row for row in run.rows if row["actual"]]
    is_correct = [row["predicted"] == row["actual"] for row in labelled_rows]
    assert mean(is_correct) >= 0.9
    assert (
        area_under_curve([row["confidence"] for row in labelled_rows], is_correct) > 0.7
    )


@on("predict_disallowance")
def test_predicts_probability_for_every_held_out_claim(run):
    held_out_claims = select(
        run,
        """SELECT row_no, disallowed > 0 AS disallowed FROM claims
           WHERE year(month) >= 2023 AND gross > 0 AND claims.disallowed IS NOT NULL""",
    )
    assert_same_rows(
        [
            {"row_no": row["row_no"], "disallowed": row["disallowed"]}
            for row in run.rows
        ],
        held_out_claims,
    )
    assert all(0 <= row["probability"] <= 1 for row in run.rows)


@on("predict_disallowance", ["sample"])
def test_probabilities_meet_auc_threshold_and_are_calibrated(run):
    scores = [row["probability"] for row in run.rows]
    labels = [row["disallowed"] for row in run.rows]
    assert area_under_curve(scores, labels) >= 0.75
    assert mean(scores) == pytest.approx(mean(labels), abs=0.02)


@on("forecast_monthly_spend")
def test_forecasts_cover_every_category_with_history(run):
    series = run_reference_query(run.folder, "monthly_spend_trend").to_pylist()
    spend = {(row["category"], row["month"]): row["net_total"] for row in series}
    categories = select(
        run,
        "SELECT DISTINCT category FROM claims WHERE year(month) < 2023 AND net IS NOT NULL",
    )
    expected = [
        {
            **row,
            "month": date(2023, month, 1),
            "actual": spend.get((row["category"], date(2023, month, 1)), 0),
            "year_earlier": spend.get((row["category"], date(2022, month, 1)), 0),
        }
        for row in categories
        for month in range(1, 13)
    ]
    assert_same_rows(run.table.drop_columns("forecast").to_pylist(), expected)
    assert np.isfinite([row["forecast"] for row in run.rows]).all()


@on("forecast_monthly_spend", ["sample"])
def test_forecast_beats_seasonal_naive_baseline(run):
    def total_absolute_error(column):
        return sum(abs(float(row[column]) - float(row["actual"])) for row in run.rows)

    assert total_absolute_error("forecast") < total_absolute_error("year_earlier")


@on("cluster_member_profiles")
def test_members_are_assigned_to_nearest_centroid(run, dataset):
    member_expenses = group_rows(
        select(run, "SELECT * FROM positive_amounts WHERE nucarteiraparlamentar <> 0"),
        "nucarteiraparlamentar",
    )
    assert sorted(
        (row["nucarteiraparlamentar"], row["n_expenses"]) for row in run.rows
    ) == sorted(
        (member_id, len(rows)) for (member_id,), rows in member_expenses.items()
    )
    if not member_expenses:
        return
    categories = sorted(
        {row["txtdescricao"] for rows in member_expenses.values() for row in rows}
    )
    profiles = np.array(
        [
            [
                mean(
                    e["txtdescricao"] == c
                    for e in member_expenses[row["nucarteiraparlamentar"],]
                )
                for c in categories
            ]
            for row in run.rows
        ]
    )
    cluster_ids = np.array([row["cluster_no"] for row in run.rows])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(profiles)), cluster_ids]
    assert [row["distance"] for row in run.rows] == pytest.approx(
        assigned_distances.tolist(), abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    if dataset == "sample":
        assert (assigned_distances**2).sum() <= 0.6 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@on("score_claim_anomalies")
def test_all_claims_are_ranked_by_score(run):
    assert sorted(row["row_no"] for row in run.rows) == sorted(
        row["row_no"] for row in read_table_rows(run.folder, "expense_rows")
    )
    sorted_rows = sorted(run.rows, key=lambda row: (-row["score"], row["row_no"]))
    assert [row["rank"] for row in sorted_rows] == list(range(1, len(sorted_rows) + 1))
    for row in run.rows:
        components = [
            value for name, value in row.items() if name.endswith("_surprise")
        ]
        assert row["score"] == pytest.approx(sum(components), abs=1e-5)
        assert (
            row[f"{row['main_reason']}_surprise"] == max(components)
            and min(components) >= 0
        )
