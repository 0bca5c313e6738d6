"""Model tests on small synthetic exports, covering target leakage and insufficient training data."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.models import anomalies, categories, disallowance, forecast, profiles
from ledgerflow.reports import estimates, screening
from tests import made_up
from tests.support import assert_same_rows, collect_rows

CATEGORY_AMOUNTS = {"FUEL": 200, "MEALS": 60, "FLIGHTS": 900}
IS_LATER_PERIOD = "numano >= '2023'"


def generate_typical_claims(n=900):
    rng, rows = random.Random(8), []
    for row_no in range(n):
        category = rng.choice(list(CATEGORY_AMOUNTS))
        year = rng.randrange(2020, 2024)
        month = rng.randrange(1, 13)
        amount = f"{CATEGORY_AMOUNTS[category] * rng.lognormvariate(0, 0.4):.2f}"
        rows.append(
            {
                "row_no": row_no,
                "numano": str(year),
                "nummes": str(month),
                "datemissao": f"{year}-{month:02d}-05",
                "nudeputadoid": str(rng.randrange(6)),
                "txtdescricao": category,
                "txtfornecedor": f"{category} SHOP {row_no % 4}",
                "txtcnpjcpf": f"{CATEGORY_AMOUNTS[category]}{row_no % 4}",
                "vlrdocumento": amount,
                "vlrliquido": amount,
                "vlrglosa": "1" if category == "MEALS" and rng.random() < 0.4 else "0",
            }
        )
    return rows


def make_export_df(spark, rows):
    return spark.createDataFrame(made_up.arrow_table("expense_rows", rows))


def override_later_period(export, **values):
    return export.withColumns(
        {
            name: F.when(F.expr(IS_LATER_PERIOD), value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


@pytest.fixture(scope="module")
def export(spark):
    return make_export_df(spark, generate_typical_claims())


@pytest.mark.parametrize(
    ("model", "hidden", "outcome"),
    [
        (
            categories.predict_categories,
            {"txtdescricao": "OTHER", "numsubcota": "1"},
            "actual",
        ),
        (
            disallowance.score_disallowance,
            {"vlrglosa": "5", "vlrliquido": "1", "vlrrestituicao": "2"},
            "disallowed",
        ),
        (forecast.forecast_year, {"vlrliquido": "99999"}, "actual"),
    ],
    ids=["categories", "disallowance", "forecast"],
)
def test_predictions_have_no_target_leakage(export, model, hidden, outcome):
    assert_same_rows(
        collect_rows(model(override_later_period(export, **hidden)).drop(outcome)),
        collect_rows(model(export).drop(outcome)),
    )


def test_predictions_are_empty_or_neutral_without_training_data(export):
    holdout_df = export.filter(IS_LATER_PERIOD)
    assert {
        (row.predicted, row.confidence)
        for row in categories.predict_categories(holdout_df).collect()
    } == {(None, None)}
    assert {
        row.probability for row in disallowance.score_disallowance(holdout_df).collect()
    } == {0.5}
    assert forecast.forecast_year(holdout_df).isEmpty()


def test_single_class_training_data_yields_nonzero_probabilities(export):
    scored_rows = disallowance.score_disallowance(
        export.withColumn("vlrglosa", F.lit(""))
    ).collect()
    assert scored_rows and all(0 < row.probability < 0.01 for row in scored_rows)


def test_forecast_is_robust_to_single_outlier(spark, export):
    outlier = {
        **generate_typical_claims()[0],
        "row_no": -1,
        "numano": "2022",
        "vlrliquido": "999999",
    }

    def forecast_annual_total(df):
        return forecast.forecast_year(df).agg(F.sum("forecast")).first()[0]

    assert forecast_annual_total(
        export.union(make_export_df(spark, [outlier]))
    ) == pytest.approx(forecast_annual_total(export), rel=0.05)


def monthly(category, amount, years, months=range(1, 13)):
    return [
        {
            "row_no": 0,
            "numano": str(year),
            "nummes": str(month),
            "txtdescricao": category,
            "vlrliquido": str(amount),
        }
        for year in years
        for month in months
    ]


def mean_forecasts(spark, rows):
    return dict(
        forecast.forecast_year(make_export_df(spark, rows))
        .groupBy("category")
        .avg("forecast")
        .collect()
    )


def test_new_category_is_forecast_at_observed_level_without_inflating_trend(spark):
    rows = monthly("FLAT", 100, range(2015, 2023)) + monthly(
        "NEW", 100, [2022], range(7, 13)
    )
    assert mean_forecasts(spark, rows) == pytest.approx(
        {"FLAT": 100, "NEW": 100}, rel=0.01
    )


def test_older_history_contributes_to_forecast(spark):
    rows = monthly("FLAT", 100, range(2010, 2023)) + monthly(
        "ENDED", 100, range(2010, 2018)
    )
    assert 1 < mean_forecasts(spark, rows)["ENDED"] < 50


def test_rare_supplier_and_spike_over_member_baseline_raise_anomaly_scores(spark):
    meal_claim = next(
        row for row in generate_typical_claims() if row["txtdescricao"] == "MEALS"
    )
    baseline_claims = [
        {
            **meal_claim,
            "row_no": 1000 + n,
            "nudeputadoid": "thrifty",
            "vlrliquido": "20",
        }
        for n in range(10)
    ]
    cases = [{"txtcnpjcpf": "555"}, {"nudeputadoid": "thrifty"}, {}]
    injected_claims = [
        {**meal_claim, "vlrliquido": "60", **overrides, "row_no": -n}
        for n, overrides in enumerate(cases, start=1)
    ]
    scored_df = anomalies.score_claims(
        make_export_df(
            spark, [*generate_typical_claims(), *baseline_claims, *injected_claims]
        )
    ).filter("row_no < 0")
    control, amount_spike, rare_supplier = scored_df.orderBy("row_no").collect()
    assert rare_supplier.supplier_surprise > control.supplier_surprise + 1
    assert amount_spike.amount_surprise > control.amount_surprise + 1


def test_clustering_handles_high_cardinality_categories(spark):
    curated_df = spark.range(200_000).selectExpr(
        "int(1 + id % 200) AS nucarteiraparlamentar",
        "IF(id < 100000, string(id), concat('style', id % 5)) AS txtdescricao",
        "1 AS vlrliquido",
    )
    cluster_groups = profiles.cluster_members(curated_df, starts=1).groupBy(
        "cluster_no", F.expr("nucarteiraparlamentar % 5")
    )
    assert [row["count"] for row in cluster_groups.count().collect()] == [40] * 5


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    rows = generate_typical_claims()
    meal_claim = next(row for row in rows if row["txtdescricao"] == "MEALS")
    cases = {
        "amount": {"vlrliquido": "9000"},
        "supplier": {"txtcnpjcpf": "9001"},
        "timing": {"datemissao": "2011-01-01"},
        "form": {"vlrliquido": "-60"},
    }
    injected_claims = [
        {**meal_claim, "vlrliquido": "60", **overrides, "row_no": -n}
        for n, overrides in enumerate(cases.values(), start=1)
    ]
    incomplete_claim = {
        **meal_claim,
        "vlrliquido": "60",
        "row_no": -9,
        "txtdescricao": "",
        "datemissao": None,
        "nudeputadoid": None,
    }
    top_rows = (
        anomalies.score_claims(
            make_export_df(spark, [*rows, *injected_claims, incomplete_claim])
        )
        .filter("rank <= 6 AND row_no < 0")
        .collect()
    )
    assert {row.row_no: row.main_reason for row in top_rows} == {
        -n: reason for n, reason in enumerate(cases, start=1)
    }


def test_few_distinct_profiles_each_form_a_cluster(spark):
    categories_by_member = {1: "AB", 2: "AABB", 3: "A", 4: "ABB"}
    rows = [
        (member_id, category, Decimal(1))
        for member_id, member_categories in categories_by_member.items()
        for category in member_categories
    ]
    curated_df = spark.createDataFrame(
        rows, "nucarteiraparlamentar int, txtdescricao string, vlrliquido decimal(8,2)"
    )
    assignments = {
        row.nucarteiraparlamentar: row
        for row in profiles.cluster_members(curated_df).collect()
    }
    assert assignments[1].cluster_no == assignments[2].cluster_no and {
        row.cluster_no for row in assignments.values()
    } == {0, 1, 2}
    assert {row.distance for row in assignments.values()} == {0}


def test_audit_sample_depends_on_seed_but_not_on_partitioning(spark):
    curated_df = spark.createDataFrame(
        made_up.arrow_table("curated_expenses", made_up.curated(random.Random(9)))
    )
    first_sample = collect_rows(screening.audit_sample(curated_df, seed=1))
    assert_same_rows(
        collect_rows(screening.audit_sample(curated_df.repartition(7), seed=1)),
        first_sample,
    )
    assert {
        row["id"] for row in collect_rows(screening.audit_sample(curated_df, seed=2))
    } != {row["id"] for row in first_sample}


def test_distinct_supplier_estimate_is_accurate_and_ignores_duplicates(spark):
    def estimate_suppliers(repeats):
        claims_df = spark.range(
            200_000 * repeats, numPartitions=3 + repeats
        ).selectExpr(
            "'2021' AS numano",
            "string(id % 12 + 1) AS nummes",
            "'P' AS sgpartido",
            "string(id % 200000) AS txtcnpjcpf",
        )
        return (
            estimates.distinct_suppliers(estimates.supplier_summaries(claims_df))
            .filter("depth = 0")
            .first()
            .n_suppliers
        )

    assert (
        estimate_suppliers(1)
        == estimate_suppliers(3)
        == pytest.approx(200_000, rel=0.03)
    )
