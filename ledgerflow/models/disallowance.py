"""Predict the probability that part of a claim will be disallowed.

A logistic regression estimates the effects of category, receipt type, lateness, supplier type and
relative amount within the category. All features are categorical, so claims are aggregated into weighted
cells, one per combination of levels. The model is fitted with MLlib if the levels are few enough to
broadcast, and otherwise by join-based backfitting, which converges to the same optimum. A per-member
offset, shrunk towards zero, then adjusts for each member's own disallowance history.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import accounting_month, category, member, tax_id
from ledgerflow.functions.dates import to_month_index
from ledgerflow.functions.parsing import parse_money, parse_timestamp, text_or_empty
from ledgerflow.models.effects import backfit
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.joins import (
    LookupTable,
    broadcast_limit,
    lookup_join,
    row_size_sql,
)
from ledgerflow.storage import materialize_with_metrics

FACTORS = ["category", "receipt", "lateness", "supplier", "size"]
# Inverse variances of the normal priors on factor effects and member offsets, on the log-odds scale.
FACTOR_PRIOR = 1.0
MEMBER_PRIOR = 4.0
# Pseudo-count added to both outcomes in each cell to keep the coefficients finite.
CELL_PRIOR = 1e-3


def score_disallowance(
    export: DataFrame, first_scored_month: date = date(2023, 1, 1)
) -> DataFrame:
    """Train on the months before `first_scored_month` and predict a `probability` for claims from that month on."""
    is_training = F.col("month") < F.lit(first_scored_month)
    claims, claim_metrics = materialize_with_metrics(
        _extract_claim_features(export), n=F.count_if(is_training)
    )
    category_means = (
        claims.filter(is_training)
        .groupBy("category")
        .agg(F.avg("log_gross").alias("typical"))
    )
    deviation = F.coalesce(F.col("log_gross") - F.col("typical"), F.lit(0.0))
    amount_bucket = F.greatest(F.least(F.floor(deviation * 2), F.lit(4)), F.lit(-4))
    claims = lookup_join(claims, category_means, ["category"], "left").withColumn(
        "size", amount_bucket
    )
    training = claims.filter(is_training)
    to_score = claims.filter(~is_training)
    if not claim_metrics["n"]:
        return to_score.select("row_no", "disallowed", F.lit(0.5).alias("probability"))

    label = F.col("disallowed")
    cells = claims.groupBy(*FACTORS).agg(
        F.count_if(is_training & label).alias("n_yes"),
        F.count_if(is_training & ~label).alias("n_no"),
    )
    # Every level occurs in a cell, so the size of `cells` bounds the size of the levels and their coefficients.
    cells, cell_metrics = materialize_with_metrics(
        cells, n_bytes=F.expr(f"sum({row_size_sql(cells)})")
    )
    can_broadcast = cell_metrics["n_bytes"] < broadcast_limit(export.sparkSession)
    log_odds_lookup = LookupTable(
        (
            _fit_cells(cells, claim_metrics["n"])
            if can_broadcast
            else _backfit_cells(cells)
        ),
        FACTORS,
    )

    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    offset = F.sum(label.cast("int") - probability) / (
        F.sum(probability * (1 - probability)) + MEMBER_PRIOR
    )
    member_offsets = (
        log_odds_lookup.join(training).groupBy("member").agg(offset.alias("offset"))
    )
    log_odds = F.col("log_odds") + F.coalesce("offset", F.lit(0.0))
    joined = lookup_join(
        log_odds_lookup.join(to_score), member_offsets, ["member"], "left"
    )
    return joined.select(
        "row_no", "disallowed", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _extract_claim_features(export: DataFrame) -> DataFrame:
    parsed = select_derived_columns(
        export,
        "row_no",
        month=accounting_month(),
        disallowed=parse_money("vlrglosa") > 0,
        gross=parse_money("vlrdocumento"),
        issued=parse_timestamp("datemissao"),
        member=member(),
        category=category(),
        receipt=text_or_empty("indtipodocumento"),
        supplier=text_or_empty(F.length(tax_id()).cast("string")),
    ).filter("month IS NOT NULL AND disallowed IS NOT NULL AND gross > 0")
    lag = to_month_index("month") - to_month_index("issued")
    lateness = (
        F.when(lag > 2, "late")
        .when(lag == 2, "slow")
        .when(lag < 2, "prompt")
        .otherwise("undated")
    )
    return parsed.withColumns(
        {"lateness": lateness, "log_gross": F.log(F.col("gross").cast("double"))}
    ).drop("gross", "issued")


def _backfit_cells(cells: DataFrame) -> DataFrame:
    """Fit the same model as `_fit_cells` by backfitting, keeping the coefficients distributed."""
    pseudo_count = F.when(F.col("n_yes") + F.col("n_no") > 0, CELL_PRIOR).otherwise(0.0)
    weighted = cells.withColumns(
        {"yes": F.col("n_yes") + pseudo_count, "no": F.col("n_no") + pseudo_count}
    )
    return backfit(weighted, FACTORS, FACTOR_PRIOR)


def _fit_cells(cells: DataFrame, n_claims: int) -> DataFrame:
    """Fit the model with MLlib and return `log_odds` for every cell, including those with no training claims."""
    levels = cells.withColumn(
        "levels", F.array(*[F.concat_ws("=", F.lit(name), name) for name in FACTORS])
    )
    # Use the maximum vocabulary size so that every level gets its own feature.
    vectorizer = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=2**31 - 1
    )
    vectorized = vectorizer.fit(levels).transform(levels)
    outcomes = [
        F.struct(
            F.lit(label).alias("label"), (F.col(count_col) + CELL_PRIOR).alias("weight")
        )
        for label, count_col in ((1.0, "n_yes"), (0.0, "n_no"))
    ]
    # `maxIter` is effectively unlimited, so only the convergence tolerance stops the fit.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=FACTOR_PRIOR / n_claims,
        standardization=False,
        maxIter=2**31 - 1,
        tol=1e-4,
    )
    model = regression.fit(
        vectorized.filter("n_yes + n_no > 0").select(
            "features", F.inline(F.array(*outcomes))
        )
    )
    # Score in SQL: `model.transform` serializes the model's session to tasks, which fails once it has observed metrics.
    coefficients = f"from_json('{json.dumps(model.coefficients.toArray().tolist())}', 'array<double>')"
    terms = f"zip_with(sparse.indices, sparse.values, (index, value) -> {coefficients}[index] * value)"
    log_odds = f"aggregate({terms}, {model.intercept!r}D, (total, term) -> total + term) AS log_odds"
    return vectorized.withColumn("sparse", F.unwrap_udt("features")).selectExpr(
        *FACTORS, log_odds
    )
