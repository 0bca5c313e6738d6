"""Unsupervised anomaly scoring for claims, with baselines estimated from the claims themselves.

Each aspect of a claim is scored by its excess surprisal, in nats, relative to its context. The anomaly
score is the sum over all aspects, and the largest contributor is reported as the main reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import CATEGORY, accounting_month, member, tax_id
from ledgerflow.functions.dates import to_month_index
from ledgerflow.functions.parsing import parse_field, parse_money, parse_timestamp
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.joins import LookupTable, lookup_join
from ledgerflow.operators.keys import number_rows
from ledgerflow.storage import materialize

# Maps each aspect to (context column, value column). Values are scored by their rarity within the context.
CATEGORICAL_ASPECTS = {
    "supplier": ("tax_id", "category"),
    "timing": ("is_credit", "lag"),
    "member": ("member", "category"),
    "form": ("category", "form"),
    "rarity": ("category", "tax_id"),
}
ASPECTS = ["amount", "supplier", "timing", "member", "form"]
# Many legitimate suppliers are small, so supplier rarity is weighted lower than billing an unusual category.
RARITY_WEIGHT = 0.5
# Pseudo-count for shrinking a member's median within a category towards the category median.
PRIOR_CLAIMS = 4
NORMAL_IQR = 1.349
MIN_SPREAD = 0.25
# Degrees of freedom of the Student's t distribution assumed for log amounts.
TAIL_DEGREES_OF_FREEDOM = 30


def score_claims(export: DataFrame) -> DataFrame:
    """Return each claim's anomaly `score`, `rank` (1 is the most anomalous) and surprisal per aspect.

    Aspects:
    - `amount`: far from the typical amount for the category, or for the member within that category.
    - `supplier`: the supplier rarely bills this category, or is rare within it.
    - `timing`: booked unusually long before or after the issue date.
    - `member`: the member rarely claims this category.
    - `form`: a sign, unparseable amount or missing tax id that is rare in the category.

    Aspects with missing inputs contribute zero, so incomplete records don't outrank real anomalies.
    """
    claims = materialize(_extract_claim_features(export))
    rarity_lookup = _fit_rarity_lookup(claims)
    scored = _with_amount_surprise(claims)
    for aspect in CATEGORICAL_ASPECTS:
        joined = rarity_lookup.join(
            scored.withColumn("habit", _hash_aspect(aspect)["habit"]), "left"
        )
        scored = joined.withColumnRenamed("surprise", f"{aspect}_surprise").drop(
            "habit"
        )
    rarity = RARITY_WEIGHT * F.col("rarity_surprise")
    scored = scored.withColumn(
        "supplier_surprise", F.greatest("supplier_surprise", rarity)
    )

    surprisals = {
        aspect: F.round(F.coalesce(f"{aspect}_surprise", F.lit(0.0)), 6)
        for aspect in ASPECTS
    }
    top_aspect = F.greatest(
        *[
            F.struct(value.alias("nats"), F.lit(name).alias("name"))
            for name, value in surprisals.items()
        ]
    )
    results = scored.select(
        "row_no",
        F.round(sum(surprisals.values()), 6).alias("score"),
        top_aspect["name"].alias("main_reason"),
        *[value.alias(f"{aspect}_surprise") for aspect, value in surprisals.items()],
    )
    return number_rows(results, [F.desc("score"), "row_no"], "rank").select(
        "row_no", "rank", *results.columns[1:]
    )


def _extract_claim_features(export: DataFrame) -> DataFrame:
    parsed = select_derived_columns(
        export,
        "row_no",
        category=F.nullif(parse_field(CATEGORY.name, CATEGORY), F.lit("")),
        member=member(),
        tax_id=tax_id(),
        net=parse_money("vlrliquido").cast("double"),
        months=to_month_index(accounting_month())
        - to_month_index(parse_timestamp("datemissao")),
    )
    months, net = F.col("months"), F.col("net")
    return parsed.select(
        "row_no",
        "category",
        "member",
        "tax_id",
        F.coalesce(net < 0, F.lit(False)).alias("is_credit"),
        (F.signum(months) * F.ceil(F.log2(F.abs(months) + 1))).cast("int").alias("lag"),
        F.concat_ws(
            " ", F.signum(net).cast("string"), F.col("tax_id").isNull().cast("string")
        ).alias("form"),
        F.when(net != 0, F.log(F.abs(net))).alias("log_amount"),
    )


def _with_amount_surprise(claims: DataFrame) -> DataFrame:
    """Add `amount_surprise`. Claims with a null category form their own peer group."""
    claims = claims.withColumn("peers", F.coalesce("category", F.lit("")))
    quartiles = claims.groupBy("peers").agg(
        F.percentile_approx("log_amount", [0.25, 0.5, 0.75]).alias("q")
    )
    robust_std = F.greatest(
        (F.col("q")[2] - F.col("q")[0]) / NORMAL_IQR, F.lit(MIN_SPREAD)
    )
    peer_stats = quartiles.select(
        "peers", F.col("q")[1].alias("median"), robust_std.alias("spread")
    )
    member_stats = claims.groupBy("peers", "member").agg(
        F.percentile_approx("log_amount", 0.5).alias("own_median"),
        F.count("log_amount").alias("n"),
    )
    member_baseline = (
        F.col("n") * F.col("own_median") + PRIOR_CLAIMS * F.col("median")
    ) / (F.col("n") + PRIOR_CLAIMS)

    def score_amount(baseline: Column) -> Column:
        z = (F.col("log_amount") - baseline) / F.col("spread")
        # Halve negative z-scores, since unusually low amounts cost the public nothing.
        z = F.when(z < 0, z / 2).otherwise(z)
        return (
            (TAIL_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z * z / TAIL_DEGREES_OF_FREEDOM)
        )

    joined = lookup_join(
        lookup_join(claims, peer_stats, ["peers"]),
        member_stats,
        ["peers", "member"],
        "left",
    )
    return joined.withColumn(
        "amount_surprise",
        F.greatest(score_amount(F.col("median")), score_amount(member_baseline)),
    )


def _hash_aspect(aspect: str) -> Column:
    """Return hash keys for an aspect's context and its (context, value) pair, or null if either input is null."""
    context, value = map(F.col, CATEGORICAL_ASPECTS[aspect])
    context_key = F.xxhash64(F.lit(aspect), context)
    keys = F.struct(
        context_key.alias("context"), F.xxhash64(context_key, value).alias("habit")
    )
    return F.when(context.isNotNull() & value.isNotNull(), keys)


def _fit_rarity_lookup(claims: DataFrame) -> LookupTable:
    """Build a lookup of excess surprisal for the values whose surprisal exceeds their context's entropy."""
    observations = claims.select(
        F.inline(F.array(*map(_hash_aspect, CATEGORICAL_ASPECTS)))
    ).dropna()
    counts = materialize(observations.groupBy("context", "habit").count())
    n = F.col("count")
    # -log(n / N) minus the entropy simplifies to the context's weighted mean of log n minus the value's log n.
    contexts = counts.groupBy("context").agg(
        (F.sum(n * F.log(n)) / F.sum(n)).alias("usual")
    )
    surprisals = lookup_join(counts, contexts, ["context"]).select(
        "habit", (F.col("usual") - F.log(n)).alias("surprise")
    )
    return LookupTable(surprisals.filter("surprise > 0"), ["habit"])
