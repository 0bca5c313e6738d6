"""Approximate aggregates from sketches whose size is bounded regardless of the number of claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import accounting_month, tax_id
from ledgerflow.functions.parsing import MONEY_TYPE, text_or_empty
from ledgerflow.operators.columns import select_derived_columns

# A theta sketch of 2^14 hashes: exact up to that many suppliers, then a standard error of 0.8%.
SKETCH_BITS = 14
RANK_ACCURACY = 2000


def supplier_summaries(export: DataFrame) -> DataFrame:
    """Compute `n_claims` and a mergeable `sketch` of tax ids per accounting `month` and `party`."""
    claims = select_derived_columns(
        export,
        month=accounting_month(),
        party=text_or_empty("sgpartido"),
        tax_id=tax_id(),
    ).dropna()
    return claims.groupBy("month", "party").agg(
        F.count("*").alias("n_claims"),
        F.theta_sketch_agg("tax_id", SKETCH_BITS).alias("sketch"),
    )


def distinct_suppliers(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct suppliers per year and party (`depth` 2), per year (1) and overall (0)."""
    merged = (
        summaries.withColumn("numano", F.year("month"))
        .rollup("numano", "party")
        .agg(
            (2 - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_claims").alias("n_claims"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "n_suppliers"
            ),
        )
    )
    return merged.select("depth", "numano", "party", "n_claims", "n_suppliers")


def amount_quantiles(
    curated: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per category, with a relative rank error of at most 1 / `RANK_ACCURACY`."""
    cents = (F.col("vlrliquido") * 100).cast("bigint")
    summaries = curated.groupBy("txtdescricao").agg(
        F.count("*").alias("n_expenses"),
        F.percentile_approx(
            cents, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
        ).alias("cents"),
    )
    quantiles = summaries.select(
        "txtdescricao", "n_expenses", F.posexplode("cents").alias("place", "cents")
    )
    return quantiles.select(
        "txtdescricao",
        F.lit(list(percentiles))[F.col("place")].alias("pct"),
        "n_expenses",
        (F.col("cents").cast("decimal(18,0)") / 100).cast(MONEY_TYPE).alias("amount"),
    )
