"""Audit checks that flag claims for manual review."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.expenses import TOTAL_TYPE, has_document_id, member, tax_id
from ledgerflow.functions.parsing import empty_to_null, parse_money, parse_timestamp
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import previous_max
from ledgerflow.operators.quantiles import exact_quantiles
from ledgerflow.storage import materialize


def duplicate_claims(export: DataFrame) -> DataFrame:
    """Find receipts, keyed by supplier, invoice and gross amount, claimed under multiple document numbers."""
    receipt_keys = ["tax_id", "invoice", "gross"]
    invoiced = export.filter(has_document_id() & F.col("txtnumero").rlike("[0-9]"))
    claims = select_derived_columns(
        invoiced,
        "idedocumento",
        "row_no",
        tax_id=tax_id(),
        invoice=F.upper(F.trim("txtnumero")),
        gross=parse_money("vlrdocumento"),
        member=member(),
    ).filter("tax_id IS NOT NULL AND gross > 0")
    counts = claims.groupBy(*receipt_keys).agg(
        F.countDistinct("idedocumento").alias("n_documents"),
        F.countDistinct("member").alias("n_members"),
        F.min("row_no").alias("first_row_no"),
    )
    return counts.filter("n_documents > 1").withColumn(
        "excess", (F.col("gross") * (F.col("n_documents") - 1)).cast(TOTAL_TYPE)
    )


def match_credits(export: DataFrame) -> DataFrame:
    """Match each negative claim to the latest purchase of the same ticket at or before its timestamp, if any."""
    ticket_keys = ["member", "tax_id", "number"]
    claims = select_derived_columns(
        export,
        "row_no",
        member=member(),
        tax_id=tax_id(),
        number=empty_to_null("txtnumero"),
        time=parse_timestamp("datemissao"),
        amount=parse_money("vlrliquido"),
    )
    credits = materialize(claims.filter("amount < 0"))
    purchases = lookup_join(
        claims.filter("amount > 0").dropna(),
        credits.select(*ticket_keys).dropna().distinct(),
        ticket_keys,
        "left_semi",
    )

    # As-of join: union purchases and credits and order by time, with purchases first on ties.
    timeline = purchases.unionByName(credits).withColumn(
        "is_credit", F.col("amount") < 0
    )
    purchase = F.when(~F.col("is_credit"), F.struct("time", "row_no", "amount"))
    matched = previous_max(
        timeline, ticket_keys, ["time", "is_credit", "row_no"], {"purchase": purchase}
    )
    return matched.filter("is_credit").select(
        "row_no",
        F.col("amount").alias("credit"),
        F.col("purchase.row_no").alias("purchase_row_no"),
        F.col("purchase.amount").alias("purchase"),
        F.datediff(
            F.col("time").cast("date"), F.col("purchase.time").cast("date")
        ).alias("days_after"),
    )


def amount_outliers(curated: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find expenses above the upper Tukey fence (Q3 + `iqr_multiplier` * IQR) for their year and category."""
    group_keys = ["numano", "txtdescricao"]
    positive = curated.filter("vlrliquido > 0")
    quartiles = exact_quantiles(
        positive, group_keys, "vlrliquido", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    fences = quartiles.withColumn(
        "fence",
        (F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))).cast(TOTAL_TYPE),
    )
    expenses = lookup_join(
        positive.select("id", *group_keys, "nucarteiraparlamentar", "vlrliquido"),
        fences,
        group_keys,
    )
    return expenses.filter("vlrliquido > fence").select(
        "id", *group_keys, "nucarteiraparlamentar", "vlrliquido", "q1", "q3", "fence"
    )


def first_digit_test(curated: DataFrame) -> DataFrame:
    """Compute a chi-square statistic per member, comparing the amounts' leading digits with Benford's law."""
    digits = range(1, 10)
    leading_digit_expr = "CAST(left(CAST(CAST(vlrliquido * 100 AS BIGINT) AS STRING), 1) AS INT) AS digit"
    leading_digits = curated.filter(
        "nucarteiraparlamentar != 0 AND vlrliquido > 0"
    ).selectExpr("nucarteiraparlamentar", leading_digit_expr)
    counts = leading_digits.groupBy("nucarteiraparlamentar").agg(
        F.count("*").alias("n_expenses"),
        *[F.expr(f"count_if(digit = {digit}) AS n_{digit}") for digit in digits],
    )
    expected = {
        digit: f"(n_expenses * {math.log10(1 + 1 / digit)!r}D)" for digit in digits
    }
    chi_square = " + ".join(
        f"pow(n_{digit} - {expected[digit]}, 2) / {expected[digit]}" for digit in digits
    )
    shortfalls = ", ".join(
        f"struct({expected[digit]} - n_{digit} AS shortfall, {digit} AS digit)"
        for digit in digits
    )
    return counts.selectExpr(
        "nucarteiraparlamentar",
        "n_expenses",
        f"{chi_square} AS chi_square",
        f"least({shortfalls}).digit AS excess_digit",
    )


def audit_sample(curated: DataFrame, sample_size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a stratified random sample of up to `sample_size` expenses per year and state, with sampling weights.

    Rows are selected by a hash of `seed` and id, so the sample doesn't depend on partitioning.
    """
    stratum_keys = ["numano", "sguf"]
    stratum_window = Window.partitionBy(*stratum_keys)
    # Spark applies the `row_number` limit in each task before the shuffle, so entire strata aren't shuffled.
    sample_rank = F.row_number().over(stratum_window.orderBy("lot", "id"))
    hashed = curated.select(
        *stratum_keys,
        "id",
        "vlrliquido",
        F.xxhash64(F.lit(seed).cast("bigint"), "id").alias("lot"),
    )
    sampled = hashed.withColumn("ticket", sample_rank).filter(
        F.col("ticket") <= sample_size
    )
    stratum_sizes = curated.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        sampled.withColumn("draw_no", F.row_number().over(stratum_window.orderBy("id")))
        .join(stratum_sizes, stratum_keys)
        .select(
            *stratum_keys,
            "draw_no",
            "id",
            "vlrliquido",
            "stratum_size",
            (F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))).alias(
                "weight"
            ),
        )
    )
