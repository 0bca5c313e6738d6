"""Exact quantiles of amounts, computed without moving a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import integer_block, running_sum


def amount_histogram(
    df: DataFrame, group_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Build a histogram with one row per group and distinct amount, for amounts with cent precision.

    `n` is the row count for the amount and `rank` the cumulative count up to and including it.
    `rank_total` and `sum_total` are the count and sum of the whole group.
    """
    counts = df.groupBy(*group_by, amount_col).agg(F.count("*").alias("n"))
    sums = {
        "rank": F.col("n"),
        "sum": F.col(amount_col) * F.col("n").cast("decimal(15,0)"),
    }
    return running_sum(
        counts, group_by, [amount_col], sums, integer_block(F.col(amount_col) * 100)
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    amount_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles: for each named probability p, the ceil(p * n)-th smallest of a group's n amounts."""

    def quantile(probability: Fraction):
        meets_target_rank = (
            F.col("rank") * probability.denominator
            >= F.col("rank_total") * probability.numerator
        )
        return F.min(F.when(meets_target_rank, F.col(amount_col)))

    histogram = amount_histogram(df, group_by, amount_col)
    return histogram.groupBy(*group_by).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
