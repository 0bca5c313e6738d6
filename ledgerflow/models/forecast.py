"""Forecast a year of monthly spend per category as level * seasonality * growth.

The prior-year value is a poor predictor, because one month of one category is a small sample that a
single outlier can dominate. This model caps outliers, estimates each category's level as an exponentially
weighted average of its full history, and fits seasonality and growth on all categories pooled together.
Each category is only compared with itself, so a new category is not mistaken for growth.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import TOTAL_TYPE
from ledgerflow.functions.dates import from_month_index
from ledgerflow.operators.joins import lookup_join
from ledgerflow.reports.spending import monthly_claims
from ledgerflow.storage import materialize

# Pseudo-count of claims per calendar month that shrinks seasonal factors towards 1 when data is sparse.
SEASON_PRIOR = 20.0


def forecast_year(
    export: DataFrame,
    year: int = 2023,
    half_life_months: float = 36.0,
    cap_spreads: float = 1.5,
    max_yearly_growth: float = 1.25,
) -> DataFrame:
    """Return `actual`, `year_earlier` and `forecast` for each month of `year` and each category with history.

    All earlier months are used, with weights that halve every `half_life_months`. A month with no claims
    anywhere in the export is treated as missing data. For the forecast, claims are capped at `cap_spreads`
    interquartile ranges above their category's upper quartile, on a log scale. Yearly growth or decline
    is limited to a factor of `max_yearly_growth`.
    """
    forecast_start = year * 12
    claims = monthly_claims(export).filter(F.col("month_no") < forecast_start + 12)
    amount = F.col("amount")
    month_no = F.col("month_no")
    is_history = month_no < forecast_start
    quartiles = F.percentile_approx(
        F.when(amount > 0, amount.cast("double")), [0.25, 0.75], 1000
    )
    category_stats = (
        claims.filter(is_history)
        .groupBy("category")
        .agg(
            (quartiles[1] * (quartiles[1] / quartiles[0]) ** cap_spreads).alias("cap"),
            F.min("month_no").alias("start"),
        )
    )
    capped_amount = F.signum(amount) * F.least(F.abs(amount), "cap")
    monthly_totals = materialize(
        lookup_join(claims, category_stats, ["category"])
        .groupBy("category", "start", "month_no")
        .agg(
            F.sum(amount).alias("net"),
            F.sum(capped_amount).alias("capped"),
            F.count("*").alias("n"),
        )
    )
    exposures, forecast_factors = _fit_time_factors(
        monthly_totals.filter(is_history),
        forecast_start,
        half_life_months,
        max_yearly_growth,
    )

    def sum_net_spend(month_index: int):
        return F.expr(
            f"CAST(coalesce(sum(IF(month_no = {month_index}, net, NULL)), 0) AS {TOTAL_TYPE})"
        )

    weighted_spend = F.when(
        is_history,
        F.col("capped") * F.pow(0.5, (forecast_start - month_no) / half_life_months),
    )
    level = F.coalesce(
        F.try_divide(F.sum(weighted_spend), F.max("exposure")), F.lit(0.0)
    )
    month_structs = [
        F.struct(
            F.lit(forecast_start + offset).alias("month_no"),
            sum_net_spend(forecast_start + offset).alias("actual"),
            sum_net_spend(forecast_start + offset - 12).alias("year_earlier"),
            (level * factor).alias("forecast"),
        )
        for offset, factor in enumerate(forecast_factors)
    ]
    # Safe to broadcast: accounting months span two centuries, so `exposures` has at most 2,400 rows.
    forecasts = (
        monthly_totals.join(F.broadcast(exposures), "start")
        .groupBy("category")
        .agg(F.array(*month_structs).alias("rows"))
    )
    return forecasts.select("category", F.inline("rows")).select(
        "category",
        from_month_index("month_no").alias("month"),
        "actual",
        "year_earlier",
        "forecast",
    )


def _fit_time_factors(
    history: DataFrame, forecast_start: int, half_life: float, max_growth: float
) -> tuple[DataFrame, list[float]]:
    """Return the weighted `exposure` per category `start` month and the time factor of each forecast month."""
    has_prior_year = F.col("month_no") >= F.col("start") + 12
    pooled = history.groupBy("month_no").agg(
        F.sum("n"), F.sum("capped"), F.sum(F.when(has_prior_year, F.col("capped")))
    )
    months, counts, spend, comparable_spend = (
        np.nan_to_num(np.array(sorted(pooled.collect()), float)).reshape(-1, 4).T
    )
    months = months.astype(np.int64)
    weights = 0.5 ** ((forecast_start - months) / half_life)

    counts_by_start = dict(history.groupBy("start").agg(F.sum("n")).collect())
    claim_rates = np.array(
        [counts_by_start.get(month, 0) for month in months.tolist()]
    ) / np.arange(len(months), 0, -1)
    observed, expected = (
        np.bincount(months % 12, values, 12) + SEASON_PRIOR
        for values in (counts, np.cumsum(claim_rates))
    )

    _, current_idx, prior_idx = np.intersect1d(months, months + 12, return_indices=True)
    current_spend = weights[current_idx] @ comparable_spend[current_idx]
    prior_spend = weights[current_idx] @ spend[prior_idx]
    growth = (
        np.clip(current_spend / prior_spend, 1 / max_growth, max_growth)
        if min(current_spend, prior_spend) > 0
        else 1.0
    )

    def compute_factors(month_indices: np.ndarray) -> np.ndarray:
        return (observed / expected)[month_indices % 12] * growth ** (
            (month_indices - forecast_start) / 12
        )

    exposures = pa.table(
        {
            "start": months,
            "exposure": np.cumsum((weights * compute_factors(months))[::-1])[
                ::-1
            ].copy(),
        }
    )
    return (
        history.sparkSession.createDataFrame(exposures),
        compute_factors(np.arange(forecast_start, forecast_start + 12)).tolist(),
    )
