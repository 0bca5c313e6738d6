"""Distributed logistic regression for categorical factors with too many levels for a single machine.

Uses backfitting (Hastie and Tibshirani, 1986). Each cell stores the effects of its own levels. With the other
factors held fixed, the levels of one factor are independent, so one aggregation computes a Newton step per
level and one join applies the updates. Only the intercept and the step sizes are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import LookupTable, row_size_sql
from ledgerflow.storage import IterationMaterializer, materialize_with_metrics

# The fit has converged when a full pass over the factors changes no effect by more than this, in log-odds.
TOLERANCE = 1e-3
# Newton steps clipped to this size always reduce the logistic loss, so the fit converges from any starting point.
MAX_STEP_SIZE = 1.0


def backfit(cells: DataFrame, factors: Sequence[str], l2_penalty: float) -> DataFrame:
    """Return the `factors` and fitted `log_odds` of each cell, given its outcome weights `yes` and `no`.

    Effects have a normal prior with inverse variance `l2_penalty`; the intercept is not regularized. Levels
    with zero weight get a zero effect. Levels must not be null.
    """
    effect_cols = {factor: f"effect_{i}" for i, factor in enumerate(factors)}
    cells = cells.select(
        *factors,
        "yes",
        "no",
        *[F.lit(0.0).alias(effect_col) for effect_col in effect_cols.values()],
    )
    total_effect = sum(map(F.col, effect_cols.values()))
    materializer = IterationMaterializer()
    intercept = 0.0
    max_step = MAX_STEP_SIZE
    while max_step > TOLERANCE:
        max_step = 0.0
        for factor, effect_col in effect_cols.items():
            steps = _compute_newton_steps(
                cells, factor, F.col(effect_col), intercept + total_effect, l2_penalty
            )
            metric_exprs = {
                "longest": F.max(F.abs("step")),
                "n_bytes": F.expr(f"sum({row_size_sql(steps)})"),
            }
            steps, metrics = materialize_with_metrics(
                steps, mean=F.avg("moved"), **metric_exprs
            )
            # Moving the mean effect into the intercept leaves fitted values unchanged and lowers the L2 penalty.
            mean = metrics["mean"] or 0.0
            centred = steps.select(factor, (F.col("moved") - mean).alias(effect_col))
            joined = LookupTable(centred, [factor], metrics["n_bytes"] or 0).join(
                cells.drop(effect_col), "left"
            )
            cells = materializer.store(joined.fillna(0.0, [effect_col]))
            intercept = intercept + mean
            max_step = max(max_step, metrics["longest"] or 0.0)
    return cells.select(*factors, (intercept + total_effect).alias("log_odds"))


def _compute_newton_steps(
    cells: DataFrame, factor: str, effect: Column, log_odds: Column, l2_penalty: float
) -> DataFrame:
    """Return the clipped Newton `step` and updated effect (`moved`) for each `factor` level with positive weight."""
    weight = F.col("yes") + F.col("no")
    probability = 1 / (1 + F.exp(-log_odds))
    gradient = F.sum(F.col("yes") - weight * probability) - l2_penalty * F.max(effect)
    hessian = F.sum(weight * probability * (1 - probability)) + l2_penalty
    step = F.greatest(
        F.least(gradient / hessian, F.lit(MAX_STEP_SIZE)), F.lit(-MAX_STEP_SIZE)
    )
    return (
        cells.filter(weight > 0)
        .groupBy(factor)
        .agg(step.alias("step"), (F.max(effect) + step).alias("moved"))
    )
