"""Sample a corpus to target mixture weights using iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of source, language and topic. Raking scales the
cells' sampling probabilities to fit each margin in turn until all are satisfied. Each document is then
sampled with its cell's probability, using a hash of its id, so the texts are never shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.pieces import CHUNK_BYTES, Tokenizer
from ledgerflow.llm.texts import broadcast_with_code, chunked_udf, coalesce_text
from ledgerflow.llm.topics import learn_topics, sketch_tokens
from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.operators.joins import lookup_join
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize, materialize_with_metrics

# Rake up to this many cells locally. Larger tables use distributed joins, with the same result.
MAX_LOCAL_CELLS = 200_000
# Keeps weights finite when conflicting margins make them diverge.
MAX_WEIGHT = 1e12
N_TOPICS = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column; null is treated as a regular value.

    Values listed in `shares` get the given share. The others split the remainder in proportion to their token
    counts raised to `power`: 1 preserves their ratios and 0 makes them uniform. Sampling is without replacement,
    so a value with too few tokens is included in full and its shortfall is redistributed to the others.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    power: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"the shares of {self.column} must not be negative or add up to more than 1"
            )


@dataclass(frozen=True)
class Mixture:
    """A calibrated mixture, with the `tokens` and sampling `probability` of each `cell`.

    `goals` holds the target token count per value, after shortfalls have been redistributed. `gap` is the
    deviation from those targets as a fraction of the budget; use `shares` to compare with the original request.
    """

    margins: Sequence[Margin]
    cells: DataFrame
    budget: float
    gap: float
    goals: DataFrame | None = None

    def shares(self) -> DataFrame:
        """Return the `requested` and `expected` share for each margin `column` and `value` that has tokens."""
        if self.goals is None:
            raise ValueError("nothing is drawn, so there are no shares")
        expected_tokens = self.cells.selectExpr(
            "posexplode(cell) AS (dimension, value)", "tokens * probability AS drawn"
        )
        total = expected_tokens.filter("dimension = 0").agg(F.sum("drawn")).first()[0]
        column = F.lit([margin.column for margin in self.margins])[
            F.col("dimension")
        ].alias("column")
        grouped = expected_tokens.unionByName(
            self.goals, allowMissingColumns=True
        ).groupBy(column, "value")
        expected_share = F.try_divide(F.sum("drawn"), F.lit(total))
        return grouped.agg(
            F.sum("requested").alias("requested"), expected_share.alias("expected")
        )


def add_token_counts_and_topics(
    docs: DataFrame, tokenizer: Tokenizer, n_topics: int = N_TOPICS
) -> DataFrame:
    """Replace `text` with its token count, `n_tokens`, and a `topic` learned from the whole corpus.

    Each text is tokenized once, and the rest of its row is materialized. Null and empty texts have no tokens
    and no topic. Topics are shared across `lang` values; see `learn_topics`.
    """
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)

    def summarize_batch(texts: pa.Array) -> pa.Array:
        token_ids = broadcast_tokenizer.value.encode(texts)
        columns = [
            pc.list_value_length(token_ids).cast(pa.int64()),
            sketch_tokens(token_ids),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "sketch"])

    summary = chunked_udf(summarize_batch, "n_tokens long, sketch binary", CHUNK_BYTES)(
        F.make_valid_utf8(coalesce_text())
    )
    # Positional aliases avoid name collisions while allowing column pruning on the materialized rows.
    names = {
        f"c{idx}": name
        for idx, name in enumerate(docs.drop("text", "n_tokens", "topic").columns)
    }
    aliased = docs.select(
        *[F.col(quoted(name)).alias(alias) for alias, name in names.items()],
        "lang",
        summary.alias("s"),
    )
    labelled = learn_topics(
        materialize(aliased.select(*names, "lang", "s.*")), n_topics
    )
    return labelled.select(
        *[F.col(alias).alias(name) for alias, name in names.items()],
        "topic",
        "n_tokens",
    )


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    budget_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int | None = None,
    local_cells: int = MAX_LOCAL_CELLS,
) -> Mixture:
    """Fit sampling probabilities that, in expectation, select `budget_share` of all `n_tokens` and meet every margin.

    Null or negative `n_tokens` count as 0. The budget shrinks if zero shares leave too few tokens. Margins can
    conflict, e.g. when a source has only one language: the first margin then takes precedence, `gap` stays
    above `tolerance` and a warning is logged. A warning is also logged if a value has too few tokens.

    Raking runs until it converges or stalls. Raises `ArithmeticError` if it has done neither after `max_sweeps`.
    """
    if not margins or not 0 < budget_share <= 1:
        raise ValueError(
            "at least one margin and a budget_share above 0 and up to 1 are needed"
        )
    token_counts = docs.groupBy(_cell(margins).alias("cell")).agg(
        F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
    )
    cells, metrics = materialize_with_metrics(
        token_counts.filter("tokens > 0"), n=F.count("*"), tokens=F.sum("tokens")
    )
    targets, budget = (
        _goals(cells, margins, budget_share * metrics["tokens"])
        if metrics["n"]
        else (None, 0.0)
    )
    if not budget:
        return Mixture(margins, cells.withColumn("probability", F.lit(0.0)), 0.0, 0.0)

    table = (_LocalCells if metrics["n"] <= local_cells else _DistributedCells)(
        cells, targets, len(margins)
    )
    gap = _rake(
        lambda dimension: table.adjust(dimension) / budget,
        len(margins),
        tolerance,
        max_sweeps,
    )
    if gap > tolerance:
        _log.warning(
            "the margins can't all be met: %.2f%% of the token budget is misplaced",
            100 * gap,
        )
    if n_shortfalls := targets.filter(
        F.col("requested") - F.col("goal") / budget > tolerance
    ).count():
        _log.warning(
            "%d values have too few tokens for their shares; see `Mixture.shares`",
            n_shortfalls,
        )
    return Mixture(margins, table.probabilities(), budget, gap, targets)


def draw(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's sampling `probability` and a `kept` flag marking the sampled rows.

    Sampling uses a hash of `seed`, `doc_id` and `n_tokens`, so duplicate rows and retries get the same result.
    Rows in a cell with no tokens have probability 0.
    """
    cell_col = get_unique_column_name(docs, "_cell")
    rate_col = get_unique_column_name(docs, "_rate")
    rates = mixture.cells.select(
        F.col("cell").alias(cell_col), F.col("probability").alias(rate_col)
    )
    joined = lookup_join(
        docs.withColumn(cell_col, _cell(mixture.margins)), rates, [cell_col], "left"
    )
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "n_tokens"), 11
    ) / float(1 << 53)
    probability = F.coalesce(rate_col, F.lit(0.0))
    return joined.withColumns(
        {"probability": probability, "kept": uniform < probability}
    ).drop(cell_col, rate_col)


def sample_mixture(
    docs: DataFrame,
    tokenizer: Tokenizer,
    margins: Sequence[Margin],
    budget_share: float,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` using the token counts and `topic` from `add_token_counts_and_topics`. Reads `docs` once."""
    columns = dict.fromkeys(
        [
            "doc_id",
            "text",
            "lang",
            *(margin.column for margin in margins if margin.column != "topic"),
        ]
    )
    row_col = get_unique_column_name(docs, "_row")
    enriched = add_token_counts_and_topics(
        docs.select(F.struct("*").alias(row_col), *map(quoted, columns)), tokenizer
    )
    return (
        draw(enriched, calibrate(enriched, margins, budget_share), seed)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def _cell(margins: Sequence[Margin]) -> Column:
    return F.array(*[F.col(quoted(margin.column)).cast("string") for margin in margins])


def _goals(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> tuple[DataFrame, float]:
    """Return the `requested` share and token `goal` per `dimension` and `value`, and the achievable budget."""

    def by_dimension(values: Sequence) -> Column:
        return F.array(*map(F.lit, values))[F.col("dimension")]

    def sum_by_dimension(*exprs: Column) -> list[tuple]:
        rows = (
            marginals.groupBy("dimension")
            .agg(*[F.coalesce(F.sum(expr), F.lit(0.0)) for expr in exprs])
            .collect()
        )
        return list(zip(*sorted(rows)))[1:]

    exploded = cells.select(F.posexplode("cell").alias("dimension", "value"), "tokens")
    marginals = materialize(
        exploded.groupBy("dimension", "value").agg(
            F.sum("tokens").cast("double").alias("tokens")
        )
    )
    tokens = F.col("tokens")
    share_cases = [
        [
            F.when(F.col("value") == key, float(share))
            for key, share in margin.shares.items()
        ]
        for margin in margins
    ]
    share = by_dimension(
        [F.coalesce(*cases, F.lit(None).cast("double")) for cases in share_cases]
    )
    default_weight = F.when(
        share.isNull(),
        F.pow(tokens, by_dimension([float(margin.power) for margin in margins])),
    )
    remaining_shares = [
        max(0.0, round(1.0 - sum(margin.shares.values()), 9)) for margin in margins
    ]
    weight = F.coalesce(
        share,
        by_dimension(remaining_shares)
        * default_weight
        / by_dimension([n or 1.0 for n in sum_by_dimension(default_weight)[0]]),
    )
    total_weights, available_tokens = sum_by_dimension(
        weight, F.when(weight > 0, tokens)
    )
    budget = min(budget, *available_tokens)

    # Redistribute the shortfall of exhausted values. Repeat, since this may exhaust other values.
    scales, previous_scales = [
        budget / total if total else 0.0 for total in total_weights
    ], None
    while scales != previous_scales:
        is_exhausted = tokens < by_dimension(scales) * weight
        exhausted_tokens, remaining_weights = sum_by_dimension(
            F.when(is_exhausted, tokens), F.when(~is_exhausted, weight)
        )
        new_scales = [
            (budget - allocated) / remaining if remaining else 0.0
            for allocated, remaining in zip(exhausted_tokens, remaining_weights)
        ]
        previous_scales, scales = scales, [
            new if new > old * (1 + 1e-9) else old
            for old, new in zip(scales, new_scales)
        ]
    target = F.least(tokens, by_dimension(scales) * weight)
    requested = F.try_divide(weight, by_dimension(total_weights))
    return (
        marginals.select(
            "dimension", "value", target.alias("goal"), requested.alias("requested")
        ),
        budget,
    )


def _rake(
    adjust: Callable[[int], float],
    n_margins: int,
    tolerance: float,
    max_sweeps: int | None,
) -> float:
    """Adjust to each margin in turn until the fit converges or stalls, and return the remaining gap."""
    gap = float("inf")
    for sweep in count(1):
        previous_gap = gap
        gap = max(adjust(dimension) for dimension in reversed(range(n_margins)))
        if gap <= tolerance or abs(previous_gap - gap) <= tolerance * 1e-4:
            return gap
        if sweep == max_sweeps:
            raise ArithmeticError(
                f"raking is still {gap:.2%} off and moving after {sweep} sweeps"
            )


class _LocalCells:
    """In-memory cell weights for raking. A cell's probability is its weight, capped at 1.

    `adjust` rescales the weights and returns the total absolute error in tokens before the adjustment.
    """

    def __init__(self, cells: DataFrame, targets: DataFrame, n_margins: int):
        self._spark = cells.sparkSession
        self._cells = cells.toArrow()
        self._tokens = self._cells["tokens"].to_numpy()
        self._weights = np.ones(len(self._tokens))
        target_rows = targets.collect()
        keys = self._cells["cell"].to_pylist()
        self._margins = []
        for dimension in range(n_margins):
            target_by_value = {
                row["value"]: row["goal"]
                for row in target_rows
                if row["dimension"] == dimension
            }
            index_by_value = {value: idx for idx, value in enumerate(target_by_value)}
            self._margins.append(
                (
                    np.array([index_by_value[key[dimension]] for key in keys]),
                    np.array(list(target_by_value.values())),
                )
            )

    def adjust(self, dimension: int) -> float:
        value_indices, targets = self._margins[dimension]
        expected_tokens = np.bincount(
            value_indices, self._tokens * np.minimum(self._weights, 1), len(targets)
        )
        factors = np.divide(
            targets,
            expected_tokens,
            out=np.ones_like(targets),
            where=expected_tokens > 0,
        )
        self._weights = np.minimum(self._weights * factors[value_indices], MAX_WEIGHT)
        return float(np.abs(expected_tokens - targets).sum())

    def probabilities(self) -> DataFrame:
        table = self._cells.append_column(
            "probability", pa.array(np.minimum(self._weights, 1))
        )
        return self._spark.createDataFrame(
            table, "cell array<string>, tokens long, probability double"
        )


class _DistributedCells:
    """Distributed equivalent of `_LocalCells` that scales to any number of cells."""

    def __init__(self, cells: DataFrame, targets: DataFrame, n_margins: int):
        self._cells = cells.withColumn("weight", F.lit(1.0))
        self._goals = [
            targets.filter(F.col("dimension") == dimension).select(
                F.array("value").alias("key"), "goal"
            )
            for dimension in range(n_margins)
        ]

    def adjust(self, dimension: int) -> float:
        cells = self._cells.withColumn("key", F.slice("cell", dimension + 1, 1))
        expected_tokens = cells.groupBy("key").agg(
            F.expr("sum(tokens * least(weight, 1)) AS held")
        )
        factors, metrics = materialize_with_metrics(
            expected_tokens.join(self._goals[dimension], "key"),
            amiss=F.expr("sum(abs(held - goal))"),
        )
        scaled = lookup_join(
            cells,
            factors.selectExpr("key", "coalesce(try_divide(goal, held), 1) AS factor"),
            ["key"],
        )
        weight = F.least(F.col("weight") * F.col("factor"), F.lit(MAX_WEIGHT))
        self._cells = materialize(
            scaled.select("cell", "tokens", weight.alias("weight"))
        )
        return metrics["amiss"]

    def probabilities(self) -> DataFrame:
        return self._cells.selectExpr(
            "cell", "tokens", "least(weight, 1) AS probability"
        )
