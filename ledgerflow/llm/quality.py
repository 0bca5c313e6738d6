"""Quality rules with corpus-derived thresholds, implemented with DataFrame functions only.

Text metrics are computed in one pass and summarized in quantile sketches per language and source. Each
document is checked against its own group's outlier fences, so that source code, for example, isn't subject
to the symbol thresholds of prose. The position and width of every fence come from the sketches; no rule
has a hard-coded cutoff.

The sketch is a histogram with logarithmic bins (Masson et al., "DDSketch", 2019). Its quantiles are
within `RELATIVE_ERROR`, it doesn't depend on row order, and sketches merge by adding their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.arrays import bind_once
from ledgerflow.llm.texts import WORD_PATTERN, filter_documents, coalesce_text
from ledgerflow.operators.columns import select_derived_columns
from ledgerflow.operators.joins import lookup_join
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Fraction of a group's distribution in each tail.
TAIL_QUANTILE = 0.2
# Tail quantiles are clamped to within this factor of the median; anything further out is a different kind of text.
TAIL_FACTOR = 4.0
FENCE_MULTIPLIER = 4.0
# Prior weight in documents: a group of this size weights its own sketch and its parent group's equally.
PRIOR_DOCS = 50
# Tolerance for sampling noise in a count, in standard deviations. This matters for short texts.
NOISE_STDDEVS = 2.0
RELATIVE_ERROR = 0.01
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values go in the zero bin, which limits a sketch to a few hundred bins.
_MIN_BINNED_VALUE = 1e-4
_ZERO_BIN = math.floor(math.log(_MIN_BINNED_VALUE, _GAMMA))

BASE_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


@dataclass(frozen=True)
class QualityRule:
    """Fails a document whose `count` / `per` ratio is `below` or `above` its group's fence by more than noise.

    The count grows in increments of about `unit`, and sketches add half a unit for smoothing. Most texts have
    no symbols, which implies a rate below one per text, not that a single symbol is an outlier.
    """

    name: str
    count: str
    per: str
    below: bool = False
    above: bool = False
    unit: int = 1

    @property
    def sketched(self) -> Column:
        return F.try_divide(F.col(self.count) + self.unit / 2, self.per)

    def fails(self, fence: Column) -> Column:
        count = F.col(self.count)
        denominator = F.col(self.per)
        tolerance = NOISE_STDDEVS * F.sqrt(count * self.unit)
        return (count + tolerance < fence["low"] * denominator) | (
            count - tolerance > fence["high"] * denominator
        )


RULES = (
    QualityRule("word_length", "word_chars", "n_words", below=True, above=True),
    QualityRule("symbols", "n_symbols", "n_words", above=True),
    # Digits and punctuation tend to occur in runs, as in a year or an address.
    QualityRule("non_letters", "n_others", "word_chars", above=True, unit=4),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", above=True),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", above=True, unit=REPEAT_WINDOW
    ),
)


def compute_text_metrics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` with the `BASE_METRICS`, `n_lines`, `n_others` and `base_failed` of each document.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words
    covered by repeated eight-word windows, and `n_others` counts non-whitespace characters that are neither
    letters nor symbols. Null text has no words, so it fails the base rules.
    """
    tokenized = select_derived_columns(
        docs.select(*keep_cols, coalesce_text().alias("text")),
        *keep_cols,
        "text",
        words=F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
        lines=F.filter(
            F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_others": F.regexp_count(
            "text", F.lit(r"[^\x20\x09-\x0D\p{L}\p{M}" + SYMBOL_PATTERN[1:])
        ),
    }
    metrics = select_derived_columns(
        tokenized,
        *keep_cols,
        **{name: count.cast("long") for name, count in counts.items()},
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def sketch(
    metrics: DataFrame, by: Sequence[str], rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count documents as `n` per group, `rule` and `bin`, excluding those that fail the base rules."""
    bins = [
        F.struct(F.lit(rule.name).alias("rule"), _bin_index(rule.sketched).alias("bin"))
        for rule in rules
    ]
    binned = metrics.filter("NOT base_failed").select(*by, F.inline(F.array(*bins)))
    return binned.groupBy(*by, "rule", "bin").agg(F.count("*").alias("n"))


def merge_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches of finer groups, or of several batches of documents, into one per value of `by`."""
    return sketches.groupBy(*by, "rule", "bin").agg(F.sum("n").alias("n"))


def thresholds(
    sketches: DataFrame,
    by: Sequence[str],
    rules: Sequence[QualityRule] = RULES,
    reach: float = FENCE_MULTIPLIER,
    prior_docs: int = PRIOR_DOCS,
    tail_factor: float = TAIL_FACTOR,
) -> DataFrame:
    """Compute a `fences` struct per `by` group, with the `low` and `high` threshold of each rule.

    Each fence lies beyond its tail quantile (see `TAIL_QUANTILE`) by `reach` times that quantile's distance from
    the median. A group's sketch is first merged with a prior: the sketch of its parent group (without the last
    grouping column), downsampled to `prior_docs` documents. This applies recursively up to the whole corpus,
    so the weight of a group's own data grows with its size.
    """
    sketches = materialize(merge_sketches(sketches, by))
    smoothed = merge_sketches(sketches, [])
    for depth in range(1, len(by) + 1):
        group_cols = by[:depth]
        parent_cols = by[: depth - 1]
        group_sketches = merge_sketches(sketches, group_cols)
        group_keys = group_sketches.select(
            *group_cols, "rule", _key(["rule", *parent_cols])
        ).distinct()
        priors = lookup_join(
            group_keys,
            _downsample_sketches(smoothed, parent_cols, prior_docs),
            ["group"],
        )
        smoothed = merge_sketches(
            group_sketches.unionByName(
                priors.select(*group_cols, "rule", F.inline("bins"))
            ),
            group_cols,
        )

    def build_fence(rule: QualityRule) -> Column:
        lower, median, upper = (
            F.max(F.when(F.col("rule") == rule.name, F.col("quantiles")[i]))
            for i in range(3)
        )
        lower = F.greatest(lower, median / tail_factor)
        upper = F.least(upper, median * tail_factor)
        low = F.when(F.lit(rule.below), lower - reach * (median - lower))
        high = F.when(F.lit(rule.above), upper + reach * (upper - median))
        return F.struct(low.alias("low"), high.alias("high")).alias(rule.name)

    return (
        _compute_quantiles(smoothed, by)
        .groupBy(*by)
        .agg(F.struct(*map(build_fence, rules)).alias("fences"))
    )


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    rules: Sequence[QualityRule] = RULES,
    reach: float = FENCE_MULTIPLIER,
    prior_docs: int = PRIOR_DOCS,
) -> DataFrame:
    """Return `doc_id`, the metrics, `base_failed`, `kept` and `failed_rules` for each row of `docs`.

    A document is kept if it passes the base rules and all `rules`; a value exactly on a fence passes. Nulls
    in `by` columns are grouped like any other value. Duplicate rows are evaluated and counted separately.
    """
    if not by:
        raise ValueError("thresholds need at least one column to group by")
    keys = [f"key_{i}" for i in range(len(by))]
    keyed_docs = docs.select(
        "doc_id",
        "text",
        *[F.col(quoted(name)).alias(key) for name, key in zip(by, keys)],
    )
    metrics = materialize(compute_text_metrics(keyed_docs, "doc_id", *keys))
    fences = thresholds(
        sketch(metrics, keys, rules), keys, rules, reach, prior_docs
    ).select(_key(keys), "fences")
    joined = lookup_join(
        metrics.withColumn("group", _key(keys)), fences, ["group"], "left"
    )

    rule_failures = [
        F.when(rule.fails(F.col("fences")[rule.name]), rule.name) for rule in rules
    ]
    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*rule_failures))
    )
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return evaluated.select(
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        passes_rules.alias("kept"),
        "failed_rules",
        "n_lines",
        "n_others",
    )


def filter_by_quality(
    docs: DataFrame, by: Sequence[str] = ("lang", "source"), **options
) -> DataFrame:
    """Return each row of `docs` that passes `evaluate_quality` once. Rows with a null id can't be matched and are kept."""
    return filter_documents(docs, evaluate_quality(docs, by, **options))


def _with_cumulative_counts(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cumulative count `rank` and the total `n_docs`. Each window partition holds only one sketch's bins."""
    sketch_window = Window.partitionBy(*by, "rule")
    return sketches.withColumns(
        {
            "rank": F.sum("n").over(sketch_window.orderBy("bin")),
            "n_docs": F.sum("n").over(sketch_window),
        }
    )


def _downsample_sketches(
    sketches: DataFrame, by: Sequence[str], max_docs: int
) -> DataFrame:
    """Return `bins` per `group` (rule and `by`), downsampled to at most `max_docs` documents evenly spaced by rank."""

    def count_sampled_up_to(rank: str) -> Column:
        return F.expr(
            f"(2 * ({rank}) * least(n_docs, {max_docs}) + n_docs) div (2 * n_docs)"
        )

    sampled = (
        _with_cumulative_counts(sketches, by)
        .withColumn("n", count_sampled_up_to("rank") - count_sampled_up_to("rank - n"))
        .filter("n > 0")
    )
    return sampled.groupBy(_key(["rule", *by])).agg(
        F.collect_list(F.struct("bin", "n")).alias("bins")
    )


def _compute_quantiles(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the lower-tail, median and upper-tail `quantiles` per group and rule."""

    def estimate_quantile(probability: float) -> Column:
        quantile_bin = F.min(
            F.when(F.col("rank") >= probability * F.col("n_docs"), F.col("bin"))
        )
        return F.when(quantile_bin == _ZERO_BIN, 0.0).otherwise(
            2 * F.pow(F.lit(_GAMMA), quantile_bin) / (1 + _GAMMA)
        )

    quantiles = F.array(
        *map(estimate_quantile, (TAIL_QUANTILE, 0.5, 1 - TAIL_QUANTILE))
    )
    return (
        _with_cumulative_counts(sketches, by)
        .groupBy(*by, "rule")
        .agg(quantiles.alias("quantiles"))
    )


def _key(columns: Sequence[str]) -> Column:
    """Build a null-safe join key."""
    return F.struct(*columns).alias("group")


def _bin_index(value: Column) -> Column:
    return (
        F.when(value >= _MIN_BINNED_VALUE, F.ceil(F.log(_GAMMA, value)))
        .otherwise(_ZERO_BIN)
        .cast("int")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Windows are sorted by text only if a window hash repeats."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), n_windows)
    hashes = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        ),
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return (F.get(windows, i - 1)["text"] == window["text"]) | (
                F.get(windows, i + 1)["text"] == window["text"]
            )

        return F.sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                F.get(repeated_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    exact_count = bind_once(
        bind_once(
            F.sort_array(F.transform(starts, build_window)), find_repeated_starts
        ),
        count_covered_words,
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(exact_count)
    )
