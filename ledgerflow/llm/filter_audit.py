"""Audit how the filters of a cleaning pipeline overlap and what each would remove in every possible order.

Each filter is evaluated once per document. Failing IDs are stored as sorted posting lists, per corpus
partition (`part`) and ID range. What a filter removes depends only on the set of preceding filters: it is its
posting list minus the union of theirs. Tasks merge the lists one range at a time, and Spark sums the counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm import postings
from ledgerflow.llm.texts import chunked_udf, coalesce_text
from ledgerflow.operators.joins import lookup_join
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize

FILTERS = ("A", "B", "C", "D", "E")
LABEL_FLAGS = ("good", "toxic")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "#$%&*|"
IDS_PER_RANGE = 10_000
# The report has k * k! rows per `part`, which is 35,280 for seven filters.
MAX_FILTERS = 7
# A document's filter results are packed into a single signed 64-bit bitmask.
MAX_LISTS = 63

_COUNT_FIELDS = ("n_words", "n_distinct", "n_capitals", "n_symbols")
_CHUNK_BYTES = 4 << 20
_POSTING_LISTS_TYPE = pa.list_(pa.list_(pa.int64()))
_RANGE_SCHEMA = pa.schema(
    {
        "part": "string",
        "first_id": "int64",
        "last_id": "int64",
        "n_docs": "int64",
        "failing": _POSTING_LISTS_TYPE,
        "marked": _POSTING_LISTS_TYPE,
    }
)

ORDER_AUDIT_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS fails
    FROM texts
), kinds AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS n_good, count(*) FILTER (toxic = 1) AS n_toxic
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL
), orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), met AS (
    SELECT *, contains(fails, filter_order[step]) AS fails_here,
           regexp_matches(fails, '[_' || left(filter_order, step - 1) || ']') AS is_gone
    FROM kinds, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INT AS step,
           sum(if(is_gone OR fails_here, 0, n))::BIGINT AS kept,
           sum(if(fails_here AND NOT is_gone, n, 0))::BIGINT AS removed,
           sum(if(fails_here AND is_gone, n, 0))::BIGINT AS redundant,
           sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails,
           sum(if(fails_here AND NOT is_gone, n_good, 0))::BIGINT AS good_lost,
           sum(if(fails_here AND NOT is_gone, n_toxic, 0))::BIGINT AS toxic_lost
    FROM met GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""


def apply_filters(docs: DataFrame, by: str = "lang") -> DataFrame:
    """Return `doc_id`, `part` (the value of column `by`) and a failure flag for each of the `FILTERS`, per row.

    `A`: too few words. `B`: too few distinct words. `C`: too many uppercase letters (A-Z). `D`: contains any
    of the `SYMBOLS`. `E`: duplicates the text of a smaller `doc_id` in any `part`, compared by SHA-256.
    Null text is treated as empty, and a value exactly at a threshold passes.
    """
    text = coalesce_text()
    counts_udf = chunked_udf(
        _compute_text_counts,
        ", ".join(f"{name} long" for name in _COUNT_FIELDS),
        _CHUNK_BYTES,
    )
    text_stats = docs.select(
        "doc_id",
        F.col(quoted(by)).alias("part"),
        counts_udf(text).alias("counts"),
        F.length(text).cast("long").alias("n_characters"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    n_words, n_distinct, n_capitals, n_symbols = (
        F.col("counts")[name] for name in _COUNT_FIELDS
    )
    fail_conditions = {
        "A": n_words < MIN_WORDS,
        "B": 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        "C": 100 * n_capitals > MAX_CAPITAL_PERCENT * F.col("n_characters"),
        "D": n_symbols > 0,
    }
    flags = materialize(
        text_stats.withColumns(fail_conditions).drop("counts", "n_characters")
    )
    digest_groups = flags.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined = lookup_join(
        flags,
        digest_groups.where("first_id < last_id").drop("last_id"),
        ["digest"],
        "left",
    )
    return joined.selectExpr(
        "doc_id", "part", *fail_conditions, "(doc_id > first_id) IS TRUE AS E"
    )


def build_label_flags(labels: DataFrame) -> DataFrame:
    """Derive the boolean `LABEL_FLAGS` columns from a table of `doc_id`, `quality` and `toxic`."""
    return labels.selectExpr("doc_id", "quality = 1 AS good", "toxic = 1 AS toxic")


def build_posting_lists(
    results: DataFrame,
    filters: Sequence[str],
    marks: DataFrame | None = None,
    range_ids: int = IDS_PER_RANGE,
) -> DataFrame:
    """Return one row per `part` and range of at most `range_ids` IDs, with `first_id`, `last_id` and `n_docs`.

    `failing` holds a sorted posting list for each boolean column in `filters`, and `marked` holds one for
    each label column in `marks` (all but `doc_id`). Range boundaries come from the IDs present, so neither
    a large `part` nor sparse IDs cause skew.
    """
    part = F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part")
    flags = (
        results.where("doc_id IS NOT NULL")
        .groupBy(part, "doc_id")
        .agg(_bitmask_agg(filters).alias("failing"))
    )
    label_cols = _get_label_columns(marks)
    if label_cols:
        flags = flags.join(
            marks.groupBy("doc_id").agg(_bitmask_agg(label_cols).alias("marked")),
            "doc_id",
            "left",
        )
    flags = flags.withColumn(
        "marked", F.coalesce("marked", F.lit(0)) if label_cols else F.lit(0)
    )
    n_lists = {"failing": len(filters), "marked": len(label_cols)}

    def build_range(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = rows["doc_id"].to_numpy()
        lists = {
            name: [ids[rows[name].to_numpy() >> bit & 1 == 1] for bit in range(n)]
            for name, n in n_lists.items()
        }
        metadata = {
            "part": rows["part"][0].as_py(),
            "first_id": ids[0],
            "last_id": ids[-1],
            "n_docs": len(ids),
        }
        return pa.RecordBatch.from_pylist([{**metadata, **lists}], _RANGE_SCHEMA)

    def split_into_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [0, *pc.run_end_encode(batch["part"]).run_ends.to_pylist()]
            ):
                yield from (
                    build_range(batch[i : min(i + range_ids, stop)])
                    for i in range(start, stop, range_ids)
                )

    sorted_flags = flags.repartitionByRange("part", "doc_id").sortWithinPartitions(
        "part", "doc_id"
    )
    return sorted_flags.mapInArrow(split_into_ranges, from_arrow_schema(_RANGE_SCHEMA))


def audit_filter_orders(
    results: DataFrame,
    filters: Sequence[str] = FILTERS,
    marks: DataFrame | None = None,
    range_ids: int = IDS_PER_RANGE,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, with that step's `filter` and document counts.

    `results` has `doc_id`, `part` and one boolean column per filter, true where the document fails it.

    Output counts:
    - `kept`: documents remaining after the step.
    - `removed`: documents removed by the step.
    - `redundant`: documents that fail the filter but were already removed.
    - `unique_fails`: documents that fail only this filter.
    - `<label>_lost`: labelled documents removed by the step, for each boolean column in `marks`.
    - `shapley`: the filter's `removed` summed over all orders, i.e. its Shapley value times the number of orders.

    A null filter result passes, a null label is false, and a null `part` becomes an empty string. Rows with
    the same `part` and ID count as one document, which fails a filter if any of those rows does. Rows with
    a null ID can't be indexed and are dropped. Empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"every order can be listed for 1 to {MAX_FILTERS} filters; `audit_overlaps` takes more"
        )
    lost_cols = [f"{name}_lost" for name in _get_label_columns(marks)]
    count_cols = ["kept", "removed", "redundant", *lost_cols]
    schema = pa.schema(
        {"part": "string", **dict.fromkeys(["earlier", "place", *count_cols], "int64")}
    )

    def count_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, n_docs, failing, labelled in _iter_ranges(batches):
            rows = [
                (part, *row) for row in _count_step_outcomes(n_docs, failing, labelled)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    partials = build_posting_lists(results, filters, marks, range_ids).mapInArrow(
        count_outcomes, from_arrow_schema(schema)
    )
    totals = partials.groupBy("part", "earlier", "place").agg(
        *[F.sum(quoted(name)).alias(name) for name in count_cols]
    )
    steps = totals.join(
        F.broadcast(_build_permutation_steps(results.sparkSession, filters)),
        ["earlier", "place"],
    )
    window = Window.partitionBy("part", "place")
    unique_fails = (
        F.max(F.when(F.col("step") == len(filters), F.col("removed")))
        .over(window)
        .alias("unique_fails")
    )
    shapley = F.sum("removed").over(window).alias("shapley")
    return steps.select(
        "part",
        "filter_order",
        "step",
        *count_cols[:3],
        unique_fails,
        *map(quoted, lost_cols),
        shapley,
        "filter",
    )


def audit_overlaps(
    results: DataFrame, filters: Sequence[str] = FILTERS, range_ids: int = IDS_PER_RANGE
) -> DataFrame:
    """Return overlap counts per `part` and `filter`, for up to `MAX_LISTS` filters, without enumerating orders.

    `fails` counts the documents that fail the filter, and `unique_fails` those that fail only that filter.
    `shared` maps each filter to the number of documents that fail both. `mean_removed` is the mean number removed
    over all orders (the Shapley value): if a document fails m filters, each of them runs first in 1/m of the orders.
    See `audit_filter_orders` for the schema of `results` and the handling of nulls, duplicates and empty input.
    """
    if not filters:
        raise ValueError("at least one filter is needed")
    k = len(filters)

    def count_range_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part, _, failing, _ in _iter_ranges(batches):
            counts = pa.array(_count_overlaps(failing).tolist(), pa.list_(pa.int64()))
            yield pa.record_batch(
                {"part": [part] * k, "filter": list(filters), "sizes": counts}
            )

    posting_lists = build_posting_lists(results, filters, range_ids=range_ids)
    partials = posting_lists.mapInArrow(
        count_range_overlaps, "part string, filter string, sizes array<long>"
    )
    sum_exprs = [F.sum(F.col("sizes")[i]) for i in range(2 * k)]
    shared = F.map_from_arrays(F.lit(list(filters)), F.array(*sum_exprs[k:]))
    totals = partials.groupBy("part", "filter").agg(
        F.array(*sum_exprs[:k]).alias("by_count"), shared.alias("shared")
    )
    return totals.selectExpr(
        "part",
        "filter",
        "shared[filter] AS fails",
        "by_count[0] AS unique_fails",
        "aggregate(transform(by_count, (n, others) -> n / (others + 1)), 0D, (total, n) -> total + n) AS mean_removed",
        "shared",
    )


def _iter_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, list[np.ndarray], list[np.ndarray]]]:
    """Yield `part`, `n_docs`, `failing` and `marked` for each row produced by `build_posting_lists`."""
    for batch in batches:
        for part, n_docs, *list_fields in zip(
            *batch.select(["part", "n_docs", "failing", "marked"]).columns
        ):
            yield part.as_py(), n_docs.as_py(), *(
                [ids.values.to_numpy() for ids in lists] for lists in list_fields
            )


def _count_overlaps(failing: list[np.ndarray]) -> np.ndarray:
    """For each of k posting lists, count its IDs in exactly 1, 2, ... k lists, then its overlap with each list."""
    k, all_ids = len(failing), postings.union(failing)
    positions = [postings.galloping_search(all_ids, ids) for ids in failing]
    lists_per_id = np.bincount(np.concatenate(positions))
    overlaps = np.diag(list(map(len, failing)))
    for a, b in combinations(range(k), 2):
        overlaps[a, b] = overlaps[b, a] = np.count_nonzero(
            ~postings.absent(*sorted([failing[a], failing[b]], key=len))
        )
    return np.hstack(
        [
            [
                np.bincount(lists_per_id[indices] - 1, minlength=k)
                for indices in positions
            ],
            overlaps,
        ]
    )


def _count_step_outcomes(
    n_docs: int, failing: list[np.ndarray], labelled: list[np.ndarray]
) -> Iterator[tuple[int, ...]]:
    """Yield document counts for each combination of preceding filter set and next filter.

    Each tuple is (preceding filter bitmask, filter index, kept, removed, redundant, *removed per label).
    """
    label_masks = [
        [~postings.absent(ids, label_ids) for label_ids in labelled] for ids in failing
    ]
    for preceding_mask in range((1 << len(failing)) - 1):
        already_removed = postings.union(
            ids for i, ids in enumerate(failing) if preceding_mask >> i & 1
        )
        for i, ids in enumerate(failing):
            if not preceding_mask >> i & 1:
                is_removed = postings.absent(ids, already_removed)
                removed = is_removed.sum()
                lost = [(is_removed & mask).sum() for mask in label_masks[i]]
                yield preceding_mask, i, n_docs - len(
                    already_removed
                ) - removed, removed, len(ids) - removed, *lost


def _build_permutation_steps(spark: SparkSession, filters: Sequence[str]) -> DataFrame:
    """Return one row per step of each permutation of `filters`.

    `place` is the filter's index in `filters`, and `earlier` is a bitmask of the preceding filters.
    """
    rows = [
        {
            "filter_order": [filters[i] for i in order],
            "step": np.int32(step + 1),
            "filter": filters[order[step]],
            "place": order[step],
            "earlier": sum(1 << i for i in order[:step]),
        }
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _get_label_columns(marks: DataFrame | None) -> list[str]:
    return [] if marks is None else [name for name in marks.columns if name != "doc_id"]


def _bitmask_agg(columns: Sequence[str]) -> Column:
    """Aggregate boolean columns into a bitmask, setting a column's bit if it is true in any row."""
    if len(columns) > MAX_LISTS:
        raise ValueError(f"at most {MAX_LISTS} filters and as many marks can be listed")
    return F.bit_or(
        sum(
            F.when(F.col(quoted(name)), 1 << bit).otherwise(0)
            for bit, name in enumerate(columns)
        )
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    capitals = string.ascii_uppercase.encode()
    symbols = SYMBOLS.encode()

    def compute_counts(text: bytes) -> tuple[int, ...]:
        words = text.split()
        return (
            len(words),
            len(set(words)),
            *(
                len(text) - len(text.translate(None, chars))
                for chars in (capitals, symbols)
            ),
        )

    rows = [compute_counts(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    return pa.array(rows, pa.struct([(name, pa.int64()) for name in _COUNT_FIELDS]))
