"""Exact deduplication: find candidates with counting quotient filters, then verify them by byte comparison.

Only serialized filters are shuffled to find duplicate fingerprints. Only texts with those fingerprints
are grouped, and partial aggregation means each task shuffles a given text at most once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.quotient_filter import CountingQuotientFilter
from ledgerflow.llm.texts import filter_documents, coalesce_text
from ledgerflow.operators.joins import lookup_join
from ledgerflow.storage import materialize_with_metrics

# Target number of fingerprints per merged filter. Each filter covers one fingerprint range.
FINGERPRINTS_PER_FILTER = 1 << 20

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space, without trimming."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are compared byte for byte after `normalise_whitespace`, with null treated as empty. The smallest
    ID in each group is kept. Repeated rows count towards `group_size` and share the same `kept` value.
    A row with a null ID is kept as its own group. Lowering `fingerprint_bits` increases the number of
    candidates to compare but does not affect the result.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be between 1 and 60")
    texts = docs.select("doc_id", normalise_whitespace(coalesce_text()).alias("text"))
    digests, metrics = materialize_with_metrics(
        texts.select("doc_id", _sha256("text").alias("sha256")), n=F.count("*")
    )
    leading_bits = F.conv(
        F.hex(F.substring("sha256", 1, 8)).substr(1, 15), 16, 10
    ).cast("long")
    fingerprints = digests.select(
        "doc_id", F.shiftright(leading_bits, 60 - fingerprint_bits).alias("fingerprint")
    )

    duplicates = find_duplicate_fingerprints(
        fingerprints.select("fingerprint"), fingerprint_bits, metrics["n"]
    )
    candidates = lookup_join(
        fingerprints, duplicates.select("fingerprint"), ["fingerprint"], "left_semi"
    ).select("doc_id")
    duplicate_groups = (
        lookup_join(docs.select("doc_id", "text"), candidates, ["doc_id"], "left_semi")
        .groupBy(normalise_whitespace(coalesce_text()).cast("binary").alias("bytes"))
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
        .select(_sha256("bytes").alias("sha256"), "first_id", "n_copies")
    )

    has_id = F.col("doc_id").isNotNull()
    keep_id = F.when(has_id, F.coalesce("first_id", "doc_id"))
    return lookup_join(digests, duplicate_groups, ["sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce(F.when(has_id, F.col("n_copies")), F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one row per distinct normalised text."""
    return filter_documents(docs, find_exact_duplicates(docs))


def find_duplicate_fingerprints(
    fingerprints: DataFrame, fingerprint_bits: int, n_rows: int
) -> DataFrame:
    """Return each duplicated `fingerprint` with its `count`. `n_rows` is the approximate input row count."""
    n_filters = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        n_rows // FINGERPRINTS_PER_FILTER,
    )
    low_bits = max(0, fingerprint_bits - n_filters.bit_length())

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate(
            [np.empty(0, np.int64), *(batch.column(0).to_numpy() for batch in batches)]
        )
        values, counts = np.unique(values, return_counts=True)
        prefixes, starts = np.unique(values >> low_bits, return_index=True)
        buckets = zip(
            np.split(values & (1 << low_bits) - 1, starts)[1:],
            np.split(counts, starts)[1:],
        )
        filters = [
            CountingQuotientFilter.of_sorted(*bucket, low_bits).to_bytes()
            for bucket in buckets
        ]
        yield pa.record_batch(
            {"prefix": prefixes, "filter": pa.array(filters, pa.binary())}
        )

    def merge_filters(group: pa.Table) -> pa.Table:
        filters = map(CountingQuotientFilter.from_bytes, group["filter"].to_pylist())
        values, counts = CountingQuotientFilter.merged(filters).items()
        values |= group["prefix"][0].as_py() << low_bits
        return pa.table(
            {"fingerprint": values[counts > 1], "count": counts[counts > 1]}
        )

    filters = fingerprints.mapInArrow(build_filters, "prefix long, filter binary")
    return filters.groupBy("prefix").applyInArrow(
        merge_filters, "fingerprint long, count long"
    )


def _sha256(column_name: str) -> Column:
    return F.unhex(F.sha2(column_name, 256))
