"""Deduplicate runs of consecutive lines using winnowing (Schleimer et al., 2003).

A window is the shortest run, forwards or backwards from a line, that meets the line or word threshold.
Its minimum line hash is its fingerprint. Identical windows select the same line, so every duplicate run
is guaranteed to share fingerprints with its original, and only fingerprints need a corpus-wide shuffle.

Positions with a duplicate fingerprint are extended in both directions to the windows that selected them.
Identical windows are grouped rather than compared pairwise: a passage in a million documents costs a
million rows, and it is found even if the fingerprint first occurs among different lines. Overlapping
windows are then merged into the full run.

A run shorter than a window, such as one line of boilerplate, may not contain a fingerprint. A second
pass finds these by counting the digests of the short lines that remain after duplicate runs are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_128_digest

from ledgerflow.llm.texts import chunked_udf, coalesce_text
from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.operators.joins import LookupTable, lookup_join
from ledgerflow.storage import materialize

MIN_LINES = 3
MIN_WORDS = 50
_FINGERPRINT_TYPE = pa.struct([("place", pa.int32()), ("hash", pa.int64())])
_HASHED_LINES_TYPE = pa.struct(
    [
        ("numbers", pa.list_(pa.int32())),
        ("words", pa.list_(pa.int32())),
        ("digests", pa.list_(pa.binary())),
        ("fingerprints", pa.list_(_FINGERPRINT_TYPE)),
    ]
)
_RUN_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("variant", pa.int64()),
        ("first", pa.int32()),
        ("last", pa.int32()),
        ("run", pa.binary()),
    ]
)
_DOCUMENT_KEY = ["doc_id", "variant"]


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove from `text` every line already seen in a lower `doc_id` or earlier in the same text.

    Line matching and output follow `drop_repeated_runs`, but with no minimum run length. `n_lines_removed` is
    split into `n_in_runs`, found by winnowing, and `n_alone`, found by the second pass over individual lines.
    """
    hashed = _hash_documents(docs, MIN_LINES, MIN_WORDS)
    run_removals = LookupTable(
        _collect_removed_line_numbers(
            _find_duplicate_runs(_find_matching_windows(hashed, MIN_LINES, MIN_WORDS))
        ),
        _DOCUMENT_KEY,
    )
    line_removals = _collect_removed_line_numbers(
        _find_duplicate_runs(
            _extract_runs(
                run_removals.join(hashed.drop("fingerprints"), "left"),
                _iter_remaining_short_lines,
            )
        )
    )
    combined = run_removals.table.selectExpr(
        "*", "size(removed) AS n_in_runs", "0 AS n_alone"
    ).union(line_removals.selectExpr("*", "0", "size(removed)"))
    removals = combined.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.flatten(F.collect_list("removed"))).alias("removed"),
        *[F.max(name).alias(name) for name in ("n_in_runs", "n_alone")],
    )
    return _remove_lines(docs, removals)


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from `text` each run of lines that also occurs in a lower `doc_id` or starts earlier in the same text.

    A run needs at least `min_lines` lines or `min_words` words. Lines are split on `\\n` and compared word by
    word; blank lines are ignored when matching and removed with the preceding line. The first occurrence of a
    line is always kept. Adds `n_lines_removed` and `removed_runs` (zero-based `first` and `last` line numbers).

    Every row is returned, with empty text if all lines are removed; null text stays null. Rows with the same id
    and text are treated as one document, and other rows that share an id are ordered by a hash of their text.
    """
    windows = _find_matching_windows(
        _hash_documents(docs, min_lines, min_words), min_lines, min_words
    )
    return _remove_lines(
        docs, _collect_removed_line_numbers(_find_duplicate_runs(windows))
    )


def _collect_removed_line_numbers(runs: DataFrame) -> DataFrame:
    """Collect the line numbers covered by `runs` into a sorted `removed` array per document."""
    line_numbers = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    )
    return runs.groupBy(*_DOCUMENT_KEY).agg(line_numbers.alias("removed"))


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines listed in `removals`. Its extra columns are passed through as counts, defaulting to 0."""
    removal_col, variant_col, doc_id_col = (
        get_unique_column_name(docs, name) for name in ("_lines", "_variant", "_owner")
    )
    count_cols = removals.drop(*_DOCUMENT_KEY, "removed").columns
    keyed = docs.withColumns(
        {doc_id_col: F.col("doc_id").cast("long"), variant_col: _variant()}
    )
    lookup = removals.select(*_DOCUMENT_KEY, F.struct("removed", *count_cols)).toDF(
        doc_id_col, variant_col, removal_col
    )
    joined = lookup_join(keyed, lookup, [doc_id_col, variant_col], "left")

    removed_lines = F.coalesce(
        F.col(removal_col)["removed"], F.array().cast("array<int>")
    )
    return joined.withColumns(
        {
            "text": F.when(F.col(removal_col).isNull(), F.col("text")).otherwise(
                _drop_lines_by_number(F.col("text"), removed_lines)
            ),
            "n_lines_removed": F.size(removed_lines),
            "removed_runs": F.zip_with(
                _run_boundaries(removed_lines, -1),
                _run_boundaries(removed_lines, 1),
                lambda a, b: F.struct(a.alias("first"), b.alias("last")),
            ),
            **{
                name: F.coalesce(F.col(removal_col)[name], F.lit(0))
                for name in count_cols
            },
        }
    ).drop(removal_col, variant_col, doc_id_col)


def winnow(
    digests: Sequence[bytes], word_counts: Sequence[int], min_lines: int, min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each window's first and last line index and the index of its rightmost minimum digest."""
    windows = set()
    for start in range(len(word_counts)):
        for step in (1, -1):
            end, n_words = start, 0
            while 0 <= end < len(word_counts):
                n_words += word_counts[end]
                if n_words >= min_words or abs(end - start) + 1 >= min_lines:
                    windows.add((min(start, end), max(start, end)))
                    break
                end += step
    for first, last in windows:
        yield first, last, min(range(last, first - 1, -1), key=digests.__getitem__)


def _hash_documents(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Compute line digests and fingerprints per document, materialized so each text is hashed only once."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_lines(text, min_lines, min_words) for text in texts.to_pylist()],
            _HASHED_LINES_TYPE,
        )

    hash_udf = chunked_udf(hash_batch, from_arrow_type(_HASHED_LINES_TYPE), 1 << 20)
    hashed = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        _variant().alias("variant"),
        hash_udf(coalesce_text().cast("binary")).alias("lines"),
    )
    return materialize(hashed.select(*_DOCUMENT_KEY, "lines.*"))


def _find_matching_windows(
    hashed: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return windows with a duplicate fingerprint: document key, `first` and `last` line, and `run` digest."""
    fingerprints = hashed.select(*_DOCUMENT_KEY, F.inline("fingerprints"))
    duplicate_hashes = (
        fingerprints.groupBy("hash").count().where("count > 1").select("hash")
    )
    matched = lookup_join(fingerprints, duplicate_hashes, ["hash"], "left_semi")
    seeds = matched.groupBy(*_DOCUMENT_KEY).agg(F.collect_set("place").alias("seeds"))
    candidates = lookup_join(hashed.drop("fingerprints"), seeds, _DOCUMENT_KEY)
    return _extract_runs(
        candidates, partial(_extend_matches, min_lines=min_lines, min_words=min_words)
    )


def _extract_runs(
    hashed: DataFrame, find_runs: Callable[[dict], Iterator[dict]]
) -> DataFrame:
    """Apply `find_runs` to each hashed document and materialize the resulting runs."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 256):
                runs = [
                    row
                    for doc in batch[offset : offset + 256].to_pylist()
                    for row in find_runs(doc)
                ]
                yield pa.RecordBatch.from_pylist(runs, _RUN_SCHEMA)

    return materialize(
        hashed.mapInArrow(process_partition, from_arrow_schema(_RUN_SCHEMA))
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return every occurrence of each run except the earliest."""
    position = F.struct(*_DOCUMENT_KEY, "first")
    earliest = (
        runs.groupBy("run")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return lookup_join(runs, earliest.drop("n"), ["run"]).where(
        position > F.col("earliest")
    )


def _hash_lines(text: bytes, min_lines: int, min_words: int) -> tuple:
    """Return the line numbers, word counts, digests and fingerprints of the non-blank lines.

    The total line count is appended to the line numbers as a sentinel.
    """
    lines = text.split(b"\n")
    line_numbers = []
    word_counts = []
    digests = []
    for line_number, line in enumerate(lines):
        if words := line.split():
            line_numbers.append(line_number)
            word_counts.append(len(words))
            digests.append(xxh3_128_digest(b" ".join(words)))
    selected = sorted(
        {idx for _, _, idx in winnow(digests, word_counts, min_lines, min_words)}
    )
    fingerprints = [
        (idx, int.from_bytes(digests[idx][:8], signed=True)) for idx in selected
    ]
    return [*line_numbers, len(lines)], word_counts, digests, fingerprints


def _extend_matches(doc: dict, min_lines: int, min_words: int) -> Iterator[dict]:
    """Yield the windows around the document's matched fingerprints, each with a digest of all its lines."""
    digests = doc["digests"]
    seeds = set(doc["seeds"])
    line_numbers = doc["numbers"]
    for first, last, fingerprint_idx in winnow(
        digests, doc["words"], min_lines, min_words
    ):
        if fingerprint_idx in seeds:
            run_digest = xxh3_128_digest(b"".join(digests[first : last + 1]))
            line_range = line_numbers[first], line_numbers[last + 1] - 1
            yield dict(
                zip(
                    _RUN_SCHEMA.names,
                    (doc["doc_id"], doc["variant"], *line_range, run_digest),
                )
            )


def _iter_remaining_short_lines(doc: dict) -> Iterator[dict]:
    """Yield each line not in `removed` as its own run, skipping lines long enough to form a window."""
    line_numbers = doc["numbers"]
    removed = set(doc["removed"] or ())
    for first, next_first, n_words, digest in zip(
        line_numbers, line_numbers[1:], doc["words"], doc["digests"]
    ):
        if n_words < MIN_WORDS and first not in removed:
            yield dict(
                zip(
                    _RUN_SCHEMA.names,
                    (doc["doc_id"], doc["variant"], first, next_first - 1, digest),
                )
            )


def _variant() -> Column:
    return F.xxhash64(coalesce_text())


def _drop_lines_by_number(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda idx: F.get(lines, idx)), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _run_boundaries(line_numbers: Column, step: int) -> Column:
    """Return the start (`step=-1`) or end (`step=1`) of each consecutive run in the sorted `line_numbers`."""
    return F.filter(
        line_numbers,
        lambda number, idx: ~F.get(line_numbers, idx + step).eqNullSafe(number + step),
    )
