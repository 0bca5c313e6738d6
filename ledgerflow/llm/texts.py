"""Shared utilities for the text operators: the word pattern and text processing in chunks of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.operators.joins import LookupTable
from ledgerflow.operators.keys import first_per_key
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize_with_metrics

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def chunk_bounds(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of up to `most`. An oversized item gets its own range."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        offset = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, offset + most, side="right")))
        yield start, stop
        start = stop


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return each text's byte length or each list's element count, plus one so that empty values have nonzero size."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    return (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    ).to_numpy() + 1


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    chunk_size: int,
    by_size: bool = False,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of texts or lists, keeping task memory bounded.

    With `by_size`, values of similar size are chunked together.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            sizes = value_sizes(values)
            if by_size and len(values):
                order = np.argsort(sizes, kind="stable")
                results = [
                    func(values.take(order[start:stop]))
                    for start, stop in chunk_bounds(sizes[order], chunk_size)
                ]
                yield pa.concat_arrays(results).take(np.argsort(order))
            else:
                yield from (
                    func(values[start:stop])
                    for start, stop in chunk_bounds(sizes, chunk_size)
                )

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate it in every filter and projection that uses it.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class definition.

    A plain broadcast pickles the class by reference, so executors would have to import it.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting only a few to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch[start : start + 64].to_pylist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + lengths, lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def distinct_slices(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split `codes` at `offsets` and dictionary-encode the slices.

    Returns each slice's dictionary index, the concatenated codes of the distinct slices, and their offsets.
    """
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * codes.itemsize),
        pa.py_buffer(codes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    distinct = encoded.dictionary
    bounds = (
        np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1)
        // codes.itemsize
    )
    return (
        encoded.indices.to_numpy(),
        np.frombuffer(distinct.buffers()[2], codes.dtype, bounds[-1]),
        bounds,
    )


def filter_documents(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Filter `docs` using `keep_flags_df`, which has one (`doc_id`, `kept`) row per input row.

    Rows that share an id are retained if any of them is marked as kept. Those that also share a text are
    deduplicated, keeping the row whose JSON representation sorts first. Only dropped or duplicate ids are
    joined, so the texts are not shuffled when there are few such ids.
    """
    grouped_by_id = keep_flags_df.filter("doc_id IS NOT NULL").groupBy("doc_id")
    affected_ids_df = grouped_by_id.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    ).filter("NOT kept OR n > 1")
    affected_ids_df, metrics = materialize_with_metrics(
        affected_ids_df, n_repeated=F.count_if("kept")
    )
    result_df = LookupTable(affected_ids_df.select("doc_id"), ["doc_id"]).join(
        docs, "left_anti"
    )
    if metrics["n_repeated"]:
        duplicates_df = LookupTable(
            affected_ids_df.filter("kept").select("doc_id"), ["doc_id"]
        ).join(docs, "left_semi")
        json_col = get_unique_column_name(docs, "_content")
        deduped_df = first_per_key(
            duplicates_df.withColumn(json_col, F.to_json(F.struct("*"))),
            ["doc_id", "text"],
            [json_col],
        )
        result_df = result_df.unionByName(deduped_df.drop(json_col))
    return result_df.select(*map(quoted, docs.columns))
