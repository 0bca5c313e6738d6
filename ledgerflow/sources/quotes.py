"""Find CSV record boundaries in file blocks that are processed independently.

A line break ends a record unless it is inside quotes, which depends on all the preceding text.
Blocks are line-aligned, so there are only two initial states: inside or outside a quoted field.
Tasks summarize each block for both states. A prefix scan over the summaries then selects the actual one.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RECORD_STARTS_TYPE = pa.struct(
    {"n_records": pa.int64(), "first": pa.int64(), "ends_inside": pa.bool_()}
)
SUMMARY_SCHEMA = pa.schema(
    {"outside": _RECORD_STARTS_TYPE, "inside": _RECORD_STARTS_TYPE}
)
_QUOTE, _COMMA, _LF, _CR = b'",\n\r'


class RecordStarts(NamedTuple):
    """The number of records starting in a block, the first one's byte offset, and whether the block ends in quotes."""

    n_records: int
    first: int | None
    ends_inside: bool


class BlockSummary(NamedTuple):
    """A block's record starts for each initial state: `outside` or `inside` a quoted field."""

    outside: RecordStarts
    inside: RecordStarts


def summarize_block(block: bytes) -> BlockSummary:
    """Compute a block's record starts for both initial quote states.

    Only odd-length runs of quotes affect the state, since a pair is an escaped quote or an empty string.
    At a possible field start, an odd run toggles the state. Anywhere else it closes the open field or is
    literal text, which resets the state to unquoted regardless of the previous state.
    """
    data = np.frombuffer(block, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_runs = quote_offsets[run_starts][
        np.diff(run_starts, append=len(quote_offsets)) % 2 == 1
    ]
    is_toggle = (odd_runs == 0) | np.isin(data[odd_runs - 1], (_COMMA, _LF, _CR))
    n_runs_seen = np.arange(len(odd_runs) + 1)
    last_reset = np.maximum.accumulate(
        np.where(np.append(True, is_toggle), 0, n_runs_seen)
    )

    is_newline = (data == _LF) | (data == _CR)
    line_starts = np.flatnonzero(~is_newline & np.append(True, is_newline)[:-1])
    n_runs_before = np.searchsorted(odd_runs, line_starts)

    def find_record_starts(begins_inside: bool) -> RecordStarts:
        is_inside = ((n_runs_seen - last_reset) % 2 == 1) ^ (
            begins_inside & (last_reset == 0)
        )
        offsets = line_starts[~is_inside[n_runs_before]]
        return RecordStarts(
            len(offsets), int(offsets[0]) if len(offsets) else None, bool(is_inside[-1])
        )

    return BlockSummary(find_record_starts(False), find_record_starts(True))


def align_to_record_boundaries(
    blocks: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Compute the byte range of the records starting in each block, dropping blocks with no record start.

    `blocks` must have the `SUMMARY_SCHEMA` columns, the block offset `text_at` and the file length `text_bytes`.
    Each range starts `skip` bytes into its block, is `n_bytes` long and is preceded by `first_record` records.

    The windows process only a few numbers per block, about a millionth of the work of decompressing the file.
    """
    file_window = Window.partitionBy(*file_keys).orderBy("text_at")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # Each block preserves the quote state, toggles it or resets it to a fixed value. The current state is
    # derived from the last reset and the number of toggles since.
    from_outside = F.col("outside.ends_inside")
    from_inside = F.col("inside.ends_inside")
    with_toggles = blocks.withColumn(
        "n_flips", F.count_if(from_outside & ~from_inside).over(preceding)
    )
    reset = F.when(
        from_outside == from_inside, from_outside.cast("int") - F.col("n_flips")
    )
    is_inside = (
        F.coalesce(F.last(reset, ignorenulls=True).over(preceding), F.lit(0))
        + F.col("n_flips")
    ) % 2 == 1
    resolved = with_toggles.withColumn(
        "starts", F.when(is_inside, F.col("inside")).otherwise(F.col("outside"))
    )

    start_offset = F.col("text_at") + F.col("starts.first")
    extent = {
        "skip": F.col("starts.first"),
        "n_bytes": F.coalesce(F.lead(start_offset).over(file_window), "text_bytes")
        - start_offset,
        "first_record": F.coalesce(F.sum("starts.n_records").over(preceding), F.lit(0)),
    }
    return (
        resolved.filter("starts.n_records > 0")
        .withColumns(extent)
        .drop("n_flips", "starts", *SUMMARY_SCHEMA.names)
    )
