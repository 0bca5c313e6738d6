"""Executor-side helpers for reading gzip CSV files one block at a time.

Spark's CSV reader applies one header to all files, does not distinguish empty from missing fields,
has no record numbers and fails the job on a truncated file. Loads need all four handled, so Arrow's
parser is used instead. Only records with too few or too many fields are converted to Python lists.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

from ledgerflow.sources import quotes
from ledgerflow.sources.files import open_input, open_output

BATCH_RECORDS = 8192
# Each block is a separate LZ4 frame, so a read can start at any block and continue into the next.
BLOCK_CODEC = "lz4"
_BLOCK_TYPE = pa.struct(dict.fromkeys(["stored_at", "text_at", "n_bytes"], pa.int64()))
DECOMPRESSED_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "error": pa.string(),
        "header": pa.list_(pa.string()),
        "text_uri": pa.string(),
        "text_bytes": pa.int64(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


class Records(NamedTuple):
    """Parsed records and their `numbers`, with one column per header field. Short records are padded with nulls."""

    numbers: np.ndarray
    columns: list[pa.Array]
    surplus: pa.Array


def inflate(uri: str | None, error: str | None, folder: str, block_bytes: int) -> dict:
    """Rewrite a gzip file as LZ4 blocks under `folder`. Return the block metadata and header, or an error code."""
    if error is not None:
        return {"uri": uri, "error": error}
    # Use a unique path so that task attempts never write to the same file.
    text_uri = f"{folder}/{uuid.uuid4().hex}.{BLOCK_CODEC}"
    blocks = []
    text_bytes = 0
    try:
        with open_input(uri) as source, open_output(text_uri) as sink:
            for block in split_into_line_blocks(
                gzip.GzipFile(fileobj=source, mode="rb"), block_bytes
            ):
                block.decode("utf-8")
                blocks.append(
                    {
                        "stored_at": sink.tell(),
                        "text_at": text_bytes,
                        "n_bytes": len(block),
                    }
                )
                sink.write(pa.compress(block, BLOCK_CODEC))
                text_bytes += len(block)
    except (gzip.BadGzipFile, zlib.error):
        return {"uri": uri, "error": "not_gzip"}
    except EOFError:
        return {"uri": uri, "error": "cut_off"}
    except UnicodeDecodeError:
        return {"uri": uri, "error": "not_utf8"}
    with _open_text(text_uri, 0) as stream:
        header = next(
            split_records(io.TextIOWrapper(stream, encoding="utf-8", newline="")), None
        )
    if header is None:
        return {"uri": uri, "error": "no_header"}
    return {
        "uri": uri,
        "header": header,
        "text_uri": text_uri,
        "text_bytes": text_bytes,
        "blocks": blocks,
    }


def split_into_line_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield line-aligned blocks of roughly `block_bytes`, so multi-byte characters are never split."""
    buffer = b""
    while chunk := stream.read(max(block_bytes, len(buffer))):
        buffer += chunk
        end = max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1
        if end and len(buffer) >= block_bytes:
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def read_text(text_uri: str, stored_at: int, n_bytes: int, skip: int = 0) -> bytes:
    """Read `n_bytes` of decompressed text, starting `skip` bytes into the block at offset `stored_at`."""
    with _open_text(text_uri, stored_at) as stream:
        return stream.read(skip + n_bytes)[skip:]


@contextmanager
def _open_text(text_uri: str, stored_at: int) -> Iterator[pa.NativeFile]:
    with open_input(text_uri) as source:
        source.seek(stored_at)
        yield pa.CompressedInputStream(source, BLOCK_CODEC)


def split_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse each CSV record into a list of fields, skipping blank lines."""
    csv.field_size_limit(sys.maxsize)
    return filter(None, csv.reader(lines))


def read_records(
    text: bytes, n_columns: int, first_record_no: int
) -> Iterator[Records]:
    """Yield complete records, unordered and numbered from `first_record_no`. Record 0, the header, is skipped."""
    if quotes.summarize_block(text).outside.ends_inside:
        # EOF implicitly closes an unterminated quoted field.
        text += b'"'
    table, ragged = _parse(text, n_columns)
    record_numbers = first_record_no + np.delete(
        np.arange(len(table) + len(ragged)), list(ragged)
    )
    n_header_rows = np.count_nonzero(record_numbers == 0)
    if len(record_numbers) > n_header_rows:
        columns = [column.combine_chunks()[n_header_rows:] for column in table.columns]
        yield Records(
            record_numbers[n_header_rows:],
            columns,
            pa.nulls(len(columns[0]), pa.list_(pa.string())),
        )
    if ragged_by_no := {
        first_record_no + i: record
        for i, record in ragged.items()
        if first_record_no + i
    }:
        yield _parse_ragged_records(ragged_by_no, n_columns)


def _parse(text: bytes, n_columns: int) -> tuple[pa.Table, dict[int, str]]:
    """Return a table of records with `n_columns` fields, and the raw text of ragged records by 0-based index."""
    ragged = {}
    column_names = [str(i) for i in range(n_columns)]

    def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged[row.number - 1] = row.text
        return "skip"

    # Prepend a blank line so that Arrow does not strip a field's leading U+FEFF as a BOM.
    data = pa.py_buffer(b"\n" + text + b"\n")
    table = arrow_csv.read_csv(
        data,
        arrow_csv.ReadOptions(
            use_threads=False, block_size=data.size + 1, column_names=column_names
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), check_utf8=False
        ),
    )
    return table, ragged


def _parse_ragged_records(raw_records: dict[int, str], n_columns: int) -> Records:
    rows = list(split_records(raw_records.values()))
    columns = zip(*(row[:n_columns] + [None] * (n_columns - len(row)) for row in rows))
    surplus = pa.array([row[n_columns:] or None for row in rows], pa.list_(pa.string()))
    return Records(
        np.array(list(raw_records), np.int64),
        [pa.array(col, pa.string()) for col in columns],
        surplus,
    )


def to_record_batch(
    records: Records,
    file_id: int,
    header: list[str],
    column_names: Sequence[str],
    own_fields: bool,
) -> pa.RecordBatch:
    """Build an Arrow batch with `column_names`, using null for fields missing from the header or the record."""
    n_records = len(records.numbers)
    # For duplicate header names, keep the last column.
    by_name = dict(zip(header, records.columns))
    columns = {
        "file_id": np.full(n_records, file_id, np.int64),
        "record_no": records.numbers,
        "is_short": records.columns[-1].is_null(),
        "surplus": records.surplus,
        **{
            name: by_name[name] if name in by_name else pa.nulls(n_records, pa.string())
            for name in column_names
        },
    }
    if own_fields:
        row_major = (
            np.arange(len(by_name) * n_records)
            .reshape(len(by_name), n_records)
            .T.ravel()
        )
        offsets = np.arange(n_records + 1, dtype=np.int32) * len(by_name)
        columns["own_names"] = pa.repeat(
            pa.scalar(list(by_name), pa.list_(pa.string())), n_records
        )
        columns["own_values"] = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(by_name.values()).take(row_major)
        )
    return pa.record_batch(columns)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches, since sending a batch to the JVM costs as much as parsing a small file."""
    pending, n_records = [], 0
    for batch in batches:
        pending.append(batch)
        n_records += batch.num_rows
        if n_records >= BATCH_RECORDS:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending, n_records = [], 0
    if pending:
        yield pa.concat_batches(pending)
