"""Batch writers used by Spark tasks for tables in external systems, whose constraints are unknown to the job.

A destination's `connect` yields a function that atomically upserts one batch by key. It raises
`WriteRejectedError` for invalid rows; any other exception indicates a failure of the destination itself.
"""

from __future__ import annotations

import importlib
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.keys import last_per_key
from ledgerflow.sources.files import store_verified
from ledgerflow.spec import TableSpec, to_ddl
from ledgerflow.storage import Location

BatchWriter = Callable[[pa.RecordBatch], None]
MAX_ROW_BYTES = 1024
_FILE_ROWS = 250_000
# Per-connection buffer limits for batches pending compression and for the in-memory output file.
_WAITING_BYTES, _WAITING_WRITES, _FILE_BYTES = 4 << 20, 256, 16 << 20


class WriteRejectedError(Exception):
    """Raised when a whole batch is rejected due to at least one invalid row. The destination supplies the message."""


class Destination(Protocol):
    spec: TableSpec

    def connect(self) -> AbstractContextManager[BatchWriter]: ...


@dataclass(frozen=True)
class DatabaseDestination:
    """An existing table with a primary key, accessed through the DB-API `module`, such as `psycopg`.

    Each write runs `INSERT ... ON CONFLICT` in a single transaction. The module must be installed on the executors.
    """

    module: str
    address: str = field(repr=False)
    table: str
    spec: TableSpec

    @contextmanager
    def connect(self) -> Iterator[BatchWriter]:
        dbapi = importlib.import_module(self.module)
        statement = self._upsert_sql("?" if dbapi.paramstyle == "qmark" else "%s")

        def write_batch(batch: pa.RecordBatch) -> None:
            try:
                with closing(connection.cursor()) as cursor:
                    cursor.executemany(
                        statement,
                        list(zip(*(column.to_pylist() for column in batch.columns))),
                    )
                connection.commit()
            except (dbapi.DataError, dbapi.IntegrityError) as error:
                connection.rollback()
                raise WriteRejectedError(str(error)) from error

        with closing(dbapi.connect(self.address)) as connection:
            yield write_batch

    def _upsert_sql(self, placeholder: str) -> str:
        table = ".".join(map(_quote_identifier, self.table.split(".")))
        columns, key_cols = (
            list(map(_quote_identifier, names))
            for names in (self.spec.names, self.spec.key)
        )
        return (
            f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([placeholder] * len(columns))})"
            f" ON CONFLICT ({', '.join(key_cols)}) DO UPDATE SET {', '.join(f'{c} = excluded.{c}' for c in columns)}"
        )


class FolderDestination:
    """A directory-backed destination that simulates a table with constraints, for testing a delivery.

    Rejects a row as `too_large` if its strings total more than `max_row_bytes`, or otherwise as `too_long` if a
    string exceeds its field's maximum length, ignoring trailing spaces. Values are stored unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        max_row_bytes: int = MAX_ROW_BYTES,
    ):
        output_dir = Location(spark, location)
        output_dir.make_folder()
        self.uri = output_dir.uri
        self.spec = spec
        self.max_row_bytes = max_row_bytes

    def read(self, spark: SparkSession) -> DataFrame:
        all_versions = spark.read.schema(
            f"{to_ddl(self.spec.fields)}, _written bigint"
        ).parquet(self.uri)
        return last_per_key(all_versions, self.spec.key, ["_written"]).drop("_written")

    @contextmanager
    def connect(self) -> Iterator[BatchWriter]:
        """Yield a writer that buffers accepted batches into Parquet files, flushing the last on a clean exit."""
        buffer = _ParquetBuffer()

        def write_batch(batch: pa.RecordBatch) -> None:
            nonlocal buffer
            self._check(batch)
            now = time.time_ns()
            buffer.add(
                batch.append_column("_written", pa.array(range(now, now + len(batch))))
            )
            if buffer.is_full():
                self._store(buffer)
                buffer = _ParquetBuffer()

        yield write_batch
        if buffer.n_rows:
            self._store(buffer)

    def _check(self, batch: pa.RecordBatch) -> None:
        string_cols = {
            column: batch[column.name].fill_null("")
            for column in self.spec.fields
            if column.type == "string"
        }
        byte_lengths = [
            pc.binary_length(values).to_numpy() for values in string_cols.values()
        ]
        if byte_lengths and sum(byte_lengths).max() > self.max_row_bytes:
            raise WriteRejectedError("too_large")
        for column, values in string_cols.items():
            if (
                column.max_length
                and pc.max(pc.utf8_length(pc.utf8_rtrim(values, " "))).as_py()
                > column.max_length
            ):
                raise WriteRejectedError("too_long")

    def _store(self, buffer: _ParquetBuffer) -> None:
        store_verified(f"{self.uri}/{uuid.uuid4().hex}.parquet", [buffer.finish()])


class _ParquetBuffer:
    """An in-memory Parquet file in which only the pending row group is uncompressed."""

    def __init__(self) -> None:
        self.n_rows = 0
        self._content = pa.BufferOutputStream()
        self._writer = None
        self._waiting, self._n_bytes = [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        # Copy the batch, since a slice would keep its entire parent batch in memory.
        batch = pa.concat_batches([batch])
        self._waiting.append(batch)
        self._n_bytes += batch.get_total_buffer_size()
        self.n_rows += len(batch)
        if self._n_bytes >= _WAITING_BYTES:
            self._compress()
        elif len(self._waiting) >= _WAITING_WRITES:
            self._waiting = [pa.concat_batches(self._waiting)]

    def is_full(self) -> bool:
        return self.n_rows >= _FILE_ROWS or self._content.tell() >= _FILE_BYTES

    def finish(self) -> pa.Buffer:
        if self._waiting:
            self._compress()
        self._writer.close()
        return self._content.getvalue()

    def _compress(self) -> None:
        self._writer = self._writer or pq.ParquetWriter(
            self._content, self._waiting[0].schema
        )
        self._writer.write_batch(pa.concat_batches(self._waiting))
        self._waiting, self._n_bytes = [], 0


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
