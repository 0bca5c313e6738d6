"""Parquet tables with atomic writes.

Plain Parquet has no transactions. Spark therefore writes every load to a new folder that readers
can't see yet, and a small JSON commit file then lists the folders that make up the table:

    <table>/data/<random>/part-*.parquet
    <table>/_commits/<number>.json

Readers use the highest-numbered commit. A failed write leaves an orphaned folder and no visible rows.
Files are never overwritten or deleted, so readers are isolated from writers. The listed folders hold
exactly the table's rows: a read is a plain scan, and updating rows rewrites their partition (copy-on-write).
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.spec import TableSpec, quoted, to_ddl
from ledgerflow.storage import Location, write_parquet

ROWS = "rows"
_PARTITION = "_partition"


class Label(NamedTuple):
    """The idempotency key of a write: a run id, or a stream and its batch number."""

    writer: str
    number: int = 0


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this write is visible, and it is safe to retry."""


@dataclass
class Commit:
    """A snapshot of a table. It may have other parts besides `ROWS`, which are all committed atomically."""

    number: int = 0
    table_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    last_id: int | None = None
    labels: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[dict]] = field(default_factory=dict)
    partition_by: str | None = None
    n_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.folders.get("changes") or any(
            folder.get("retired") for folder in self.folders.get(ROWS, [])
        ):
            raise ValueError(
                "this table has changes that only ledgerflow 0.1 can apply; run its `maintain` first"
            )

    def has(self, label: Label | None) -> bool:
        return label is not None and self.labels.get(label.writer, -1) >= label.number


class Table:
    """A table at `location`. Without a spec, the schema is taken from the first write."""

    def __init__(
        self, spark: SparkSession, location: str, spec: TableSpec | None = None
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.spec = spec
        self._seen = Commit()

    def create(self) -> Self:
        """Create the table if it doesn't exist; an existing table keeps its rows and any added columns."""
        transaction = self.begin()
        if ROWS not in transaction.state.schemas:
            transaction.declare(ROWS, self._declared_schema())
            transaction.commit()
        elif _column_types(
            transaction.schema(ROWS)[: len(declared := self._declared_schema())]
        ) != _column_types(declared):
            raise ValueError(f"{self.location.uri} exists with other columns")
        return self

    def adopt(self, parquet_path: str) -> Self:
        """Register existing Parquet files with the table in place, without copying them."""
        source_uri = Location(self.spark, parquet_path).uri
        label = Label(f"adopt {source_uri}")
        if not self.create().has(label):
            with self.begin(label) as transaction:
                transaction.adopt(source_uri)
        return self

    def begin(self, label: Label | None = None) -> Transaction:
        return Transaction(self, self.head(), label)

    def has(self, label: Label | None) -> bool:
        return label is not None and self.head().has(label)

    def read(self, part: str = ROWS) -> DataFrame:
        return self.begin().read(part)

    def append(self, rows: DataFrame, label: Label | None = None) -> None:
        if not self.has(label):
            with self.begin(label) as transaction:
                transaction.append(rows)

    @contextmanager
    def appending(self, rows: DataFrame, label: Label | None = None) -> Iterator[None]:
        """Append `rows` in the background while the `with` block runs other Spark jobs; wait for it on exit."""
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(
                inheritable_thread_target(self.spark)(self.append), rows, label
            )
            try:
                yield
            finally:
                future.result()

    def overwrite(self, rows: DataFrame, label: Label | None = None) -> None:
        if not self.has(label):
            with self.begin(label) as transaction:
                transaction.overwrite(rows)

    def unlisted_folders(self) -> list[str]:
        """Return data folders not in the latest commit. They can be deleted while the table has no readers or writers."""
        referenced = {
            folder["path"]
            for folders in self.head().folders.values()
            for folder in folders
        }
        parent_paths = {"data", *(path.rpartition("/")[0] for path in referenced)}

        def find_orphans(path: str) -> list[str]:
            if path in parent_paths:
                names = [
                    name
                    for name in (self.location / path).names()
                    if not name.startswith(".")
                ]
                return [
                    orphan
                    for name in names
                    for orphan in find_orphans(f"{path}/{name}")
                ]
            return [] if path in referenced else [f"{self.location.uri}/{path}"]

        return find_orphans("data") if (self.location / "data").exists() else []

    def head(self) -> Commit:
        """Return the latest commit. Numbers are consecutive, so an exponential search avoids a directory listing."""
        number, step = self._seen.number, 1
        while step:
            if self._commit_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = Commit(**json.loads(self._commit_file(number).read_text()))
        return self._seen

    def _store(self, commit: Commit) -> None:
        try:
            self._commit_file(commit.number).create_text(json.dumps(asdict(commit)))
        except FileExistsError as error:
            raise ConcurrentWriteError(self.location.uri) from error
        self._seen = commit

    def _commit_file(self, number: int) -> Location:
        return self.location / f"_commits/{number:012d}.json"

    def _declared_schema(self) -> StructType:
        if self.spec is None:
            raise ValueError(f"creating {self.location.uri} needs a spec")
        return StructType.fromDDL(to_ddl(self.spec.stored_fields))


class Transaction:
    """Changes to a table snapshot, invisible until `commit`; a `with` block commits on success."""

    def __init__(self, table: Table, base_commit: Commit, label: Label | None):
        if base_commit.has(label):
            raise ConcurrentWriteError(f"{table.location.uri} already has {label}")
        self._table = table
        self._identity = table.spec.identity if table.spec else None
        self.state = copy.deepcopy(base_commit)
        self.state.number += 1
        if label:
            self.state.labels[label.writer] = label.number

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.commit()

    def commit(self) -> None:
        self._table._store(self.state)

    @property
    def last_id(self) -> int:
        """The identity column's high-water mark, or 0 if there is none; ids of deleted rows are not reused."""
        return self.state.last_id or 0

    def schema(self, part: str) -> StructType:
        if part not in self.state.schemas:
            raise FileNotFoundError(f"{self._table.location.uri} has no {part}")
        return StructType.fromJson(self.state.schemas[part])

    def declare(self, part: str, schema: StructType) -> None:
        self.state.schemas.setdefault(part, schema.toNullable().jsonValue())

    def n_folders(self, part: str = ROWS) -> int:
        return len(self.state.folders.get(part, []))

    def read(self, part: str = ROWS) -> DataFrame:
        return self._scan(self.state.folders.get(part, []), self.schema(part))

    def take_out(self, partition_by: str, partitions: Collection[int]) -> DataFrame:
        """Remove the given partitions and return their rows, so the caller can append the ones to retain.

        `partition_by` is an integer SQL expression; subsequent writes use one folder per value.
        If the table isn't partitioned by it yet, all rows are removed and returned for a one-time full rewrite.
        """
        selected, folders = set(map(str, partitions)), self.state.folders.get(ROWS, [])
        if self.state.partition_by == partition_by:
            self.state.folders[ROWS] = [
                folder for folder in folders if folder["partition"] not in selected
            ]
            folders = [folder for folder in folders if folder["partition"] in selected]
        else:
            self.clear()
        self.state.partition_by = partition_by
        return self._scan(folders, self.schema(ROWS))

    def append(
        self,
        rows: DataFrame,
        part: str = ROWS,
        forbid: Column | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Append rows and return them as stored. Fails if `forbid` is non-null for any row.

        The columns in `notes` are also stored and returned, but are hidden from readers of the table.
        """
        if part == ROWS and self._table.spec:
            self.declare(ROWS, self._table._declared_schema())
            added_columns = self.schema(ROWS)[len(self._table.spec.stored_fields) :]
            if missing := [
                column for column in added_columns if column.name not in rows.columns
            ]:
                rows = rows.withColumns(
                    {
                        column.name: F.lit(None).cast(column.dataType)
                        for column in missing
                    }
                )
        self.declare(part, rows.schema)
        schema = self.schema(part)
        rows = rows.selectExpr(*map(quoted, [*schema.names, *notes]))
        if _column_types(rows.schema)[: len(schema)] != _column_types(schema):
            raise TypeError(
                f"expected {schema.simpleString()}, got {rows.schema.simpleString()}"
            )

        metrics = {"n_rows": F.count("*"), **self._identity_metric(part)}
        if forbid is not None:
            metrics["fault"] = F.max(forbid)
        path = f"data/{uuid.uuid4().hex}"
        partition_by = self.state.partition_by if part == ROWS else None
        output_rows = (
            rows.withColumn(_PARTITION, F.expr(partition_by)) if partition_by else rows
        )
        observed = write_parquet(
            output_rows,
            self._uri(path),
            [_PARTITION] if partition_by else [],
            **metrics,
        )
        if observed.get("fault") is not None:
            raise ValueError(
                f"{self._table.location.uri} refuses the rows: {observed['fault']}"
            )
        folders = (
            self._partitions_in(path)
            if partition_by
            else [{"path": path}] if observed["n_rows"] else []
        )
        self._list(part, folders, observed.get("last_id"))
        return self._scan(folders, rows.schema)

    def overwrite(self, rows: DataFrame, part: str = ROWS) -> DataFrame:
        self.clear(part)
        return self.append(rows, part)

    def redefine(self, rows: DataFrame) -> None:
        """Overwrite the rows and evolve the schema with their added columns, which later appends may omit."""
        self.state.schemas[ROWS] = rows.schema.toNullable().jsonValue()
        self.overwrite(rows)

    def clear(self, part: str = ROWS) -> None:
        self.state.folders[part] = []

    def adopt(self, uri: str) -> None:
        metrics = [
            metric.alias(name) for name, metric in self._identity_metric(ROWS).items()
        ]
        rows = self._table.spark.read.schema(self.schema(ROWS)).parquet(uri)
        self.state.partition_by = None
        self._list(
            ROWS, [{"path": uri}], rows.agg(*metrics).first()[0] if metrics else None
        )

    def _scan(self, folders: list[dict], schema: StructType) -> DataFrame:
        spark = self._table.spark
        if not folders:
            nulls = [
                f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
                for name, sql_type in _column_types(schema)
            ]
            return spark.range(0).selectExpr(*nulls).limit(0)
        return spark.read.schema(schema).parquet(
            *[self._uri(folder["path"]) for folder in folders]
        )

    def _partitions_in(self, path: str) -> list[dict]:
        names = [
            name
            for name in (self._table.location / path).names()
            if name.startswith(f"{_PARTITION}=")
        ]
        return [
            {"path": f"{path}/{name}", "partition": name.partition("=")[2]}
            for name in names
        ]

    def _identity_metric(self, part: str) -> dict[str, Column]:
        return (
            {"last_id": F.max(self._identity)}
            if self._identity and part == ROWS
            else {}
        )

    def _list(self, part: str, folders: list[dict], last_id: int | None) -> None:
        self.state.folders.setdefault(part, []).extend(folders)
        ids = [value for value in (self.state.last_id, last_id) if value is not None]
        self.state.last_id = max(ids, default=None)

    def _uri(self, path: str) -> str:
        return (
            f"{self._table.location.uri}/{path}" if path.startswith("data/") else path
        )


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return [(column.name, column.dataType.simpleString()) for column in schema]
