"""Sinks for Spark catalog tables, which can be queried by name.

Both table types are partitioned, and readers see only partitions registered in the catalog. Writes go to a
staging table with the target's definition, so Spark validates types and lengths and applies bucketing. `ALTER TABLE`
then registers the staged directories with the target. A write that fails or is killed before then is never visible.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
from typing import Any, Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sinks.keyed import (
    Upsert,
    bucket_sql,
    default_buckets,
    select_visible_columns,
)
from ledgerflow.sinks.tables import ROWS, ConcurrentWriteError, Label
from ledgerflow.spec import Field, TableSpec, literal, quoted
from ledgerflow.storage import Location, write_parquet

DEFAULT_SLICES = 64
# Load manifest. Stored next to the data files so that they are published together; table scans ignore it.
_RECEIPT_FILE = "_receipt.json"
_PART_PREFIX = "beside-"
_SLICES = "ledgerflow.slices"
_LAST_WRITE = "ledgerflow.last_write"


class _BaseCatalogTable:
    """Base class for a Parquet table `namespace.name`. A missing namespace is created at `location`, if given."""

    PARTITION: str

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        spec: TableSpec,
        location: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{quoted(namespace)}.{quoted(name)}"
        self._namespace = quoted(namespace)
        self._location = location

    def create(self) -> Self:
        """Create the namespace and table if they don't exist, preserving any existing rows."""
        fields = (*self.spec.stored_fields, Field(self.PARTITION, "int"))
        if not self.spark.catalog.tableExists(self.name):
            location_clause = (
                f" LOCATION {literal(self._location)}" if self._location else ""
            )
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}{location_clause}"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(map(_column_ddl, fields))})"
                f" USING parquet PARTITIONED BY ({self.PARTITION}) {self._layout()}"
            )
        if self.spark.table(self.name).dtypes != [
            (field.name, field.type) for field in fields
        ]:
            raise ValueError(f"{self.name} exists with other columns")
        return self

    def unlisted_folders(self) -> list[str]:
        """Return orphaned (replaced or uncommitted) directories. Safe to delete while there are no reads or writes."""
        active_uris = {
            Location(self.spark, self._describe(partition)["location"]).uri
            for partition in self._partitions()
        }
        return [uri for uri in self._written(self.PARTITION) if uri not in active_uris]

    def _written(self, prefix: str) -> list[str]:
        root = Location(self.spark, self._describe()["location"])
        write_dirs = [root / name for name in root.names() if name.startswith("write-")]
        return [
            f"{write_dir.uri}/{name}"
            for write_dir in write_dirs
            for name in write_dir.names()
            if name.startswith(prefix)
        ]

    def _layout(self) -> str:
        return ""

    def _describe(self, partition: int | None = None) -> dict[str, Any]:
        partition_clause = "" if partition is None else self._partition_sql(partition)
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name} {partition_clause} AS JSON"
            ).collect()[0][0]
        )

    def _partitions(self) -> set[int]:
        return {
            int(row[0].partition("=")[2])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _partition_sql(self, partition: int) -> str:
        return f"PARTITION ({self.PARTITION} = {partition})"

    def _new_folder(self) -> Location:
        return (
            Location(self.spark, self._describe()["location"])
            / f"write-{uuid.uuid4().hex}"
        )

    def _partition_folder(self, folder: Location, partition: int) -> Location:
        """Return the directory `_stage` writes a partition to, creating an empty one if the partition has no rows."""
        partition_dir = folder / f"{self.PARTITION}={partition}"
        partition_dir.make_folder()
        return partition_dir

    def _stage(
        self, rows: DataFrame, partition: Column, folder: Location, **metrics: Column
    ) -> dict[str, Any]:
        """Stage rows under `folder` with this table's schema and layout, and return the observed metrics."""
        staging_table = f"{self._namespace}.staging_{uuid.uuid4().hex}"
        observation = Observation()
        rows = select_visible_columns(rows, self.spec, with_version=True).withColumn(
            self.PARTITION, partition
        )
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {literal(folder.uri)}"
        )
        try:
            rows.observe(
                observation, *[metric.alias(name) for name, metric in metrics.items()]
            ).write.insertInto(staging_table)
        finally:
            # An explicit location makes the table external, so dropping it keeps the data files.
            self.spark.sql(f"DROP TABLE {staging_table}")
        return observation.get


class CatalogTable(_BaseCatalogTable):
    """An append-only table with one `load_no` partition per load. All writes must go through a load.

    A load may also append to auxiliary parts, such as a ledger. These are published with it but not visible to SQL.
    """

    PARTITION = "load_no"

    def read(self, part: str = ROWS) -> DataFrame:
        return (
            select_visible_columns(self.spark.table(self.name), self.spec)
            if part == ROWS
            else self.begin().read(part)
        )

    def unlisted_folders(self) -> list[str]:
        active_uris = {
            uri
            for part_uris in self._last_load()[1].get("parts", {}).values()
            for uri in part_uris
        }
        return super().unlisted_folders() + [
            uri for uri in self._written(_PART_PREFIX) if uri not in active_uris
        ]

    def has(self, label: Label | None) -> bool:
        return (
            label is not None
            and self._last_load()[1]["labels"].get(label.writer, -1) >= label.number
        )

    def begin(self, label: Label | None = None) -> CatalogLoad:
        return CatalogLoad(self, label)

    def append(self, rows: DataFrame, label: Label | None = None) -> None:
        if not self.has(label):
            with self.begin(label) as load:
                load.append(rows)

    def _last_load(self) -> tuple[int, dict[str, Any]]:
        """Return the latest load number and its cumulative manifest: the maximum id, labels and auxiliary parts."""
        load_no = max(self._partitions(), default=0)
        if not load_no:
            return 0, {"last_id": None, "labels": {}}
        return load_no, json.loads(
            (
                Location(self.spark, self._describe(load_no)["location"])
                / _RECEIPT_FILE
            ).read_text()
        )


class CatalogLoad:
    """Context manager that stages rows for a `CatalogTable` and publishes them on success with one `ADD PARTITION`."""

    def __init__(self, table: CatalogTable, label: Label | None):
        self._table = table
        self._folder = table._new_folder()
        last_load_no, self._receipt = table._last_load()
        self._number = last_load_no + 1
        self._parts: dict[str, list[str]] = self._receipt.setdefault("parts", {})
        if label:
            if self._receipt["labels"].get(label.writer, -1) >= label.number:
                raise ConcurrentWriteError(f"{table.name} already has {label}")
            self._receipt["labels"][label.writer] = label.number

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self._publish()

    @property
    def last_id(self) -> int:
        return self._receipt["last_id"] or 0

    def n_folders(self, part: str) -> int:
        return len(self._parts.get(part, []))

    def read(self, part: str) -> DataFrame:
        """Read an auxiliary part, including rows staged by this load."""
        if not self.n_folders(part):
            raise FileNotFoundError(f"{self._table.name} has no {part}")
        return self._table.spark.read.parquet(*self._parts[part])

    def append(self, rows: DataFrame, part: str = ROWS) -> DataFrame | None:
        """Stage rows for the table or an auxiliary part. Only auxiliary rows are read back and returned."""
        if part == ROWS:
            return self._append_rows(rows)
        part_dir = self._folder / f"{_PART_PREFIX}{uuid.uuid4().hex}"
        write_parquet(rows, part_dir.uri)
        self._parts.setdefault(part, []).append(part_dir.uri)
        return self._table.spark.read.schema(rows.schema).parquet(part_dir.uri)

    def _append_rows(self, rows: DataFrame) -> None:
        """Stage table rows, whose ids must all exceed the previous maximum id."""
        table = self._table
        previous_max_id = self._receipt["last_id"]
        id_col = (
            F.col(quoted(table.spec.identity))
            if table.spec.identity
            else F.lit(None).cast("long")
        )
        metrics = table._stage(
            rows,
            F.lit(self._number),
            self._folder,
            first=F.min(id_col),
            last=F.max(id_col),
        )
        if metrics["last"] is not None:
            if previous_max_id is not None and metrics["first"] <= previous_max_id:
                raise ValueError(
                    f"{table.name} has ids up to {previous_max_id}, and can't take {metrics['first']}"
                )
            self._receipt["last_id"] = metrics["last"]

    def _publish(self) -> None:
        table = self._table
        partition_dir = table._partition_folder(self._folder, self._number)
        (partition_dir / _RECEIPT_FILE).create_text(json.dumps(self._receipt))
        partition_clause = table._partition_sql(self._number)
        try:
            table.spark.sql(
                f"ALTER TABLE {table.name} ADD {partition_clause} LOCATION {literal(partition_dir.uri)}"
            )
        except AnalysisException as error:
            if error.getCondition() == "PARTITIONS_ALREADY_EXIST":
                raise ConcurrentWriteError(table.name) from error
            raise


class CatalogKeyedTable(_BaseCatalogTable):
    """A table with one row per `spec.key`, bucketed by that key so that joins on it don't shuffle the stored rows.

    The `n_buckets` buckets are distributed over at most `max_slices` `key_slice` partitions; both counts are fixed
    at creation. A write replaces the affected partitions one at a time. Readers may see a mix of old and new
    partitions, but never a duplicate key or a partially updated row, and an interrupted write is safe to retry.
    """

    PARTITION = "key_slice"

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        spec: TableSpec,
        location: str | None = None,
        n_buckets: int | None = None,
        max_slices: int = DEFAULT_SLICES,
    ):
        if not spec.key:
            raise ValueError("a keyed table needs a key")
        super().__init__(spark, namespace, name, spec, location)
        self._n_buckets = n_buckets or default_buckets(spark)
        self._max_slices = max_slices

    def read(self, with_version: bool = False) -> DataFrame:
        return select_visible_columns(
            self.spark.table(self.name), self.spec, with_version
        )

    def has(self, label: Label | None) -> bool:
        return (
            label is not None
            and int(self._properties().get(_label_property(label), -1)) >= label.number
        )

    def length_limits(self) -> dict[str, int]:
        """Return the maximum length of each CHAR or VARCHAR column as declared in the catalog, regardless of `spec`."""
        columns = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        type_matches = {
            name: re.fullmatch(r"(?:var)?char\((\d+)\)", sql_type)
            for name, sql_type, _ in columns
        }
        return {name: int(match[1]) for name, match in type_matches.items() if match}

    def insert(self, rows: DataFrame, label: Label | None = None) -> None:
        """Delegate to `upsert`; incoming keys are never assumed to be new."""
        self.upsert(rows, label)

    def upsert(
        self,
        rows: DataFrame,
        label: Label | None = None,
        order: str | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Apply an `Upsert`. A null or empty key fails the whole write, so reject such rows with `require_key`."""
        if self.has(label):
            return
        metadata = self._describe()
        existing_partitions = self._partitions()
        staging_dir = self._new_folder()
        n_buckets = int(metadata["num_buckets"])
        initial_properties = metadata["table_properties"]
        operation = Upsert(self.spec, rows, order, delete)
        partition_expr = bucket_sql(self.spec, int(initial_properties[_SLICES]))
        if replaced := (
            sorted(existing_partitions.intersection(operation.touched(partition_expr)))
            if existing_partitions
            else []
        ):
            existing_rows = rows.sparkSession.table(self.name).filter(
                F.col(self.PARTITION).isin(replaced)
            )
            result = operation.applied_to(existing_rows.drop(self.PARTITION), n_buckets)
        else:
            result = operation.alone(n_buckets)
        metrics = self._stage(
            result,
            F.expr(partition_expr),
            staging_dir,
            fault=F.max(operation.fault),
            slices=F.collect_set(self.PARTITION),
        )
        if metrics["fault"] is not None:
            raise ValueError(f"{self.name} refuses the rows: {metrics['fault']}")
        if self._properties()[_LAST_WRITE] != initial_properties[_LAST_WRITE]:
            raise ConcurrentWriteError(self.name)
        self._publish(
            staging_dir,
            sorted(set(metrics["slices"]) - existing_partitions),
            replaced,
            label,
        )

    def delete(self, keys: DataFrame, label: Label | None = None) -> None:
        self.upsert(self.read().limit(0), label, delete=keys)

    def _publish(
        self,
        folder: Location,
        added: list[int],
        replaced: list[int],
        label: Label | None,
    ) -> None:
        def alter_table(clause: str) -> None:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")

        def build_location_clause(key_slice: int) -> str:
            return f"LOCATION {literal(self._partition_folder(folder, key_slice).uri)}"

        alter_table(f"SET TBLPROPERTIES ('{_LAST_WRITE}' = '{uuid.uuid4().hex}')")
        if added:
            alter_table(
                "ADD "
                + " ".join(
                    f"{self._partition_sql(key_slice)} {build_location_clause(key_slice)}"
                    for key_slice in added
                )
            )
        for key_slice in replaced:
            alter_table(
                f"{self._partition_sql(key_slice)} SET {build_location_clause(key_slice)}"
            )
        if label:
            alter_table(
                f"SET TBLPROPERTIES ('{_label_property(label)}' = '{label.number}')"
            )

    def _properties(self) -> dict[str, str]:
        return self._describe()["table_properties"]

    def _layout(self) -> str:
        bucket_key = ", ".join(map(quoted, self.spec.key))
        # When the partition count divides the bucket count, each bucket maps to exactly one partition.
        n_partitions = max(
            math.gcd(self._n_buckets, n) for n in range(1, self._max_slices + 1)
        )
        return (
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self._n_buckets} BUCKETS"
            f" TBLPROPERTIES ('{_SLICES}' = '{n_partitions}', '{_LAST_WRITE}' = 'none')"
        )


def _label_property(label: Label) -> str:
    """Return the writer's table property key, hashed because Spark redacts keys that look like secrets or URLs."""
    return f"ledgerflow.label.{hashlib.sha256(label.writer.encode()).hexdigest()[:32]}"


def _column_ddl(field: Field) -> str:
    return (
        f"{quoted(field.name)} VARCHAR({field.max_length})"
        if field.max_length
        else field.ddl
    )
