"""Keyed tables in Cassandra, accessed through the Spark Cassandra Connector's catalog.

The session must be configured with the connector and a catalog, for example
`spark.sql.catalog.store=com.datastax.spark.connector.datasource.CassandraCatalog`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.columns import struct_of
from ledgerflow.operators.keys import last_per_key
from ledgerflow.sinks.keyed import select_visible_columns, with_version_columns
from ledgerflow.sinks.tables import Label
from ledgerflow.spec import TableSpec, quoted, to_ddl

SINGLE_REPLICA = {"class": "SimpleStrategy", "replication_factor": "1"}


class CassandraTable:
    """A sink for the table `<catalog>.<keyspace>.<table>`. Writes are upserts, so they are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        replication: Mapping[str, str] = SINGLE_REPLICA,
    ):
        self.spark = spark
        self.spec = spec
        self._name_parts = [quoted(part) for part in name.split(".")]
        self._name = ".".join(self._name_parts)
        self._replication = replication

    def create_statements(self) -> list[str]:
        keyspace = ".".join(self._name_parts[:-1])
        properties = ", ".join(
            f"'{key}' = '{value}'" for key, value in self._replication.items()
        )
        partition_key = ", ".join(map(quoted, self.spec.key))
        return [
            f"CREATE NAMESPACE IF NOT EXISTS {keyspace} WITH DBPROPERTIES ({properties})",
            f"CREATE TABLE IF NOT EXISTS {self._name} ({to_ddl(self.spec.stored_fields)})"
            f" USING cassandra PARTITIONED BY ({partition_key})",
        ]

    def create(self) -> Self:
        """Create the keyspace and table if they don't exist, preserving any existing rows."""
        for statement in self.create_statements():
            self.spark.sql(statement)
        return self

    def has(self, label: Label | None) -> bool:
        """Always return False, since Cassandra has no commit in which to record a label."""
        return False

    def read(self, with_version: bool = False) -> DataFrame:
        return select_visible_columns(
            self.spark.table(self._name), self.spec, with_version
        )

    def insert(self, rows: DataFrame, label: Label | None = None) -> None:
        stored_cols = [quoted(column.name) for column in self.spec.stored_fields]
        with_version_columns(rows, self.spec).selectExpr(*stored_cols).writeTo(
            self._name
        ).append()

    def upsert(
        self, rows: DataFrame, label: Label | None = None, order: str | None = None
    ) -> None:
        """Upsert the highest version of each key, unless a higher version is already stored."""
        key_cols = list(self.spec.key)
        version_cols = [column.name for column in self.spec.version]
        latest = last_per_key(
            with_version_columns(rows, self.spec),
            key_cols,
            [*version_cols, order] if order else version_cols,
        )
        if version_cols:
            existing = self.spark.table(self._name).select(
                *key_cols, struct_of(version_cols).alias("_stored")
            )
            matched = existing.join(
                latest.select(*key_cols, struct_of(version_cols).alias("_incoming")),
                key_cols,
            )
            latest = latest.join(
                matched.filter("_stored > _incoming"), key_cols, "left_anti"
            )
        self.insert(latest)
