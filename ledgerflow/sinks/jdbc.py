"""Typed tables in a SQL database such as PostgreSQL, with atomic loads.

Spark's JDBC writer commits each partition independently. Executors therefore write to a staging table in
parallel, and one `INSERT ... SELECT` transaction makes the load visible.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sinks.tables import ConcurrentWriteError, Label
from ledgerflow.spec import Field, TableSpec, quoted

SQL_TYPES = {
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
WRITE_DEFAULTS = {"batchsize": "10000", "numPartitions": "32"}
_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?")


def create_table_sql(name: str, spec: TableSpec) -> str:
    def build_column_ddl(field: Field) -> str:
        if field.type == "string":
            sql_type = f"VARCHAR({field.max_length})" if field.max_length else "TEXT"
        else:
            sql_type = SQL_TYPES.get(field.type, field.type.upper())
        identity_clause = (
            " GENERATED BY DEFAULT AS IDENTITY" if field.name == spec.identity else ""
        )
        return f'"{field.name}" {sql_type}{identity_clause}'

    return f"CREATE TABLE {name} ({', '.join(map(build_column_ddl, spec.fields))})"


class JdbcTable:
    """A sink for the table `name` in the database at `url`; `options` are Spark's JDBC options."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        spec: TableSpec,
        options: Mapping[str, str] | None = None,
    ):
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"not a table name: {name!r}")
        if not spec.identity:
            raise ValueError("a database table needs an identity column")
        self.spark = spark
        self.name = name
        self.spec = spec
        self._options = {"url": url, "preferTimestampNTZ": "true", **(options or {})}
        self._labels = f"{name}_labels"

    def create(self) -> Self:
        """Create the table if it doesn't exist, preserving any existing rows."""
        labels_ddl = f"CREATE TABLE {self._labels} (writer VARCHAR(255), batch BIGINT, PRIMARY KEY (writer, batch))"
        for name, statement in (
            (self.name, create_table_sql(self.name, self.spec)),
            (self._labels, labels_ddl),
        ):
            if not self._exists(name):
                with self._connection() as connection:
                    _execute(connection, statement)
        return self

    def has(self, label: Label | None) -> bool:
        if label is None:
            return False
        with self._connection() as connection:
            return (
                _number(
                    connection,
                    f"SELECT count(*) FROM {self._labels} WHERE writer = ? AND batch >= ?",
                    *label,
                )
                > 0
            )

    def begin(self, label: Label | None = None) -> JdbcTransaction:
        return JdbcTransaction(self, label)

    def append(self, rows: DataFrame, label: Label | None = None) -> None:
        if not self.has(label):
            with self.begin(label) as transaction:
                transaction.append(rows)

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned on its identity column."""
        with self._connection() as connection:
            last_id = self._last_id(connection)
        partition_options = {
            "partitionColumn": self.spec.identity,
            "lowerBound": "0",
            "upperBound": str(max(last_id, 1)),
        }
        options = {
            "numPartitions": WRITE_DEFAULTS["numPartitions"],
            "fetchsize": "10000",
            **partition_options,
            **self._options,
        }
        rows = (
            self.spark.read.format("jdbc").options(**options, dbtable=self.name).load()
        )
        return rows.selectExpr(
            *[
                f"CAST({quoted(f.name)} AS {f.type}) AS {quoted(f.name)}"
                for f in self.spec.fields
            ]
        )

    def _last_id(self, connection: Any) -> int:
        return _number(
            connection, f'SELECT max("{self.spec.identity}") FROM {self.name}'
        )

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            schema, _, table = name.rpartition(".")
            pattern = table.replace("_", metadata.getSearchStringEscape() + "_")
            return metadata.getTables(
                None, schema or connection.getSchema(), pattern, None
            ).next()

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a connection in a single transaction that commits on success and rolls back on any error."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


class JdbcTransaction:
    """Context manager that stages rows for a `JdbcTable`, commits on success and always drops its staging table."""

    def __init__(self, table: JdbcTable, label: Label | None):
        self._table = table
        self._label = label
        self._staging = f"{table.name}_{uuid.uuid4().hex[:12]}"
        with table._connection() as connection:
            self.last_id = table._last_id(connection)

    def __enter__(self) -> Self:
        with self._table._connection() as connection:
            _execute(connection, create_table_sql(self._staging, self._table.spec))
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self._commit()
        finally:
            with self._table._connection() as connection:
                _execute(connection, f"DROP TABLE {self._staging}")

    def append(self, rows: DataFrame) -> None:
        options = {**WRITE_DEFAULTS, **self._table._options, "dbtable": self._staging}
        rows.selectExpr(*map(quoted, self._table.spec.names)).write.format(
            "jdbc"
        ).options(**options).save(mode="append")

    def _commit(self) -> None:
        table = self._table
        columns = ", ".join(f'"{name}"' for name in table.spec.names)
        with table._connection() as connection:
            # A task retried after committing stages duplicate rows with the same ids. This is rare, so check
            # for duplicates before acquiring the lock, and deduplicate under the lock only if there are any.
            id_col = f'"{table.spec.identity}"'
            n_duplicates = _number(
                connection,
                f"SELECT COUNT(*) - COUNT(DISTINCT {id_col}) FROM {self._staging}",
            )
            staging_query = f"SELECT {'DISTINCT ' if n_duplicates else ''}{columns} FROM {self._staging}"
            _execute(connection, f"LOCK TABLE {table.name} IN EXCLUSIVE MODE")
            if table._last_id(connection) != self.last_id:
                raise ConcurrentWriteError(table.name)
            if self._label:
                _execute(
                    connection,
                    f"INSERT INTO {table._labels} VALUES (?, ?)",
                    *self._label,
                )
            _execute(
                connection, f"INSERT INTO {table.name} ({columns}) {staging_query}"
            )
            # Explicit ids don't advance the identity sequence, which other writers rely on.
            next_id = table._last_id(connection) + 1
            _execute(
                connection,
                f"ALTER TABLE {table.name} ALTER COLUMN {id_col} RESTART WITH {next_id}",
            )


def _prepare(connection: Any, sql: str, parameters: tuple) -> Any:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(parameters, start=1):
        statement.setObject(position, value)
    return statement


def _execute(connection: Any, sql: str, *parameters: Any) -> None:
    _prepare(connection, sql, parameters).executeUpdate()


def _number(connection: Any, sql: str, *parameters: Any) -> int:
    result_set = _prepare(connection, sql, parameters).executeQuery()
    result_set.next()
    value = result_set.getLong(1)
    result_set.close()
    return value
