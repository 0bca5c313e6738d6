"""Parquet tables with a primary key.

Rows are bucketed by the hash of their key. A write finds the affected buckets, anti-joins their rows
against the incoming keys, adds the incoming rows and commits the new buckets. The table therefore always
stores one row per key, and a read is a plain scan. Every affected bucket is rewritten, so give a large
table many buckets and write to it in a few large batches.
"""

from __future__ import annotations

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import broadcast_limit, row_size_sql
from ledgerflow.operators.keys import last_per_key
from ledgerflow.operators.validation import missing_key_reason
from ledgerflow.sinks.tables import Label, Table
from ledgerflow.spec import TableSpec, quoted
from ledgerflow.storage import materialize_with_metrics


def with_version_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add any hidden version columns missing from `rows` as null, which sorts as the lowest version."""
    missing = [
        column
        for column in spec.stored_fields[len(spec.fields) :]
        if column.name not in rows.columns
    ]
    return rows.selectExpr(
        "*",
        *[
            f"CAST(NULL AS {column.type}) AS {quoted(column.name)}"
            for column in missing
        ],
    )


def select_visible_columns(
    df: DataFrame, spec: TableSpec, with_version: bool = False
) -> DataFrame:
    return df.selectExpr(
        *[
            quoted(field.name)
            for field in (spec.stored_fields if with_version else spec.fields)
        ]
    )


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_sql(spec: TableSpec, n_buckets: int) -> str:
    """Return the SQL for a row's bucket id, consistent with Spark's bucketed tables and `repartition`."""
    return f"pmod(hash({', '.join(map(quoted, spec.key))}), {n_buckets})"


class Upsert:
    """A single write to a keyed table: remove the keys in `delete`, regardless of version, then upsert `rows`.

    Each row fully replaces the existing row with its key. The highest version wins. Ties go to the later
    write, and within this write to the highest value of the integer column `order`.
    """

    def __init__(
        self,
        spec: TableSpec,
        rows: DataFrame,
        order: str | None = None,
        delete: DataFrame | None = None,
    ):
        self._spec = spec
        self._key = list(spec.key)
        self._deletes = delete is not None
        self.has_few_keys = False
        # Cast keys to their declared types, because the hash depends on the type.
        key_casts = {
            col.name: F.col(quoted(col.name)).cast(col.type)
            for col in spec.fields
            if col.name in spec.key
        }
        order_sql = f"CAST({quoted(order) if order else 'NULL'} AS BIGINT) AS _turn"
        columns = [quoted(field.name) for field in spec.stored_fields]
        self._changes = (
            with_version_columns(rows, spec)
            .withColumns(key_casts)
            .selectExpr(*columns, order_sql, "true AS _is_new")
        )
        if self._deletes:
            delete_keys = delete.select(
                *[value.alias(name) for name, value in key_casts.items()]
            )
            self._changes = self._changes.unionByName(
                delete_keys, allowMissingColumns=True
            )

    @property
    def fault(self) -> Column:
        """The validation error for a row with a missing key, or null if the key is valid."""
        return F.expr(missing_key_reason(self._key))

    def touched(self, bucket_expr: str) -> list[int]:
        """Return the affected bucket ids under the SQL `bucket_expr`. Materializes and sizes the changes in one pass."""
        key_bytes = F.expr(f"sum({row_size_sql(self._keys())})")
        self._changes, metrics = materialize_with_metrics(
            self._changes,
            buckets=F.collect_set(F.expr(bucket_expr)),
            key_bytes=key_bytes,
        )
        self.has_few_keys = (metrics["key_bytes"] or 0) < broadcast_limit(
            self._changes.sparkSession
        )
        return list(metrics["buckets"])

    def alone(self, n_buckets: int) -> DataFrame:
        """Return the result of applying this upsert to an empty table."""
        return self._standing(self._changes.filter("_is_new"), n_buckets)

    def applied_to(self, existing: DataFrame, n_buckets: int) -> DataFrame:
        """Return the result of merging this upsert into `existing`. Rows with other keys are unchanged."""
        candidates = self._changes.filter("_is_new")
        if self.has_few_keys:
            keys = F.broadcast(self._keys())
        else:
            keys = (
                self._keys().distinct().repartition(n_buckets, *map(quoted, self._key))
            )
        if self._spec.version:
            # Any write replaces an unversioned row, and Parquet statistics let Spark skip files with only such rows.
            has_version = " OR ".join(
                f"{quoted(column.name)} IS NOT NULL" for column in self._spec.version
            )
            matched = existing.filter(has_version).join(keys, self._key, "left_semi")
            if self._deletes:
                matched = matched.join(
                    self._keys("_is_new IS NULL").distinct(), self._key, "left_anti"
                )
            candidates = candidates.unionByName(matched, allowMissingColumns=True)
        return existing.join(keys, self._key, "left_anti").unionByName(
            self._standing(candidates, n_buckets)
        )

    def _keys(self, condition: str = "true") -> DataFrame:
        return self._changes.filter(condition).select(*map(quoted, self._key))

    def _standing(self, candidates: DataFrame, n_buckets: int) -> DataFrame:
        latest = last_per_key(
            candidates,
            self._key,
            [*(column.name for column in self._spec.version), "_is_new", "_turn"],
        )
        return latest.drop("_is_new", "_turn").repartition(
            n_buckets, *map(quoted, self._key)
        )


class KeyedTable:
    """A table at `location` that holds one row per `spec.key`. Its parent folder is its namespace.

    A new table has `n_buckets` buckets, defaulting to the session's shuffle partition count. Passing a
    different number for an existing table makes the next upsert rewrite the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        n_buckets: int | None = None,
    ):
        if not spec.key:
            raise ValueError("a keyed table needs a key")
        self.spec = spec
        self._n_buckets = n_buckets
        self._table = Table(spark, location, spec)

    def create(self) -> Self:
        """Create the namespace and the table if they don't exist; an existing table keeps its rows."""
        self._table.create()
        return self

    def adopt(self, parquet_path: str) -> Self:
        """Register existing Parquet files, whose keys must be unique. The first upsert copies them."""
        self._table.adopt(parquet_path)
        return self

    def has(self, label: Label | None) -> bool:
        return self._table.has(label)

    def unlisted_folders(self) -> list[str]:
        return self._table.unlisted_folders()

    def read(self, with_version: bool = False) -> DataFrame:
        return select_visible_columns(self._table.read(), self.spec, with_version)

    def insert(self, rows: DataFrame, label: Label | None = None) -> None:
        """Append rows whose keys are unique and have never been in the table, such as new UUIDs. Nothing is rewritten."""
        if not self.has(label):
            with self._table.begin(label) as transaction:
                rows = with_version_columns(rows, self.spec)
                is_bucketed = transaction.state.partition_by
                n_buckets = transaction.state.n_buckets
                output_rows = self._by_bucket(rows, n_buckets) if is_bucketed else rows
                transaction.append(
                    output_rows, forbid=F.expr(missing_key_reason(self.spec.key))
                )

    def upsert(
        self,
        rows: DataFrame,
        label: Label | None = None,
        order: str | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Apply an `Upsert` in one commit. Fails on a missing key, so filter out such rows with `require_key`."""
        if self.has(label):
            return
        operation = Upsert(self.spec, rows, order, delete)
        with self._table.begin(label) as transaction:
            state = transaction.state
            n_buckets = state.n_buckets = (
                self._n_buckets or state.n_buckets or default_buckets(self._table.spark)
            )
            bucket_expr = bucket_sql(self.spec, n_buckets)
            if transaction.n_folders():
                was_bucketed = state.partition_by == bucket_expr
                existing = transaction.take_out(
                    bucket_expr, operation.touched(bucket_expr)
                )
                # If the existing rows need a shuffle, a single one serves both the join and the output file layout.
                skip_shuffle = was_bucketed and operation.has_few_keys
                result = operation.applied_to(
                    existing if skip_shuffle else self._by_bucket(existing, n_buckets),
                    n_buckets,
                )
            else:
                state.partition_by, result = bucket_expr, operation.alone(n_buckets)
            transaction.append(result, forbid=operation.fault)

    def delete(self, keys: DataFrame, label: Label | None = None) -> None:
        self.upsert(self.read().limit(0), label, delete=keys)

    def _by_bucket(self, rows: DataFrame, n_buckets: int) -> DataFrame:
        return rows.repartition(n_buckets, *map(quoted, self.spec.key))
