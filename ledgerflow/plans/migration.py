"""A catalog namespace for claims: the typed table, the raw table, and a view that unions them.

The tables are regular sinks for the batch loads and the consumer. The view is stored as SQL that references them
by name, so it reflects every later load, and readers only need a session on the same catalog.
"""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.expenses import CURATED, RAW, TYPED_FIELDS, TYPED_NAMES
from ledgerflow.functions.parsing import parse_field_sql
from ledgerflow.sinks import CatalogKeyedTable, CatalogTable, Label
from ledgerflow.spec import quoted

_MIGRATION_LABEL = Label("migration")


class ClaimsCatalog:
    """The tables `typed_claims` and `raw_claims` and the view `claims` in `namespace`.

    The view exposes `stored_in` (`typed` or `raw`), `id` as a string, `is_valid` and the typed fields.
    For a raw row that fails type validation, `is_valid` is false and all typed fields are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.typed = CatalogTable(spark, namespace, "typed_claims", CURATED, location)
        self.raw = CatalogKeyedTable(
            spark, namespace, "raw_claims", RAW, location, n_buckets
        )
        self.view = f"{quoted(namespace)}.claims"

    def create(self) -> Self:
        """Create the tables and the view if they don't exist; existing tables keep their rows."""
        self.typed.create()
        self.raw.create()
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.view} AS {self._view_sql()}")
        return self

    def copy_in(self, typed_df: DataFrame, raw_df: DataFrame) -> None:
        """Copy the legacy tables' rows unchanged. Idempotent: a rerun only completes the remaining writes.

        Raw rows that carry a message position keep it, so older messages still can't overwrite them.
        """
        self.typed.append(typed_df, _MIGRATION_LABEL)
        self.raw.upsert(raw_df, _MIGRATION_LABEL)

    def _view_sql(self) -> str:
        parsed_columns = ", ".join(
            f"{parse_field_sql(field)} AS typed_{field.name}" for field in TYPED_FIELDS
        )
        is_valid = " AND ".join(
            f"(typed_{name} IS NOT NULL OR coalesce({name}, '') = '')"
            for name in TYPED_NAMES
        )
        validated_columns = ", ".join(
            f"IF(is_valid, typed_{name}, NULL)" for name in TYPED_NAMES
        )
        cast_columns = ", ".join(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in TYPED_FIELDS
        )
        return f"""
            SELECT 'typed' AS stored_in, CAST(id AS STRING) AS id, true AS is_valid, {cast_columns} FROM {self.typed.name}
            UNION ALL
            SELECT 'raw', id, is_valid, {validated_columns}
            FROM (SELECT *, {is_valid} AS is_valid FROM (SELECT *, {parsed_columns} FROM {self.raw.name}))"""
