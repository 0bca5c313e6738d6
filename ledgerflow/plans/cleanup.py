"""Remove duplicate rows left by repeated full loads and replays.

Rows are duplicates if they match on every column except `id`; the row with the lowest ID is kept.
Both jobs return the retained rows with `n_copies`, the size of each row's duplicate group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sinks import KeyedTable, Table
from ledgerflow.storage import materialize


def deduplicate_rows(df: DataFrame) -> DataFrame:
    data_columns = [name for name in df.columns if name != "id"]
    deduplicated_df = df.groupBy(*data_columns).agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies")
    )
    return deduplicated_df.select("id", "n_copies", *data_columns)


def rewrite_without_copies(table: Table) -> DataFrame:
    """Rewrite a typed table without duplicates. The existing rows remain until the rewrite is complete."""
    with table.begin() as transaction:
        deduplicated_df = deduplicate_rows(transaction.read())
        transaction.clear()
        return transaction.append(deduplicated_df, notes=["n_copies"]).select(
            *deduplicated_df.columns
        )


def delete_copies(table: KeyedTable) -> DataFrame:
    """Delete duplicate rows from a keyed table."""
    df = table.read()
    deduplicated_df = materialize(deduplicate_rows(df))
    table.delete(df.select("id").join(deduplicated_df, "id", "left_anti"))
    return deduplicated_df
