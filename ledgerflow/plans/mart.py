"""A star schema for claims: a fact table that each export overwrites, and dimensions with stable surrogate keys.

The facts, the three dimensions and the rejected rows are parts of one table folder and are committed
atomically, so readers never see a foreign key that is missing from its dimension.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import (
    TYPED_FIELDS,
    TYPED_NAMES,
    accounting_month,
    member,
    tax_id,
)
from ledgerflow.functions.parsing import empty_to_null
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.keys import number_rows
from ledgerflow.operators.validation import apply_types
from ledgerflow.sinks import Table
from ledgerflow.sinks.tables import Transaction
from ledgerflow.storage import materialize

FACTS, REJECTS = "facts", "rejects"


class Dimension(NamedTuple):
    """A dimension's table part and its surrogate key, natural key and optional display name columns."""

    part: str
    key: str
    value: str
    name: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column for column in self[1:] if column]


DIMENSIONS = (
    Dimension("members", "member_key", "nudeputadoid", "member_name"),
    Dimension("suppliers", "supplier_key", "tax_id", "supplier_name"),
    Dimension("categories", "category_key", "category"),
)


def load_export(export_df: DataFrame, mart: Table) -> None:
    """Overwrite the facts with the export's valid rows and the rejects with its invalid rows.

    New dimension values get the next surrogate keys in code point order; key 0 means a missing value. Each name is
    set to its most frequent spelling in this export, ties broken by sort order, or left as is if the export has none.
    """
    validation = apply_types(
        export_df.withColumn("month", accounting_month()), TYPED_FIELDS
    )
    claims_df = materialize(
        validation.accepted.select(
            "row_no",
            "month",
            *TYPED_NAMES,
            member().alias("nudeputadoid"),
            empty_to_null("txnomeparlamentar").alias("member_name"),
            tax_id().alias("tax_id"),
            empty_to_null("txtfornecedor").alias("supplier_name"),
            empty_to_null("txtdescricao").alias("category"),
        )
    )
    with mart.begin() as transaction:
        facts_df = claims_df
        for dimension in DIMENSIONS:
            dimension_df = transaction.overwrite(
                _upsert_dimension(transaction, dimension, claims_df), dimension.part
            )
            facts_df = lookup_join(
                facts_df,
                dimension_df.select(dimension.key, dimension.value),
                [dimension.value],
                "left",
            )
        foreign_keys = [
            F.coalesce(dimension.key, F.lit(0)).alias(dimension.key)
            for dimension in DIMENSIONS
        ]
        transaction.overwrite(
            facts_df.select("row_no", *foreign_keys, "month", *TYPED_NAMES), FACTS
        )
        transaction.overwrite(validation.rejected.drop("month"), REJECTS)


def read_claims(mart: Table) -> DataFrame:
    """Return the facts joined to the member and supplier dimensions, all read from the same commit."""
    snapshot = mart.begin()
    joined_dimensions = DIMENSIONS[:2]
    claims_df = snapshot.read(FACTS)
    for dimension in joined_dimensions:
        claims_df = lookup_join(
            claims_df, snapshot.read(dimension.part), [dimension.key]
        )
    attribute_columns = [
        column for dimension in joined_dimensions for column in dimension.columns[1:]
    ]
    return claims_df.select(
        "row_no",
        *(dimension.key for dimension in DIMENSIONS),
        *attribute_columns,
        "month",
        *TYPED_NAMES,
    )


def _upsert_dimension(
    transaction: Transaction, dimension: Dimension, claims_df: DataFrame
) -> DataFrame:
    surrogate_key = dimension.key
    natural_key = dimension.value
    name = F.col(dimension.name) if dimension.name else F.lit(None).cast("string")
    name_counts_df = (
        claims_df.filter(F.col(natural_key).isNotNull())
        .groupBy(natural_key, name.alias("name"))
        .count()
    )
    most_frequent_name = F.min(
        F.when(F.col("name").isNotNull(), F.struct(-F.col("count"), "name"))
    )["name"]
    incoming_df = name_counts_df.groupBy(natural_key).agg(
        most_frequent_name.alias("usual")
    )

    if transaction.n_folders(dimension.part):
        existing_df = transaction.read(dimension.part)
    else:
        null_columns = [
            F.lit(None).cast("string").alias(column) for column in dimension.columns[1:]
        ]
        existing_df = claims_df.sparkSession.range(1).select(
            F.col("id").alias(surrogate_key), *null_columns
        )
    new_df = number_rows(
        incoming_df.join(existing_df, natural_key, "left_anti"),
        [natural_key],
        surrogate_key,
        after=existing_df.agg(F.max(surrogate_key)).first()[0],
    )
    merged_df = existing_df.join(incoming_df, natural_key, "left").unionByName(
        new_df, allowMissingColumns=True
    )
    updated_df = (
        merged_df.withColumn(dimension.name, F.coalesce("usual", dimension.name))
        if dimension.name
        else merged_df
    )
    return updated_df.select(*dimension.columns)
