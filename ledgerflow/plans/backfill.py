"""Backfill the typed table with source fields that were dropped at load time.

Stored rows have no lineage back to their export rows, so they are matched on their typed values. A
row is backfilled only if all of its candidate source rows have the same values for the new fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import TYPED_FIELDS, TYPED_NAMES
from ledgerflow.operators.columns import struct_of
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.validation import validate_types
from ledgerflow.sinks import Table
from ledgerflow.spec import quoted

DROPPED_FIELDS = (
    "idedocumento",
    "numparcela",
    "nummes",
    "nudeputadoid",
    "txtcnpjcpf",
    "txtfornecedor",
)


def backfill_columns(
    table: Table,
    exports: Mapping[str, DataFrame],
    columns: Sequence[str] = DROPPED_FIELDS,
) -> None:
    """Add and backfill the given string columns and `fill_status` in a single commit.

    A row's candidates are the valid rows with matching typed values in the first of `exports` that has any.
    If they agree on all of `columns`, those values are used and the status is that export's name.
    Otherwise the fields are null and the status is `ambiguous`, or `unmatched` if there are no candidates.
    """
    if conflicts := {"id", *TYPED_NAMES}.intersection(columns):
        raise ValueError(f"the table already has {sorted(conflicts)}")
    with table.begin() as transaction:
        existing_df = transaction.read().drop("fill_status", *columns)
        joined_df = lookup_join(
            existing_df.withColumn("typed", struct_of(TYPED_NAMES)),
            _compute_backfill_values(exports, columns),
            ["typed"],
            "left",
        )
        status = F.coalesce("fill_status", F.lit("unmatched")).alias("fill_status")
        transaction.redefine(
            joined_df.select(*map(quoted, existing_df.columns), status, "added.*")
        )


def _compute_backfill_values(
    exports: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return `fill_status` and the `added` fields per `typed` value. Candidates agree if their min equals their max."""

    def get_candidates(rank: int, export_df: DataFrame) -> DataFrame:
        validated_df = validate_types(
            export_df.select(*TYPED_NAMES, struct_of(columns).alias("added")),
            TYPED_FIELDS,
        )
        return validated_df.filter("bad_fields = ''").select(
            "typed", "added", F.lit(rank).alias("rank")
        )

    candidates = reduce(
        lambda a, b: a.unionByName(b),
        (
            get_candidates(*ranked_export)
            for ranked_export in enumerate(exports.values())
        ),
    )
    min_max_df = candidates.groupBy("typed").agg(
        F.min(F.struct("rank", "added")).alias("least"),
        F.max(F.struct(-F.col("rank"), "added")).alias("greatest"),
    )
    is_unambiguous = F.col("least.added") == F.col("greatest.added")
    status = F.when(
        is_unambiguous, F.lit(list(exports))[F.col("least.rank")]
    ).otherwise("ambiguous")
    return min_max_df.select(
        "typed",
        status.alias("fill_status"),
        F.when(is_unambiguous, F.col("least.added")).alias("added"),
    )
