"""Profiling and data quality checks to run on an export before loading it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import SOURCE_FIELDS, TOTAL_TYPE, TYPED_FIELDS, tax_id, total
from ledgerflow.functions.names import tax_id_status
from ledgerflow.functions.parsing import outcome, parse_money, text_or_empty
from ledgerflow.operators.columns import flatten, with_expensive_column
from ledgerflow.spec import Field, quoted


def profile_columns(
    export: DataFrame, names: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Profile each text column: null, empty and padded counts; distinct count, max length and mode of non-empty values."""
    unpivoted_df = export.select(
        F.posexplode(F.array(*map(quoted, names))).alias("place", "value")
    )
    counts = unpivoted_df.groupBy("place", "value").agg(F.count("*").alias("n"))
    value, n = F.col("value"), F.col("n")
    is_non_empty = value != ""

    def count_rows_where(condition):
        return F.sum(F.when(condition, n).otherwise(0))

    profile = counts.groupBy("place").agg(
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(value == "").alias("n_empty"),
        count_rows_where(value.startswith(" ") | value.endswith(" ")).alias("n_padded"),
        F.count_if(is_non_empty).alias("n_distinct"),
        F.max(F.when(is_non_empty, F.char_length(value))).alias("max_length"),
        F.min(F.when(is_non_empty, F.struct((-n).alias("rank"), value)))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_non_empty, n)).alias("top_count"),
    )
    # Return one row per column even when the export is empty.
    fields = export.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(names))).alias("place", "field")
    )
    return (
        fields.join(profile, "place", "left")
        .drop("place")
        .fillna(0, ["n_null", "n_empty", "n_padded", "n_distinct"])
    )


def validation_report(
    export: DataFrame, fields: Sequence[Field] = TYPED_FIELDS
) -> DataFrame:
    """Count rows per typed field and validation outcome, with the first occurrence as an example."""
    outcomes = F.array(*[outcome(quoted(field.name), field) for field in fields])
    outcomes_df = export.select(
        "row_no", F.posexplode(outcomes).alias("place", "outcome")
    )
    counts = outcomes_df.groupBy("place", "outcome").agg(
        F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no")
    )
    # Join the example values afterwards to keep the aggregation numeric. There are at most five per field.
    raw_values = export.select(
        F.col("row_no").alias("first_row_no"),
        F.array(*[quoted(field.name) for field in fields]).alias("texts"),
    )
    return raw_values.join(F.broadcast(counts), "first_row_no").select(
        F.lit([field.name for field in fields])[F.col("place")].alias("field"),
        "outcome",
        "n_rows",
        "first_row_no",
        F.col("texts")[F.col("place")].alias("first_value"),
    )


def amount_mismatches(export: DataFrame) -> DataFrame:
    """Return claims whose net amount differs from the gross amount minus the disallowed amount."""
    source_cols = {
        "gross": "vlrdocumento",
        "disallowed": "vlrglosa",
        "net": "vlrliquido",
    }
    amounts = F.struct(
        *[
            parse_money(source_col).alias(name)
            for name, source_col in source_cols.items()
        ]
    )
    claims = flatten(
        with_expensive_column(export, "amounts", amounts).select(
            "row_no", "idedocumento", "amounts"
        ),
        "amounts",
    )
    difference = F.col("net") - (F.col("gross") - F.col("disallowed"))
    return claims.withColumn("difference", difference.cast(TOTAL_TYPE)).filter(
        "difference != 0"
    )


def check_tax_ids(export: DataFrame) -> DataFrame:
    """Return the validation status, claim count and net total for each tax id."""
    totals = export.groupBy(text_or_empty(tax_id()).alias("tax_id")).agg(
        F.count("*").alias("n_claims"),
        total(parse_money("vlrliquido")).alias("net_total"),
    )
    return totals.select(
        "tax_id", tax_id_status("tax_id").alias("status"), "n_claims", "net_total"
    )
