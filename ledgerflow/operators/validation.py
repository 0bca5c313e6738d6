"""Row-level validation that rejects invalid rows with a reason and passes valid rows through."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import is_empty, parse_field
from ledgerflow.operators.columns import flatten, struct_of, with_expensive_column
from ledgerflow.spec import Field, literal, quoted
from ledgerflow.storage import materialize


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one; `rejected` has a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def split_by_reason(df: DataFrame) -> ValidationResult:
    """Split rows on the `reason` column, which is null for valid rows."""
    return ValidationResult(
        df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
    )


def materialize_by_reason(
    df: DataFrame, accepted_columns: Sequence[str], rejected_columns: Sequence[str]
) -> ValidationResult:
    """Like `split_by_reason`, but compute `df` only once by materializing it to scratch Parquet.

    Each output stores only the columns listed for it, so the raw text of valid rows is never written.
    """
    is_valid = F.col("reason").isNull()
    structs = F.when(is_valid, struct_of(accepted_columns)), F.when(
        ~is_valid, struct_of([*rejected_columns, "reason"])
    )
    materialized_df = materialize(df.select(*structs).toDF(*ValidationResult._fields))
    return ValidationResult(
        *(
            materialized_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in ValidationResult._fields
        )
    )


def missing_key_reason(key: Sequence[str], struct_col: str | None = None) -> str:
    """Return SQL that evaluates to `null_key` or `empty_key` for an invalid primary key, and null otherwise.

    Empty strings are allowed in a composite key, but not in a single-column key.
    """
    key_columns = [
        f"{struct_col}.{quoted(name)}" if struct_col else quoted(name) for name in key
    ]
    is_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    is_blank = (
        f"CAST({key_columns[0]} AS STRING) = ''" if len(key_columns) == 1 else "false"
    )
    return f"CASE WHEN {is_null} THEN 'null_key' WHEN {is_blank} THEN 'empty_key' END"


def require_key(df: DataFrame, key: Sequence[str]) -> ValidationResult:
    return split_by_reason(df.withColumn("reason", F.expr(missing_key_reason(key))))


def validate_types(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add `typed`, a struct of the parsed values, and `bad_fields`.

    `bad_fields` is an alphabetical, comma-separated list of the invalid fields, empty for a valid
    row. The original string columns are unchanged.
    """
    fields = list(fields)
    typed_values = [
        parse_field(quoted(field.name), field).alias(field.name) for field in fields
    ]
    errors = [
        f"IF(typed.{quoted(name)} IS NULL AND {quoted(name)} != '', {literal(name)}, NULL)"
        for name in sorted(field.name for field in fields)
    ]
    typed_df = with_expensive_column(df, "typed", F.struct(*typed_values))
    return typed_df.withColumn(
        "bad_fields", F.expr(f"concat_ws(',', {', '.join(errors)})")
    )


def select_typed_values(validated_df: DataFrame) -> DataFrame:
    """Replace the string columns in the output of `validate_types` with their typed values."""
    return flatten(
        validated_df.drop(*validated_df.schema["typed"].dataType.names), "typed"
    )


def type_error_reason() -> Column:
    """Return the rejection reason for a row from `validate_types`, or null if the row is valid."""
    return F.when(
        ~is_empty("bad_fields"), F.concat(F.lit("invalid_value:"), "bad_fields")
    )


def apply_types(df: DataFrame, fields: Iterable[Field]) -> ValidationResult:
    """Parse the string columns `fields` into their declared types. Rejected rows keep their original text."""
    validated_df = (
        validate_types(df, fields)
        .withColumn("reason", type_error_reason())
        .drop("bad_fields")
    )
    accepted, rejected = split_by_reason(validated_df)
    return ValidationResult(select_typed_values(accepted), rejected.drop("typed"))


def apply_types_materialized(
    df: DataFrame, fields: Iterable[Field], passthrough_columns: Sequence[str]
) -> ValidationResult:
    """Like `apply_types`, but in one pass, for jobs that need both outputs.

    Accepted rows contain `passthrough_columns` and the typed fields.
    """
    validated_df = validate_types(df, fields).withColumn("reason", type_error_reason())
    accepted, rejected = materialize_by_reason(
        validated_df,
        [*passthrough_columns, "typed"],
        [name for name in df.columns if name != "reason"],
    )
    return ValidationResult(flatten(accepted, "typed"), rejected)
