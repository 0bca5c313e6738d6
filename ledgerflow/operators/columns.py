"""Column projection helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.spec import literal, quoted


def conform_columns(
    rows: DataFrame, names: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Conform `rows` to the string columns in `names`, matching column names exactly.

    Missing columns are filled with null. Extra columns are dropped unless listed in `keep`.
    """
    existing_columns = set(rows.columns)
    cast_exprs = [
        f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS STRING) AS {quoted(name)}"
        for name in names
    ]
    return rows.selectExpr(*map(quoted, keep), *cast_exprs)


def flatten(
    rows: DataFrame, struct_column: str, field_names: Iterable[str] | None = None
) -> DataFrame:
    """Replace a struct column with all of its fields, or only those in `field_names`."""
    other_columns = [quoted(name) for name in rows.columns if name != struct_column]
    fields = ["*"] if field_names is None else map(quoted, field_names)
    return rows.selectExpr(
        *other_columns, *[f"{quoted(struct_column)}.{name}" for name in fields]
    )


def with_expensive_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected expression into each filter that it pushes down, which would parse
    the same text several times. It never pushes a filter below the generator that defines the column.

    Flatten a struct before adding the next such column: Spark 4.1 can fail to prune the fields of
    a struct that passes through a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def select_derived_columns(rows: DataFrame, *keep: str, **values: Column) -> DataFrame:
    """Select the `keep` columns and the named expressions in `values`, evaluating each once per row."""
    return rows.select(
        *keep,
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in values.items()]))
        ),
    )


def struct_of(names: Iterable[str]) -> Column:
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def get_changed_fields(old: str, new: str, field_names: Iterable[str]) -> Column:
    """Return the sorted names of the fields that differ between two struct columns, using null-safe equality."""
    diff_exprs = [
        f"IF({old}.{quoted(name)} <=> {new}.{quoted(name)}, NULL, {literal(name)})"
        for name in sorted(field_names)
    ]
    return F.expr(f"array_compact(array({', '.join(diff_exprs)}))")


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it collides with no column of `rows`, ignoring case."""
    existing_columns = {column.lower() for column in rows.columns}
    while name.lower() in existing_columns:
        name += "_"
    return name
