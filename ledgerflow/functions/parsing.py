"""Parsers that convert source strings to typed values.

Null or empty input returns the type's default and invalid input returns null, so the two cases stay
distinct. These expressions never raise, regardless of the session's ANSI mode or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.spec import Field, literal, quoted

# Spark's casts accept additional formats (NaN, `1d`, a bare year), so validate against these patterns first.
INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
TIMESTAMP_PATTERN = (
    r"^(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:\z|[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
MONEY_TYPE = "decimal(8,2)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_empty(text: Column | str) -> Column:
    return text_or_empty(text) == ""


def parse_integer(text: Column | str, sql_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer that fits `sql_type`; empty input returns 0."""
    text = as_column(text)
    return (
        F.when(text.rlike(INTEGER), text).when(is_empty(text), "0").try_cast(sql_type)
    )


def parse_double(text: Column | str) -> Column:
    """Parse a finite number with an optional decimal point and exponent; empty input returns 0.0."""
    text = as_column(text)
    value = (
        F.when(text.rlike(NUMBER_PATTERN), text)
        .when(is_empty(text), "0")
        .try_cast("double")
    )
    return F.when(F.abs(value) < float("inf"), value)


def parse_money(text: Column | str, sql_type: str = MONEY_TYPE) -> Column:
    """Parse a decimal, rounding half away from zero to the scale of `sql_type`; empty input returns 0.

    The string is cast directly to decimal, so `1.005` rounds to 1.01 rather than the 1.00 a float would give.
    """
    text = as_column(text)
    # The decimal cast fails on `0e50` and is very slow on `1e-99999999`; treat both as zero.
    number = F.when(F.abs(text.try_cast("double")) < 1e-40, "0").otherwise(text)
    validated = (
        F.when(text.rlike(PLAIN_NUMBER_PATTERN), text)
        .when(is_empty(text), "0")
        .when(text.rlike(NUMBER_PATTERN), number)
    )
    return validated.try_cast(sql_type)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with an optional time, ignoring any time zone offset; empty input returns null."""
    return F.when(
        as_column(text) != "", F.regexp_extract(text, TIMESTAMP_PATTERN, 1)
    ).try_cast("timestamp_ntz")


def enforce_max_length(text: Column | str, max_length: int) -> Column:
    """Return the text if it fits in `max_length` characters after trimming excess trailing spaces, else null."""
    text = as_column(text)
    return (
        F.when(text.isNull(), "")
        .when(F.octet_length(text) <= max_length, text)
        .when(
            F.char_length(F.rtrim(text)) <= max_length, F.substring(text, 1, max_length)
        )
    )


def parse_field(text: Column | str, field: Field) -> Column:
    """Parse `text` according to the type of `field`."""
    if field.type == "string":
        return (
            text_or_empty(text)
            if field.max_length is None
            else enforce_max_length(text, field.max_length)
        )
    if field.type in ("int", "bigint"):
        return parse_integer(text, field.type)
    if field.type.startswith("decimal"):
        return parse_money(text, field.type)
    if field.type == "double":
        return parse_double(text)
    if field.type == "timestamp_ntz":
        return parse_timestamp(text)
    raise ValueError(f"no typing rule for {field.name} {field.type}")


def parse_field_sql(field: Field) -> str:
    """Build the SQL equivalent of `parse_field` for the column `field.name`, since persistent views require SQL."""
    text = quoted(field.name)
    zero_if_empty = f"WHEN coalesce({text}, '') = '' THEN '0'"
    if field.type == "string":
        value = f"coalesce({text}, '')"
        limit = field.max_length
        return (
            value
            if limit is None
            else f"IF(char_length(rtrim({value})) <= {limit}, left({value}, {limit}), NULL)"
        )
    if field.type in ("int", "bigint"):
        validated = (
            f"CASE {zero_if_empty} WHEN {text} RLIKE {literal(INTEGER)} THEN {text} END"
        )
    elif field.type.startswith("decimal"):
        number = f"IF(abs(try_cast({text} AS DOUBLE)) < 1e-40, '0', {text})"
        validated = f"CASE {zero_if_empty} WHEN {text} RLIKE {literal(NUMBER_PATTERN)} THEN {number} END"
    elif field.type == "timestamp_ntz":
        validated = f"regexp_extract({text}, {literal(TIMESTAMP_PATTERN)}, 1)"
    else:
        raise ValueError(f"no typing rule in SQL for {field.name} {field.type}")
    return f"try_cast({validated} AS {field.type})"


def outcome(text: Column | str, field: Field) -> Column:
    """Classify the result of parsing `text` as `field`.

    Returns one of `defaulted`, `valid`, `too_long`, `out_of_range` or `malformed`.
    """
    text = as_column(text)
    status = F.when(is_empty(text), "defaulted").when(
        parse_field(text, field).isNotNull(), "valid"
    )
    if field.type == "string":
        return status.otherwise("too_long")
    if field.type == "timestamp_ntz":
        return status.otherwise("malformed")
    is_well_formed = text.rlike(
        INTEGER if field.type in ("int", "bigint") else NUMBER_PATTERN
    )
    return status.when(is_well_formed, "out_of_range").otherwise("malformed")


def format_field(value: Column | str, field: Field) -> Column:
    """Format a value as a string that round-trips through `parse_field`; null becomes an empty string."""
    # Unlike `date_format`, a cast doesn't convert a `timestamp_ntz` through the session's time zone.
    text = as_column(value).cast("string")
    if field.type == "timestamp_ntz":
        text = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    return text_or_empty(text)
