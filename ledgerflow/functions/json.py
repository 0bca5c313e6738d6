"""Strict JSON object parsing and lossless string serialization of typed values."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.arrays import bind_once
from ledgerflow.functions.parsing import as_column
from ledgerflow.spec import Field, to_ddl

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_document"
# The marker is random so that producers cannot guess or forge it.
_NUMBER_MARKER = secrets.token_hex(12)
_MARKED_NUMBER_PATTERN = f'"?{_NUMBER_MARKER}([-+.0-9eE]+?){_NUMBER_MARKER}"?'
# Matches numbers, as field values or array elements, that the parser would not preserve verbatim.
_LOSSY_NUMBER_PATTERN = r'(?:"\s*+:|[\[,])\s*+(?:-0|-?[0-9]++[.eE]|-?[0-9]{19})'
# Captures the text from the previous match up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)


def parse_object(text: Column | str, fields: Iterable[Field]) -> Column:
    """Parse `text` into a struct of `fields`, returning null unless it is exactly one JSON object.

    `from_json` stops at the end of the first value and can't distinguish `{}` from a syntax error. The
    text is therefore parsed as the first element of an array that must end with a secret sentinel.

    Numbers in string fields are preserved verbatim at any depth, regardless of the object's other content. VARIANT
    is unsuitable: it reads `1.50` as `1.5`, sorts keys, rejects duplicate keys and ignores trailing content.
    Use `parse_element` for the elements of an array field.
    """
    fields = list(fields)

    def mark_numbers(raw_json: Column) -> Column:
        # Spark would read 12345678.90 as a double and print 1.23456789E7, so encode numbers as marked strings.
        marked = F.regexp_replace(
            raw_json, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
        )
        return F.when(
            _may_contain_numbers(raw_json) & raw_json.rlike(_LOSSY_NUMBER_PATTERN),
            marked,
        ).otherwise(raw_json)

    def parse(marked: Column) -> Column:
        wrapped = F.concat(
            F.lit("["), marked, F.lit(f',{{"{_SENTINEL_FIELD}":"{_NUMBER_MARKER}"}}]')
        )
        items = F.from_json(
            wrapped,
            f"array<struct<{to_ddl([*fields, Field(_SENTINEL_FIELD)])}>>",
            STRICT_JSON_OPTIONS,
        )
        return _strip_number_markers(bind_once(items, unwrap), marked, fields)

    def unwrap(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)[_SENTINEL_FIELD] == _NUMBER_MARKER),
            F.get(items, 0).dropFields(_SENTINEL_FIELD),
        )

    return bind_once(bind_once(as_column(text), mark_numbers), parse)


def parse_element(text: Column | str, fields: Iterable[Field]) -> Column:
    """Parse an element of an array returned by `parse_object` into a struct of `fields`."""
    fields = list(fields)
    return _strip_number_markers(
        F.from_json(text, to_ddl(fields), STRICT_JSON_OPTIONS), as_column(text), fields
    )


def _may_contain_numbers(text: Column) -> Column:
    """Return false for a compact object with only string values. Substring checks are much cheaper than a regex."""
    found = F.replace(text, F.lit('":"'), F.lit('"')).contains('":')
    for token in ("[", " :", "\t:", "\n:", "\r:"):
        found |= text.contains(token)
    return found


def _strip_number_markers(parsed: Column, text: Column, fields: list[Field]) -> Column:
    def restore_record(record: Column) -> Column:
        def restore_field(field: Field) -> Column:
            value = record[field.name]
            return (
                F.regexp_replace(value, _MARKED_NUMBER_PATTERN, "$1")
                if field.type == "string"
                else value
            )

        restored = F.struct(
            *(restore_field(field).alias(field.name) for field in fields)
        )
        return F.when(
            text.contains(_NUMBER_MARKER) & record.isNotNull(), restored
        ).otherwise(record)

    return bind_once(parsed, restore_record)


def serialize_value(value: Column | str, field: Field) -> Column:
    """Serialize a value to a string that `deserialize_value` restores exactly, in any session time zone."""
    if field.type == "timestamp":
        return F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX")
    if field.type == "binary":
        return F.hex(value)
    return as_column(value).cast("string")


def deserialize_value(text: Column | str, field: Field) -> Column:
    """Deserialize the output of `serialize_value`, returning null if it is invalid for the field's type."""
    return (
        F.unhex(text)
        if field.type == "binary"
        else as_column(text).try_cast(field.type)
    )
