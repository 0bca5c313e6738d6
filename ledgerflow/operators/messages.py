"""Serialization and deserialization of topic messages, as JSON or `name:value` text.

Decoders preserve the envelope columns and add the record's fields and a `reason` column, which is
null for valid messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json import deserialize_value, parse_object, serialize_value
from ledgerflow.functions.parsing import as_column
from ledgerflow.operators.columns import flatten, struct_of, with_expensive_column
from ledgerflow.operators.validation import missing_key_reason
from ledgerflow.spec import Field, literal, quoted, text_fields

# The `name:value` format: `id:<id>, name:value,name:value`, unescaped, with null written as `None`.
ID_PREFIX = "id:"
ID_END = ", "
NULL_TEXT = "None"


def payload_text(value: Column | str = "msg_value") -> Column:
    """Decode a payload as a string, returning null if it isn't valid UTF-8."""
    return F.try_validate_utf8(as_column(value).cast("string"))


def encode_json(fields: Iterable[Field]) -> Column:
    """Serialize `fields` as a UTF-8 JSON object with string values, omitting nulls."""
    fields = list(fields)
    if all(field.type == "string" for field in fields):
        record = struct_of(field.name for field in fields)
    else:
        record = F.struct(
            *[
                serialize_value(quoted(field.name), field).alias(field.name)
                for field in fields
            ]
        )
    return F.to_json(record).cast("binary")


def format_pairs_from_columns(field_names: Iterable[str]) -> Column:
    """Format the string columns `field_names` as a `name:value` message body."""
    pairs = [
        f"concat({literal(name + ':')}, coalesce({quoted(name)}, '{NULL_TEXT}'))"
        for name in field_names
    ]
    return F.expr(f"concat_ws(',', {', '.join(pairs)})")


def format_pairs_from_arrays(field_names: Column | str, values: Column | str) -> Column:
    """Format parallel arrays of names and values as a `name:value` message body, omitting `id`."""
    pairs = F.zip_with(
        field_names,
        values,
        lambda name, value: F.when(
            name != "id",
            F.concat(name, F.lit(":"), F.coalesce(value, F.lit(NULL_TEXT))),
        ),
    )
    return F.concat_ws(",", pairs)


def encode_pairs(message_id: Column | str, body: Column | str) -> Column:
    return F.concat(F.lit(ID_PREFIX), message_id, F.lit(ID_END), body).cast("binary")


def split_pairs(text: Column) -> tuple[Column, Column]:
    """Split `name:value` text into its ID and body. The body is null if the `ID_END` delimiter is missing."""
    id_part = F.substring_index(text, ID_END, 1)
    body = F.when(
        text.contains(ID_END), F.substr(text, F.char_length(id_part) + len(ID_END) + 1)
    )
    return F.substr(id_part, F.lit(len(ID_PREFIX) + 1)), body


def decode_json(
    messages: DataFrame, field_names: Sequence[str], key: Sequence[str] = ("id",)
) -> DataFrame:
    """Parse each payload as one JSON object with the string fields `field_names`, which must include `key`.

    Rejection reasons, in order of precedence: `no_payload`, `not_utf8`, `key_value_text`,
    `not_json_object`, `no_id`.
    """
    return _read_json(messages, field_names, key).drop("_text")


def decode_pairs(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse only the `name:value` payloads. `field_names` lists `id` and the known fields.

    Values aren't escaped, so a pair starts only where a comma is followed by a known name and a
    colon. Rejection reasons: `malformed`, or `ambiguous` if a field name is duplicated.
    """
    text_df = with_expensive_column(messages, "_text", payload_text())
    decoded_df = _read_pairs(
        text_df.filter(F.col("_text").startswith(ID_PREFIX)), field_names
    )
    field_exprs = [
        f"get(_values, {index}) AS {quoted(name)}"
        for index, name in enumerate(field_names)
    ]
    return decoded_df.selectExpr(
        *map(quoted, messages.columns), "_fault AS reason", *field_exprs
    )


def decode_any(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Decode a mix of JSON and `name:value` messages in one pass."""
    pairs_df = _read_pairs(
        with_expensive_column(messages, "_text", payload_text()), field_names
    )
    decoded_df = _read_json(
        pairs_df.select(*map(quoted, messages.columns), "_fault", "_values"),
        field_names,
        ["id"],
    )
    field_exprs = [
        f"coalesce({quoted(name)}, get(_values, {index})) AS {quoted(name)}"
        for index, name in enumerate(field_names)
    ]
    reason = "IF(reason = 'key_value_text', _fault, reason) AS reason"
    return decoded_df.selectExpr(*map(quoted, messages.columns), reason, *field_exprs)


def restore_types(decoded_df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Convert strings written by `encode_json` back to their field types, setting `reason` for invalid values."""
    typed_values = {
        field.name: deserialize_value(quoted(field.name), field)
        for field in fields
        if field.type != "string"
    }
    if not typed_values:
        return decoded_df
    errors = [
        F.when(
            F.col(quoted(name)).isNotNull() & value.isNull(), f"invalid_value:{name}"
        )
        for name, value in typed_values.items()
    ]
    return decoded_df.withColumns(
        {"reason": F.coalesce("reason", *errors), **typed_values}
    )


def _read_json(
    messages: DataFrame, field_names: Sequence[str], key: Sequence[str]
) -> DataFrame:
    if conflicts := set(field_names) & {*messages.columns, "reason"}:
        raise ValueError(
            f"fields can't share a name with the envelope: {sorted(conflicts)}"
        )
    text = F.col("_text")
    # Skip `name:value` text, because raising a syntax error is the JSON parser's slowest path.
    record = parse_object(
        F.when(~text.startswith(ID_PREFIX), text), text_fields(field_names)
    )
    parsed_df = with_expensive_column(
        with_expensive_column(messages, "_text", payload_text()), "_json", record
    )
    is_key_missing = f"{missing_key_reason(key, '_json')} IS NOT NULL"
    reason = f"""CASE WHEN coalesce(length(msg_value), 0) = 0 THEN 'no_payload'
                      WHEN _text IS NULL THEN 'not_utf8'
                      WHEN startswith(_text, '{ID_PREFIX}') THEN 'key_value_text'
                      WHEN _json IS NULL THEN 'not_json_object'
                      WHEN {is_key_missing} THEN 'no_id' END"""
    return flatten(parsed_df.withColumn("reason", F.expr(reason)), "_json", field_names)


def _read_pairs(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add `_fault` (the parse error) and `_values` (string values in `field_names` order, or null on error)."""
    names_pattern = "|".join(re.escape(name) for name in field_names if name != "id")
    message_id, body = split_pairs(
        F.when(F.col("_text").startswith(ID_PREFIX), F.col("_text"))
    )
    is_well_formed = (F.col("_id") != "") & F.col("_body").rlike(
        f"^(?:{names_pattern}):"
    )
    has_duplicate_names = F.size(F.array_distinct("_names")) < F.size("_names")
    positions_sql = ", ".join(
        f"array_position(_names, {literal(name)})" for name in field_names
    )
    value_sql = f"IF(i = {list(field_names).index('id')}, _id, nullif(get(_pieces, CAST(place AS INT)), '{NULL_TEXT}'))"
    derived_columns = {
        "_id": message_id,
        "_body": body,
        # Prepend the null marker: `array_position` returns 0 for a missing name, which selects this element.
        "_pairs": F.when(is_well_formed, F.concat(F.lit(f"{NULL_TEXT},"), "_body")),
        "_names": F.regexp_extract_all("_pairs", F.lit(f",({names_pattern}):"), 1),
        "_pieces": F.split("_pairs", f",(?:{names_pattern}):"),
        "_fault": F.when(F.col("_pairs").isNull(), "malformed").when(
            has_duplicate_names, "ambiguous"
        ),
        "_places": F.expr(f"IF(_fault IS NULL, array({positions_sql}), NULL)"),
        # Use `transform`, because one expression per field generates a method too large for the JVM to compile.
        "_values": F.expr(f"transform(_places, (place, i) -> {value_sql})"),
    }
    for name, expr in derived_columns.items():
        df = with_expensive_column(df, name, expr)
    return df
