"""Reprocess quarantined rows and rejected messages that can be repaired unambiguously."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import TYPED_FIELDS
from ledgerflow.operators.messages import decode_any
from ledgerflow.operators.validation import apply_types
from ledgerflow.sinks import KeyedSink, Label, Table
from ledgerflow.spec import Field

# Locale-specific formats by data type, as (full-match regex, replacement) pairs.
# The patterns match neither already valid values nor ambiguous ones such as `1,234`.
LOCALE_FORMAT_RULES = {
    "int": [(r"^([0-9]+)\.0+\z", "$1")],
    "decimal(8,2)": [
        (r"^R\$ ?(-?[0-9]+(?:\.[0-9]{1,2})?)\z", "$1"),
        (r"^(?:R\$ ?)?(-?[0-9]+)(?:\.([0-9]{3}))?,([0-9]{1,2})\z", "$1$2.$3"),
    ],
    "timestamp_ntz": [(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")],
}
# Matches control bytes that don't occur in Latin-1 text, and the start of UTF-8 multibyte sequences.
_NOT_LATIN_1 = r"[\x80-\x9f]|[\xc2-\xf4][\xa0-\xbf]"


def normalize_locale_formats(field: Field) -> Column:
    """Return the field's string value with decimal commas, currency symbols and day-first dates normalized."""
    text = F.col(field.name)
    for pattern, replacement in LOCALE_FORMAT_RULES.get(field.type, []):
        text = F.regexp_replace(text, pattern, replacement)
    return text


def reprocess_quarantined_rows(
    quarantine_df: DataFrame,
    table: Table,
    label: Label | None = None,
    fields: Sequence[Field] = TYPED_FIELDS,
) -> None:
    """Append the quarantined rows that are valid after applying `LOCALE_FORMAT_RULES`; the quarantine is unchanged."""
    normalized_df = quarantine_df.withColumns(
        {field.name: normalize_locale_formats(field) for field in fields}
    )
    repaired_df = normalized_df.withColumn(
        "repaired_fields", F.substring_index("reason", ":", -1)
    ).drop("reason")
    table.create().append(apply_types(repaired_df, fields).accepted, label)


def reprocess_rejected_messages(
    rejected_df: DataFrame, table: KeyedSink, label: Label | None = None
) -> None:
    """Upsert the rejected messages that are valid claims encoded as Latin-1 or as `name:value` text.

    Each message keeps its original position, so it never overwrites a later version of its claim. Payloads that
    look like corrupt UTF-8 are not treated as Latin-1 and stay rejected.
    """
    text = F.decode("msg_value", "ISO-8859-1")
    transcoded = F.when(~text.rlike(_NOT_LATIN_1), F.encode(text, "UTF-8"))
    payload = F.when(F.col("reason") == "not_utf8", transcoded).otherwise(
        F.col("msg_value")
    )
    messages_df = rejected_df.filter(
        F.col("reason").isin("not_utf8", "key_value_text")
    ).withColumn("msg_value", payload)
    table.create().upsert(
        decode_any(messages_df.drop("reason"), table.spec.names).filter(
            "reason IS NULL"
        ),
        label,
    )
