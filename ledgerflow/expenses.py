"""Source fields, table schemas and shared column expressions for expense claims."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import empty_to_null, parse_integer, text_or_empty
from ledgerflow.spec import Field, TableSpec, text_fields

# The columns of the published export, in their declared order. All are strings.
SOURCE_FIELDS = (
    "codlegislatura",
    "datemissao",
    "idedocumento",
    "idecadastro",
    "indtipodocumento",
    "nucarteiraparlamentar",
    "nudeputadoid",
    "nulegislatura",
    "numano",
    "numespecificacaosubcota",
    "numlote",
    "nummes",
    "numparcela",
    "numressarcimento",
    "numsubcota",
    "sgpartido",
    "sguf",
    "txnomeparlamentar",
    "txtcnpjcpf",
    "txtdescricao",
    "txtdescricaoespecificacao",
    "txtfornecedor",
    "txtnumero",
    "txtpassageiro",
    "txttrecho",
    "vlrdocumento",
    "vlrglosa",
    "vlrliquido",
    "vlrrestituicao",
)

# The source fields stored in the curated table, with their types and length limits.
TYPED_FIELDS = (
    Field("numano", "int"),
    Field("datemissao", "timestamp_ntz"),
    Field("sgpartido", max_length=18),
    Field("sguf", max_length=2),
    Field("txtdescricao", max_length=127),
    Field("vlrliquido", "decimal(8,2)"),
    Field("vlrrestituicao", "decimal(8,2)"),
    Field("nucarteiraparlamentar", "int"),
    Field("txttrecho", max_length=127),
)
CATEGORY = next(field for field in TYPED_FIELDS if field.name == "txtdescricao")
TYPED_NAMES = tuple(field.name for field in TYPED_FIELDS)

# Messages are ordered by producer timestamp, then by partition and offset.
MESSAGE_ORDER = (
    Field("msg_time", "timestamp"),
    Field("msg_partition", "bigint"),
    Field("msg_offset", "bigint"),
)
MESSAGE_ORDER_NAMES = tuple(field.name for field in MESSAGE_ORDER)

CURATED = TableSpec((Field("id", "bigint"), *TYPED_FIELDS), identity="id")
RAW = TableSpec(text_fields(["id", *SOURCE_FIELDS]), key=("id",), version=MESSAGE_ORDER)
# Export schema: source fields as strings, with the curated table's length limits.
_LENGTH_LIMITED_FIELDS = {
    field.name: field for field in TYPED_FIELDS if field.max_length
}
EXPORT = TableSpec(
    (
        Field("row_no", "bigint"),
        *(_LENGTH_LIMITED_FIELDS.get(name, Field(name)) for name in SOURCE_FIELDS),
    ),
    key=("row_no",),
)

# A document is one instalment of one numbered receipt.
DOCUMENT_KEY = ("idedocumento", "numparcela")
TOTAL_TYPE = "decimal(18,2)"


def has_document_id() -> Column:
    """Return whether the claim has a document id; the source uses `0` for a missing id."""
    return ~text_or_empty("idedocumento").isin("", "0")


def tax_id() -> Column:
    """Return the digits of the supplier's tax id, or null if it has none."""
    text = F.col("txtcnpjcpf")
    return F.when(text.rlike(r"^[0-9]+\z"), text).when(
        text.rlike("[0-9]"), F.regexp_replace(text, "[^0-9]+", "")
    )


def member() -> Column:
    return empty_to_null("nudeputadoid")


def member_card_or_null() -> Column:
    """Return the member's card number from the curated table, mapping 0 (unknown) to null."""
    return F.nullif("nucarteiraparlamentar", F.lit(0))


def category() -> Column:
    return text_or_empty("txtdescricao")


def accounting_month() -> Column:
    """Return the first day of the claim's accounting month, or null if the year or month is missing or invalid."""
    year = parse_integer("numano")
    month = parse_integer("nummes")
    return F.when(
        year.between(1900, 2099) & month.between(1, 12),
        F.make_date(year, month, F.lit(1)),
    )


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
