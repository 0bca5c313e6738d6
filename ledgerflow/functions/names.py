"""Supplier name normalisation and tax id validation."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import as_column

CPF_LENGTH = 11
CNPJ_LENGTH = 14


def _normalise_nfd(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFD")


def normalise_name(name: Column | str) -> Column:
    """Uppercase a name, strip its accents and keep only the letters A to Z and digits.

    Spark has no Unicode decomposition, so that step uses an Arrow UDF. Apply this to distinct
    names rather than to every row.
    """
    decomposed = F.arrow_udf(_normalise_nfd, "string")(name)
    return F.regexp_replace(F.upper(decomposed), "[^A-Z0-9]+", "")


def tax_id_status(digits: Column | str) -> Column:
    """Classify a tax id as `missing`, `person`, `firm_ok`, `firm_bad` or `bad_length`.

    Check digits are validated only for company (CNPJ) ids.
    """
    digits = as_column(digits)
    length = F.length(digits)
    is_cnpj = length == CNPJ_LENGTH
    return (
        F.when(length == 0, "missing")
        .when(length == CPF_LENGTH, "person")
        .when(
            is_cnpj
            & _has_valid_check_digit(digits, CNPJ_LENGTH - 1)
            & _has_valid_check_digit(digits, CNPJ_LENGTH),
            "firm_ok",
        )
        .when(is_cnpj, "firm_bad")
        .otherwise("bad_length")
    )


def _has_valid_check_digit(digits: Column, position: int) -> Column:
    """Validate the mod-11 check digit at `position`; weights on the preceding digits cycle 2 to 9 from the right."""

    def get_digit(index: Column) -> Column:
        return F.ascii(F.substr(digits, index, F.lit(1))) - ord("0")

    weighted_sum = F.aggregate(
        F.sequence(F.lit(1), F.lit(position - 1)),
        F.lit(0),
        lambda acc, index: acc + get_digit(index) * ((position - 1 - index) % 8 + 2),
    )
    remainder = weighted_sum % 11
    return get_digit(F.lit(position)) == F.when(remainder < 2, 0).otherwise(
        11 - remainder
    )
