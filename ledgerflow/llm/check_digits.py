"""Column expressions that validate identifiers by check digits or value ranges.

Each takes a string column that already matches the identifier's format, including punctuation,
and returns a boolean column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.arrays import bind_once

# Weights for the second check digit of Brazilian tax IDs. The first check digit skips the first weight.
CPF_WEIGHTS = (11, 10, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
# Check letters for Spanish national IDs (DNI), indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def has_digits(text: Column, least: int, most: int) -> Column:
    return F.length(_extract_digits(text)).between(least, most)


def passes_luhn(text: Column) -> Column:
    """Luhn check: after doubling every second digit from the right, the digit sum must be a multiple of 10."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        _array_sum(
            F.transform(F.split(F.reverse(_extract_digits(text)), ""), luhn_term)
        )
        % 10
        == 0
    )


def is_card_number(text: Column) -> Column:
    return F.when(has_digits(text, 12, 19), passes_luhn(text)).otherwise(False)


def passes_mod_97(text: Column) -> Column:
    """Validate an IBAN checksum (ISO 7064).

    After moving the first four characters to the end and mapping A-Z to 10-35, the value modulo 97 must be 1.
    """
    rearranged = F.regexp_replace(F.replace(text, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rearranged, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


def passes_mod_11(text: Column, weights: Sequence[int]) -> Column:
    """Validate both mod-11 check digits. Reject placeholders of one repeated digit, which can pass the checksum."""

    def check_digit_matches(digits: Column, digit_weights: Sequence[int]) -> Column:
        products = F.transform(
            F.lit(list(digit_weights)),
            lambda weight, index: weight * F.get(digits, index),
        )
        return _array_sum(products) * 10 % 11 % 10 == F.get(digits, len(digit_weights))

    return bind_once(
        F.split(_extract_digits(text), "").cast("array<int>"),
        lambda d: check_digit_matches(d, weights[1:])
        & check_digit_matches(d, weights)
        & (F.array_min(d) < F.array_max(d)),
    )


def passes_mod_23(text: Column) -> Column:
    return text.endswith(
        F.substr(
            F.lit(DNI_LETTERS), _extract_digits(text).cast("int") % 23 + 1, F.lit(1)
        )
    )


def is_ip_address(text: Column) -> Column:
    return F.forall(
        F.split(text, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_ipv6_address(text: Column) -> Column:
    """Check for eight groups of up to four hex digits, or three to seven groups with a single `::`.

    Addresses with fewer groups are rejected because they do not identify a specific host.
    """
    n_groups = F.regexp_count(text, F.lit("[^:]+"))
    has_valid_group_count = F.when(
        text.contains("::"), n_groups.between(3, 7)
    ).otherwise(n_groups == 8)
    return has_valid_group_count & ~text.rlike("[^:]{5}|:::|::.*::|^:[^:]|[^:]:$")


def is_issued_ssn(text: Column) -> Column:
    """Check that a US SSN has no all-zero segment and that its area number is neither 666 nor above 899."""
    return ~text.rlike("^(?:000|666|9)|-00-|0000$")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
