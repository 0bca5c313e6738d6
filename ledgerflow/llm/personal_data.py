"""Detect and mask personal data (PII) using only built-in DataFrame functions.

For each kind of PII, a regex finds candidate spans, a validator checks them, and context keywords raise
or lower each span's score. Everything runs in a single projection: there is no shuffle, and run time is
linear in the length of the text, regardless of its content.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.arrays import bind_once, prefix_scan
from ledgerflow.llm import check_digits
from ledgerflow.llm.texts import coalesce_text
from ledgerflow.operators.columns import with_expensive_column

CONTEXT_CHARACTERS = 40
CUE_WEIGHT = 0.35
MIN_SCORE = 0.5
# Country codes by IBAN length, for Europe and Brazil.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

BASE_SPANS_SQL = r"""
WITH kinds(rank, kind, pattern) AS (
    VALUES (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
           (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
           (3, 'card', '[0-9]([\x20-]?[0-9])+'),
           (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
), cut AS (
    SELECT doc_id, rank, kind, regexp_extract_all(text, pattern) AS matches, string_split_regex(text, pattern) AS gaps
    FROM documents, kinds
), proposed AS (
    SELECT doc_id, rank, kind, unnest(matches) AS found, unnest(gaps[:len(matches)]) AS gap,
           generate_subscripts(matches, 1) AS place
    FROM cut
), placed AS (
    SELECT *, regexp_replace(found, '[^0-9]', '', 'g') AS digits,
           sum(length(gap) + length(found)) OVER (PARTITION BY doc_id, kind ORDER BY place) AS stop
    FROM proposed
), confirmed AS (
    SELECT doc_id, rank, kind, stop - length(found) AS start, stop FROM placed
    WHERE CASE kind
        WHEN 'ip' THEN list_max([TRY_CAST(part AS DOUBLE) FOR part IN string_split(found, '.')]) <= 255
        WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
        WHEN 'card' THEN length(digits) BETWEEN 12 AND 19 AND list_sum(list_transform(
            string_split(reverse(digits), ''),
            lambda d, i: if(i % 2 = 1, ascii(d) - 48, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(d) - 47]))) % 10 = 0
        ELSE true END
)
SELECT doc_id, count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
       count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), '')) AS base_sha256
FROM documents LEFT JOIN confirmed USING (doc_id) GROUP BY doc_id
"""


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of personal data.

    Attributes:
        pattern: regex for candidate spans, matched leftmost first without overlap; must not match an empty string.
        confirm: validator that rejects candidates by returning false. No shorter match is tried instead.
        score: base score of a validated span. It increases by `CUE_WEIGHT` if one of `cues` is nearby,
            and decreases by the same amount if one of `counter_cues` is.
        holds: substring that every match contains, used as a prefilter to skip documents without it.
        always: report the span regardless of its score.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    cues: Sequence[str] = ()
    counter_cues: Sequence[str] = ()
    holds: str = ""
    always: bool = False


def _with_word_boundaries(pattern: str) -> str:
    """Wrap `pattern` so it doesn't match inside a longer word or number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][./-])(?:{pattern})(?![0-9A-Za-z]|[./-][0-9])"


_NON_PII_CUES = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "pedido",
    "factura",
    "commande",
    "rechnung",
)
_PHONE_CUES = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "teléfono",
    "telefone",
    "téléphone",
    "telefon",
)
_CARD_CUES = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "tarjeta",
    "cartão",
    "carte",
    "kreditkarte",
)
_BIRTH_CUES = (
    "born",
    "birth",
    "birthday",
    "dob",
    "nacimiento",
    "nascimento",
    "naissance",
    "geboren",
)
_DATE_PATTERN = "[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4}"
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_HOST_CUES = ("ip", "host", "client", "login")
# Prefixes and digit grouping for Visa, Mastercard and Discover, followed by American Express.
_PAYMENT_CARD_PATTERN = (
    "(?:(?:4[0-9]{3}|5[1-5][0-9]{2}|2[2-7][0-9]{2}|6011|65[0-9]{2})(?:[ -]?[0-9]{4}){3}"
    "|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})"
)
_is_cpf = partial(check_digits.passes_mod_11, weights=check_digits.CPF_WEIGHTS)

# The possessive quantifiers and lookbehinds don't change the matches. Without them, the JVM regex engine
# overflows its stack on long digit sequences and rescans long words from every character.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        cues=("email", "e-mail", "contact", "correo", "courriel", "kontakt"),
        holds="@",
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        check_digits.is_ip_address,
        cues=_HOST_CUES,
        counter_cues=("version", "release", "build", "section", "versión"),
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.6,
        check_digits.is_card_number,
        _CARD_CUES,
        _NON_PII_CUES,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.65,
        partial(check_digits.has_digits, least=9, most=15),
        _PHONE_CUES,
        holds="+",
        always=True,
    ),
)
# Recognizers with a base score below `MIN_SCORE` only report spans near one of their cues.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        _with_word_boundaries(f"(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})"),
        0.85,
        check_digits.passes_mod_97,
        ("iban", "account", "bank", "cuenta", "conta", "compte", "konto"),
    ),
    Recognizer(
        "cpf",
        _with_word_boundaries(r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"),
        0.75,
        _is_cpf,
        ("cpf",),
        _NON_PII_CUES,
        "-",
    ),
    Recognizer(
        "cpf", _with_word_boundaries("[0-9]{11}"), 0.3, _is_cpf, ("cpf",), _NON_PII_CUES
    ),
    Recognizer(
        "cnpj",
        _with_word_boundaries(r"[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}"),
        0.75,
        partial(check_digits.passes_mod_11, weights=check_digits.CNPJ_WEIGHTS),
        ("cnpj",),
        holds="/",
    ),
    Recognizer(
        "dni",
        _with_word_boundaries("[0-9]{8}-?[A-Z]"),
        0.55,
        check_digits.passes_mod_23,
        ("dni", "nif"),
        _NON_PII_CUES,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.4,
        check_digits.is_issued_ssn,
        ("ssn", "social security"),
        _NON_PII_CUES,
        "-",
    ),
    Recognizer(
        "local_phone",
        r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++",
        0.25,
        lambda match: ~match.startswith("+") & check_digits.has_digits(match, 9, 11),
        _PHONE_CUES,
        _NON_PII_CUES,
    ),
    Recognizer(
        "credential",
        r"(?<![0-9A-Za-z_+/-])(?=[A-Za-z_+/-]*+[0-9])[0-9A-Za-z_+/-]{20,}+={0,2}",
        0.25,
        lambda match: match.rlike("[A-Za-z]"),
        ("password", "passwd", "secret", "token", "key", "apikey", "bearer"),
        ("commit", "checksum", "sha256", "public"),
    ),
    Recognizer(
        "birth_date", _with_word_boundaries(_DATE_PATTERN), 0.2, cues=_BIRTH_CUES
    ),
    # A card number next to its expiry date forms a longer digit sequence, which fails validation as a whole.
    Recognizer(
        "adjoined_card",
        rf"(?=[2-6][0-9]{{3}})(?<![0-9])(?:(?<=[0-9][ -]){_PAYMENT_CARD_PATTERN}(?![0-9])|{_PAYMENT_CARD_PATTERN}(?=[ -][0-9]))",
        0.3,
        check_digits.passes_luhn,
        (*_CARD_CUES, "cvv", "cvc", "exp"),
        _NON_PII_CUES,
    ),
    Recognizer(
        "ipv6",
        r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{1,4}+|(?=::))(?:::?+[0-9A-Fa-f]{1,4}+)++(?:::)?+(?![0-9A-Za-z]|\.[0-9])",
        0.6,
        check_digits.is_ipv6_address,
        (*_HOST_CUES, "ipv6"),
        ("fingerprint", "checksum"),
        ":",
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `findings`: the spans that reach `min_score` or are always reported, sorted by start, then recognizer.

    Each span has a `kind`, a `score` from 0 to 1, code point offsets `start` and `end`, and UTF-8 offsets
    `start_byte` and `end_byte`. End offsets are exclusive. Spans from different recognizers may overlap. Null and
    empty texts have no spans. Each row is scanned independently and in full, so duplicate rows get the same spans.
    """
    if not recognizers:
        raise ValueError("at least one recognizer is needed")
    span_arrays = [
        _find_spans(coalesce_text(), recognizer, rank, min_score)
        for rank, recognizer in enumerate(recognizers)
    ]
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*span_arrays))))
    return with_expensive_column(
        docs,
        "findings",
        F.transform(sorted_spans, lambda span: span.dropFields("rank")),
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with a placeholder for its kind, e.g. `<EMAIL>`.

    Overlapping spans are merged and use the first span's kind. Null text stays null.
    """
    spans = F.col("findings")

    def mask_text(inputs: Column) -> Column:
        def get_preceding_text(idx: Column, stop: Column) -> Column:
            start = F.coalesce(F.get(inputs["covered"], idx - 1), F.lit(0))
            return F.when(
                stop >= start,
                F.substr(inputs["bytes"], start + 1, stop - start).cast("string"),
            )

        def build_masked_segment(span: Column, idx: Column) -> Column:
            return F.concat(
                get_preceding_text(idx, span["start_byte"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_masked_segment),
            get_preceding_text(F.size(spans), F.length(inputs["bytes"])),
        )

    # Slice by byte offset, since slicing by code point requires scanning from the start of the string.
    text_bytes = F.col("text").cast("binary")
    running_max_ends = prefix_scan(spans["end_byte"], F.greatest)
    inputs = F.struct(text_bytes.alias("bytes"), running_max_ends.alias("covered"))
    text = F.when(F.size(spans) > 0, bind_once(inputs, mask_text)).otherwise(
        F.col("text")
    )
    return find_personal_data(docs, recognizers, min_score).withColumn("text", text)


def _find_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Return one recognizer's spans, or null. Only texts with a valid match are rescanned to compute offsets."""
    is_valid = recognizer.confirm or (lambda match: F.lit(True))

    def extract_valid_spans(matches: Column) -> Column:
        valid_indices = F.array_compact(
            F.transform(matches, lambda match, idx: F.when(is_valid(match), idx))
        )
        return bind_once(
            valid_indices,
            lambda indices: F.when(F.size(indices) > 0, build_spans(matches, indices)),
        )

    def build_spans(matches: Column, indices: Column) -> Column:
        def build_span(layout: Column, idx: Column) -> Column:
            match, end, end_byte = (
                F.get(array, idx)
                for array in (matches, layout["ends"], layout["end_bytes"])
            )
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_span(
                    recognizer,
                    F.get(layout["gaps"], idx),
                    F.get(layout["gaps"], idx + 1),
                ).alias("score"),
                (end_byte - F.octet_length(match)).alias("start_byte"),
                end_byte.alias("end_byte"),
            )

        layout = bind_once(
            F.split(text, recognizer.pattern), lambda gaps: _layout(gaps, matches)
        )
        return bind_once(
            layout,
            lambda layout: F.transform(indices, lambda idx: build_span(layout, idx)),
        )

    spans = bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), extract_valid_spans
    )
    reported = (
        spans
        if recognizer.always
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )
    return F.when(text.contains(recognizer.holds), reported)


def _layout(gaps: Column, matches: Column) -> Column:
    """Return the `gaps` between matches and each match's end offsets, the prefix sums of gap and match lengths."""

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        lengths = F.transform(
            matches, lambda match, idx: length_fn(F.get(gaps, idx)) + length_fn(match)
        )
        return prefix_scan(lengths, lambda acc, x: acc + x)

    return F.struct(
        gaps.alias("gaps"),
        compute_end_offsets(F.length).alias("ends"),
        compute_end_offsets(F.octet_length).alias("end_bytes"),
    )


def _score_span(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Score a span using up to `CONTEXT_CHARACTERS` on each side, stopping at the recognizer's adjacent candidates."""
    context_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.right(before, context_size), F.left(after, context_size)
    )

    def has_nearby_cue(cues: Sequence[str]) -> Column:
        cue_pattern = (
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, cues))})(?!\p{{L}})"
        )
        return context.rlike(cue_pattern).cast("int") if cues else F.lit(0)

    score = recognizer.score + CUE_WEIGHT * (
        has_nearby_cue(recognizer.cues) - has_nearby_cue(recognizer.counter_cues)
    )
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 4)
