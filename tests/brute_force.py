"""Naive, row-at-a-time reference implementations used to compute the jobs' expected results."""

from __future__ import annotations

import csv
import gzip
import io
import json
import re
import zlib
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from typing import NamedTuple

from ledgerflow.expenses import SOURCE_FIELDS, TYPED_FIELDS
from ledgerflow.spec import Field
from tests.support import read_table_rows

WHITESPACE = " \t\n\v\f\r"
UUID4 = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def integer(text: str | None) -> int:
    text = (text or "0").strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**31) <= int(text) < 2**31:
        raise ValueError(text)
    return int(text)


def money(text: str | None) -> Decimal:
    text = (text or "0").strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        raise ValueError(text)
    if Decimal(text).copy_abs() >= Decimal("999999.995"):
        raise ValueError(text)
    with localcontext(prec=100):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def time(text: str | None) -> datetime | None:
    if not text:
        return None
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z|[+-]\d\d:\d\d)?)?",
        text,
        re.ASCII,
    )
    if not match:
        raise ValueError(text)
    *parts, fraction = match.groups("0")
    return datetime(*map(int, parts), int(fraction.ljust(6, "0")))


def truncate(text: str | None, max_length: int) -> str:
    if len((text or "").rstrip(" ")) > max_length:
        raise ValueError(text)
    return (text or "")[:max_length]


def typed_value(text: str | None, field: Field):
    parsers = {"int": integer, "decimal(8,2)": money, "timestamp_ntz": time}
    return (
        parsers[field.type](text)
        if field.type in parsers
        else truncate(text, field.max_length)
    )


def parse_or_none(parser, *args):
    try:
        return parser(*args)
    except ValueError:
        return None


def tax_id(row: dict) -> str:
    return re.sub("[^0-9]", "", row["txtcnpjcpf"] or "")


def decode_message(payload: bytes) -> dict | None:
    """Return the `id` and source fields of a JSON or `name:value` message in UTF-8 or Latin-1, if it has an id."""
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        text = payload.decode("latin-1")
    if text.startswith("id:"):
        message_id, _, body = text[3:].partition(", ")
        prefix, *tokens = re.split(f",({'|'.join(SOURCE_FIELDS)}):", "," + body)
        record = {
            name: None if value == "None" else value
            for name, value in zip(tokens[::2], tokens[1::2])
        }
        record = (
            {**record, "id": message_id}
            if not prefix and 2 * len(record) == len(tokens)
            else None
        )
    else:
        record = parse_or_none(json.loads, text)
    if not isinstance(record, dict) or record.get("id") in (None, ""):
        return None
    values = {name: record.get(name) for name in ("id", *SOURCE_FIELDS)}
    return {
        name: value if isinstance(value, str | None) else json.dumps(value)
        for name, value in values.items()
    }


class SnapshotFile(NamedTuple):
    download: dict
    header: list[str] | None
    records: list[list[str]]

    @property
    def file_id(self) -> int:
        return self.download["file_id"]

    def named(self, record: list[str]) -> dict:
        return {
            name: record[index] if index < len(record) else None
            for index, name in enumerate(self.header)
        }

    def source_fields(self, record: list[str]) -> dict:
        row = self.named(record)
        return {name: row.get(name) for name in SOURCE_FIELDS}

    def shape(self, record: list[str]) -> str:
        return (
            "ok"
            if len(record) == len(self.header)
            else "short" if len(record) < len(self.header) else "long"
        )

    def load(self) -> tuple[str, list[dict]]:
        """Return the status of a typed load of this file and the rows that it inserts."""
        if self.header is None:
            return "unreadable", []
        if any(field.name not in self.header for field in TYPED_FIELDS):
            return "missing_column", []
        try:
            rows = map(self.named, self.records)
            return "loaded", [
                {f.name: typed_value(row[f.name], f) for f in TYPED_FIELDS}
                for row in rows
            ]
        except ValueError:
            return "invalid_value", []


def read_download(download: dict) -> SnapshotFile:
    try:
        text = gzip.decompress(download["content"] or b"").decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        text = ""
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return SnapshotFile(download, records[0] if records else None, records[1:])


def files(data_dir: str) -> list[SnapshotFile]:
    return sorted(
        map(read_download, read_table_rows(data_dir, "snapshot_files")),
        key=lambda file: file.file_id,
    )
