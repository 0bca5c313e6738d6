"""Synthetic documents and the edge-case rows that every text operator must handle."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.pieces import DEFAULT_MODEL

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
# Syllables of synthetic languages; `xx` and `yy` share a script.
SYLLABLES = {
    "xx": ["ta", "ke", "mi", "no", "ru", "sha", "wi", "an"],
    "yy": ["blo", "gré", "dun", "fal", "vöz", "prix", "an", "els"],
    "zz": ["да", "ко", "ми", "ны", "ру", "шё"],
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept score words node row bucket draw cell _cell _salt _lines group a.b`c".split()
)


def generate_text(
    seed: int, n_words: int, lang: str = "xx", line_words: int = 12
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return edge-case documents as (id, text, language, source) tuples."""
    return [
        (1, None, None, None),
        (2, "", "xx", "web"),
        (3, " \t\r\n\x0b\x0c", "xx", None),
        (4, "12 345 !? \x00", None, "web"),
        (5, "One\xa0word only 😀 漢字 é İ", "xx", "web"),
        (6, generate_text(1, 30_000), "xx", "books"),
        (7, generate_text(2, 80), "xx", "web"),
        (7, generate_text(2, 80), "xx", "web"),
        (8, generate_text(2, 80).replace(" ", " \t "), "xx", "web"),
        (None, generate_text(2, 80), "xx", "web"),
        (-(2**62), generate_text(3, 60, "yy"), "yy", "web"),
        (2**62, "a" * 3000, "yy", "web"),
    ]


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of id, text and optionally language and source."""
    padded = [(*row, None, None)[:4] for row in rows]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENTS.names, (*row, row[1] and len(row[1]) or 0)))
            for row in padded
        ],
        DOCUMENTS,
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).repartition(n_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def run_sql(statement: str, **tables: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement)).to_pylist()


def model_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return str(Path(folder, DEFAULT_MODEL))
