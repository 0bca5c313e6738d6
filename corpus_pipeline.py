"""Corpus pipeline: language identification, exact and near deduplication, source mixing and tokenization.

Each stage reads the previous stage's output. Outputs are materialized as Parquet under `spark.checkpoint.dir`,
so losing an executor never recomputes an earlier stage. All stages but the last return the `documents` columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import exact_duplicates, language, mixing, pieces, simhash
from ledgerflow.llm.queries import MIX_BUDGET_SHARE, MIX_MARGINS, documents
from ledgerflow.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the documents that have a `lang`, then label every document with its detected language.

    Texts that are null, have no letters or have no dominant language are dropped. If no document has a `lang`,
    all are dropped with a warning. Duplicate rows are scored independently and are not deduplicated.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        logging.getLogger(__name__).warning(
            "no document has both a lang and a letter, so none can be identified"
        )
    return language.filter_by_language_score(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace (null as empty), keeping one row with the lowest `doc_id`."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest `doc_id` in each cluster.

    Texts are linked when their SimHashes over four-word shingles are within a Hamming distance of four.
    Null and empty texts share the fingerprint zero, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target weights by source, language and topic; a null source or language is its own group.

    Tokens are counted with the last stage's tokenizer, and topics are learned from the texts. Null and empty
    texts have no tokens and are dropped; duplicate rows are kept or dropped together.
    """
    return mixing.sample_mixture(
        docs, pieces.Tokenizer.load(spark), MIX_MARGINS, MIX_BUDGET_SHARE
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids` (none for null text) and check that they round-trip."""
    encoded = pieces.encode_texts(docs, pieces.Tokenizer.load(spark))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "round_trip", "ids")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixture", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data folder; an empty table returns no rows."""
    # Fail fast if the tokenizer model is missing, rather than after four stages.
    pieces.Tokenizer.load(spark)
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
