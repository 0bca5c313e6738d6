"""Queries that run each text operator on its full input table, as functions of `(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    exact_duplicates,
    filter_audit,
    language,
    lines,
    mixing,
    personal_data,
    pieces,
    quality,
    sharding,
    simhash,
    vector_codes,
    warc,
)
from ledgerflow.llm.texts import coalesce_text
from ledgerflow.operators.joins import lookup_join
from ledgerflow.queries.tables import read_table
from ledgerflow.storage import materialize, scratch_path

N_SHARDS = 40
# Storage overhead per shard record, in addition to its text.
RECORD_OVERHEAD_BYTES = 16
# Downweight large sources, fix English at 50%, and slightly upweight rare topics.
MIX_MARGINS = (
    mixing.Margin("source", power=0.5),
    mixing.Margin("lang", {"en": 0.5}, power=0.7),
    mixing.Margin("topic", power=0.9),
)
MIX_BUDGET_SHARE = 0.6


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The quarter marked `held_out` is excluded from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles and group fingerprints within Hamming distance 4."""
    return simhash.find_near_duplicates(
        documents(spark, data_dir), shingle_words=4, max_distance=4
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read them back and return each page's metadata."""
    files = warc.write_warc(
        read_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    digests = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        warc.read_warc(files)
        .withColumns(digests)
        .drop("payload", "fields", "http_headers", "url")
    )
    resolved = warc.resolve_revisits(materialize(records), list(digests))
    return resolved.select("page_id", *digests, "record_type", "refers_to")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome, given target weights by source, language and topic."""
    docs = documents(spark, data_dir).select("doc_id", "source", "lang", "text")
    enriched = materialize(
        mixing.add_token_counts_and_topics(docs, pieces.Tokenizer.load(spark))
    )
    return mixing.draw(
        enriched, mixing.calibrate(enriched, MIX_MARGINS, MIX_BUDGET_SHARE)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicates.find_exact_duplicates(documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return quality.evaluate_quality(documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence."""
    return lines.drop_repeated_lines(
        documents(spark, data_dir).select("doc_id", "text")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to shards of equal row counts, and list the shard contents."""
    shards = sharding.write_shards(
        documents(spark, data_dir), scratch_path(spark, "shards"), N_SHARDS
    )
    return shards.select(
        "doc_id",
        (F.octet_length(coalesce_text()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(coalesce_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to its text."""
    encoded = pieces.encode_texts(
        documents(spark, data_dir), pieces.Tokenizer.load(spark)
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest for the four base kinds, and all spans with scores."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    return personal_data.find_personal_data(
        documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.array_join(F.col("findings.score").cast("array<string>"), ",").alias(
            "scores"
        ),
    )


def filter_interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each step keeps and removes, per language, for all 120 orderings of the five filters."""
    label_flags = filter_audit.build_label_flags(read_table(spark, data_dir, "labels"))
    audit = filter_audit.audit_filter_orders(
        filter_audit.apply_filters(documents(spark, data_dir)), marks=label_flags
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def vector_code_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a four-byte code and report the reconstruction error per vector and per label."""
    codes, codebooks = vector_codes.compress(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    # Wrap the label in a struct to make the join null-safe.
    codes = codes.withColumn("label", F.struct("label"))
    joined = lookup_join(
        codes,
        codes.groupBy("label").agg(F.sum("error").alias("label_error")),
        ["label"],
    )
    digest = F.lit(codebooks.sha256).alias("codebooks_sha256")
    return joined.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )
