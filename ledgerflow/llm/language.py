"""Language identification for full documents, including mixed-language text.

A word's script determines its candidate languages, which are scored with a naive Bayes model over
character n-grams. Viterbi decoding then labels all words in a text jointly, with a penalty for each language
switch, so that a loanword takes the language of its sentence while a quoted passage gets its own span.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgerflow.llm.texts import (
    chunk_bounds,
    chunked_udf,
    code_points,
    distinct_slices,
    lengths_to_offsets,
    ranges,
    value_sizes,
    coalesce_text,
)
from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.spec import quoted

UNDETERMINED = "und"
# Inclusive Unicode code point ranges by script. Letters outside these ranges share a fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ID 0 is reserved for non-word characters.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAM_LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 17
# Caps the size of the broadcast model at 128 MB.
MAX_LANGUAGES = 256
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the pooled distribution in each language's n-gram probabilities.
SMOOTHING = 0.05
# Per-word score floor for candidate languages, and the score for languages that don't use the word's script.
WORST_SCORE, EXCLUDED_SCORE = -8.0, -1000.0
CHUNK_CELLS = 1 << 23
BLOCK_WORDS = 1024

SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]
)
PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(SPAN_TYPE)),
    ]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and a boolean mask of the scripts used, each with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    labelled: DataFrame, docs_per_language: int = 5000
) -> LanguageModel:
    """Train a model on the `text` of rows with a non-null `lang`.

    Languages with more than `docs_per_language` rows are deterministically downsampled to roughly
    that size. Languages whose texts contain no letters are excluded.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    counts = np.zeros((len(languages), (1 << FEATURE_BITS) + N_SCRIPTS))
    if languages:
        language_index = (
            F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        )
        doc_count = F.get(
            F.lit([doc_counts[language] for language in languages]), language_index
        )
        sampled_docs = labelled.where(
            F.pmod(F.xxhash64("doc_id"), doc_count) < docs_per_language
        )
        training_docs = sampled_docs.select(
            language_index.alias("language"), F.make_valid_utf8("text").alias("text")
        )
        char_tables = _build_character_tables()

        def count_partition_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _count_features(batches, char_tables)

        partials = training_docs.mapInArrow(
            count_partition_features, "language int, feature int, n double"
        )
        totals = (
            partials.groupBy("language", "feature").agg(F.sum("n").alias("n")).toArrow()
        )
        counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
            "n"
        ].to_numpy()

    has_features = counts.any(axis=1)
    ngram_counts, letter_counts = np.hsplit(counts[has_features], [1 << FEATURE_BITS])
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    pooled = (
        frequencies.sum(axis=0) / max(1, len(frequencies)) + 1e-3 / frequencies.shape[1]
    )
    return LanguageModel(
        [
            language
            for language, is_included in zip(languages, has_features)
            if is_included
        ],
        np.log((1 - SMOOTHING) * frequencies + SMOOTHING * pooled).astype(np.float32),
        letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, predicted from `text` only.

    `spans` lists single-language segments as `start` and `end` (0-based code point offsets) and `lang`.
    `lang_pred` is the language whose spans contain the most letters, with ties broken alphabetically. `score`
    is its fraction of all letters times the model's confidence in those words; letters in a script unknown
    to the model lower the score. The result is `und` with score 0 and no spans if the text is null or has
    no letters, or if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(model), _build_character_tables())
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        model_fields, char_tables = broadcast_model.value
        return _label(texts, LanguageModel(**model_fields), char_tables, switch_penalty)

    predict_udf = chunked_udf(
        predict_batch,
        from_arrow_type(PREDICTION_TYPE),
        CHUNK_CELLS // max(4, len(model.languages)),
        by_size=True,
    )
    temp_col = get_unique_column_name(docs, "_language")
    labelled = docs.withColumn(
        temp_col, predict_udf(F.make_valid_utf8(coalesce_text()))
    )
    return labelled.withColumns(
        {field.name: F.col(temp_col)[field.name] for field in PREDICTION_TYPE}
    ).drop(temp_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose language is identified with at least `min_score`, and set `lang` to the prediction."""
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    filtered = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    columns = [
        f"row.{quoted(name)}" if name != "lang" else "lang_pred AS lang"
        for name in docs.columns
    ]
    return filtered.selectExpr(
        *columns, *([] if "lang" in docs.columns else ["lang_pred AS lang"])
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables by code point: script ID (for letters and marks), letter flag and lowercase mapping."""
    categories = np.array(
        [unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)]
    )
    scripts = np.full(len(categories), N_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    is_letter = categories == "L"
    scripts[~is_letter & (categories != "M")] = 0
    lower = np.arange(len(categories), dtype=np.uint32)
    lower[is_letter] = [
        ord(chr(code).lower()[0]) for code in np.flatnonzero(is_letter).tolist()
    ]
    return scripts, is_letter, lower


class _WordBatch:
    """A batch of texts tokenized into words: single-script runs of letters and marks with at least one letter.

    `text`, `start`, `end` and `kind` have one entry per word occurrence, where `kind` is the word's ID in the
    batch vocabulary. `codes`, `offsets`, `script` and `n_letters` describe the vocabulary, so each distinct
    word is scored only once. `per_text` holds the word count of each text.
    """

    def __init__(self, texts: list[str], char_tables: tuple[np.ndarray, ...]):
        script_lookup, is_letter, lower = char_tables
        codes = code_points(" ".join(["", *texts, ""]))
        scripts = script_lookup[codes]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        vocab_ids, self.codes, self.offsets = distinct_slices(
            lower[codes[scripts > 0]], lengths_to_offsets(ends - starts)
        )
        self.script = script_lookup[self.codes[self.offsets[:-1]]]
        self.n_letters = np.diff(
            lengths_to_offsets(is_letter[self.codes])[self.offsets]
        )

        has_letter = self.n_letters[vocab_ids] > 0
        text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        self.kind = vocab_ids[has_letter]
        starts = starts[has_letter]
        ends = ends[has_letter]
        self.per_text = np.diff(np.searchsorted(starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.start, self.end = (
            starts - text_starts[self.text],
            ends - text_starts[self.text],
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield vocabulary IDs and hashed features for the n-grams of each length, including word boundaries."""
        lengths = np.diff(self.offsets)
        padded = np.ones(len(self.codes) + 2 * len(lengths), np.uint64)
        padded[ranges(lengths_to_offsets(lengths + 2)[:-1] + 1, lengths)] = self.codes
        vocab_ids = np.repeat(np.arange(len(lengths)), lengths + 2)
        hashes = np.zeros(len(padded) + 1, np.uint64)
        for length in NGRAM_LENGTHS:
            hashes = (hashes[:-1] + padded[length - 1 :]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
            in_word = vocab_ids[: len(hashes)] == vocab_ids[length - 1 :]
            yield vocab_ids[: len(hashes)][in_word], (
                hashes[in_word] >> np.uint64(64 - FEATURE_BITS)
            ).astype(np.intp)


def _count_features(
    batches: Iterator[pa.RecordBatch], char_tables: tuple[np.ndarray, ...]
) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language. Letter counts by script are indexed after the n-gram features."""
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            texts = batch["text"].filter(languages == language)
            counts = counts_by_language.setdefault(
                language, np.zeros((1 << FEATURE_BITS) + N_SCRIPTS)
            )
            for start, stop in chunk_bounds(value_sizes(texts), CHUNK_CELLS // 4):
                words = _WordBatch(texts[start:stop].to_pylist(), char_tables)
                word_counts = np.bincount(words.kind, minlength=len(words.script))
                for vocab_ids, features in words.ngrams():
                    counts += np.bincount(features, word_counts[vocab_ids], len(counts))
                counts[-N_SCRIPTS:] += np.bincount(
                    words.script, word_counts * words.n_letters, N_SCRIPTS
                )
    for language, counts in counts_by_language.items():
        indices = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(indices, language),
                "feature": indices,
                "n": counts[indices],
            }
        )


def _score_words(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return a (languages, vocabulary) matrix of log likelihoods relative to each word's best candidate."""
    scores = np.zeros((len(model.languages), len(words.script)), np.float32)
    for vocab_ids, features in words.ngrams():
        for row, log_probabilities in zip(scores, model.log_probabilities):
            row += np.bincount(vocab_ids, log_probabilities[features], len(row)) / len(
                NGRAM_LENGTHS
            )
    is_candidate = (model.scripts | ~model.scripts.any(axis=0))[:, words.script]
    best_scores = np.where(is_candidate, scores, -np.inf).max(axis=0)
    return np.where(
        is_candidate, np.maximum(scores - best_scores, WORST_SCORE), EXCLUDED_SCORE
    ).astype(np.float32)


def viterbi_decode(
    scores: np.ndarray,
    lengths: np.ndarray,
    switch_penalty: float,
    block: int = BLOCK_WORDS,
) -> np.ndarray:
    """Return the labels that maximize the sum of `scores` minus `switch_penalty` for each label change.

    `scores` has shape (labels, positions) and covers concatenated sequences of the given `lengths`. These are
    split into blocks and decoded in parallel, each from an estimate of its neighbour's boundary state. Blocks
    with a stale estimate are recomputed until convergence, so splitting does not affect the result. Paths quickly
    become independent of their initial state, so two passes usually suffice (Maleki et al., "Parallelizing
    Dynamic Programming Through Rank Convergence", 2014).
    """
    n_blocks = -(-lengths // block)
    block_offsets = ranges(np.zeros_like(n_blocks), n_blocks) * block
    sizes = np.minimum(np.repeat(lengths, n_blocks) - block_offsets, block)
    starts = lengths_to_offsets(sizes)[:-1]
    continuations = np.flatnonzero(block_offsets)

    entry_scores, exit_scores = np.zeros((2, len(scores), len(sizes)))
    keeps_label = np.empty(scores.shape, bool)
    best_previous = np.empty(scores.shape[1], np.intp)
    stale = np.arange(len(sizes))
    while len(stale):
        stale = stale[np.argsort(-sizes[stale])]
        path_scores = entry_scores.take(stale, axis=1)
        for positions in _positions_by_step(starts[stale], sizes[stale]):
            current = path_scores[:, : len(positions)]
            switch_scores = current.max(axis=0) - switch_penalty
            best_previous[positions], keeps_label[:, positions] = (
                current.argmax(axis=0),
                current >= switch_scores,
            )
            np.maximum(current, switch_scores, out=current)
            current += scores.take(positions, axis=1)
        exit_scores[:, stale] = path_scores - path_scores.max(axis=0)
        stale = continuations[
            (entry_scores[:, continuations] != exit_scores[:, continuations - 1]).any(
                axis=0
            )
        ]
        entry_scores[:, stale] = exit_scores[:, stale - 1]

    labels = np.empty_like(best_previous)
    exit_labels = exit_scores.argmax(axis=0)
    entry_labels = np.empty(len(sizes), np.intp)
    stale = np.arange(len(sizes))
    while len(stale):
        stale = stale[np.argsort(-sizes[stale])]
        backtrack_labels = exit_labels[stale]
        for positions in reversed(_positions_by_step(starts[stale], sizes[stale])):
            labels[positions] = current = backtrack_labels[: len(positions)]
            np.copyto(
                current,
                best_previous[positions],
                where=~keeps_label[current, positions],
            )
        entry_labels[stale] = backtrack_labels
        stale = (
            continuations[exit_labels[continuations - 1] != entry_labels[continuations]]
            - 1
        )
        exit_labels[stale] = entry_labels[stale + 1]
    return labels


def _positions_by_step(starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return the active blocks' positions at each step. Expects longest blocks first, so active ones form a prefix."""
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    return [
        starts[:n_active] + step for step, n_active in enumerate(active_counts.tolist())
    ]


def _label(
    texts: pa.Array,
    model: LanguageModel,
    char_tables: tuple[np.ndarray, ...],
    penalty: float,
) -> pa.Array:
    words = _WordBatch(texts.to_pylist(), char_tables)
    n_texts = len(texts)
    n_languages = len(model.languages)
    if not n_languages or not len(words.kind):
        return pa.array([(UNDETERMINED, 0.0, [])] * n_texts, PREDICTION_TYPE)
    scores = _score_words(words, model).take(words.kind, axis=1)
    labels = viterbi_decode(scores, words.per_text, penalty)

    text_lang_keys = words.text * n_languages + labels
    n_letters = words.n_letters[words.kind]
    letter_counts = np.bincount(
        text_lang_keys, n_letters, n_texts * n_languages
    ).reshape(n_texts, n_languages)
    top_labels = letter_counts.argmax(axis=1)
    supports_top = (labels == top_labels[words.text]) & model.scripts.any(axis=0)[
        words.script
    ][words.kind]
    coverage = np.bincount(words.text, n_letters * supports_top, n_texts) / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    log_likelihoods = np.array(
        [np.bincount(words.text, row * supports_top, n_texts) for row in scores]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[top_labels, np.arange(n_texts)] / likelihoods.sum(axis=0)

    languages = pa.array([*model.languages, UNDETERMINED], pa.string())
    first_words = np.flatnonzero(np.diff(text_lang_keys, prepend=-1))
    last_words = np.append(first_words[1:], len(text_lang_keys)) - 1
    bounds = [
        pa.array(values, pa.int32())
        for values in (words.start[first_words], words.end[last_words])
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, languages.take(labels[first_words])], fields=list(SPAN_TYPE)
    )
    span_offsets = lengths_to_offsets(
        np.bincount(words.text[first_words], minlength=n_texts)
    ).astype(np.int32)
    predicted = languages.take(np.where(words.per_text > 0, top_labels, n_languages))
    columns = [
        predicted,
        pa.array(coverage * confidence),
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(PREDICTION_TYPE))
