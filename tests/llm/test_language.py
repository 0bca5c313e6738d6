"""Test language identification: exact Viterbi decoding, mixed-language spans, and held-out accuracy."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import language, queries
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 10)
    ]
    return language.fit_language_model(
        documents(spark, [*rows, (90, "no label", None), (91, "123", "digits")])
    )


def detect_languages(spark, model, *texts):
    predictions = collect_rows(
        language.identify_languages(documents(spark, enumerate(texts)), model)
    )
    return sorted(predictions, key=lambda row: row["doc_id"])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=5).filter(sum),
    st.integers(0, 4),
    st.integers(0, 1000),
)
def test_viterbi_finds_optimal_path_for_every_sequence(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-4, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    labels = language.viterbi_decode(scores, np.array(lengths), penalty)
    for stop, length in zip(np.cumsum(lengths), lengths):
        positions = range(stop - length, stop)

        def score_path(path):
            return sum(
                scores[label, position] for label, position in zip(path, positions)
            ) - penalty * np.count_nonzero(np.diff(path))

        assert score_path(labels[stop - length : stop]) == max(
            map(score_path, product(range(3), repeat=length))
        )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=4).filter(sum),
    st.integers(0, 30),
    st.integers(1, 9),
)
def test_viterbi_labels_are_independent_of_block_size(lengths, penalty, block_size):
    scores = (
        np.random.default_rng(sum(lengths))
        .integers(-2, 1, (3, sum(lengths)))
        .astype(np.float32)
    )
    expected, actual = (
        language.viterbi_decode(scores, np.array(lengths), penalty, size)
        for size in (60, block_size)
    )
    assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("place", [0, 99])
def test_single_informative_word_determines_labels_across_blocks(place):
    scores = np.zeros((2, 100), np.float32)
    scores[0, place] = -1
    assert (
        language.viterbi_decode(scores, np.array([100]), 15.0, block=7).tolist()
        == [1] * 100
    )


def test_model_excludes_languages_without_letters(model):
    assert model.languages == ["xx", "yy", "zz"]


def test_creates_span_for_foreign_passage_but_not_loanword(spark, model):
    parts = [generate_text(1, 60), generate_text(2, 25, "yy"), generate_text(3, 40)]
    mixed, with_loanword = detect_languages(
        spark, model, "\n".join(parts), f"{parts[0]} gréblo {parts[2]}"
    )
    assert [span["lang"] for span in mixed["spans"]] == ["xx", "yy", "xx"]
    assert mixed["spans"][1]["start"] == pytest.approx(len(parts[0]), abs=10)
    assert mixed["spans"][1]["end"] == pytest.approx(
        len(parts[0]) + len(parts[1]), abs=10
    )
    assert mixed["lang_pred"] == "xx" and 0.6 < mixed["score"] < 0.9
    assert with_loanword["spans"] == [
        {"start": 0, "end": len(with_loanword["text"]), "lang": "xx"}
    ]


def test_script_determines_language_of_single_unseen_word(spark, model):
    standalone, embedded, unknown_script = detect_languages(
        spark,
        model,
        "Жж",
        f"😀 {generate_text(1, 30)} Жж {generate_text(2, 30)}",
        "漢字かな",
    )
    assert (standalone["lang_pred"], standalone["score"]) == ("zz", 1.0)
    assert [
        embedded["text"][span["start"] : span["end"]] for span in embedded["spans"]
    ][1] == "Жж"
    assert (
        unknown_script["lang_pred"] in model.languages and unknown_script["score"] == 0
    )


def test_long_text_is_not_truncated(spark, model):
    (row,) = detect_languages(
        spark, model, generate_text(1, 5_000) + " " + generate_text(2, 20_000, "yy")
    )
    assert row["lang_pred"] == "yy"


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    predictions = collect_rows(language.identify_languages(docs, model))
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 and row["kept"] == "mine" for row in predictions
    )
    assert {
        row["doc_id"]
        for row in predictions
        if (row["lang_pred"], row["spans"]) == ("und", [])
    } == {1, 2, 3, 4}
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert set(filtered_df.select("doc_id", "lang", "score").collect()) >= {
        (7, "xx", "mine"),
        (None, "xx", "mine"),
    }
    assert not {row["doc_id"] for row in collect_rows(filtered_df)} & {1, 2, 3, 4}


def test_predicts_undetermined_without_training_labels(spark, model):
    empty_df = documents(spark, [])
    assert language.identify_languages(empty_df, model).count() == 0
    assert (
        detect_languages(spark, language.fit_language_model(empty_df), "words")[0][
            "lang_pred"
        ]
        == "und"
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_rows(queries.language_id(spark, sample_dir))
    held_out_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(true_labels)
        and 0.2 < len(held_out_correct) / len(true_labels) < 0.3
    )
    assert np.mean(held_out_correct) > 0.98
