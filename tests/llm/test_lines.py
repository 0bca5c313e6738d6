"""Test that winnowing-based deduplication removes the same lines as a brute-force search over all runs."""

import random
from collections import Counter

import pytest

from ledgerflow.llm import queries
from ledgerflow.llm.lines import drop_repeated_lines, drop_repeated_runs, winnow
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows


def reference_drop_repeated_runs(
    texts: dict[int, str], min_lines: int, min_words: int
) -> dict[int, str]:
    """Remove repeated runs by brute force. Checking runs of up to `2 * min_lines` lines covers all longer ones."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        non_blank = [
            (index, tuple(line.encode().split()))
            for index, line in enumerate(lines)
            if line.encode().split()
        ]
        removed_indices = set()
        for start in range(len(non_blank)):
            for stop in range(
                start + 1, min(start + 2 * min_lines, len(non_blank)) + 1
            ):
                run = tuple(words for _, words in non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_words
                ):
                    removed_indices.update(
                        range(
                            non_blank[start][0],
                            non_blank[stop][0] if stop < len(non_blank) else len(lines),
                        )
                    )
                seen.add(run)
        cleaned[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return cleaned


def run_drop_repeated_runs(
    spark, texts: dict[int, str], *thresholds: int
) -> dict[int, str]:
    return dict(
        drop_repeated_runs(documents(spark, texts.items()), *thresholds)
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 7), (5, 1000)])
def test_random_texts_match_brute_force(harsh_spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b b", "c c c", "d " * 7, "", "  "]
    texts = {
        n: "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randint(0, 25)))
        for n in range(150)
    }
    assert run_drop_repeated_runs(
        harsh_spark, texts, min_lines, min_words
    ) == reference_drop_repeated_runs(texts, min_lines, min_words)


def test_detects_repeated_run_whose_lines_first_appeared_separately(spark):
    long_line = generate_text(0, 51, line_words=51)
    texts = {
        1: "a\nx\nb\ny\nc",
        2: "a\nb\nc\nd",
        3: "p\na\nb\n\nc\nd\nq\na\nb",
        4: long_line,
        5: f"r\n{long_line}\ns",
    }
    actual = {
        row["doc_id"]: row
        for row in collect_rows(drop_repeated_runs(documents(spark, texts.items())))
    }
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts | {
        3: "p\nq\na\nb",
        5: "r\ns",
    }
    assert (actual[3]["n_lines_removed"], actual[3]["removed_runs"]) == (
        5,
        [{"first": 1, "last": 5}],
    )


def test_line_dedup_keeps_first_occurrence_of_boilerplate(spark, tmp_path):
    texts = {n: f"title {n}\nall rights reserved\nbody {n}" for n in range(200)}
    duplicates = {200: "title 7", 201: "again\nonce\nagain"}
    documents(spark, (texts | duplicates).items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = dict(
        queries.line_dedup(spark, str(tmp_path)).select("doc_id", "text").collect()
    )
    assert actual == {n: f"title {n}\nbody {n}" for n in texts} | {
        0: texts[0],
        200: "",
        201: "again\nonce",
    }


def test_removes_duplicate_lines_regardless_of_length(harsh_spark):
    rng = random.Random(0)
    lines = ["a", " a\r", "b b", "c " * 49, "d " * 50, "e " * 51, "", "  "]
    texts = {
        n: "\n".join(
            rng.choices([*lines, f"own {n}", f"own {n + 1}"], k=rng.randint(0, 9))
        )
        for n in range(150)
    }
    deduped_df = drop_repeated_lines(documents(harsh_spark, texts.items()))
    assert dict(
        deduped_df.select("doc_id", "text").collect()
    ) == reference_drop_repeated_runs(texts, 1, 1)


def test_removes_repeated_runs_then_remaining_duplicate_lines(spark):
    rows = [
        (1, "a\nb\nc\nfooter"),
        (2, "a\nb\nc\nown\nfooter"),
        (3, "shared\nleft"),
        (3, "shared\nright"),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    actual = sorted(
        deduped_df.select("doc_id", "n_in_runs", "n_alone", "text").collect()
    )
    assert actual[:2] == [(1, 0, 0, rows[0][1]), (2, 3, 1, "own")]
    assert [(row.n_alone, "shared" in row.text) for row in actual[2:]] == [
        (0, True),
        (1, False),
    ]


def test_winnowing_selects_expected_fraction_of_lines():
    digests = [random.Random(n).randbytes(16) for n in range(5000)]
    selected = {position for _, _, position in winnow(digests, [1] * 5000, 7, 1000)}
    assert len(selected) / 5000 == pytest.approx(2 / (7 + 1), abs=0.02)


@pytest.mark.parametrize("drop", [drop_repeated_runs, drop_repeated_lines])
def test_handles_edge_case_rows(spark, drop):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    deduped_df = drop(docs)
    count_columns = ["n_in_runs", "n_alone"] if drop is drop_repeated_lines else []
    assert deduped_df.columns == [
        *docs.columns,
        "n_lines_removed",
        "removed_runs",
        *count_columns,
    ]
    expected = [
        (doc_id, "" if doc_id == 8 else text, "mine")
        for doc_id, text, _, _ in edge_case_rows()
    ]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text", "_lines").collect())
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert run_drop_repeated_runs(spark, {}) == {}
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_line_dedup_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    deduped_df = queries.line_dedup(spark, sample_dir).select("doc_id", "text")
    assert dict(deduped_df.collect()) == reference_drop_repeated_runs(texts, 1, 1)
