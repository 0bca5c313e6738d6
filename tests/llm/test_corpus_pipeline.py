"""End-to-end pipeline tests: each stage's output feeds the next, and clean documents pass the filters."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerflow.storage import materialize
from tests.llm.support import (
    document_table,
    documents,
    model_path,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_each_stage_drops_expected_documents(spark):
    reference_tokenizer = SentencePieceProcessor(model_file=model_path())
    clean_rows = [
        (100 + n, generate_text(100 + n, 150, lang), lang, f"site{n % 3}")
        for n, lang in enumerate(["xx", "yy"] * 60)
    ]
    duplicate_rows = [
        (300, clean_rows[0][1], None, "site0"),
        (301, clean_rows[1][1].replace("b", "B"), "xx", "site1"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *duplicate_rows, *edge_case_rows()])
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, ""))
        stage_outputs[name] = collect_rows(docs)
        assert docs.columns == input_columns or name == "sentencepiece"
    ids = [{row["doc_id"] for row in rows} for rows in stage_outputs.values()]

    assert (
        not ids[0] & {1, 2, 3, 4}
        and ids[0] - ids[1] == {8, 300}
        and ids[1] - ids[2] == {301}
    )
    assert {
        row["lang"] for row in stage_outputs["language_id"] if row["doc_id"] == 301
    } == {"yy"}
    assert {row[0] for row in clean_rows} <= ids[2] and len(
        stage_outputs["exact_dedup"]
    ) == len(ids[1])
    assert ids[2] > ids[3] == ids[4] != set()
    expected = {
        row["doc_id"]: reference_tokenizer.encode(row["text"])
        for row in stage_outputs["source_mixture"]
    }
    assert {
        row["doc_id"]: row["ids"] for row in stage_outputs["sentencepiece"]
    } == expected


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_dedup_keeps_smallest_row_on_tie_and_treats_null_text_as_empty(spark, stage):
    rows = [
        (1, None, None, None),
        (2, "", "xx", "a"),
        (5, "same", "yy", "a"),
        (5, "same", "xx", "b"),
    ]
    for input_rows in (rows, rows[::-1]):
        deduped_df = stage(spark, documents(spark, input_rows), "").select(
            "doc_id", "text", "lang", "source"
        )
        assert sorted(deduped_df.collect()) == [rows[0], rows[3]]


def test_reports_missing_model_or_labels(spark, monkeypatch, caplog):
    assert (
        corpus_pipeline.identify_language(
            spark, documents(spark, [(1, "text")]), ""
        ).count()
        == 0
    )
    assert "none can be identified" in caplog.text
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "unread")


def test_handles_empty_input(spark, tmp_path):
    model_path()
    pq.write_table(document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
