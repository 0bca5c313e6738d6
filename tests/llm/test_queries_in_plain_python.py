"""Test queries end to end against pure-Python reference implementations on synthetic data."""

import hashlib
import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerflow.llm import queries
from tests.llm.support import document_table, generate_text
from tests.support import assert_same_rows, collect_rows


def write_table_to_folder(folder, name, table):
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_held_out_labels_do_not_leak_into_language_predictions(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    rows = [
        (n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(["xx", "yy", "zz"] * 20, start=-9)
    ]
    relabelled_rows = [
        (n, text, "other" if is_held_out(n) else lang) for n, text, lang in rows
    ]
    original_predictions, relabelled_predictions = (
        collect_rows(
            queries.language_id(
                spark,
                write_table_to_folder(
                    tmp_path / str(n), "documents", document_table(input_rows)
                ),
            )
        )
        for n, input_rows in enumerate([rows, relabelled_rows])
    )
    assert original_predictions == relabelled_predictions
    assert [(row["held_out"], row["lang_pred"]) for row in original_predictions] == [
        (is_held_out(n), lang) for n, _, lang in rows
    ]


def test_letter_count_ties_are_broken_by_language_name(spark, tmp_path):
    labelled_rows = [
        (n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(["zz", "xx"] * 10)
    ]
    tied_rows = [(100, "дако take"), (101, "take дако")]
    predictions_df = queries.language_id(
        spark,
        write_table_to_folder(
            tmp_path, "documents", document_table(labelled_rows + tied_rows)
        ),
    )
    assert [
        row.lang_pred for row in predictions_df.filter("doc_id >= 100").collect()
    ] == ["xx", "xx"]


def test_exact_dedup_matches_reference(harsh_spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        *(
            "".join(rng.choices("aé \t\x0b\xa0", k=rng.randrange(5)))
            for _ in range(300)
        ),
    ]
    normalized_texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    expected = [
        {
            "doc_id": doc_id,
            "keep_id": normalized_texts.index(text),
            "group_size": normalized_texts.count(text),
            "kept": normalized_texts.index(text) == doc_id,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in enumerate(normalized_texts)
    ]
    folder = write_table_to_folder(
        tmp_path, "documents", document_table(enumerate(texts))
    )
    assert_same_rows(collect_rows(queries.exact_dedup(harsh_spark, folder)), expected)


def test_warc_round_trip_matches_reference(spark, tmp_path):
    htmls = [None, "", "é" * 500, "é" * 499 + "a", "WARC/1.1\r\n" * 150] * 3
    payloads = [(html or "").encode() for html in htmls]
    response_ids = {
        payload: page_id
        for page_id, payload in enumerate(payloads)
        if len(payload) >= 1000
    }
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": (
                "revisit" if response_ids.get(payload, 0) > page_id else "response"
            ),
            "refers_to": (
                response_ids[payload]
                if response_ids.get(payload, 0) > page_id
                else None
            ),
        }
        for page_id, payload in enumerate(payloads)
    ]
    pages = pa.table(
        {
            "page_id": range(len(htmls)),
            "url": ["https://example.invalid/"] * len(htmls),
            "html": htmls,
        }
    )
    assert_same_rows(
        collect_rows(
            queries.warc_round_trip(
                spark, write_table_to_folder(tmp_path, "pages", pages)
            )
        ),
        expected,
    )
