"""Tests for WARC round trips, revisit records and records embedded in payloads."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerflow.llm import queries, warc
from ledgerflow.llm.blocks import list_files
from ledgerflow.llm.warc_format import serialize_record
from tests.llm.support import generate_text, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

PAGES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
# A synthetic record that only appears inside another record's payload.
EMBEDDED_RECORD = serialize_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"quoted", compress=False
)


def page_table(rows) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(PAGES.names, row)) for row in rows], PAGES)


def write_file(spark, path: Path, content: bytes):
    path.write_bytes(content)
    return list_files(spark, str(path))


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(harsh_spark, tmp_path, compress):
    duplicate_html = generate_text(0, 300)
    threshold_html = "é" * 500
    rows = [
        (
            n,
            f"https://example.org/{n}",
            duplicate_html if n % 3 == 0 else generate_text(n, 40),
        )
        for n in range(30)
    ]
    rows += [
        (40, None, None),
        (41, "", ""),
        (42, "a b\r\nContent-Length: 0", EMBEDDED_RECORD.decode() * 40 + "\r\n\r\n"),
    ]
    rows += [
        (43, "u" * 9000, generate_text(1, 20_000)),
        (44, "u", threshold_html),
        (45, "u", threshold_html),
    ]
    rows += [(46, "u", threshold_html[1:]), (47, "u", threshold_html[1:])]
    rows += [
        rows[1],
        rows[3],
        rows[27],
        (None, "u", duplicate_html),
        (None, "u", duplicate_html),
    ]
    pages = with_conflicting_columns(
        harsh_spark.createDataFrame(page_table(rows)).repartition(2)
    )
    files = warc.write_warc(pages, str(tmp_path / "with space"), compress)
    assert_same_rows(
        collect_rows(files),
        collect_rows(list_files(harsh_spark, str(tmp_path / "with space"))),
    )

    actual = collect_rows(
        warc.resolve_revisits(warc.read_warc(files, block_bytes=9000))
    )
    refers_to = {n: 27 for n in range(0, 27, 3)} | {44: 45}
    assert_same_rows(
        [
            {
                name: row[name]
                for name in ("page_id", "payload", "refers_to", "record_type")
            }
            for row in actual
        ],
        [
            {
                "page_id": page_id,
                "payload": (html or "").encode(),
                "refers_to": refers_to.get(page_id),
                "record_type": "revisit" if page_id in refers_to else "response",
            }
            for page_id, _, html in rows
        ],
    )
    assert len({row["record_id"] for row in actual}) == len(rows)
    urls = {row["page_id"]: row["url"] for row in actual}
    assert (urls[40], urls[42], urls[43]) == (
        "about:blank",
        "a%20b%0D%0AContent-Length:%200",
        "u" * 9000,
    )


@pytest.mark.parametrize("compress", [True, False])
def test_ignores_embedded_records_even_when_aligned_with_record_boundary(
    spark, tmp_path, compress
):
    def maybe_gzip(record: bytes) -> bytes:
        return gzip.compress(record, compresslevel=0) if compress else record

    # With its four-byte terminator removed, the last embedded record ends exactly where the enclosing record does.
    payloads = [
        (maybe_gzip(EMBEDDED_RECORD) * n).removesuffix(b"\r\n\r\n")
        for n in (0, 1, 30, 2, 0, 9)
    ]
    content = b"".join(
        maybe_gzip(serialize_record({"WARC-Page-ID": n}, payload, False))
        for n, payload in enumerate(payloads)
    )
    records_df = warc.read_warc(
        write_file(spark, tmp_path / "nested.warc", content),
        block_bytes=len(content) // 13,
    )
    assert sorted(
        (row["page_id"], row["payload"]) for row in collect_rows(records_df)
    ) == list(enumerate(payloads))


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_file_raises_unless_allow_damage_is_set(spark, tmp_path, compress):
    record_bytes = serialize_record(
        {"WARC-Page-ID": 1, "Note": "folded\r\n over"}, b"body", compress
    )
    files = write_file(spark, tmp_path / "cut.warc", record_bytes + record_bytes[:-3])
    with pytest.raises(ValueError, match=f"byte {len(record_bytes)} of"):
        warc.read_warc(files)
    (record,) = collect_rows(warc.read_warc(files, allow_damage=True))
    assert dict(record["fields"])["note"] == "folded over"


def test_handles_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    empty_df = spark.createDataFrame(page_table([]))
    assert (
        warc.resolve_revisits(
            warc.read_warc(warc.write_warc(empty_df, str(tmp_path / "new")))
        ).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(empty_df, str(tmp_path))


def test_warc_round_trip_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        warc.PAGE_RECORDS_SQL, pages=pq.read_table(f"{sample_dir}/pages.parquet")
    )
    assert_same_rows(collect_rows(queries.warc_round_trip(spark, sample_dir)), expected)
