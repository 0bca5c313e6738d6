"""Tests that parsing a file in blocks matches reading it whole with Python's CSV reader. All files are synthetic."""

import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.expenses import CURATED, RAW, SOURCE_FIELDS
from ledgerflow.plans import curated, publishing, raw
from ledgerflow.queries import tables
from ledgerflow.sources import gzip_csv, quotes
from ledgerflow.sources.downloads import land_each
from ledgerflow.sources.snapshots import Snapshots
from tests import made_up
from tests.support import assert_same_rows, collect_rows

CSV_EDGE_CASE_CHARS = 'a,""\n\r é﻿'


def reference_records(text: str) -> list[list[str]]:
    return list(gzip_csv.split_records(io.StringIO(text, newline="")))


@settings(max_examples=600, deadline=None, database=None)
@given(text=st.text(CSV_EDGE_CASE_CHARS, max_size=40), size=st.integers(1, 12))
def test_block_parsing_matches_whole_text_parsing(text, size):
    header, *expected = reference_records(text) or [["a"]]
    data = text.encode()
    boundaries = []
    offset = 0
    n_records = 0
    in_quotes = False
    for block in gzip_csv.split_into_line_blocks(io.BytesIO(data), size):
        summary = quotes.summarize_block(block)[in_quotes]
        boundaries += [(offset + summary.first, n_records)] if summary.n_records else []
        offset = offset + len(block)
        n_records = n_records + summary.n_records
        in_quotes = summary.ends_inside
    actual = []
    for (start, first_record_no), (end, _) in zip(
        boundaries, [*boundaries[1:], (len(data), None)]
    ):
        for record_nos, columns, surplus in gzip_csv.read_records(
            data[start:end], len(header), first_record_no
        ):
            for record_no, *fields, extras in zip(
                record_nos, *(column.to_pylist() for column in [*columns, surplus])
            ):
                actual.append(
                    (
                        record_no,
                        [field for field in fields if field is not None]
                        + (extras or []),
                    )
                )
    assert sorted(actual) == list(enumerate(expected, 1))


def test_prefix_scan_assigns_record_numbers_for_random_text(harsh_spark, tmp_path):
    rng, expected = random.Random(0), []
    for file_id in range(1, 41):
        text = '\n\r\n"a\n\nb",c\n' + "".join(
            rng.choices(CSV_EDGE_CASE_CHARS, k=rng.choice([0, 5, 400]))
        )
        (tmp_path / f"{file_id:02d}.csv.gz").write_bytes(gzip.compress(text.encode()))
        expected += [
            (file_id, record_no, fields)
            for record_no, fields in enumerate(reference_records(text))
            if record_no
        ]
    records = (
        Snapshots.at(harsh_spark, str(tmp_path), block_bytes=6)
        .records([], own_fields=True)
        .collect()
    )
    assert expected == sorted(
        (
            row.file_id,
            row.record_no,
            [value for value in row.own_values if value is not None]
            + (row.surplus or []),
        )
        for row in records
    )


def test_large_file_is_decompressed_once_and_parsed_in_parallel(
    spark, tmp_path, capsys
):
    # The note values look like CSV records, and one of them spans several blocks.
    rows = [
        [str(n), f'{n},"no"\n' * (9000 if n == 700 else n % 4)]
        for n in range(1, 20_001)
    ]
    content = made_up.gzip_csv([["n", "note"], *rows])
    contents = {
        "a": content,
        "b": made_up.gzip_csv([["n"], ["small"]]),
        "cut": content[:-20],
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv.gz").write_bytes(content)
    snapshots = Snapshots.at(spark, str(tmp_path), block_bytes=20_000)
    for name in contents:
        (tmp_path / f"{name}.csv.gz").write_bytes(b"not read again")

    records_df = snapshots.records(["n", "note"])
    actual = sorted(
        records_df.selectExpr(
            "file_id", "record_no", "n", "note", "spark_partition_id()"
        ).collect()
    )
    assert [row[:4] for row in actual] == [(1, int(n), n, note) for n, note in rows] + [
        (2, 1, "small", None)
    ]
    assert len({row[4] for row in actual[:-1]}) >= min(
        spark.sparkContext.defaultParallelism, 8
    )
    assert [row.error for row in snapshots.files.orderBy("file_id").collect()] == [
        None,
        None,
        "cut_off",
    ]
    records_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("MapInArrow")[0]


@pytest.fixture(scope="module")
def whole_and_cut(spark, datasets, tmp_path_factory):
    downloads = tables.downloads(spark, datasets["awkward"].folder)
    manifest = land_each(downloads, str(tmp_path_factory.mktemp("landing")))
    single_block = Snapshots.check(manifest)
    multi_block = Snapshots.check(manifest, block_bytes=150)
    assert single_block.most_blocks == 1 and multi_block.most_blocks > 5
    return single_block, multi_block


def scanned(spark, snapshots):
    return snapshots.records(SOURCE_FIELDS).drop("surplus")


def typed(spark, snapshots):
    table = tables.new_table(spark, "curated", CURATED)
    curated.load_snapshots(snapshots, table, tables.new_rejects(spark))
    return table.read()


def stored_as_text(spark, snapshots):
    table = tables.new_keyed_table(spark, RAW)
    raw.load_snapshots(snapshots, table, tables.new_rejects(spark), secret="same")
    return table.read()


def published(spark, snapshots):
    topic = tables.new_topic(spark)
    publishing.publish_snapshots(
        snapshots, topic, tables.new_rejects(spark), secret="same"
    )
    return topic.read().select("msg_value")


@pytest.mark.parametrize("load", [scanned, typed, stored_as_text, published])
def test_loaded_rows_and_ids_are_independent_of_block_size(spark, whole_and_cut, load):
    single_block_rows, multi_block_rows = (
        collect_rows(load(spark, snapshots)) for snapshots in whole_and_cut
    )
    assert single_block_rows
    assert_same_rows(multi_block_rows, single_block_rows)
