"""Tests that the external shuffle is lossless, balanced, uniform and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.support import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, read_table_rows


def assert_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    base_size, remainder = divmod(len(rows), n_shards)
    expected = [
        (shard, slot)
        for shard in range(n_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def get_ordered_doc_ids(sharded_df) -> list[int]:
    return [
        row["doc_id"]
        for row in sorted(
            sharded_df.collect(), key=lambda row: (row["shard"], row["slot"])
        )
    ]


@pytest.mark.parametrize("n_shards", [1, 5, 30])
def test_edge_case_rows_are_written_exactly_once(spark, tmp_path, n_shards):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    written_df = write_shards(
        docs.withColumn("shard", F.lit("old")), str(tmp_path / "shards"), n_shards
    )
    assert written_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows(collect_rows(written_df.drop("shard", "slot")), collect_rows(docs))
    assert_balanced_and_contiguous(collect_rows(written_df), n_shards)


def test_order_depends_on_seed_not_session(spark, harsh_spark):
    rows = [(n, "the same text") for n in range(500)]
    orders = [
        get_ordered_doc_ids(
            shuffle_into_shards(
                documents(session, rows, n_partitions), 7, seed, bucket_bytes=4000
            )
        )
        for session, n_partitions, seed in [
            (spark, 1, 3),
            (harsh_spark, 5, 3),
            (spark, 1, 4),
        ]
    ]
    assert orders[0] == orders[1] != orders[2] and sorted(orders[0]) == list(range(500))


def test_input_ranges_are_uniformly_distributed_in_output(spark):
    order = np.array(
        get_ordered_doc_ids(
            shuffle_into_shards(spark.range(20_000).selectExpr("id AS doc_id"), 3)
        )
    )
    cell_counts = np.array(
        list(Counter(zip(order // 2000, np.arange(len(order)) // 2000)).values())
    )
    # Chi-squared test with 81 degrees of freedom: 140 is above the 99.99th percentile.
    assert len(cell_counts) == 100 and ((cell_counts - 200) ** 2 / 200).sum() < 140
    assert np.mean(np.diff(order) > 0) == pytest.approx(0.5, abs=0.01)


def test_rows_are_ordered_by_seeded_hash_bucket_without_joining_on_bucket(
    harsh_spark, capsys
):
    def get_bucket(doc_id):
        hash_value = 42
        for value in (seed, doc_id):
            hash_value = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), hash_value)
        return (hash_value - (hash_value >> 63 << 64)) % n_shards

    seed, n_shards = 3, 7
    sharded_df = shuffle_into_shards(
        harsh_spark.range(400).selectExpr("id AS doc_id"), n_shards, seed
    )
    assert list(map(get_bucket, get_ordered_doc_ids(sharded_df))) == sorted(
        map(get_bucket, range(400))
    )
    sharded_df.explain()
    assert not [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "[bucket" in line
    ]


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 4).count() == 0


def test_shuffled_shards_query_on_sample_data(spark, sample_dir):
    actual = collect_rows(queries.shuffled_shards(spark, sample_dir))
    assert_balanced_and_contiguous(actual, queries.N_SHARDS)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual
    } == expected


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    doc_id_expr = "IF(id % 3 = 0, 0, id)"
    docs = spark.range(7500).selectExpr(
        f"{doc_id_expr} AS doc_id", f"concat('text ', {doc_id_expr}) AS text"
    )
    actual = shuffle_into_shards(docs, 10).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert {(row.shard, row.slot) for row in actual} == {
        (shard, slot) for shard in range(10) for slot in range(750)
    }
    duplicate_counts = Counter(row.shard for row in actual if row.doc_id == 0)
    assert all(190 < duplicate_counts[shard] < 310 for shard in range(10))
    assert sorted(shuffle_into_shards(docs.repartition(3), 10).collect()) == sorted(
        actual
    )


def test_preserves_rows_that_differ_only_in_a_map_column(spark):
    docs = spark.range(60).selectExpr(
        "1L AS doc_id", "'same' AS text", "map('n', id % 20) AS tags"
    )
    actual = shuffle_into_shards(docs, 4).collect()
    assert Counter(row.tags["n"] for row in actual) == dict.fromkeys(range(20), 3)
