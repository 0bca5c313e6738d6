"""Tests that functional dependency counts are exact under any bucketing and that pairs are packed for the shuffle."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerflow.quality import dependencies
from tests.support import collect_rows

FIELD_NAMES = ["serial", "skewed", "member", "party", "blank"]
COUNT_COLUMNS = ["n_rows", "n_values", "n_conflicting", "n_violations"]


def generate_rows():
    rng, rows = random.Random(2), []
    for _ in range(600):
        member = rng.randrange(25)
        skewed = rng.choice(["hot", "hot", "", None, str(rng.randrange(200))])
        rows.append(
            (
                str(rng.randrange(400)),
                skewed,
                str(member),
                "ab"[member % 2],
                rng.choice(["", None]),
            )
        )
    return rows + rows[:40]


def reference_dependencies(rows):
    stats = {}
    for left, right in permutations(range(len(FIELD_NAMES)), 2):
        counts = defaultdict(Counter)
        for row in rows:
            if row[left]:
                counts[row[left]][row[right]] += 1
        n_rows = sum(c.total() for c in counts.values())
        n_consistent = sum(max(c.values()) for c in counts.values())
        stats[FIELD_NAMES[left], FIELD_NAMES[right]] = [
            n_rows,
            len(counts),
            sum(len(c) > 1 for c in counts.values()),
            n_rows - n_consistent,
        ]
    return stats


def spark_dependencies(spark, rows):
    df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in FIELD_NAMES)
    )
    result_rows = collect_rows(dependencies.field_dependencies(df, FIELD_NAMES))
    return {
        (row["determinant"], row["dependent"]): [row[name] for name in COUNT_COLUMNS]
        for row in result_rows
    }


@pytest.mark.parametrize("bucket_rows", [20, 150])
def test_counts_are_exact_across_buckets_and_hot_values(
    spark, monkeypatch, bucket_rows
):
    monkeypatch.setattr(dependencies, "_BUCKET_ROWS", bucket_rows)
    assert spark_dependencies(spark, generate_rows()) == reference_dependencies(
        generate_rows()
    )


def test_rehashes_values_on_hash_collision(spark, monkeypatch):
    hash_fn = dependencies._code
    monkeypatch.setattr(
        dependencies,
        "_code",
        lambda text, seed: hash_fn(text, seed) if seed else hash_fn(text, seed) % 3,
    )
    assert spark_dependencies(spark, generate_rows()) == reference_dependencies(
        generate_rows()
    )


def test_packed_counts_use_under_four_bytes_per_pair(spark):
    columns = [
        F.xxhash64(F.lit(i), F.xxhash64("id", F.lit(i)) % (3 + 2 * i**3)).alias(f"f{i}")
        for i in range(12)
    ]
    block = spark.range(20_000).select(*columns).toArrow()
    packed_rows = [
        row
        for batch in dependencies._pack_pair_counts(block, range(12), [[]] * 12, 2)
        for row in batch.to_pylist()
    ]
    assert len(packed_rows) <= 2 * 12
    assert sum(len(row["content"]) for row in packed_rows) < 4 * sum(
        row["n_pairs"] for row in packed_rows
    )
