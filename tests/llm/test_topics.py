"""Tests that topic clustering groups documents by subject, regardless of language or partitioning."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import topics
from tests.llm.support import with_conflicting_columns


def sketched(spark, token_id_lists, langs, n_partitions=3):
    sketches = topics.sketch_tokens(
        pa.array(token_id_lists, pa.list_(pa.int32()))
    ).to_pylist()
    rows = list(zip(range(len(langs)), langs, sketches))
    return spark.createDataFrame(
        rows, "doc_id long, lang string, sketch binary"
    ).repartition(n_partitions)


def assign_topics(df, *args, **kwargs):
    return dict(
        topics.learn_topics(df, *args, **kwargs).select("doc_id", "topic").collect()
    )


@pytest.fixture(scope="module")
def planted():
    """Return token ids and languages. Document n has language n % 2 and a fifth of its tokens from subject n % 3."""
    rng = random.Random(0)
    language_tokens = [
        [1000 * (n % 2) + rng.randrange(60) for _ in range(400)] for n in range(240)
    ]
    subject_tokens = [
        [5000 + 100 * (n % 3) + rng.randrange(20) for _ in range(100)]
        for n in range(240)
    ]
    return [a + b for a, b in zip(language_tokens, subject_tokens)], ["xx", None] * 120


def test_recovers_known_subjects_across_languages(spark, harsh_spark, planted):
    assignments = assign_topics(sketched(spark, *planted), 6)
    doc_ids_by_topic = defaultdict(list)
    for doc_id, topic in assignments.items():
        doc_ids_by_topic[topic].append(doc_id)
    assert all(
        len({doc_id % 3 for doc_id in ids}) == 1 for ids in doc_ids_by_topic.values()
    )
    assert {doc_id % 2 for doc_id in max(doc_ids_by_topic.values(), key=len)} == {0, 1}
    assert (
        assign_topics(sketched(harsh_spark, *planted, n_partitions=1), 6) == assignments
    )


def test_converged_fit_assigns_each_document_to_nearest_centroid(spark, planted):
    assignments = assign_topics(
        sketched(spark, planted[0], ["xx"] * 240), 3, tolerance=0
    )
    sketches = topics.sketch_tokens(pa.array(planted[0])).to_pylist()
    vectors = np.array([np.frombuffer(sketch, np.int8) for sketch in sketches], float)
    vectors -= vectors.mean(axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sums = {
        topic: sum(vectors[n] for n in assignments if assignments[n] == topic)
        for topic in set(assignments.values())
    }
    for doc_id, vector in enumerate(vectors):
        assert assignments[doc_id] == max(
            sums, key=lambda topic: vector @ sums[topic] / np.linalg.norm(sums[topic])
        )


def test_handles_empty_documents_ties_conflicting_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        sketched(spark, [[], [7, 7], [7, 7], []], ["xx", "xx", "xx", "yy"])
    )
    assert assign_topics(df, 4) == {0: None, 1: 0, 2: 0, 3: None}
    assert assign_topics(df.limit(0), 4) == {}
    with pytest.raises(ValueError, match="n_topics"):
        topics.learn_topics(df, 0)
