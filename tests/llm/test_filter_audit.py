"""Test the filter audit against a brute-force reference that evaluates every filter order per document."""

import random
import re
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import filter_audit, postings, queries
from tests.llm.support import (
    document_table,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

ID_SETS = st.sets(
    st.integers(-300, 300) | st.sampled_from([-(2**63), 2**63 - 1]), max_size=200
)


def failed_filters(doc, docs):
    text = doc["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search("[#$%&*|]", text),
        any(
            (other["text"] or "") == text and other["doc_id"] < doc["doc_id"]
            for other in docs
        ),
    )
    return {name for name, failed in zip("ABCDE", failure_flags) if failed}


def audit_all_filter_orders(docs, labels):
    failures_by_doc = {doc["doc_id"]: failed_filters(doc, docs) for doc in docs}
    good_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[name] == 1}
        for name in ("quality", "toxic")
    )
    for part in {doc["lang"] or "" for doc in docs}:
        part_ids, rows, shapley = (
            {doc["doc_id"] for doc in docs if (doc["lang"] or "") == part},
            [],
            Counter(),
        )
        for order in permutations("ABCDE"):
            remaining_ids = part_ids
            for step, name in enumerate(order, 1):
                failing_ids = {
                    doc_id for doc_id in part_ids if name in failures_by_doc[doc_id]
                }
                removed_ids = remaining_ids & failing_ids
                remaining_ids = remaining_ids - failing_ids
                shapley[name] += len(removed_ids)
                counts = {
                    "kept": len(remaining_ids),
                    "removed": len(removed_ids),
                    "redundant": len(failing_ids - removed_ids),
                    "unique_fails": sum(
                        failures_by_doc[doc_id] == {name} for doc_id in part_ids
                    ),
                    "good_lost": len(removed_ids & good_ids),
                    "toxic_lost": len(removed_ids & toxic_ids),
                }
                rows.append(
                    (
                        name,
                        {
                            "part": part,
                            "filter_order": "".join(order),
                            "step": step,
                            **counts,
                        },
                    )
                )
        yield from ({**row, "shapley": shapley[name]} for name, row in rows)


def write_synthetic_tables(folder):
    rng = random.Random(0)
    boundary_texts = [
        " ".join(f"w{n % 100}" for n in range(200)),
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        "a\xa0b " * 150,
    ]
    bodies = [
        None,
        "",
        *boundary_texts,
        *(generate_text(seed, rng.choice([30, 260])) for seed in range(12)),
    ]
    suffixes = ["", "", " #", " SHOUT" * 30, " again" * 400]
    rows = [
        (
            rng.getrandbits(63) - 2**62,
            (body := rng.choice(bodies)) and body + rng.choice(suffixes),
            lang,
        )
        for lang in rng.choices(["xx", "yy", "", None], [6, 2, 1, 1], k=250)
    ]
    labels = [
        {
            "doc_id": row[0],
            "quality": rng.choice([0, 1, None]),
            "toxic": rng.choice([0, 1]),
        }
        for row in rows[::2]
    ]
    pq.write_table(
        document_table([*rows, (1, generate_text(99, 300), "clean")]),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist([*labels, {"doc_id": 2, "quality": 1}]),
        folder / "labels.parquet",
    )
    return str(folder)


@settings(max_examples=200, deadline=None, database=None)
@given(sets=st.lists(ID_SETS, max_size=4), other=ID_SETS)
def test_posting_list_merges_match_set_operations(sets, other):
    merged = postings.union(np.array(sorted(ids), np.int64) for ids in sets)
    ids = np.array(sorted(other), np.int64)
    assert merged.tolist() == sorted(set().union(*sets))
    assert ids[postings.absent(ids, merged)].tolist() == sorted(other.difference(*sets))


@pytest.mark.parametrize(
    ("n_postings", "n_ids"), [(50_000, 7), (7, 50_000), (40_000, 40_000)]
)
def test_galloping_search_matches_binary_search(n_postings, n_ids):
    rng = np.random.default_rng(0)
    posting_list, ids = (
        np.unique(rng.integers(0, 10**5, n)) for n in (n_postings, n_ids)
    )
    assert np.array_equal(
        postings.galloping_search(posting_list, ids), np.searchsorted(posting_list, ids)
    )


@pytest.mark.parametrize("data", ["sample", "made_up"])
def test_audit_matches_brute_force_and_sql(request, harsh_spark, tmp_path, data):
    folder = (
        request.getfixturevalue("sample_dir")
        if data == "sample"
        else write_synthetic_tables(tmp_path)
    )
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    }
    expected = list(
        audit_all_filter_orders(*(table.to_pylist() for table in tables.values()))
    )
    assert_same_rows(
        collect_rows(queries.filter_interaction_audit(harsh_spark, folder)), expected
    )
    assert_same_rows(run_sql(filter_audit.ORDER_AUDIT_SQL, **tables), expected)


def test_splits_large_partition_into_ranges_without_changing_counts(harsh_spark):
    flags_df = harsh_spark.range(900).selectExpr(
        "id * id * id AS doc_id",
        "IF(id % 9 = 0, 'rare', 'hot') AS part",
        "id % 2 = 0 AS even",
        "id % 3 = 0 AS third",
    )
    postings_df = filter_audit.build_posting_lists(
        flags_df, ["even", "third"], range_ids=50
    ).filter("part = 'hot'")
    ranges = sorted(
        postings_df.selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert (
        max(row.n_docs for row in ranges) == 50
        and len({row.task for row in ranges}) == 3
    )
    assert all(
        previous.last_id < current.first_id for previous, current in pairwise(ranges)
    )
    assert [doc_id for row in ranges for doc_id in row.failing[0]] == [
        n**3 for n in range(0, 900, 2) if n % 9
    ]
    assert_same_rows(
        *(
            collect_rows(
                filter_audit.audit_filter_orders(
                    flags_df, ["even", "third"], range_ids=n
                )
            )
            for n in (7, 999)
        )
    )


def test_edge_case_rows_are_counted_once_per_id(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).selectExpr(
        "*", "1 AS part", "2 AS A", "3 AS digest"
    )
    labels = spark.createDataFrame(
        [(7, 1, 0), (7, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int"
    )
    audit_df = filter_audit.audit_filter_orders(
        filter_audit.apply_filters(docs), marks=filter_audit.build_label_flags(labels)
    )
    actual = [
        {**row, "filter_order": "".join(row["filter_order"])}
        for row in collect_rows(audit_df.drop("filter"))
    ]
    assert_same_rows(
        actual,
        audit_all_filter_orders(
            collect_rows(docs.filter("doc_id IS NOT NULL")), collect_rows(labels)
        ),
    )
    assert (
        filter_audit.audit_filter_orders(
            filter_audit.apply_filters(docs.limit(0))
        ).collect()
        == []
    )


def test_overlaps_of_many_filters_match_set_operations(harsh_spark):
    names = [f"by {n}" for n in range(2, 2 + filter_audit.MAX_LISTS)]
    flag_exprs = [f"nullif(id % {name[3:]} = 0, false) AS `{name}`" for name in names]
    flags_df = harsh_spark.range(1, 700).selectExpr(
        "id AS doc_id", "IF(id = 1, NULL, 'hot') AS part", *flag_exprs
    )
    actual = filter_audit.audit_overlaps(
        flags_df.union(flags_df), names, range_ids=150
    ).collect()
    assert sorted((row.part, row.filter) for row in actual) == sorted(
        (part, n) for part in ("", "hot") for n in names
    )
    for part, ids in {"": [1], "hot": range(2, 700)}.items():
        ids_by_filter = {
            name: {doc_id for doc_id in ids if doc_id % int(name[3:]) == 0}
            for name in names
        }
        n_failed = Counter(
            doc_id for doc_ids in ids_by_filter.values() for doc_id in doc_ids
        )
        for row in (row for row in actual if row.part == part):
            failing_ids = ids_by_filter[row.filter]
            assert (row.fails, row.unique_fails) == (
                len(failing_ids),
                sum(n_failed[doc_id] == 1 for doc_id in failing_ids),
            )
            assert row.shared == {
                name: len(failing_ids & ids_by_filter[name]) for name in names
            }
            assert row.mean_removed == pytest.approx(
                sum(1 / n_failed[doc_id] for doc_id in failing_ids)
            )


def test_mean_removed_matches_average_over_all_filter_orders(spark):
    docs = documents(spark, edge_case_rows())
    flags_df = with_conflicting_columns(filter_audit.apply_filters(docs)).selectExpr(
        "*", "1 AS sizes", "2 AS filter"
    )
    steps = audit_all_filter_orders(collect_rows(docs.filter("doc_id IS NOT NULL")), [])
    expected = {
        (row["part"], row["filter_order"][row["step"] - 1]): row["shapley"] / 120
        for row in steps
    }
    actual = filter_audit.audit_overlaps(flags_df).collect()
    assert {
        (row.part, row.filter): row.mean_removed for row in actual
    } == pytest.approx(expected)
    assert filter_audit.audit_overlaps(flags_df.limit(0)).collect() == []
