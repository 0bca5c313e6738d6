"""Test quality metrics against SQL, and adaptive thresholds per language and source."""

import math
import random
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerflow.llm import quality, queries
from tests.llm.support import (
    document_table,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows

BASE_COLUMNS = ["doc_id", *quality.BASE_METRICS, "base_failed"]
SIZE_RULE = quality.QualityRule("size", "size", "one", below=True, above=True, unit=0)


def generate_text_with_symbols(seed: int, n_symbols: int) -> str:
    return " ".join(
        word + "#" * (n_symbols if index % 2 else 0)
        for index, word in enumerate(generate_text(seed, 60).split())
    )


def test_metrics_match_sql(spark):
    rng = random.Random(0)
    rows = [(doc_id, row[1]) for doc_id, row in enumerate(edge_case_rows())]
    fragments = ["a "] * 9 + ["b\n", "a\n", "<&> ", " \n"]
    rows += [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    rows += [
        (300, "x " * 8),
        (301, "x " * 9),
        (302, "1 2 3 4 5 6 7 8 - 1 2 3 4 5 6 7 8 9"),
        (303, "a\r\na\na\r\n"),
    ]
    metrics_df = quality.compute_text_metrics(
        with_conflicting_columns(documents(spark, rows)), "doc_id"
    ).select(BASE_COLUMNS)
    assert_same_rows(
        collect_rows(metrics_df),
        run_sql(quality.BASE_METRICS_SQL, documents=document_table(rows)),
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rule = SIZE_RULE
    metrics_df = spark.range(2000).selectExpr(
        "id % 7 AS part", "pow(1.003, id) AS size", "1 AS one", "false AS base_failed"
    )
    merged_df = quality.merge_sketches(quality.sketch(metrics_df, ["part"], [rule]), [])
    assert_same_rows(
        collect_rows(merged_df), collect_rows(quality.sketch(metrics_df, [], [rule]))
    )
    bounds = quality.thresholds(
        merged_df, [], [rule], reach=0, tail_factor=math.inf
    ).first()["fences"]["size"]
    exact_quantiles = np.quantile(
        1.003 ** np.arange(2000),
        [quality.TAIL_QUANTILE, 1 - quality.TAIL_QUANTILE],
        method="inverted_cdf",
    )
    assert list(bounds) == pytest.approx(exact_quantiles, rel=quality.RELATIVE_ERROR)


def test_sources_with_equal_quartiles_but_different_tails_get_different_thresholds(
    spark,
):
    size_expr = "10 + id % 100 / 10 + IF(id >= 1000 AND id % 100 >= 76, 30, 0) AS size"
    metrics_df = spark.range(2000).selectExpr(
        "id >= 1000 AS is_wide", size_expr, "1 AS one", "false AS base_failed"
    )
    thresholds_df = quality.thresholds(
        quality.sketch(metrics_df, ["is_wide"], [SIZE_RULE]), ["is_wide"], [SIZE_RULE]
    )
    narrow, wide = (
        row.fences.size for row in thresholds_df.orderBy("is_wide").collect()
    )
    assert narrow.low == wide.low and 20 < narrow.high < 48 < wide.high


def test_value_equal_to_threshold_passes(spark):
    sizes_df = spark.range(1, 6).selectExpr(
        "id AS size", "1 AS one", "named_struct('low', 2, 'high', 4) AS fence"
    )
    assert [
        row.size for row in sizes_df.filter(SIZE_RULE.fails(sizes_df.fence)).collect()
    ] == [1, 5]


def test_thresholds_are_per_source_and_small_sources_use_parent_group(harsh_spark):
    rows = [(n, generate_text_with_symbols(n, 0), "xx", None) for n in range(200)]
    rows += [
        (1000 + n, generate_text_with_symbols(n, 1), "xx", "code") for n in range(60)
    ]
    outlier_candidates = [
        (2000, "xx", None),
        (2001, "xx", "code"),
        (2002, "xx", "tiny"),
        (2003, None, "tiny"),
    ]
    rows += [
        (doc_id, generate_text_with_symbols(doc_id, 1), lang, source)
        for doc_id, lang, source in outlier_candidates
    ]
    results = collect_rows(quality.evaluate_quality(documents(harsh_spark, rows)))
    assert len(results) == len(rows)
    assert {
        row["doc_id"]: row["failed_rules"] for row in results if not row["kept"]
    } == dict.fromkeys([2000, 2002, 2003], ["symbols"])


def test_filters_edge_case_rows_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert {row["doc_id"] for row in collect_rows(filtered_df)} == {
        6,
        7,
        8,
        None,
        -(2**62),
    }


def test_handles_empty_input(spark):
    assert quality.evaluate_quality(documents(spark, [])).count() == 0


def test_quality_rules_match_sql_and_labels_on_sample_data(spark, sample_dir):
    result_df = queries.quality_rules(spark, sample_dir)
    expected = run_sql(
        quality.BASE_METRICS_SQL,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_same_rows(collect_rows(result_df.select(BASE_COLUMNS)), expected)
    is_kept = dict(
        result_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row for row in read_table_rows(sample_dir, "labels") if row["doc_id"] in is_kept
    ]
    assert np.mean([is_kept[row["doc_id"]] for row in labels if row["quality"]]) > 0.99
    assert (
        np.mean([is_kept[row["doc_id"]] for row in labels if not row["quality"]]) < 0.1
    )


def test_filter_decisions_match_python_reference(spark, sample_dir):
    group_by_doc = {
        row["doc_id"]: (row["lang"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    }
    results = collect_rows(queries.quality_rules(spark, sample_dir))

    @cache
    def compute_smoothed_distribution(rule, group):
        group_rows = [
            row
            for row in results
            if group_by_doc[row["doc_id"]][: len(group)] == group
            and not row["base_failed"]
        ]
        ratios = [
            (row[rule.count] + rule.unit / 2) / row[rule.per] for row in group_rows
        ]
        binned = [
            0.99 * (101 / 99) ** math.ceil(math.log(ratio, 101 / 99)) * (ratio >= 1e-4)
            for ratio in ratios
        ]
        parent_values = compute_smoothed_distribution(rule, group[:-1]) if group else []
        n_prior = min(len(parent_values), 50)
        return sorted(
            binned
            + [
                parent_values[math.ceil((n + 0.5) * len(parent_values) / n_prior) - 1]
                for n in range(n_prior)
            ]
        )

    def fails_rule(row, rule):
        quantiles = np.quantile(
            compute_smoothed_distribution(rule, group_by_doc[row["doc_id"]]),
            [0.2, 0.5, 0.8],
            method="inverted_cdf",
        )
        lower, median, upper = (
            quantiles.clip(quantiles[1] / 4, quantiles[1] * 4) * row[rule.per]
        )
        count = row[rule.count]
        noise_margin = 2 * math.sqrt(row[rule.count] * rule.unit)
        return (
            rule.below and count + noise_margin < 5 * lower - 4 * median
        ) or count - noise_margin > 5 * upper - 4 * median

    for row in results:
        assert row["kept"] == (
            not row["base_failed"]
            and not any(fails_rule(row, rule) for rule in quality.RULES)
        )
