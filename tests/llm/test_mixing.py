"""Test that raking meets every target margin and that sampling follows the calibrated probabilities."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm import mixing, queries
from ledgerflow.llm.mixing import Margin, calibrate, draw
from ledgerflow.llm.pieces import Tokenizer
from tests.llm.support import (
    documents,
    model_path,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus: one source has over half the rows, and language and topic correlate with source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN 'mid' END AS source",
        "IF(pmod(hash(id), 10) < id % 10, 'xx', 'yy') AS lang",
        "IF(pmod(hash(id, 1), 20) < 5 + id % 10, 'law', 'news') AS topic",
        "pmod(hash(id, 2), 200) AS n_tokens",
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark, model_path())


def shares(rows: list[dict], column: str, weight_column: str = "probability") -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row["n_tokens"] * row[weight_column]
    return {value: total / totals.total() for value, total in totals.items()}


def test_satisfies_three_margins_simultaneously(corpus):
    margins = [
        Margin("source", power=0),
        Margin("lang", {"xx": 0.6}),
        Margin("topic", {"law": 0.3, "absent": 0.0}),
    ]
    mixture = calibrate(corpus, margins, 0.15)
    rows = collect_rows(draw(corpus, mixture))
    target_shares = [
        dict.fromkeys(["hot", "mid", None], 1 / 3),
        {"xx": 0.6, "yy": 0.4},
        {"law": 0.3, "news": 0.7},
    ]
    for margin, target in zip(margins, target_shares):
        assert shares(rows, margin.column) == pytest.approx(target, abs=2e-4)
        assert shares(rows, margin.column, "kept") == pytest.approx(target, abs=0.025)
    assert sum(row["n_tokens"] * row["probability"] for row in rows) == pytest.approx(
        mixture.budget, rel=1e-3
    )
    assert (
        mixture.budget == pytest.approx(0.15 * sum(row["n_tokens"] for row in rows))
        and mixture.gap <= 1e-4
    )


def test_undersized_stratum_is_fully_sampled(corpus):
    rows = collect_rows(
        draw(corpus, calibrate(corpus, [Margin("source", power=0)], 0.6))
    )
    assert all(row["kept"] for row in rows if row["source"] is None)
    assert shares(rows, "source") == pytest.approx(
        {None: 1 / 6, "hot": 5 / 12, "mid": 5 / 12}, abs=0.01
    )


def test_zero_share_reduces_token_budget(corpus):
    rows = collect_rows(
        draw(corpus, calibrate(corpus, [Margin("source", {"mid": 1.0})], 0.9))
    )
    assert {(row["source"], row["kept"]) for row in rows} == {
        ("hot", False),
        ("mid", True),
        (None, False),
    }


def test_conflicting_margins_are_logged_and_first_takes_precedence(corpus, caplog):
    docs = corpus.withColumn("lang", corpus["source"])
    mixture = calibrate(
        docs, [Margin("source", {"hot": 0.5}), Margin("lang", {"hot": 0.9})], 0.2
    )
    assert mixture.gap > 0.5 and "can't all be met" in caplog.text
    assert shares(collect_rows(draw(docs, mixture)), "source")["hot"] == pytest.approx(
        0.5
    )


def test_join_based_raking_matches_local_raking(corpus):
    margins = [Margin("source", power=0.5), Margin("lang", {"xx": 0.5})]
    local, distributed = (
        calibrate(corpus, margins, 0.3, tolerance=0.02, local_cells=limit)
        for limit in (100, 0)
    )
    expected = {
        tuple(cell): probability for cell, _, probability in local.cells.collect()
    }
    assert {
        tuple(cell): probability for cell, _, probability in distributed.cells.collect()
    } == pytest.approx(expected)


def test_probabilities_match_reference_raking(corpus):
    target_shares = {
        "source": {"hot": 0.5, "mid": 0.3, None: 0.2},
        "lang": {"xx": 0.6, "yy": 0.4},
    }
    token_counts = {
        (source, lang): n
        for source, lang, n in corpus.groupBy(*target_shares).sum("n_tokens").collect()
    }
    expected, budget = dict(token_counts), 0.1 * sum(token_counts.values())
    for _ in range(200):
        for axis, targets in enumerate(target_shares.values()):
            marginal_totals = {
                value: sum(n for cell, n in expected.items() if cell[axis] == value)
                for value in targets
            }
            expected = {
                cell: n * budget * targets[cell[axis]] / marginal_totals[cell[axis]]
                for cell, n in expected.items()
            }
    margins = [Margin("source", {"hot": 0.5, "mid": 0.3}), Margin("lang", {"xx": 0.6})]
    actual = {
        tuple(cell): n * rate
        for cell, n, rate in calibrate(corpus, margins, 0.1, 1e-9).cells.collect()
    }
    assert actual == pytest.approx(expected)
    with pytest.raises(ArithmeticError, match="after 2 sweeps"):
        calibrate(corpus, margins, 0.1, max_sweeps=2)


def test_reports_infeasible_target_share(corpus, caplog):
    mixture = calibrate(corpus, [Margin("source", {"mid": 0.9})], 0.6)
    actual = mixture.shares().filter("column = 'source' AND value = 'mid'").first()
    assert (actual.requested, actual.expected) == pytest.approx((0.9, 0.5), abs=0.01)
    assert "too few tokens" in caplog.text


def test_adds_token_counts_and_topics(spark, tokenizer):
    topic_texts = [
        "the court heard the appeal and the judge gave a verdict",
        "stir the flour and butter and bake the pie",
    ]
    texts = [None, "", *[f"{topic_texts[n % 2]} {n}" for n in range(40)]]
    actual = (
        mixing.add_token_counts_and_topics(
            documents(spark, enumerate(texts)), tokenizer
        )
        .orderBy("doc_id")
        .collect()
    )
    reference_tokenizer = SentencePieceProcessor(model_file=model_path())
    assert [row.n_tokens for row in actual] == [
        len(reference_tokenizer.encode(text or "")) for text in texts
    ]
    assert [row.topic is None for row in actual] == [not text for text in texts]
    assert not {row.topic for row in actual[2::2]} & {row.topic for row in actual[3::2]}


def test_preserves_columns_of_edge_case_rows(harsh_spark, tokenizer):
    docs = with_conflicting_columns(documents(harsh_spark, edge_case_rows()))
    docs = docs.withColumnsRenamed({"node": "topic", "bucket": "sketch"})
    non_empty_rows = [row for row in collect_rows(docs) if row["text"]]
    margins = [Margin("source"), Margin("lang"), Margin("topic")]
    assert_same_rows(
        collect_rows(mixing.sample_mixture(docs, tokenizer, margins, 1.0)),
        non_empty_rows,
    )


def test_handles_empty_input_and_rejects_invalid_targets(spark, tokenizer):
    assert (
        mixing.sample_mixture(
            documents(spark, []), tokenizer, queries.MIX_MARGINS, 0.5
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="more than 1"):
        Margin("lang", {"xx": 0.7, "yy": 0.7})


def test_source_mixture_meets_targets_on_sample_data(spark, sample_dir):
    reference_tokenizer = SentencePieceProcessor(model_file=model_path())
    rows = collect_rows(queries.source_mixture(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert shares(rows, "lang")["en"] == pytest.approx(0.5, abs=1e-3)
    token_counts = {
        row["doc_id"]: len(reference_tokenizer.encode(row["text"] or ""))
        for row in read_table_rows(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == token_counts
    corpus_shares = shares([{**row, "probability": 1} for row in rows], "topic")
    smoothed_weights = {topic: share**0.9 for topic, share in corpus_shares.items()}
    target_shares = {
        topic: weight / sum(smoothed_weights.values())
        for topic, weight in smoothed_weights.items()
    }
    assert (
        shares(rows, "topic") == pytest.approx(target_shares, abs=1e-3)
        and max(target_shares.values()) < 0.5
    )
