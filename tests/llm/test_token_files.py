"""Tests that the separator scan finds the same documents regardless of block boundaries."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.blocks import list_files
from ledgerflow.llm.pieces import Tokenizer
from ledgerflow.llm.token_files import count_tokens, write_token_files
from tests.llm.support import (
    documents,
    model_path,
    edge_case_rows,
    with_conflicting_columns,
)

SEPARATOR = 2


def reference_split(token_ids: list[int]) -> list[tuple]:
    spans, start = [], 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize("block_tokens, dtype", [(1, "<u2"), (7, ">u4"), (1000, "<u2")])
def test_documents_are_reassembled_across_blocks(
    harsh_spark, tmp_path, block_tokens, dtype
):
    files = {
        "random": np.random.default_rng(0)
        .choice([SEPARATOR, 512, 0, 513], 300)
        .tolist(),
        "one long": [9] * 100 + [SEPARATOR],
        "only separators": [SEPARATOR] * 15,
        "open": [5, SEPARATOR, *[7] * 30],
        "none": [4] * 14,
        "empty": [],
    }
    for name, token_ids in files.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)
    files_df = list_files(harsh_spark, str(tmp_path))
    actual = count_tokens(
        files_df.union(files_df), SEPARATOR, dtype, block_tokens
    ).collect()
    expected = [
        (name, *document)
        for name, token_ids in files.items()
        for document in reference_split(token_ids)
    ]
    assert sorted((uri.rpartition("/")[2], *rest) for uri, *rest in actual) == sorted(
        expected
    )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(5))
    with pytest.raises(ValueError, match="cut.bin"):
        count_tokens(list_files(spark, str(tmp_path)), SEPARATOR)


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (9, "a </s> b")], []], ids=["odd", "empty"]
)
def test_written_token_counts_match_sentencepiece(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    processor = SentencePieceProcessor(model_file=model_path())
    written_df = write_token_files(
        docs, str(tmp_path), Tokenizer.load(spark, model_path()), SEPARATOR
    )
    counts_df = count_tokens(
        list_files(spark, str(tmp_path)), SEPARATOR, block_tokens=4096
    )
    actual = (
        counts_df.join(written_df, ["uri", "ordinal"], "full")
        .select("doc_id", "n_tokens")
        .collect()
    )
    expected = [(row[0], len(processor.encode(row[1] or ""))) for row in rows]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
