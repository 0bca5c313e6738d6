"""Write flat token files, where only a separator id marks the end of a document, and count their tokens.

These files have no index, so they are split into blocks at arbitrary positions and each block is scanned
for separators independently. A prefix scan over the blocks then gives each block the number of preceding
documents and the start offset of its first document, which may begin any number of blocks earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import (
    create_output_dir,
    open_file,
    split_into_blocks,
    spread,
    task_file,
)
from ledgerflow.llm.pieces import CHUNK_BYTES, Tokenizer
from ledgerflow.llm.texts import (
    broadcast_with_code,
    chunk_bounds,
    iter_rows,
    value_sizes,
    coalesce_text,
)
from ledgerflow.operators.ordered import integer_block, previous_max, running_sum
from ledgerflow.storage import materialize, materialize_with_metrics

BLOCK_TOKENS = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    separator: int,
    dtype: str = "<u2",
) -> DataFrame:
    """Write each row's token ids, followed by `separator`, to files in a new folder.

    A null text produces only the separator. Returns each row's location: `doc_id`, the file's `uri`,
    and the document's zero-based `ordinal` within that file.
    """
    if max(separator, len(tokenizer.model.pieces) - 1) > np.iinfo(dtype).max:
        raise ValueError(f"the ids don't fit into {dtype}")
    folder, tokenizer_bc = create_output_dir(
        docs.sparkSession, folder
    ), broadcast_with_code(docs.sparkSession, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:stop]
            for batch in batches
            for start, stop in chunk_bounds(value_sizes(batch["text"]), CHUNK_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        with task_file(folder, ".bin") as (uri, stream):
            n_written = 0
            for chunk in chain([first_chunk], chunks):
                encoded = tokenizer_bc.value.encode(chunk["text"])
                ids = encoded.values.to_numpy().astype(dtype)
                stream.write(
                    np.insert(ids, encoded.offsets.to_numpy()[1:], separator).tobytes()
                )
                locations = {
                    "uri": pa.repeat(uri, len(chunk)),
                    "ordinal": n_written + np.arange(len(chunk)),
                }
                yield pa.record_batch({"doc_id": chunk["doc_id"], **locations})
                n_written += len(chunk)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(coalesce_text()).alias("text")
    )
    # Sort so that every task attempt writes identical bytes.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    return materialize(
        sorted_df.mapInArrow(write_partition, "doc_id long, uri string, ordinal long")
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count tokens per document in the files listed by `uri` and `n_bytes`, reading ids as the NumPy type `dtype`.

    Returns one row per document: `uri`, its zero-based `ordinal` and token offset `start` within the file,
    `n_tokens` excluding the separator, and `terminated`, which is false for tokens after a file's last
    separator. Two consecutive separators delimit an empty document, and an empty file has no documents.
    A file listed twice is read once. Raises ValueError if a file is truncated in the middle of an id.
    """
    token_bytes = np.dtype(dtype).itemsize
    files, metrics = materialize_with_metrics(
        files.select("uri", "n_bytes").distinct(),
        n_bytes=F.sum("n_bytes"),
        cut_off=F.min(F.when(F.col("n_bytes") % token_bytes != 0, F.col("uri"))),
    )
    if metrics["cut_off"]:
        raise ValueError(
            f"{metrics['cut_off']} ends in the middle of an id of {token_bytes} bytes"
        )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            with open_file(block["uri"]) as file:
                ids = np.frombuffer(
                    file.read_at(block["stop"] - block["start"], block["start"]), dtype
                )
            ends = np.flatnonzero(ids == separator) + block["start"] // token_bytes
            is_unterminated = bool(
                block["stop"] == block["n_bytes"] and ids[-1] != separator
            )
            ends = (
                np.append(ends, block["n_bytes"] // token_bytes)
                if is_unterminated
                else ends
            )
            row = {
                "uri": block["uri"],
                "block": block["block"],
                "ends": ends,
                "is_open": is_unterminated,
            }
            yield pa.record_batch({name: [value] for name, value in row.items()})

    blocks_df = spread(
        split_into_blocks(files, block_tokens * token_bytes), metrics["n_bytes"] or 0
    )
    scanned_df = blocks_df.mapInArrow(
        find_document_ends, "uri string, block long, ends array<long>, is_open boolean"
    )
    with_stats_df = scanned_df.withColumns(
        {"n_ends": F.size("ends"), "last_end": F.array_max("ends")}
    )
    scanned_df = materialize(with_stats_df.filter("n_ends > 0"))

    summaries_df = scanned_df.select("uri", "block", "n_ends", "last_end")
    block_group = integer_block(F.col("block"))
    running_counts_df = running_sum(
        summaries_df, ["uri"], ["block"], {"n_so_far": F.col("n_ends")}, block_group
    )
    previous_end_df = previous_max(
        summaries_df, ["uri"], ["block"], {"end_before": F.col("last_end")}, block_group
    )
    joined_df = scanned_df.join(
        running_counts_df.select("uri", "block", "n_so_far"), ["uri", "block"]
    ).join(previous_end_df.select("uri", "block", "end_before"), ["uri", "block"])
    lagged_ends = F.concat(
        F.array(F.coalesce("end_before", F.lit(-1))),
        F.slice("ends", 1, F.col("n_ends") - 1),
    )
    documents_df = joined_df.select(
        "*", F.posexplode(F.arrays_zip(lagged_ends.alias("before"), "ends"))
    )
    return documents_df.selectExpr(
        "uri",
        "n_so_far - n_ends + pos AS ordinal",
        "col.before + 1 AS start",
        "col.ends - col.before - 1 AS n_tokens",
        "NOT is_open OR pos < n_ends - 1 AS terminated",
    )
