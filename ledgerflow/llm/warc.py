"""Write WARC files with payload deduplication, and read them in parallel without an index.

A task that starts mid-file can't distinguish a real record from one embedded in a payload, so tasks only
emit candidate offsets, each with the offset of its successor. The real records are those reachable from
byte 0. Pointer jumping finds them in O(log n) iterations, where n is the number of blocks in a file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm import warc_format
from ledgerflow.llm.blocks import (
    create_output_dir,
    open_file,
    split_into_blocks,
    spread,
    task_file,
)
from ledgerflow.llm.texts import iter_rows, coalesce_text
from ledgerflow.operators.joins import LookupTable, lookup_join, row_size_sql
from ledgerflow.storage import materialize, materialize_with_metrics

BLOCK_BYTES = 4 << 20
MIN_REVISIT_BYTES = 1000
# Standard WARC profile for revisit records whose payload is unchanged.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
RECORD_SCHEMA = pa.schema(
    [
        ("uri", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to_record", pa.string()),
        ("url", pa.string()),
        ("page_id", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
    ]
)

PAGE_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM marked
"""


def write_warc(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder; return `uri` and `n_bytes` per file.

    Payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id` is written as the response
    and the others as revisit records. Null html becomes an empty payload, a null url becomes `about:blank`, and
    whitespace and control characters in urls are percent-encoded. Duplicate rows are all written, and rows with
    a null id are always responses. Every record has a unique id. If a response row is duplicated, its revisits
    refer to one of the resulting records.
    """
    folder = create_output_dir(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        "page_id", "url", coalesce_text("html").cast("binary").alias("payload")
    )
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    rows = rows.withColumn(
        "sha256", F.when(can_deduplicate, F.unhex(F.sha2("payload", 256)))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = iter_rows(batches)
        if (first := next(pages, None)) is None:
            return
        with task_file(folder, ".warc.gz" if compress else ".warc") as (uri, stream):
            n_bytes = sum(
                stream.write(_serialize_page(page, folder, date, compress))
                for page in chain([first], pages)
            )
        yield pa.record_batch({"uri": [uri], "n_bytes": [n_bytes]})

    return materialize(
        _with_response_ids(rows)
        .drop("sha256")
        .mapInArrow(write_partition, "uri string, n_bytes long")
    )


def read_warc(
    files: DataFrame, block_bytes: int = BLOCK_BYTES, allow_damage: bool = False
) -> DataFrame:
    """Read plain or per-record gzipped WARC files, listed by `uri` and `n_bytes`, into `RECORD_SCHEMA` rows.

    `payload` is the raw HTTP body, or the whole content block for non-HTTP records. If a file's record chain
    breaks before the end of the file, raise ValueError, or with `allow_damage` return the records up to the break.
    """
    files, metrics = materialize_with_metrics(
        files.select("uri", "n_bytes").distinct(),
        total=F.sum("n_bytes"),
        most=F.max("n_bytes"),
    )
    blocks = spread(split_into_blocks(files, block_bytes), metrics["total"] or 0)
    candidates = materialize(
        blocks.mapInArrow(
            _find_candidates, "uri string, offset long, successor long, exit long"
        )
    )
    entries = _reachable_entries(candidates, -(-(metrics["most"] or 0) // block_bytes))
    if not allow_damage:
        end_offsets = files.join(
            entries.groupBy("uri").agg(F.max("exit").alias("end")), "uri", "left"
        ).fillna(0)
        if corrupt_file := end_offsets.where("end < n_bytes").first():
            raise ValueError(
                f"no WARC record at byte {corrupt_file['end']} of {corrupt_file['uri']}"
            )
    return spread(entries, metrics["total"] or 0).mapInArrow(
        _read_records, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the referenced record, and add that record's `page_id` as `refers_to`.

    These are null if the referenced record is missing. `records` is scanned three times, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns, "refers_to")
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = lookup_join(
        records.where(~is_revisit), referenced_ids, ["record_id"], "left_semi"
    ).dropDuplicates(["record_id"])
    originals = originals.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(
        lookup_join(revisits, originals, ["refers_to_record"], "left")
    )


def _with_response_ids(rows: DataFrame) -> DataFrame:
    """Add `response_id` for each revisited payload, and set `is_revisited` on exactly one of its rows."""
    page_counts = rows.groupBy("sha256", "page_id").count()
    response = F.max(
        F.struct(
            F.col("page_id").alias("response_id"), F.col("count").alias("n_responses")
        )
    )
    payloads = page_counts.groupBy("sha256").agg(
        response.alias("last"), F.count("sha256").alias("n_pages")
    )
    revisited = payloads.where("n_pages > 1").select("sha256", "last.*")
    revisited, metrics = materialize_with_metrics(
        revisited,
        n_bytes=F.expr(f"sum({row_size_sql(revisited)})"),
        most=F.max("n_responses"),
    )
    joined = LookupTable(revisited, ["sha256"], metrics["n_bytes"] or 0).join(
        rows, "left"
    )
    joined = joined.withColumn(
        "is_revisited", F.expr("(page_id = response_id) IS TRUE")
    )
    if (metrics["most"] or 0) > 1:
        # Duplicate rows can only be distinguished by generated ids, which must be materialized to stay stable.
        is_duplicate = F.expr("is_revisited AND n_responses > 1")
        duplicates = materialize(
            joined.where(is_duplicate).withColumn(
                "copy", F.monotonically_increasing_id()
            )
        )
        duplicates = lookup_join(
            duplicates,
            duplicates.groupBy("sha256").agg(F.min("copy").alias("first")),
            ["sha256"],
        )
        duplicates = duplicates.withColumn(
            "is_revisited", F.col("copy") == F.col("first")
        )
        joined = joined.where(~is_duplicate).unionByName(
            duplicates.drop("copy", "first")
        )
    return joined.drop("n_responses")


def _serialize_page(page: dict, archive_uri: str, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["response_id"] not in (None, page["page_id"])
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    # Revisited records need deterministic ids so independent tasks agree on them. Other ids are never referenced.
    response_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{archive_uri}#{page['response_id']}:{digest}"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(response_uuid if page['is_revisited'] else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{response_uuid.urn}>" if is_revisit else None,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_format.serialize_record(
        fields, headers.encode() + (b"" if is_revisit else payload), compress
    )


@contextmanager
def _open_archive(
    uri: str, start: int, stop: int
) -> Iterator[tuple[warc_format.ReadFn, bool]]:
    """Yield a read function with bytes [`start`, `stop`) buffered in memory, and whether the file is gzipped."""
    with open_file(uri) as file:
        size = file.size()
        buffer = file.read_at(min(stop, size) - start, start)

        def read(offset: int, n_bytes: int) -> bytes:
            n_bytes = min(n_bytes, size - offset)
            if start <= offset and offset + n_bytes <= start + len(buffer):
                return buffer[offset - start : offset - start + n_bytes]
            return file.read_at(n_bytes, offset) if n_bytes > 0 else b""

        yield read, read(0, len(warc_format.GZIP_MAGIC)) == warc_format.GZIP_MAGIC


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate record's `offset`, its `successor`, and the `exit` where its chain leaves the block."""
    for block in iter_rows(batches):
        start, stop = block["start"], block["stop"]
        with _open_archive(
            block["uri"], start, stop + len(warc_format.PLAIN_MAGIC)
        ) as (read, compressed):
            magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
            matches = re.finditer(
                re.escape(magic), read(start, stop - start + len(magic) - 1)
            )
            links = [
                (
                    pos := start + match.start(),
                    warc_format.successor(read, pos, compressed),
                )
                for match in matches
            ]
        offsets, successors = (
            np.array([link for link in links if link[1]], np.int64)
            .reshape(-1, 2)
            .T.copy()
        )

        # The first pointer jumping iterations are local to the block and need no shuffle.
        next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        last_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            last_idx = last_idx[last_idx]
        uris = pa.repeat(block["uri"], len(offsets))
        yield pa.record_batch(
            {
                "uri": uris,
                "offset": offsets,
                "successor": successors,
                "exit": successors[last_idx],
            }
        )


def _reachable_entries(candidates: DataFrame, max_blocks: int) -> DataFrame:
    """Return the entry `offset` and the `exit` of each block reachable from byte 0."""
    exits = candidates.select("uri", F.col("exit").alias("offset")).distinct()
    is_first = F.col("offset") == 0
    nodes = candidates.where(is_first).unionByName(
        lookup_join(candidates, exits, ["uri", "offset"], "left_semi")
    )
    nodes = materialize(
        nodes.select(
            "uri",
            "offset",
            "exit",
            F.col("exit").alias("jump"),
            is_first.alias("reached"),
        )
    )
    # After k iterations, `jump` points 2^k entries ahead and the first 2^k entries of each file are `reached`.
    for _ in range(max(0, max_blocks - 1).bit_length()):
        jump_targets = nodes.where("reached").selectExpr(
            "uri", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr("uri", "offset AS jump", "jump AS onward")
        joined = nodes.join(jump_targets, ["uri", "offset"], "left").join(
            next_jumps, ["uri", "jump"], "left"
        )
        nodes = materialize(
            joined.selectExpr(
                "uri",
                "offset",
                "exit",
                "onward AS jump",
                "reached OR landed IS NOT NULL AS reached",
            )
        )
    return nodes.where("reached").select("uri", "offset", "exit")


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        offset = entry["offset"]
        rows = []
        buffered_bytes = 0
        with _open_archive(entry["uri"], offset, entry["exit"]) as (read, compressed):
            while offset < entry["exit"]:
                fields, block, next_offset = warc_format.read_record(
                    read, offset, compressed
                )
                rows.append(
                    {"uri": entry["uri"], "offset": offset, **_describe(fields, block)}
                )
                offset, buffered_bytes = next_offset, buffered_bytes + len(block)
                if buffered_bytes > BLOCK_BYTES or offset >= entry["exit"]:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0


def _describe(fields: dict[str, str], block: bytes) -> dict:
    headers, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        headers, _, payload = block.partition(b"\r\n\r\n")
    page_id = fields.get("warc-page-id", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]+", page_id) else None,
        "fields": fields,
        "http_headers": None if headers is None else headers.decode("latin-1"),
        "payload": payload,
    }
