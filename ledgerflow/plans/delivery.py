"""Writes that skip the rows a table rejects, without needing to know its constraints.

A rejected write stores nothing and doesn't identify the bad row. The batch is therefore bisected recursively
until each bad row fails on its own, with its own reason. That takes about 2 log n writes per bad row. Any
other error is treated as an outage: it fails the job and doesn't mark any row as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.keys import number_rows
from ledgerflow.operators.validation import ValidationResult, split_by_reason
from ledgerflow.sinks import CatalogKeyedTable, KeyedSink, Label, Table
from ledgerflow.sinks.destinations import Destination, WriteRejectedError
from ledgerflow.spec import quoted, to_ddl
from ledgerflow.storage import materialize_with_metrics

BATCH_ROWS = 1000
# Matches row-level errors: SQLSTATE codes for invalid data, constraint violations and exceeded length
# limits, and Cassandra's exception for an invalid write.
ROW_ERROR_PATTERN = re.compile(
    r"(\[[A-Z_.]+\] .*?) SQLSTATE: (?:22|23|54006)|InvalidQueryException: (.*)"
)


def write_isolating_failures(
    rows: range, write: Callable[[range], None]
) -> Iterator[tuple[int, str]]:
    """Write `rows` in order, bisecting on rejection, and yield the index and reason of each rejected row."""
    try:
        write(rows)
        return
    except WriteRejectedError as error:
        reason = str(error)
    if len(rows) == 1:
        yield rows[0], reason
    else:
        yield from write_isolating_failures(rows[: len(rows) // 2], write)
        yield from write_isolating_failures(rows[len(rows) // 2 :], write)


def deliver(
    rows: DataFrame,
    destination: Destination,
    rejects: Table,
    connections: int | None = None,
    batch_size: int = BATCH_ROWS,
) -> None:
    """Write `rows` to an external table directly from the executors, and store rejected rows in `rejects`.

    Each task bisects its own batches, so the job is one pass without a shuffle however many rows are rejected.
    Rows are written by key, and new rejects replace earlier ones for the delivered keys, so job reruns and
    task retries are idempotent. For duplicate keys, the last write wins.
    """
    spec = destination.spec
    rows = rows.selectExpr(*map(quoted, spec.names))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with destination.connect() as write:
            for chunk in (
                batch[offset : offset + batch_size]
                for batch in batches
                for offset in range(0, len(batch), batch_size)
            ):
                if failures := dict(
                    write_isolating_failures(
                        range(len(chunk)),
                        lambda indices: write(chunk[indices.start : indices.stop]),
                    )
                ):
                    yield chunk.take(list(failures)).append_column(
                        "reason", pa.array(failures.values(), pa.string())
                    )

    coalesced_df = rows.coalesce(connections) if connections else rows
    rejected_df = coalesced_df.mapInArrow(
        write_partition, f"{to_ddl(spec.fields)}, reason string"
    )
    with rejects.begin() as transaction:
        if transaction.n_folders():
            join_condition = [
                F.expr(f"old.{name} <=> new.{name}") for name in map(quoted, spec.key)
            ]
            keys_df = rows.select(*map(quoted, spec.key)).distinct()
            transaction.overwrite(
                transaction.read()
                .alias("old")
                .join(keys_df.alias("new"), join_condition, "left_anti")
            )
        transaction.append(rejected_df)


@contextmanager
def skipping_refused(
    rows: DataFrame,
    table: KeyedSink,
    keep: Callable[[DataFrame, Label | None], None],
    label: Label | None = None,
    order: str | None = None,
) -> Iterator[None]:
    """Wrap a block that writes `rows` to a Spark table. If the write is rejected, retry without the bad rows.

    Rows that exceed one of the table's declared length limits are rejected in bulk, however many there are.
    The rest are sorted by key hash and upserted by bisection. All rejected rows are passed to the `keep` callback
    with the table's `reason`. Each bisection step is a Spark job, which is fine for occasional failures that no
    declared limit explains; if those are common, use `deliver`.
    """
    try:
        with _translate_row_errors():
            yield
        return
    except WriteRejectedError:
        key_columns = list(map(quoted, table.spec.key))
    within_limits_df, too_long_df = _split_by_limits(rows, table)
    numbered_df = number_rows(
        within_limits_df,
        [F.xxhash64(*key_columns), *key_columns, *([quoted(order)] if order else [])],
        "_number",
    )

    def upsert_range(row_numbers: range) -> None:
        with _translate_row_errors():
            table.upsert(
                numbered_df.filter(
                    F.col("_number").between(row_numbers.start, row_numbers.stop - 1)
                ),
                order=order,
            )

    failures = list(
        write_isolating_failures(range(1, numbered_df.count() + 1), upsert_range)
    )
    reasons_df = rows.sparkSession.createDataFrame(
        failures, "_number bigint, reason string"
    )
    rejected_df = (
        numbered_df.join(reasons_df, "_number").drop("_number").unionByName(too_long_df)
    )
    keep(rejected_df, label and Label(f"{label.writer} refused", label.number))
    # Commit the label last to mark the write complete. Until then, a retry starts over and gives the same result.
    table.upsert(numbered_df.limit(0), label)


def _split_by_limits(rows: DataFrame, table: KeyedSink) -> ValidationResult:
    """Group rows by the first length limit they exceed, try to write one per group, and apply its outcome to all."""
    limits = table.length_limits() if isinstance(table, CatalogKeyedTable) else {}
    reason = F.lit(None).cast("string")
    # Trailing spaces beyond the limit are truncated, not rejected.
    violations = [
        F.when(F.length(F.rtrim(quoted(name))) > limit, name)
        for name, limit in limits.items()
    ]
    rows, metrics = materialize_with_metrics(
        rows.withColumn("reason", F.coalesce(*violations, reason)),
        names=F.collect_set("reason"),
    )
    for name in metrics["names"]:
        try:
            with _translate_row_errors():
                table.upsert(rows.filter(F.col("reason") == name).limit(1))
        except WriteRejectedError as error:
            reason = F.when(F.col("reason") == name, str(error)).otherwise(reason)
    return split_by_reason(rows.withColumn("reason", reason))


@contextmanager
def _translate_row_errors() -> Iterator[None]:
    try:
        yield
    except Exception as error:
        if match := ROW_ERROR_PATTERN.search(str(error)):
            raise WriteRejectedError(match[match.lastindex]) from error
        raise
