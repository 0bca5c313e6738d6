"""Streaming job that keeps the latest readable download for each remote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.expenses import SOURCE_FIELDS
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.keys import last_per_key
from ledgerflow.sinks import Label, Table
from ledgerflow.sinks.tables import Transaction
from ledgerflow.sources.downloads import DOWNLOAD_ORDER, REMOTE_NAME
from ledgerflow.sources.snapshots import Snapshots, unreadable_files
from ledgerflow.spec import Field, TableSpec, text_fields
from ledgerflow.streaming.runner import StreamJob


class LatestSnapshots(StreamJob):
    """Maintain the records of each remote table's latest readable download, regardless of arrival order.

    New records and the manifest of active files are committed atomically. The manifest filters out superseded
    records on read, so replacing one table doesn't rewrite the others; `drop_replaced` reclaims their space.
    """

    SPEC = TableSpec(
        (
            Field("file_id", "bigint"),
            Field("record_no", "bigint"),
            *text_fields(SOURCE_FIELDS),
        )
    )
    STANDING = "standing"
    _STANDING_COLUMNS = (
        "dataset string, table_name string, fetched_at timestamp, file_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.unreadable = Table(spark, f"{folder}/unreadable")
        self.records = Table(spark, f"{folder}/records", self.SPEC).create()

    def process(self, batch: DataFrame, label: Label) -> None:
        if self.records.has(label):
            return
        snapshots = Snapshots.land(batch, f"{self.folder}/landing")
        self.unreadable.append(unreadable_files(snapshots), label)
        readable = snapshots.files.filter("error IS NULL")
        with self.records.begin(label) as transaction:
            previous_files = self._standing(transaction)
            candidates = previous_files.unionByName(
                readable.select(*previous_files.columns)
            )
            active_files = transaction.overwrite(
                last_per_key(candidates, REMOTE_NAME, DOWNLOAD_ORDER), self.STANDING
            )
            new_files = readable.join(active_files, "file_id", "left_semi").join(
                previous_files, "file_id", "left_anti"
            )
            transaction.append(snapshots.narrow(new_files).records(SOURCE_FIELDS))

    def result(self) -> DataFrame:
        transaction = self.records.begin()
        records = lookup_join(
            transaction.read(), self._standing(transaction), ["file_id"]
        )
        return records.select(*REMOTE_NAME, "record_no", "file_id", *SOURCE_FIELDS)

    def drop_replaced(self) -> None:
        with self.records.begin() as transaction:
            transaction.overwrite(
                lookup_join(
                    transaction.read(),
                    self._standing(transaction),
                    ["file_id"],
                    "left_semi",
                )
            )

    def _standing(self, transaction: Transaction) -> DataFrame:
        transaction.declare(self.STANDING, StructType.fromDDL(self._STANDING_COLUMNS))
        return transaction.read(self.STANDING)
