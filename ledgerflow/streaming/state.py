"""Stateful jobs that keep one active message per id, which a late message can supersede."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.expenses import MESSAGE_ORDER_NAMES
from ledgerflow.operators.columns import flatten, struct_of
from ledgerflow.sinks import Label, Table
from ledgerflow.storage import materialize
from ledgerflow.streaming.runner import AggregatingJob, commit_state


class LatestMessageJob(AggregatingJob):
    """Keep one state row per id holding its active message, pre-aggregated by each task before the shuffle.

    A ledger records each newly active message with `sign` 1, and retracts the message it supersedes with -1.
    Superseded messages are found by joining the ledger to the few ids in the batch that were seen in earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = Table(spark, f"{folder}/ledger")

    @abstractmethod
    def claims(self, stream: DataFrame) -> DataFrame:
        """Return the eligible messages with `id`, the message order columns and any columns the job needs."""

    @abstractmethod
    def pick(self, message: Column) -> Column:
        """Return the aggregate that selects an id's active message: `min` for the first, `max` for the latest."""

    @abstractmethod
    def update(self, changes: DataFrame, ledger: DataFrame, label: Label) -> None:
        """Update the output table under `label`, given the batch's ledger entries and the full ledger."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        claims = self.claims(stream)
        message = struct_of(
            dict.fromkeys([*MESSAGE_ORDER_NAMES, *claims.drop("id").columns])
        )
        # `current_timestamp` is constant within a micro-batch and stable across replays.
        timestamped = claims.withColumn("batch_time", F.current_timestamp())
        previously_seen = F.min("batch_time") < F.max("batch_time")
        return timestamped.groupBy("id").agg(
            self.pick(message).alias("message"), previously_seen.alias("came_before")
        )

    def process(self, batch: DataFrame, label: Label) -> None:
        if self.ledger.has(label):
            commit_state(batch)
        else:
            self._enter(batch, label)
        if not self.table.has(label):
            ledger = flatten(self.ledger.read(), "message")
            self.update(ledger.filter(F.col("batch") == label.number), ledger, label)

    def _enter(self, batch: DataFrame, label: Label) -> None:
        def build_entries(messages: DataFrame, sign: int) -> DataFrame:
            return messages.selectExpr(
                "id", "message", f"{sign} AS sign", f"{label.number}L AS batch"
            )

        with self.ledger.begin(label) as transaction:
            if transaction.n_folders():
                batch = materialize(batch)
                previous_entries = transaction.read().join(
                    batch.filter("came_before"), "id", "left_semi"
                )
                superseded = previous_entries.groupBy("id").agg(
                    self.pick(F.col("message")).alias("message")
                )
                transaction.append(
                    build_entries(batch, 1).union(build_entries(superseded, -1))
                )
            else:
                transaction.append(build_entries(batch, 1))
