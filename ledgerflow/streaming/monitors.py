"""Streaming metrics for a topic: message volume, producer runs and the most frequent suppliers."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.expenses import tax_id
from ledgerflow.operators.messages import decode_json
from ledgerflow.sinks import Label, Table
from ledgerflow.spec import Field, TableSpec
from ledgerflow.storage import materialize_with_metrics
from ledgerflow.streaming.runner import AggregatingJob, StreamJob, accepted_messages

# Counter state grows with time, not message volume, and each task pre-aggregates before the shuffle.
COUNTER_PARTITIONS = 8


def _volume_aggregates() -> list[Column]:
    n_bytes = F.sum(F.coalesce(F.length("msg_value"), F.lit(0)))
    return [F.count("*").alias("n_messages"), n_bytes.alias("n_bytes")]


def _counter_fields(*names: str) -> list[Field]:
    return [Field(name, "bigint") for name in names]


class IngestWindows(AggregatingJob):
    """Count messages, bytes and rejects per tumbling window of `msg_time`, upserting windows as they change.

    There is no watermark, so late messages are always counted. The state is one small row per
    window: about a hundred thousand rows a year.
    """

    state_partitions, state_on_disk = COUNTER_PARTITIONS, False
    TABLE, N_BUCKETS = "windows", 1
    SPEC = TableSpec(
        (
            Field("window_start", "timestamp"),
            *_counter_fields("n_messages", "n_bytes", "n_accepted", "n_rejected"),
        ),
        key=("window_start",),
    )

    def __init__(
        self, spark: SparkSession, folder: str, window_duration: str = "5 minutes"
    ):
        super().__init__(spark, folder)
        self.length = window_duration

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_accepted = F.col("reason").isNull()
        counts = (
            decode_json(stream, ["id"])
            .groupBy(F.window("msg_time", self.length))
            .agg(
                *_volume_aggregates(),
                F.count_if(is_accepted).alias("n_accepted"),
                F.count_if(~is_accepted).alias("n_rejected"),
            )
        )
        return counts.withColumn("window_start", F.col("window.start"))


class PublishRuns(AggregatingJob):
    """Sessionize each partition's messages into runs; inactivity longer than `gap` ends a run.

    The state is one row per partition and time slot of length `gap`. A slot never spans two runs, so
    runs are derived from adjacent slots, a late message can merge two runs, and a hot partition
    is pre-aggregated to a few rows before any shuffle.
    """

    state_partitions, state_on_disk = COUNTER_PARTITIONS, False
    TABLE, N_BUCKETS = "slots", COUNTER_PARTITIONS
    SPEC = TableSpec(
        (
            *_counter_fields("msg_partition", "slot"),
            Field("first_time", "timestamp"),
            Field("last_time", "timestamp"),
            *_counter_fields("n_messages", "n_bytes"),
        ),
        key=("msg_partition", "slot"),
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, folder)
        self.gap_micros = gap // timedelta(microseconds=1)

    def prepare(self, stream: DataFrame) -> DataFrame:
        micros = F.unix_micros("msg_time")
        slot = micros - F.pmod(micros, F.lit(self.gap_micros))
        return stream.groupBy("msg_partition", slot.alias("slot")).agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            *_volume_aggregates(),
        )

    def result(self) -> DataFrame:
        slot_window = Window.partitionBy("msg_partition").orderBy("slot")
        idle_micros = F.unix_micros("first_time") - F.unix_micros(
            F.lag("last_time").over(slot_window)
        )
        flagged = self.table.read().withColumn(
            "starts_run", F.coalesce(idle_micros > self.gap_micros, F.lit(True))
        )
        runs = flagged.withColumn(
            "run", F.count_if("starts_run").over(slot_window)
        ).groupBy("msg_partition", "run")
        return runs.agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_bytes").alias("n_bytes"),
        ).drop("run")


class FrequentSuppliers(StreamJob):
    """Find suppliers that appear in at least `share` of the messages, using a fixed-size heavy hitters sketch.

    This is the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each
    batch's exact counts are added to the stored counters, the top 4 / `share` are kept, and all are
    decremented by the largest evicted count. Each therefore undercounts by less than `share` / 4 of all
    messages. No supplier at or above `share` is missed, and none below 3/4 of it is reported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, share: Fraction = Fraction(1, 100)
    ):
        super().__init__(spark, folder)
        self.share = share
        self.n_counters = int(4 / share)
        self.summary = Table(
            spark,
            f"{folder}/summary",
            TableSpec((Field("tax_id"), *_counter_fields("n", "n_total", "n_lost"))),
        )
        self.summary.create()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            accepted_messages(stream, ["txtcnpjcpf"])
            .select(tax_id().alias("tax_id"))
            .dropna()
        )

    def process(self, batch: DataFrame, label: Label) -> None:
        if self.summary.has(label):
            return
        stored = self.summary.read()
        n_total, n_lost = stored.agg(F.max("n_total"), F.max("n_lost")).first()
        incoming = batch.select("tax_id", F.lit(1).alias("n"), F.lit(1).alias("n_new"))
        merged = incoming.union(stored.select("tax_id", "n", F.lit(0))).groupBy(
            "tax_id"
        )
        counts, metrics = materialize_with_metrics(
            merged.agg(F.sum("n").alias("n"), F.sum("n_new").alias("n_new")),
            n_new=F.sum("n_new"),
        )
        top_counts = counts.orderBy(F.desc("n"), "tax_id").limit(self.n_counters + 1)
        n_candidates, min_count = top_counts.agg(F.count("*"), F.min("n")).first()
        decrement = min_count if n_candidates > self.n_counters else 0
        # Keep counters that reach 0 until the next batch, so that there is always a row to store the totals.
        updated = top_counts.select(
            "tax_id",
            (F.col("n") - decrement).alias("n"),
            F.lit((n_total or 0) + (metrics["n_new"] or 0))
            .cast("bigint")
            .alias("n_total"),
            F.lit((n_lost or 0) + decrement).cast("bigint").alias("n_lost"),
        )
        self.summary.overwrite(updated, label)

    def result(self) -> DataFrame:
        upper_bound = F.col("n") + F.col("n_lost")
        may_be_frequent = (
            upper_bound * self.share.denominator
            >= F.col("n_total") * self.share.numerator
        )
        return (
            self.summary.read()
            .filter(may_be_frequent)
            .select("tax_id", F.col("n").alias("n_estimate"), "n_total")
        )
