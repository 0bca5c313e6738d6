"""The monthly refresh: one set of downloads feeds the typed table, the topic and the raw table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import SOURCE_FIELDS
from ledgerflow.plans import curated, publishing, raw
from ledgerflow.plans.runs import Run
from ledgerflow.sinks import AppendSink, KeyedSink, Topic
from ledgerflow.sources.snapshots import (
    Snapshots,
    StoredSnapshots,
    count_records_by_shape,
)

_FILES = "files"


@dataclass(frozen=True)
class Destinations:
    curated: AppendSink
    topic: Topic
    raw: KeyedSink


def run_month(
    run: Run, land_files: Callable[[str], Snapshots], destinations: Destinations
) -> DataFrame:
    """Load a month's files into all destinations and return the run's ledger, one row per file.

    `land_files` writes the files to the given landing folder, as `Snapshots.land` does. They are landed
    and parsed once, in the run's folder, which also stores the reports, the rejects and the ledger.
    Calling again with the same run resumes the unfinished steps. A file rejected by one destination is
    still loaded into the others.
    """
    staging = run.table("records")
    report = run.table("curated_loads")
    ledger = run.table("ledger")
    destinations.curated.create()
    destinations.raw.create()
    if not staging.has(run.label):
        landed = land_files(f"{run.folder}/landing")
        with staging.begin(run.label) as transaction:
            transaction.append(landed.files, _FILES)
            transaction.append(landed.records(SOURCE_FIELDS, own_fields=True))
    snapshots = StoredSnapshots(staging.read(_FILES), staging.read())

    def publish() -> None:
        rejects = run.table("topic_rejects")
        publishing.publish_snapshots(
            snapshots, destinations.topic, rejects, run.label, f"{run.secret} topic"
        )

    def load_raw() -> None:
        raw.load_snapshots(
            snapshots,
            destinations.raw,
            run.table("raw_rejects"),
            run.label,
            f"{run.secret} raw",
        )

    run.step(
        "curated",
        lambda: curated.load_snapshots(
            snapshots, destinations.curated, report, run.label
        ),
    )
    run.step("topic", publish)
    run.step("raw", load_raw)
    ledger.append(_build_ledger(report.read(), snapshots.stored), run.label)
    return ledger.read()


def _build_ledger(loads_df: DataFrame, records_df: DataFrame) -> DataFrame:
    n_too_long = F.coalesce("n_long", F.lit(0))
    return loads_df.join(
        count_records_by_shape(records_df).select("file_id", "n_long"),
        "file_id",
        "left",
    ).select(
        "file_id",
        F.col("n_records").alias("records"),
        F.col("status").alias("curated_status"),
        F.col("n_added").alias("curated_rows"),
        F.col("n_records").alias("messages"),
        (F.col("n_records") - n_too_long).alias("raw_rows"),
        n_too_long.alias("raw_rejected"),
    )
