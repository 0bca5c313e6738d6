"""A named batch job run that can be resumed after an interruption."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from ledgerflow.sinks import Label, Table
from ledgerflow.storage import to_safe_folder_name


class Run:
    """A resumable run that stores its files, reports and completed steps in `<work>/<run_id>/<job>`.

    Attributes:
        label: idempotency key for the run's writes, so a table skips a write it has already committed.
        secret: seed for the run's random ids. It persists across restarts, so a record that is resent
            to a system without label support, such as Kafka, keeps its id.
    """

    def __init__(self, spark: SparkSession, work: str, job: str, run_id: str):
        self.spark = spark
        self.folder = f"{work}/{to_safe_folder_name(run_id)}/{job}"
        self.label = Label(f"{job} {run_id}")
        self._progress = self.table("progress")
        self.step("start", lambda: None)
        self.secret = self._progress.head().table_id

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def step(self, name: str, work: Callable[[], object]) -> None:
        """Call `work` unless an earlier attempt of this run already completed the step."""
        if not self._progress.has(Label(name)):
            work()
            self._progress.begin(Label(name)).commit()
