"""Export typed tables as gzip CSV files that round-trip losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import format_field
from ledgerflow.spec import Field, quoted, text_fields, to_ddl
from ledgerflow.storage import Location

# Escape quotes by doubling them, with no separate escape character, and preserve surrounding whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FOLDER_COLUMN = "folder"
RECORDS_PER_FILE = 1_000_000


class CsvExport:
    """Versioned exports at `<location>/export-<version>/folder=<value>/*.csv.gz`; the highest version is current.

    Each export is published with a single rename, so it supersedes the previous one atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fields: Sequence[Field],
        folder_by: str,
    ):
        self.spark = spark
        self.location = Location(spark, location)
        self.fields = list(fields)
        self._folder_field = next(field for field in fields if field.name == folder_by)

    def write(self, rows: DataFrame) -> str:
        """Write a new export and return its directory URI."""
        formatted_rows = rows.select(
            F.col(quoted(self._folder_field.name)).alias(FOLDER_COLUMN),
            *[
                format_field(quoted(field.name), field).alias(field.name)
                for field in self.fields
            ],
        )
        staging_dir = self.location / f"_draft-{uuid.uuid4().hex}"
        # Don't repartition by the partition column, which is skewed: one year may hold a third of the rows.
        options = {
            **CSV_DIALECT,
            "emptyValue": "",
            "compression": "gzip",
            "maxRecordsPerFile": RECORDS_PER_FILE,
        }
        formatted_rows.write.partitionBy(FOLDER_COLUMN).options(**options).csv(
            staging_dir.uri
        )
        target_dir = self._folder(self._last_number() + 1)
        staging_dir.rename_to(target_dir)
        return target_dir.uri

    def current(self) -> str:
        if not (version := self._last_number()):
            raise FileNotFoundError(f"no export at {self.location.uri}")
        return self._folder(version).uri

    def read(self) -> DataFrame:
        """Read the current export as strings, plus the partition column. Empty values are empty strings, not nulls."""
        names = [field.name for field in self.fields]
        schema = to_ddl(
            [*text_fields(names), Field(FOLDER_COLUMN, self._folder_field.type)]
        )
        reader = self.spark.read.schema(schema).options(
            **CSV_DIALECT, multiLine="true", lineSep="\n", mode="FAILFAST"
        )
        return reader.csv(self.current()).fillna("", [quoted(name) for name in names])

    def _folder(self, version: int) -> Location:
        return self.location / f"export-{version:06d}"

    def _last_number(self) -> int:
        names = self.location.names() if self.location.exists() else []
        return max(
            (
                int(name.removeprefix("export-"))
                for name in names
                if name.startswith("export-")
            ),
            default=0,
        )
