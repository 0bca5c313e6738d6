"""Source feed audits: schema drift in snapshot files, and offset gaps and late messages in a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.expenses import SOURCE_FIELDS
from ledgerflow.operators.ordered import integer_block, previous_max
from ledgerflow.sources.snapshots import AnySnapshots, count_records_by_shape


def schema_drift(
    snapshots: AnySnapshots, names: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Compare each file's header with the expected columns and count records with too few or too many fields.

    For an unreadable file, all columns except `file_id` and `readable` are null.
    """
    expected_cols = F.lit(list(names))
    is_readable = F.col("error").isNull()

    def format_column_list(columns: Column) -> Column:
        return F.array_join(F.array_sort(columns), ",")

    # `array_intersect` keeps the order of its first argument.
    is_reordered = F.array_intersect("header", expected_cols) != F.array_intersect(
        expected_cols, "header"
    )
    file_stats = snapshots.files.join(
        count_records_by_shape(snapshots.records([])), "file_id", "left"
    )
    return file_stats.select(
        "file_id",
        is_readable.alias("readable"),
        format_column_list(F.array_except(expected_cols, "header")).alias(
            "missing_columns"
        ),
        format_column_list(F.array_except("header", expected_cols)).alias(
            "extra_columns"
        ),
        is_reordered.alias("reordered"),
        *[
            F.when(is_readable, F.coalesce(name, F.lit(0))).alias(name)
            for name in ("n_records", "n_short", "n_long")
        ],
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report missing offsets and messages with out-of-order timestamps for each topic partition."""
    offset = F.col("msg_offset")
    micros = F.col("micros")
    offsets_df = messages.select(
        "msg_partition", offset, F.unix_micros("msg_time").alias("micros")
    )
    running_max_cols = {"previous_offset": offset, "latest_micros": micros}
    running_max_df = previous_max(
        offsets_df,
        ["msg_partition"],
        ["msg_offset"],
        running_max_cols,
        integer_block(offset),
    )
    lateness = F.greatest(F.col("latest_micros") - micros, F.lit(0))
    return (
        running_max_df.withColumn("lateness", lateness)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("n_messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            (F.max(offset) - F.min(offset) + 1 - F.count("*")).alias("n_missing"),
            F.count_if(offset - F.col("previous_offset") > 1).alias("n_gaps"),
            F.count_if(F.col("lateness") > 0).alias("n_late"),
            F.expr("max(lateness) div 1000").alias("max_late_ms"),
        )
    )
