"""Deduplication by key and sequential ID assignment."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.operators.ordered import SORT_POSITION, ROW_BITS, with_sort_position
from ledgerflow.spec import quoted

_RANGE_ID_SQL = f"CAST(shiftright({SORT_POSITION}, {ROW_BITS}) AS INT)"


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_by` values. Nulls sort lowest."""
    return _one_per_key(df, key, [F.desc(quoted(name)) for name in order_by])


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the lowest `order_by` values. Nulls sort lowest."""
    return _one_per_key(df, key, [F.asc(quoted(name)) for name in order_by])


def _one_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Spark applies the limit in each task before the shuffle (WindowGroupLimit), so a hot key shuffles
    # one row per task. On wide rows this is a third faster than `max_by`, which packs each row into a struct.
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, key)).orderBy(*order_by or [F.lit(0)])
    )
    rank_col = get_unique_column_name(df, "_rank")
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} = 1").drop(rank_col)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "id",
    after: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers in the given order, starting at `after` + 1.

    Rows are range-partitioned and sorted. Each partition is numbered in its own task, then offset
    by the row count of the preceding partitions. `order_by` should uniquely identify a row.
    """
    sorted_df = with_sort_position(df, order_by)
    local_row_number = F.col(SORT_POSITION).bitwiseAND((1 << ROW_BITS) - 1) + 1
    return sorted_df.withColumn(
        output_col, _range_offsets(sorted_df, F.lit(1), after) + local_row_number
    ).drop(SORT_POSITION)


def allocate_id_ranges(
    batches: DataFrame,
    order_by: Sequence[str],
    size_col: str,
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Allocate `size_col` consecutive IDs to each batch; `output_col` holds its first ID minus one.

    A row's ID is then that offset plus its position in the batch, so no sort is needed.
    """
    sorted_df = with_sort_position(batches, order_by)
    preceding_window = (
        Window.partitionBy(F.expr(_RANGE_ID_SQL))
        .orderBy(SORT_POSITION)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_offset = F.coalesce(F.sum(size_col).over(preceding_window), F.lit(0))
    return sorted_df.withColumn(
        output_col, _range_offsets(sorted_df, F.col(size_col), after) + local_offset
    ).drop(SORT_POSITION)


def _range_offsets(sorted_df: DataFrame, size: Column, after: int) -> Column:
    """Return `after` plus the total size of the preceding partitions. Collects one value per shuffle partition."""
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(_RANGE_ID_SQL)).agg(F.sum(size)).collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index) or 0
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after,
    )
    return F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE_ID_SQL}]"
    )
