"""Running aggregates within groups that may be too large for one task.

A plain window sends a whole group to one task. Here each group is split into consecutive blocks:
one window runs within each block, and a second, over one summary row per block, aggregates the
preceding blocks.

By default the rows are globally sorted and split into equal-sized blocks, which works for any
distribution. Callers that can define bounded blocks themselves, such as ranges of a unique integer,
can pass `block` to skip the sort and its materialization.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.columns import struct_of
from ledgerflow.storage import materialize

SORT_POSITION = "_place"
# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID above them.
ROW_BITS = 33
BLOCK_BITS = 14
_BLOCK = "_block"


def with_sort_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a `SORT_POSITION` column that increases with `order_by`.

    The high bits hold the range partition ID and the low `ROW_BITS` bits the row's index within it.
    The result is materialized because range boundaries are sampled and would differ if recomputed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn(SORT_POSITION, F.monotonically_increasing_id())
    )


def integer_block(value: Column) -> Column:
    """Bucket an integer sort key, unique within its group, into blocks of at most 2^`BLOCK_BITS` rows."""
    return F.shiftright(value.cast("bigint"), BLOCK_BITS)


def running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """For each entry in `sums`, add its running sum through the current row and its group total, `<name>_total`."""

    def null_safe_add(preceding_sum: Column, local_sum: Column) -> Column:
        return F.coalesce(preceding_sum + local_sum, preceding_sum, local_sum)

    return _scan(
        df, group_by, order_by, sums, block, F.sum, null_safe_add, Window.currentRow
    )


def previous_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """For each entry in `values`, add its maximum over the group's preceding rows, or null if there are none.

    For a struct that begins with the sort columns, this returns the previous row. If the struct is
    null in some rows, it returns the latest preceding non-null one, as in an as-of join.
    """
    scanned_df = _scan(df, group_by, order_by, values, block, F.max, F.greatest, -1)
    return scanned_df.drop(*[f"{name}_total" for name in values])


def _scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    block: Column | None,
    aggregate: Callable[[Column | str], Column],
    merge: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    if block is None:
        df = with_sort_position(df, [*group_by, *order_by])
        order_by = [SORT_POSITION]
        block = integer_block(F.col(SORT_POSITION))
    # Wrap the grouping columns in a struct to make the join null-safe.
    blocks_df = df.withColumns({"_group": struct_of(group_by), _BLOCK: block})
    block_key = ["_group", _BLOCK]

    block_aggregates = blocks_df.groupBy(*block_key).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = block_aggregates.select(
        *block_key,
        *[
            aggregate(name).over(preceding_window).alias(f"_carried_{name}")
            for name in values
        ],
        *[aggregate(name).over(group_window).alias(f"{name}_total") for name in values],
    )

    block_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local_aggregates = blocks_df.withColumns(
        {name: aggregate(value).over(block_window) for name, value in values.items()}
    )
    merged_df = local_aggregates.join(prefix_aggregates, block_key).withColumns(
        {name: merge(F.col(f"_carried_{name}"), F.col(name)) for name in values}
    )
    return merged_df.drop(
        *block_key, SORT_POSITION, *[f"_carried_{name}" for name in values]
    )
