"""Helpers for higher-order expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`; inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums or maxima.

    The stride doubles on each pass, so the cost is O(n log n). Appending in `aggregate` would cost O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        last_level = F.ceil(F.log2(F.greatest(F.size(array), F.lit(2)))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_level), array, scan_step)

    return bind_once(values, scan)
