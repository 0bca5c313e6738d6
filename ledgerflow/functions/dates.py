"""Calendar arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import as_column

MICROS_PER_DAY = 86_400_000_000


def to_month_index(date: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def from_month_index(month_index: Column | str) -> Column:
    """Convert an index from `to_month_index` to the first day of that month."""
    month_index = as_column(month_index)
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def utc_date(timestamp: Column | str) -> Column:
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))
