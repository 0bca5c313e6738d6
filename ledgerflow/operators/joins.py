"""Skew-tolerant joins against a lookup table with one row per join key."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.columns import get_unique_column_name
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize_with_metrics

BROADCAST_SETTING = "spark.ledgerflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SALTS_PER_SHARE = 4
_ROW_BYTES = 32
_VALUE_BYTES = 16


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def row_size_sql(rows: DataFrame) -> str:
    """Return a SQL expression that conservatively estimates a row's size in a hash table, in bytes."""
    sizes = [str(_ROW_BYTES + _VALUE_BYTES * len(rows.columns))]
    for name, sql_type in rows.dtypes:
        if sql_type in ("string", "binary"):
            sizes.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif sql_type.startswith(("array", "map", "struct")):
            sizes.append(
                f"coalesce(4L * octet_length(CAST({quoted(name)} AS STRING)), 0)"
            )
    return " + ".join(sizes)


class KeySalter:
    """Salt the hot keys of `rows` to spread them across tasks in a shuffle join.

    Keys are counted in one pass. A key is hot if its row count exceeds half the average shuffle
    partition size. It gets a few salts per multiple of that threshold, and the other side's rows
    are replicated once per salt. The salt is a hash of the row and its input partition ID, so a key
    confined to one partition is still split, exact duplicates are spread according to their input
    partitions, and a retried task produces the same salts.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        key_types = dict(rows.dtypes)
        key_hash_sql = f"xxhash64({', '.join(f'CAST({quoted(name)} AS {key_types[name]})' for name in on)})"
        max_hot_keys = 2 * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        observation = Observation()
        key_counts = (
            rows.groupBy(F.expr(key_hash_sql))
            .count()
            .observe(observation, F.sum("count").alias("n_rows"))
        )
        top_keys = key_counts.orderBy(F.desc("count")).limit(max_hot_keys).collect()
        threshold = observation.get["n_rows"] / max_hot_keys if top_keys else 0
        hot_key_entries = [
            f"{key_hash}L, {math.ceil(SALTS_PER_SHARE * n / threshold)}"
            for key_hash, n in top_keys
            if n > max(threshold, 1)
        ]

        self._n_salts = (
            f"coalesce(try_element_at(map({', '.join(hot_key_entries)}), {key_hash_sql}), 1)"
            if hot_key_entries
            else None
        )
        self._salt = get_unique_column_name(rows, "_salt")
        self.on = [*on, self._salt] if hot_key_entries else list(on)
        self.rows = (
            rows.withColumn(self._salt, self._salt_of(rows))
            if hot_key_entries
            else rows
        )

    def _salt_of(self, rows: DataFrame) -> Column:
        hashable_columns = [
            quoted(name)
            for name, sql_type in rows.dtypes
            if not re.search("map<|variant", sql_type)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        n_salts = F.expr(self._n_salts)
        return F.when(n_salts > 1, F.pmod(row_hash, n_salts).cast("int")).otherwise(0)

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the replicated rows")
        if self._n_salts:
            table = table.withColumn(
                self._salt, F.expr(f"explode(sequence(0, {self._n_salts} - 1))")
            )
        return self.rows.join(table, self.on, how).drop(self._salt)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return KeySalter(rows, on).join(table, how)


class LookupTable:
    """A lookup table that uses a broadcast join if it is small enough, and a salted join otherwise.

    The table is materialized and measured once, so it can be reused across joins. Pass a known
    upper bound on its size as `n_bytes` to skip that step.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], n_bytes: int | None = None):
        if n_bytes is None:
            table, metrics = materialize_with_metrics(
                table, n_bytes=F.expr(f"sum({row_size_sql(table)})")
            )
            n_bytes = metrics["n_bytes"] or 0
        self.table = table
        self.on = list(on)
        self.n_bytes = n_bytes
        self.is_broadcast = n_bytes < broadcast_limit(table.sparkSession)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_broadcast:
            return rows.join(F.broadcast(self.table), self.on, how)
        return salted_join(rows, self.table, self.on, how)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return LookupTable(table, on).join(rows, how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str], n_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` to successive lookup tables of at most `n_bytes` each.

    If the tables are too large to broadcast, `rows` is salted, repartitioned and cached once, so
    each iteration shuffles only its lookup table.
    """
    if n_bytes < broadcast_limit(rows.sparkSession):
        yield lambda table: LookupTable(table, on, n_bytes).join(rows)
        return
    salter = KeySalter(rows, on)
    salter.rows = (
        salter.rows.repartition(*salter.on).sortWithinPartitions(*salter.on).persist()
    )
    try:
        # Spark only knows a cached DataFrame's partitioning once it has been materialized.
        salter.rows.count()
        yield salter.join
    finally:
        salter.rows.unpersist()
