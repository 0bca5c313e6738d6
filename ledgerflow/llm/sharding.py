"""Two-pass external shuffle into shards of equal row counts, using only DataFrame functions.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniformly random permutation
of all rows, and each shard is a contiguous range of it, so the rows cross the network only once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import LookupTable, row_size_sql
from ledgerflow.operators.ordered import integer_block, running_sum
from ledgerflow.spec import quoted
from ledgerflow.storage import materialize, materialize_with_metrics

BUCKET_BYTES = 32 << 20
DUPLICATES_PER_BLOCK = 1000


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle the rows and add `shard` and `slot`, the row's zero-based position within its shard.

    Shard sizes differ by at most one row. The order depends only on the rows and the arguments, not on
    how `docs` is partitioned, so task retries are deterministic. Every row is assigned, including rows
    with a null id. Duplicate texts and rows are distributed like any others, however many there are.
    Each task needs a few times `bucket_bytes` of memory. `docs` is scanned twice, or three times if it
    contains duplicate rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    docs = docs.drop("shard", "slot")
    hashable_cols = [
        quoted(name)
        for name, sql_type in docs.dtypes
        if not re.search("map<|variant", sql_type)
    ]
    shuffle_key = F.xxhash64(F.lit(seed).cast("long"), *hashable_cols).alias("draw")
    keys_df, metrics = materialize_with_metrics(
        docs.select(shuffle_key, F.expr(row_size_sql(docs)).cast("long").alias("size")),
        n=F.count("*"),
        size=F.sum("size"),
    )
    n_buckets = max(n_shards, -(-(metrics["size"] or 0) // bucket_bytes))
    bucket = F.pmod("draw", F.lit(n_buckets)).cast("int").alias("bucket")

    rows_df = docs.select(
        shuffle_key, F.struct(*map(quoted, docs.columns)).alias("row")
    )
    duplicate_keys = LookupTable(
        keys_df.groupBy("draw").count().filter("count > 1").select("draw"), ["draw"]
    )
    if duplicate_keys.n_bytes:
        rekeyed_df = materialize(
            _with_independent_shuffle_keys(duplicate_keys.join(rows_df, "left_semi"))
        )
        rows_df = duplicate_keys.join(rows_df, "left_anti").union(rekeyed_df)
        keys_df = duplicate_keys.join(keys_df.select("draw"), "left_anti").union(
            rekeyed_df.select("draw")
        )

    counts_df = keys_df.groupBy(bucket).count()
    cumulative_df = running_sum(
        counts_df,
        [],
        ["bucket"],
        {"end": F.col("count")},
        integer_block(F.col("bucket")),
    )
    offsets_df = cumulative_df.select(
        "bucket", (F.col("end") - F.col("count")).alias("offset")
    )
    # Union each offset into its bucket as an extra row, which avoids a join regardless of the bucket count.
    combined_df = rows_df.select("*", bucket).unionByName(
        offsets_df, allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(n_buckets, "bucket")

    # `shuffle` is Fisher-Yates, seeded with `seed` plus the partition index, which here equals the bucket.
    sorted_rows = F.array_sort(
        F.collect_list(F.when(F.isnull("offset"), F.struct("draw", "row"))),
        _compare_shuffle_keys,
    )
    buckets_df = partitioned_df.groupBy("bucket").agg(
        F.max("offset").alias("offset"), sorted_rows.alias("rows")
    )
    shuffled_df = buckets_df.select(
        "offset", F.posexplode(F.shuffle("rows", seed)).alias("place", "drawn")
    )
    shard, slot = _shard_and_slot(
        F.col("offset") + F.col("place"), metrics["n"], n_shards
    )
    return shuffled_df.select("drawn.row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shuffled rows to a new `folder` as `shard=<n>/` partitions sorted by slot, and read them back."""
    sharded_df = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return (
        docs.sparkSession.read.schema(sharded_df.schema)
        .parquet(folder)
        .select(*map(quoted, sharded_df.columns))
    )


def _with_independent_shuffle_keys(df: DataFrame) -> DataFrame:
    """Give each duplicate row its own shuffle key by counting the copies and regenerating them in numbered blocks."""
    # The digest distinguishes rows whose shuffle keys collide or that differ only in unhashable columns.
    counts_df = df.groupBy("draw", F.sha2(F.to_json("row"), 256).alias("digest")).agg(
        F.first("row").alias("row"), F.count("*").alias("n")
    )
    blocks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {DUPLICATES_PER_BLOCK}L)) AS start"
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies_df = blocks_df.repartition(n_partitions, "digest", "start").selectExpr(
        "*",
        f"explode(sequence(start, least(start + {DUPLICATES_PER_BLOCK}, n) - 1)) AS copy",
    )
    return copies_df.select(F.xxhash64("draw", "digest", "copy").alias("draw"), "row")


def _compare_shuffle_keys(a: Column, b: Column) -> Column:
    return F.when(a["draw"] < b["draw"], -1).when(a["draw"] > b["draw"], 1).otherwise(0)


def _shard_and_slot(
    position: Column, n_rows: int, n_shards: int
) -> tuple[Column, Column]:
    """Map a global position to its shard and slot. The first `n_rows % n_shards` shards get one extra row."""
    base_size, remainder = divmod(n_rows, n_shards)
    in_larger_shard = position < remainder * (base_size + 1)
    shard = F.when(in_larger_shard, _div(position, base_size + 1)).otherwise(
        _div(position - remainder, max(base_size, 1))
    )
    return shard.cast("int"), position - shard * base_size - F.least(
        shard, F.lit(remainder)
    )


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
