"""Discover exact and approximate functional dependencies between text fields in a table with no declared keys.

The error measure is the minimum number of rows to remove for a dependency to hold (Kivinen and Mannila, 1995): each
determinant value keeps the rows with its most frequent dependent value. This requires a co-occurrence count for every
pair of values. Tasks count integer-encoded pairs block by block, then compress the counts and shuffle them by one of
the two values, the pair's `owner`. Only the maximum counts for each value are passed downstream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.spec import quoted
from ledgerflow.storage import materialize_with_metrics

_BLOCK_ROWS = 1 << 17
# Target number of rows per bucket. A value that occurs in more rows than this is a hot key.
_BUCKET_ROWS = 1 << 18
_BUCKETS_PER_TASK = 8
_PACK_SCHEMA = "left int, bucket int, n_owners int, n_pairs int, content binary"
# Pack layout: owner codes, then per-pair arrays of delta-encoded owner index, partner field, partner code and count.
_PACK_TYPES = (np.int64, np.int32, np.int32, np.int64, np.int32)


def field_dependencies(
    rows: DataFrame, names: Sequence[str], row_key: str | None = None
) -> DataFrame:
    """Return one row per ordered pair of the text columns `names`, even for an empty table. `row_key` is unused.

    `n_rows` counts rows whose `determinant` is neither null nor empty, and `n_values` counts its distinct values.
    Of those values, `n_conflicting` map to multiple `dependent` values, treating null and empty as distinct.
    `n_violations` is the number of rows to remove, and `strength` is the fraction retained (null if `n_rows` is 0).
    """
    field_indices = range(len(names))
    encoded_df, value_counts = _encode(rows, names)
    counts_df = _max_cooccurrence_counts(encoded_df, value_counts).unionByName(
        value_counts, allowMissingColumns=True
    )
    # Every value co-occurs at least once with some value of each other field.
    value_stats = counts_df.groupBy("left", "code").agg(
        F.max("n").alias("n"),
        F.max("determines").alias("determines"),
        *[
            F.greatest(F.max(f"with_{i}"), F.lit(1)).alias(f"with_{i}")
            for i in field_indices
        ],
    )
    totals = (
        value_stats.filter("determines")
        .groupBy("left")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.array(*[F.sum(f"with_{i}") for i in field_indices]).alias("staying"),
            F.array(
                *[F.count_if(F.expr(f"with_{i} < n")) for i in field_indices]
            ).alias("conflicting"),
        )
    )
    field_pairs = rows.sparkSession.range(len(names) ** 2, numPartitions=1).selectExpr(
        f"CAST(id div {len(names)} AS INT) AS left",
        f"CAST(id % {len(names)} AS INT) AS right",
    )
    pair_stats = (
        field_pairs.filter("left != right")
        .join(totals, "left", "left")
        .selectExpr(
            "left",
            "right",
            "n_rows",
            "n_values",
            "staying[right] AS n_staying",
            "conflicting[right] AS n_conflicting",
        )
    )
    field_names = F.lit(list(names))
    return pair_stats.fillna(0).select(
        field_names[F.col("left")].alias("determinant"),
        field_names[F.col("right")].alias("dependent"),
        "n_rows",
        "n_values",
        "n_conflicting",
        (F.col("n_rows") - F.col("n_staying")).alias("n_violations"),
        F.try_divide("n_staying", "n_rows").alias("strength"),
    )


def _code(text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), text)


def _encode(rows: DataFrame, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the encoded rows, plus the row count `n` and `determines` flag per field index `left` and `code`.

    Codes are hashes, which avoids a dictionary join. On a collision within a field, rehash everything with a new seed.
    """
    text_cols = [F.col(quoted(name)) for name in names]
    text_counts = (
        rows.select(F.posexplode(F.array(*text_cols)).alias("left", "text"))
        .groupBy("left", "text")
        .count()
    )
    for seed in count():
        code = _code(F.col("text"), seed).alias("code")
        determines = (F.col("text") != "").alias("determines")
        code_counts = (
            text_counts.select("left", code, determines, "count")
            .groupBy("left", "code")
            .agg(
                F.sum("count").alias("n"),
                F.max("determines").alias("determines"),
                F.count("*").alias("n_texts"),
            )
        )
        value_counts, metrics = materialize_with_metrics(
            code_counts, n_shared=F.count_if(F.col("n_texts") > 1)
        )
        if not metrics["n_shared"]:
            encoded_df = rows.select(
                *[
                    _code(text, seed).alias(f"code_{i}")
                    for i, text in enumerate(text_cols)
                ]
            )
            return encoded_df, value_counts.drop("n_texts")


def _max_cooccurrence_counts(
    encoded_df: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Return partial maxima of co-occurrence counts above 1, as rows of `left`, `code` and `with_<field>`."""
    n_fields = len(encoded_df.columns)
    block_rows = _BLOCK_ROWS
    is_hot = F.col("n") > _BUCKET_ROWS
    stats_df = value_counts.groupBy("left").agg(
        F.count("*"), F.sum("n"), F.collect_list(F.when(is_hot, F.col("code")))
    )
    stats_by_field = {left: stats for left, *stats in stats_df.collect()}
    n_values, n_rows, hot = zip(
        *(stats_by_field.get(i, (0, 0, [])) for i in range(n_fields))
    )
    n_buckets = max(1, math.ceil(n_rows[0] / _BUCKET_ROWS))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_rows:
                yield from _pack_pair_counts(
                    pa.Table.from_batches(block), n_values, hot, n_buckets
                )
                block = []
        if sum(map(len, block)):
            yield from _pack_pair_counts(
                pa.Table.from_batches(block), n_values, hot, n_buckets
            )

    # Packs expand when decompressed, so set the partition count explicitly to stop AQE coalescing them by size.
    n_tasks = int(encoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_tasks, n_fields * n_buckets // _BUCKETS_PER_TASK)
    buckets = (
        encoded_df.mapInArrow(pack_partition, _PACK_SCHEMA)
        .repartition(n_tasks, "left", "bucket")
        .groupBy("left", "bucket")
    )
    schema = ", ".join(
        ["left int", "code bigint", *(f"with_{i} bigint" for i in range(n_fields))]
    )
    return buckets.applyInArrow(
        lambda packs: _reduce_max_counts(packs, n_fields), schema
    )


def _pack_pair_counts(
    block: pa.Table, n_values: Sequence[int], hot: Sequence[list[int]], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the value pairs in a block and serialize them into one compressed pack per owner field and bucket.

    The owner is the value from the higher-cardinality field, unless it is the pair's only hot key. This limits skew:
    a hot key owns only its few pairs with other hot keys, so bucket size does not grow with the table.
    """
    codes, code_indices, is_hot = [], [], []
    for column, hot_codes in zip(block.columns, hot):
        distinct, inverse = np.unique(column.to_numpy(), return_inverse=True)
        bucket_order = np.argsort(distinct % n_buckets, kind="stable")
        codes.append(distinct[bucket_order])
        code_indices.append(np.argsort(bucket_order)[inverse])
        is_hot.append(
            np.isin(codes[-1], np.array(hot_codes, np.int64))[code_indices[-1]]
        )

    for left, owners in enumerate(codes):
        pair_counts = []
        for right, partners in enumerate(codes):
            if right != left:
                prefer_left = (n_values[left], left) > (n_values[right], right)
                is_owner = (
                    ~is_hot[left] | is_hot[right]
                    if prefer_left
                    else ~is_hot[left] & is_hot[right]
                )
                pair_ids, n = np.unique(
                    code_indices[left][is_owner] * len(partners)
                    + code_indices[right][is_owner],
                    return_counts=True,
                )
                owner_idx, partner_idx = np.divmod(pair_ids, len(partners))
                pair_counts.append(
                    (
                        owner_idx.astype(np.int32),
                        np.full(len(n), right, np.int32),
                        partners[partner_idx],
                        n,
                    )
                )
        if not pair_counts:
            continue
        owner_idx, *rest = map(np.concatenate, zip(*pair_counts))
        bucket = (owners % n_buckets)[owner_idx]
        order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
        packs = []
        for indices in filter(
            len, np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        ):
            first = owner_idx[indices].min()
            last = owner_idx[indices].max()
            parts = (
                owners[first : last + 1],
                np.diff(owner_idx[indices], prepend=first),
                *(part[indices] for part in rest),
            )
            content = b"".join(
                part.astype(dtype).tobytes() for part, dtype in zip(parts, _PACK_TYPES)
            )
            packs.append(
                (
                    left,
                    bucket[indices[0]],
                    len(parts[0]),
                    len(indices),
                    pa.compress(content, "zstd", asbytes=True),
                )
            )
        if packs:
            *metadata, contents = zip(*packs)
            columns = [
                *(pa.array(np.array(values, np.int32)) for values in metadata),
                pa.array(contents, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["left", "bucket", "n_owners", "n_pairs", "content"]
            )


def _unpack_pair_counts(
    n_owners: int, n_pairs: int, content: bytes
) -> tuple[np.ndarray, ...]:
    """Deserialize a pack into per-pair arrays of owner code, partner field, partner code and count."""
    ends = np.cumsum(
        [
            np.dtype(dtype).itemsize * (n_pairs if i else n_owners)
            for i, dtype in enumerate(_PACK_TYPES)
        ]
    )
    parts = np.split(
        np.frombuffer(pa.decompress(content, ends[-1], "zstd"), np.uint8), ends[:-1]
    )
    owners, deltas, *rest = (
        part.view(dtype) for part, dtype in zip(parts, _PACK_TYPES)
    )
    return owners[np.cumsum(deltas)], *rest


def _reduce_max_counts(packs: pa.Table, n_fields: int) -> pa.Table:
    """Sum a bucket's pair counts and keep the per-field maximum above 1 for each owner and partner."""
    left = packs["left"][0].as_py()
    unpacked = map(
        _unpack_pair_counts,
        *(packs[name].to_pylist() for name in ("n_owners", "n_pairs", "content")),
    )
    owner, right, partner, n = map(np.concatenate, zip(*unpacked))
    counts_by_field = {}
    for field in np.flatnonzero(np.bincount(right)):
        indices = np.flatnonzero(right == field)
        pairs = pa.table(
            {"owner": owner[indices], "partner": partner[indices], "n": n[indices]}
        )
        totals = pairs.group_by(["owner", "partner"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        totals = totals.filter(totals["n_sum"].to_numpy() > 1)
        for side, side_field, other_field in (
            ("owner", left, field),
            ("partner", field, left),
        ):
            counts_by_field.setdefault(side_field, []).append(
                (other_field, totals[side].to_numpy(), totals["n_sum"].to_numpy())
            )

    tables = []
    for field, counts in counts_by_field.items():
        codes = np.unique(np.concatenate([side_codes for _, side_codes, _ in counts]))
        max_counts = np.zeros((n_fields, len(codes)), np.int64)
        for other_field, side_codes, pair_counts in counts:
            np.maximum.at(
                max_counts[other_field], np.searchsorted(codes, side_codes), pair_counts
            )
        columns = {f"with_{i}": field_max for i, field_max in enumerate(max_counts)}
        tables.append(
            pa.table(
                {"left": np.full(len(codes), field, np.int32), "code": codes, **columns}
            )
        )
    return pa.concat_tables(tables)
