"""Semi-join reduction: turn one side's join key values into a pushdown predicate for the other side's scan.

Parquet then skips the files, row groups and pages whose statistics or dictionaries rule out those values.
The predicate allows false positives but no false negatives, so the join result is unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.spec import quoted

MAX_IN_LIST_SIZE = 1000
N_RANGES = 64


def build_pruning_predicates(
    keys_df: DataFrame, max_listed: int = MAX_IN_LIST_SIZE, n_ranges: int = N_RANGES
) -> dict[str, Column]:
    """For each `field` in `keys_df`, build a predicate on that column that matches all of its `value`s.

    Up to `max_listed` distinct values become `IN` lists. Larger sets are split into `n_ranges` ranges
    of similar size, so the data collected to the driver stays small regardless of cardinality.
    """
    distinct_df = keys_df.select("field", "value").distinct()
    collected_rows = distinct_df.limit(max_listed + 1).collect()
    terms = defaultdict(list)
    if len(collected_rows) <= max_listed:
        for name, value in sorted(collected_rows):
            terms[name].append(value)
        return {
            name: F.col(quoted(name)).isin(values) for name, values in terms.items()
        }
    ranges_df = distinct_df.repartitionByRange(n_ranges, "field", "value").withColumn(
        "range", F.spark_partition_id()
    )
    for _, name, low, high in sorted(
        ranges_df.groupBy("range", "field")
        .agg(F.min("value"), F.max("value"))
        .collect()
    ):
        terms[name].append(F.col(quoted(name)).between(low, high))
    return {name: any_of(predicates) for name, predicates in terms.items()}


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR as a balanced tree, because Spark and Parquet traverse them recursively."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else F.lit(False)
    return any_of(predicates[: len(predicates) // 2]) | any_of(
        predicates[len(predicates) // 2 :]
    )
