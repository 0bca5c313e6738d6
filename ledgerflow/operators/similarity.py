"""Exact similarity joins that avoid all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import running_sum
from ledgerflow.storage import materialize

OWNERS_PER_TASK = 1000
ITEMS_PER_TASK = 1000


def one_edit_pairs(names: DataFrame) -> DataFrame:
    """Return the pairs `a` < `b` of distinct ASCII `name`s with a Levenshtein distance of 1.

    `a` and `b` are structs of the two rows. Each name is hashed with a wildcard at or between each
    of its characters. Two names are one edit apart if and only if they share such a pattern, and the
    number of names per pattern is at most the alphabet size plus one.
    """
    keyed_df = names.select(
        F.xxhash64("name").alias("name_id"),
        F.struct("name", *names.drop("name").columns).alias("row"),
    )
    wildcard_positions = keyed_df.selectExpr(
        "name_id",
        "CAST(row.name AS BINARY) AS text",
        "explode(sequence(0, 2 * length(row.name))) AS cut",
    )
    prefix_sql = "substring(text, 1, CAST(cut div 2 AS INT))"
    suffix_sql = "substring(text, CAST((cut + 1) div 2 AS INT) + 1)"
    patterns = wildcard_positions.selectExpr(
        "name_id", f"xxhash64(cut div 2, {prefix_sql}, {suffix_sql}) AS pattern"
    )
    # Force a sort-merge join: Spark's size estimate ignores the `explode` fan-out, so it might broadcast the patterns.
    candidates = (
        patterns.withColumnRenamed("name_id", "id_a")
        .hint("merge")
        .join(patterns.withColumnRenamed("name_id", "id_b"), "pattern")
        .filter("id_a < id_b")
        .select("id_a", "id_b")
        .distinct()
    )
    pairs = candidates.join(
        keyed_df.selectExpr("name_id AS id_a", "row AS x"), "id_a"
    ).join(keyed_df.selectExpr("name_id AS id_b", "row AS y"), "id_b")
    # Verify the edit distance to rule out hash collisions.
    return pairs.filter(F.levenshtein("x.name", "y.name", 1) == 1).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    )


def overlapping_sets(
    memberships: DataFrame, min_overlap: int, min_similarity: Fraction
) -> DataFrame:
    """Find the pairs of `owner`s whose `item` sets meet both the overlap and Jaccard similarity thresholds.

    `memberships` must have distinct rows. Returns `owner_a` < `owner_b`, `n_shared` and `similarity`.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). If an owner needs an overlap of k items, its k - 1 most frequent items can be
    excluded from candidate generation without missing a match. Very frequent items therefore
    generate no candidates, but still count when the remaining candidates are verified.
    """
    p = min_similarity.numerator
    q = min_similarity.denominator
    memberships = materialize(memberships)
    item_frequencies = memberships.groupBy("item").agg(F.count("*").alias("n_owners"))
    weighted_df = lookup_join(memberships, item_frequencies, ["item"])
    ranked_df = materialize(
        running_sum(
            weighted_df, ["owner"], [F.desc("n_owners"), "item"], {"rank": F.lit(1)}
        )
    )
    set_items = ranked_df.selectExpr(
        "owner",
        "item",
        "n_owners",
        "rank",
        "rank_total AS size",
        f"greatest({min_overlap}, (rank_total * {p} + {q - 1}) div {q}) AS need",
    )
    prefixes = set_items.filter("rank >= need AND n_owners > 1")

    # Split a frequent item's owners into buckets (`lane`) so that no single task generates all of its pairs.
    n_buckets_sql = f"((n_owners + {OWNERS_PER_TASK - 1}) div {OWNERS_PER_TASK})"

    def build_join_side(suffix: str, bucket_sql: str) -> DataFrame:
        columns = [
            f"{column} AS {column}_{suffix}"
            for column in ("owner", "rank", "size", "need")
        ]
        return prefixes.selectExpr("item", f"{bucket_sql} AS lane", *columns)

    prefix_matches = build_join_side(
        "a", f"pmod(xxhash64(owner), {n_buckets_sql})"
    ).join(
        build_join_side("b", f"explode(sequence(0L, {n_buckets_sql} - 1))"),
        ["item", "lane"],
    )
    prefix_matches = prefix_matches.filter(
        "owner_a < owner_b AND least(size_a, size_b) >= greatest(need_a, need_b)"
    )
    overlap_bounds = prefix_matches.groupBy(
        "owner_a", "owner_b", "size_a", "size_b"
    ).agg(
        F.expr(
            "count(*) + min(least(rank_a, rank_b, greatest(need_a, need_b))) - 1"
        ).alias("at_most")
    )

    def meets_thresholds(overlap_col: str) -> str:
        return f"{overlap_col} >= {min_overlap} AND {overlap_col} * {q} >= (size_a + size_b - {overlap_col}) * {p}"

    # Verify each candidate pair against the items of its smaller set. Large sets are also split into buckets.
    candidates = overlap_bounds.filter(meets_thresholds("at_most")).selectExpr(
        "*",
        "IF(size_a <= size_b, owner_a, owner_b) AS owner",
        "IF(size_a <= size_b, owner_b, owner_a) AS partner",
        f"explode(sequence(0L, (least(size_a, size_b) - 1) div {ITEMS_PER_TASK})) AS lane",
    )
    bucketed_items = set_items.filter("n_owners > 1").selectExpr(
        "owner", "item", f"(rank - 1) div {ITEMS_PER_TASK} AS lane"
    )
    shared_items = candidates.join(bucketed_items, ["owner", "lane"]).join(
        memberships.withColumnRenamed("owner", "partner"),
        ["partner", "item"],
        "left_semi",
    )
    overlap_counts = shared_items.groupBy("owner_a", "owner_b", "size_a", "size_b").agg(
        F.count("*").alias("n_shared")
    )
    return overlap_counts.filter(meets_thresholds("n_shared")).selectExpr(
        "owner_a",
        "owner_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS similarity",
    )
