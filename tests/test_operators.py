"""Test the generic operators against plain Python reference results, using skewed, multi-partition data."""

import itertools
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import similarity
from ledgerflow.operators.chains import traverse_chains
from ledgerflow.operators.columns import conform_columns, select_derived_columns
from ledgerflow.operators.communities import propagate_communities
from ledgerflow.operators.graphs import connected_components
from ledgerflow.operators.joins import (
    BROADCAST_SETTING,
    LookupTable,
    lookup_join,
    repeated_lookup,
    salted_join,
)
from ledgerflow.operators.keys import allocate_id_ranges, last_per_key, number_rows
from ledgerflow.operators.ordered import (
    SORT_POSITION,
    integer_block,
    with_sort_position,
    previous_max,
    running_sum,
)
from ledgerflow.operators.quantiles import exact_quantiles


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def skewed():
    """Return (group, place, value) rows with unique `place`, a null group and a hot group with about half the rows."""
    rng = random.Random(3)
    sort_keys = rng.sample(range(-400_000, 400_000), 600)
    return [
        (
            rng.choice(["hot"] * 4 + ["a", "b", "c", None]),
            key,
            rng.choice([None, *range(-5, 20)]),
        )
        for key in sort_keys
    ]


@pytest.fixture(scope="module")
def skewed_rows(harsh_spark, skewed):
    return harsh_spark.createDataFrame(
        skewed, "group string, place bigint, value bigint"
    )


def preceding_values(skewed, group, sort_key):
    return [v for g, k, v in skewed if g == group and k < sort_key and v is not None]


@pytest.mark.parametrize("own_blocks", [False, True])
def test_running_aggregates_accumulate_across_blocks(skewed, skewed_rows, own_blocks):
    block = integer_block(F.col("place")) if own_blocks else None
    sum_rows = running_sum(
        skewed_rows, ["group"], ["place"], {"sum": F.col("value")}, block
    ).collect()
    assert len(sum_rows) == len(skewed)
    for row in sum_rows:
        window_values = preceding_values(skewed, row.group, row.place + 1)
        assert row["sum"] == (sum(window_values) if window_values else None)
        assert row.sum_total == sum(preceding_values(skewed, row.group, float("inf")))
    for row in previous_max(
        skewed_rows, ["group"], ["place"], {"top": F.col("value")}, block
    ).collect():
        assert row.top == max(
            preceding_values(skewed, row.group, row.place), default=None
        )


def test_hot_group_is_split_into_multiple_blocks(skewed_rows):
    hot_group_df = with_sort_position(skewed_rows, ["group", "place"]).filter(
        "group = 'hot'"
    )
    assert (
        hot_group_df.select(integer_block(F.col(SORT_POSITION))).distinct().count() > 1
    )


def test_number_rows_assigns_consecutive_ids_in_sort_order(skewed, skewed_rows):
    numbered_rows = (
        number_rows(skewed_rows, [F.desc("place")], after=1 << 40)
        .select("place", "id")
        .collect()
    )
    assert dict(numbered_rows) == {
        key: row_id
        for row_id, key in enumerate(
            sorted((k for _, k, _ in skewed), reverse=True), (1 << 40) + 1
        )
    }


def test_batches_get_contiguous_id_ranges(harsh_spark):
    sizes = {batch: batch % 4 for batch in range(50)}
    ranges_df = allocate_id_ranges(
        harsh_spark.createDataFrame(list(sizes.items()), "batch int, n bigint"),
        ["batch"],
        "n",
        "before",
        7,
    )
    assert dict(ranges_df.select("batch", "before").collect()) == {
        b: 7 + sum(sizes[i] for i in range(b)) for b in sizes
    }


def test_last_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, "old"), ("a", 1, None), ("b", None, "only")],
        "key string, turn int, text string",
    )
    assert sorted(map(tuple, last_per_key(df, ["key"], ["turn"]).collect())) == [
        ("a", 1, None),
        ("b", None, "only"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(harsh_spark, skewed_rows, how):
    lookup_df = harsh_spark.createDataFrame(
        [("hot", 1), ("a", 2), ("z", 3), (None, 4)], "group string, extra int"
    )
    expected = skewed_rows.join(lookup_df, "group", how).collect()
    assert sorted(
        salted_join(skewed_rows, lookup_df, ["group"], how).collect(), key=str
    ) == sorted(expected, key=str)


def test_salted_join_distributes_duplicate_rows_across_partitions(harsh_spark):
    duplicates_df = harsh_spark.range(3000, numPartitions=12).selectExpr(
        "IF(id >= 0, 1, 0) AS key"
    )
    joined_df = salted_join(
        duplicates_df,
        harsh_spark.range(5).selectExpr("CAST(id AS INT) AS key"),
        ["key"],
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


def test_repeated_lookup_shuffles_input_only_once(harsh_spark, skewed_rows):
    lookup_df = harsh_spark.createDataFrame(
        [("hot", 1), ("a", 2)], "group string, extra int"
    )
    with repeated_lookup(skewed_rows, ["group"], n_bytes=100) as join:
        joined_df = join(lookup_df)
        assert (
            "InMemoryTableScan" in get_executed_plan(joined_df)
            and get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        )
        assert sorted(joined_df.collect(), key=str) == sorted(
            skewed_rows.join(lookup_df, "group").collect(), key=str
        )


def test_lookup_join_broadcasts_only_below_threshold(spark, harsh_spark):
    for session, is_broadcast in ((spark, True), (harsh_spark, False)):
        assert (
            "Broadcast"
            in get_executed_plan(
                lookup_join(session.range(100), session.range(10), ["id"])
            )
        ) == is_broadcast


def test_exact_quantiles_use_nearest_rank(harsh_spark):
    rng = random.Random(4)
    amounts_by_size = {
        n: sorted(
            Decimal(rng.choice([500, rng.randrange(10**7)])) / 100 for _ in range(n)
        )
        for n in (1, 2, 4, 5, 100, 101)
    }
    df = harsh_spark.createDataFrame(
        [(n, a) for n, amounts in amounts_by_size.items() for a in amounts],
        "size int, amount decimal(8,2)",
    )
    probabilities = {"low": Fraction(1, 4), "high": Fraction(99, 100)}
    for row in exact_quantiles(df, ["size"], "amount", probabilities).collect():
        assert [row[name] for name in probabilities] == [
            amounts_by_size[row["size"]][-(-row["size"] * p // 1) - 1]
            for p in probabilities.values()
        ]


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_chain_traversal_stops_at_terminal_node_or_cycle(request, session):
    successors = {node: node + 1 for node in range(300)} | {
        300: 120,
        400: 400,
        500: 501,
        600: 290,
    }
    start_nodes = [0, 250, 400, 500, 600, 700]
    session = request.getfixturevalue(session)
    lookup_table = LookupTable(
        session.createDataFrame(list(successors.items()), "node int, next int"),
        ["node"],
    )
    chains_df = traverse_chains(
        session.createDataFrame([(start,) for start in start_nodes], "start int"),
        lookup_table,
    )
    expected = []
    for start in start_nodes:
        chain = [start]
        while chain[-1] in successors and successors[chain[-1]] not in chain:
            chain.append(successors[chain[-1]])
        expected += [
            (start, node, position) for position, node in enumerate(chain, start=1)
        ]
    assert sorted(
        map(tuple, chains_df.select("start", "node", "position").collect())
    ) == sorted(expected)


@pytest.mark.parametrize("task_bytes", [0, 10_000, 1 << 20])
def test_connected_components_finds_long_chain_star_and_pair(spark, task_bytes):
    spark = spark.newSession()
    spark.conf.set(BROADCAST_SETTING, str(task_bytes))
    node_groups = [range(400), range(1000, 1200), range(2000, 2002)]
    edges = [
        *itertools.pairwise(node_groups[0]),
        *[(1000, node) for node in node_groups[1]],
        (2001, 2000),
        (2000, 2001),
    ]
    components = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [set(nodes) for nodes in node_groups]


def test_detects_planted_communities(spark):
    rng = random.Random(5)
    weights = defaultdict(int)
    for member in range(60):
        for _ in range(60):
            supplier_community = (
                member // 15 if rng.random() < 0.85 else rng.randrange(4)
            )
            weights[f"m{member}", f"s{supplier_community}-{rng.randrange(40)}"] += 1
    communities_df = propagate_communities(
        spark.createDataFrame(
            [(*edge, w) for edge, w in weights.items()],
            "left string, right string, weight bigint",
        )
    )
    members_by_community = defaultdict(set)
    for member, community in communities_df.collect():
        members_by_community[community].add(int(member[1:]))
    assert sorted(members_by_community.values(), key=min) == [
        set(range(start, start + 15)) for start in range(0, 60, 15)
    ]


def test_communities_form_when_every_member_has_low_weight_share(spark):
    edges = [
        (member, 10 * (member // 40) + supplier, 1)
        for member in range(80)
        for supplier in range(3)
    ]
    communities_df = propagate_communities(
        spark.createDataFrame(edges, "left int, right int, weight bigint")
    )
    assert dict(communities_df.collect()) == {
        member: member // 40 * 40 for member in range(80)
    }


def test_member_joins_best_community_despite_its_low_weight_share(harsh_spark):
    heavy_edges = [
        (member, supplier, w)
        for member in range(10)
        for supplier, w in (("hub", 100), ("large", 1000))
    ]
    light_edges = [
        (member, supplier, 5)
        for member in range(100, 104)
        for supplier in ("hub", "small")
    ]
    edges_df = harsh_spark.createDataFrame(
        [*heavy_edges, *light_edges, (200, "hub", 1)],
        "left int, right string, weight bigint",
    )
    members_by_community = defaultdict(set)
    for member, community in propagate_communities(edges_df).collect():
        members_by_community[community].add(member)
    assert sorted(members_by_community.values(), key=min) == [
        set(range(10)),
        {100, 101, 102, 103, 200},
    ]


def test_community_detection_raises_when_not_converged(spark):
    edges_df = spark.range(40).selectExpr(
        "id div 2 AS left", "(id + 1) div 2 AS right", "1L AS weight"
    )
    with pytest.raises(ArithmeticError, match="still rising"):
        propagate_communities(edges_df, max_sweeps=2)


def test_overlapping_sets_handles_very_large_sets(harsh_spark):
    large_sets_df = harsh_spark.range(9000).selectExpr(
        "id % 2 AS owner", "id div 2 + id % 2 * 500 AS item"
    )
    memberships_df = large_sets_df.union(harsh_spark.range(9).selectExpr("2L", "id"))
    (pair,) = similarity.overlapping_sets(memberships_df, 5, Fraction(1, 2)).collect()
    assert pair == (0, 1, 4000, 0.8)


def test_salted_join_splits_hot_key_from_single_partition(harsh_spark):
    df = harsh_spark.range(0, 3000, 1, 1).selectExpr("0L AS key", "id")
    joined_df = salted_join(df, harsh_spark.range(5).selectExpr("id AS key"), ["key"])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_one_edit_pairs_returns_each_pair_exactly_once(spark):
    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    names = [
        "".join(letters)
        for n in range(1, 6)
        for letters in itertools.product("AB", repeat=n)
    ] + ["A" * 3000, "A" * 2999 + "B"]
    pairs_df = similarity.one_edit_pairs(
        spark.createDataFrame([(name,) for name in names], "name string")
    )
    assert sorted(map(tuple, pairs_df.select("a.name", "b.name").collect())) == [
        pair
        for pair in itertools.combinations(sorted(names), 2)
        if is_one_edit_apart(*pair)
    ]


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(10, Fraction(3, 20)), (1, Fraction(1, 2))]
)
def test_overlapping_sets_returns_each_pair_exactly_once(
    harsh_spark, monkeypatch, min_shared, min_similarity
):
    monkeypatch.setattr(similarity, "OWNERS_PER_TASK", 7)
    rng = random.Random(6)
    items_by_owner = {
        owner: set(rng.sample(range(12), 9))
        | set(rng.sample(range(200), rng.choice([0, 3, 30, 120])))
        for owner in range(70)
    }
    df = harsh_spark.createDataFrame(
        [(owner, item) for owner, items in items_by_owner.items() for item in items],
        "owner int, item int",
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(items_by_owner.items(), 2)
        if len(x & y) >= min_shared
        and Fraction(len(x & y), len(x | y)) >= min_similarity
    ]
    assert (
        sorted(
            map(
                tuple,
                similarity.overlapping_sets(df, min_shared, min_similarity).collect(),
            )
        )
        == expected
    )


def test_conform_columns_matches_names_case_sensitively(spark):
    df = spark.createDataFrame(
        [("x", 1, "dropped")], "SGUF string, numano int, id string"
    )
    assert conform_columns(df, ["sguf", "numano"]).first().asDict() == {
        "sguf": None,
        "numano": "1",
    }


def test_derived_column_is_evaluated_once_when_filtered(spark):
    df = select_derived_columns(
        spark.range(3), text=F.regexp_replace(F.col("id").cast("string"), "1", "")
    ).filter("text != ''")
    assert get_executed_plan(df).count("regexp_replace") == 1
