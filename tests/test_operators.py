"""Test the generic operators against brute-force results on skewed data."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from tests.support import to_multiset, create_df, get_physical_plan
from tillwind.operators.asof import asof_join_within_24h
from tillwind.operators.constraints import audit_constraints, with_violation
from tillwind.operators.graph import connected_components, page_rank
from tillwind.operators.ordering import (
    number_rows,
    with_running_totals,
    build_scd2_intervals,
)
from tillwind.operators.pairs import find_frequent_pairs
from tillwind.operators.sizing import fits_broadcast, with_accurate_size_stats
from tillwind.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    join_lookup,
    salt_hot_keys,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(6000, numPartitions=24).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, skewed, how):
    lookup_df = create_df(
        spark, [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key bigint, name string"
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    salted_shuffles = re.findall(
        rf"hashpartitioning\(key#\w+, {SALT_COLUMN}#", get_physical_plan(joined_df)
    )
    assert len(salted_shuffles) == 2
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))


def test_salting_distributes_hot_keys_and_duplicate_rows(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    salted_df, _ = salt_hot_keys(skewed, skewed, ["key"], hot_keys)
    assert len(hot_keys) == 2
    assert max(to_multiset(salted_df.select("key", SALT_COLUMN)).values()) < 6000 / 8


def test_accurate_size_stats_allow_broadcast_of_overestimated_table(spark):
    small_df = spark.range(5_000_000).where("id % 1000000 = 0")
    assert not fits_broadcast(small_df)
    assert fits_broadcast(with_accurate_size_stats(small_df))


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    rows = [(1 if index % 3 else index % 17, index) for index in range(1000)]
    numbered_df = number_rows(create_df(spark, rows, "a int, b int"), ["a", desc("b")])
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1]))
    assert to_multiset(numbered_df) == to_multiset(
        [(*row, position) for position, row in enumerate(sorted_rows, 1)]
    )


def test_running_totals_accumulate_across_partitions(spark):
    values = [Random(index).randint(-9, 9) for index in range(500)]
    df = create_df(spark, list(enumerate(values)), "place int, value int")
    totals_df = with_running_totals(df, ["place"], {"sum": col("value")})
    expected = [
        (position, total, sum(values))
        for position, total in enumerate(accumulate(values))
    ]
    assert to_multiset(totals_df.select("place", "sum", "all_sum")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("change_rate", [0, 0.005, 0.3, 1])
def test_scd2_intervals_are_merged_across_partitions(spark, change_rate):
    rng, rows, value = Random(3), [], 0
    for time, key in enumerate(["a"] * 20 + ["hot"] * 700 + ["y"] + ["z"] * 150):
        value = 1 - value if rng.random() < change_rate else value
        rows.append((key, time, value))
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        starts = [
            next(interval) for _, interval in groupby(key_rows, lambda row: row[2])
        ]
        for version, (start, next_start) in enumerate(
            pairwise([*starts, (None,) * 3]), 1
        ):
            expected.append((key, version, start[1], next_start[1], start[2]))
    intervals_df = build_scd2_intervals(
        create_df(spark, rows, "k string, t int, v int"), ["k"], "t", ["v"]
    )
    assert to_multiset(intervals_df) == to_multiset(expected)


def test_asof_join_tolerance_is_24_hours_inclusive(spark):
    noon = datetime(2024, 10, 5, 12)
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    expected = [
        ("a", noon - epsilon, None),
        ("a", noon, 1),
        ("a", noon + day, 1),
        ("a", noon + day + epsilon, None),
        ("a", None, None),
        ("b", noon, None),
        (None, noon, None),
    ]
    df = create_df(spark, [row[:2] for row in expected], "k string, t timestamp_ntz")
    readings_df = create_df(
        spark, [("a", noon, 1), (None, noon, 2)], "k string, t timestamp_ntz, v int"
    )
    assert to_multiset(
        asof_join_within_24h(df, readings_df, "k", "t", "v")
    ) == to_multiset(expected)


@pytest.mark.parametrize("partitions", [1, 64])
def test_connected_components_of_long_chains_and_large_star(
    spark, no_broadcast, partitions
):
    shuffled = Random(1).sample(range(300), 300)
    ordered = range(300, 500)
    star = range(500, 800)
    edges = [
        *pairwise(shuffled),
        *pairwise(ordered),
        *((650, leaf) for leaf in star),
        (900, 901),
    ]
    edges_df = create_df(
        spark, edges + edges[:5] + [(999, 999)], "source bigint, target bigint"
    )
    members = defaultdict(set)
    for node, component in connected_components(
        edges_df.repartition(partitions)
    ).collect():
        members[component].add(node)
    assert members == {
        0: set(shuffled),
        300: set(ordered),
        500: set(star),
        900: {900, 901},
    }


@pytest.mark.parametrize("into_dead_ends", [[], [(1, 4, 2), (3, 5, 1)]])
def test_page_rank_matches_power_iteration(spark, into_dead_ends):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 5), (3, 1, 1), (9, 1, 1), *into_dead_ends]
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    ranks_df = page_rank(
        create_df(spark, edges, "source bigint, target bigint, weight bigint"), 7
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    ("narrow_basket", "min_baskets"), [(100, 3), (6, 3), (1, 2), (6, 1)]
)
def test_frequent_pairs_match_brute_force_counts(spark, narrow_basket, min_baskets):
    rng = Random(5)
    baskets = [
        rng.choices(range(30), k=rng.choice([1, 2, 4, 9, 25])) for _ in range(40)
    ]
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    rows = [
        (index or None, item) for index, items in enumerate(baskets) for item in items
    ]
    df = create_df(spark, rows, "b int, i int")
    actual = find_frequent_pairs(df, ["b"], "i", min_baskets, narrow_basket).collect()
    assert {row[:2]: row.baskets for row in actual} == {
        pair: count for pair, count in pair_counts.items() if count >= min_baskets
    }
    for item_a, item_b, count, lift in actual:
        assert lift == pytest.approx(
            count * len(baskets) / (item_counts[item_a] * item_counts[item_b])
        )


def test_large_baskets_avoid_pair_explosion(spark):
    large_baskets_df = spark.range(200_000).selectExpr("id % 2 AS b", "id div 2 AS i")
    df = large_baskets_df.union(
        create_df(spark, [(2, 10), (2, 99_999)], "b bigint, i bigint")
    )
    assert [row[:3] for row in find_frequent_pairs(df, ["b"], "i", 3).collect()] == [
        (10, 99_999, 3)
    ]


def test_constraint_violations_are_labelled_and_counted(spark):
    expected = [
        (1, "🌧" * 50, 1.0, None),
        (2, None, 1.0, "null_value"),
        (3, "a", math.nan, "not_finite"),
        (4, "a", math.nan, "not_finite"),
        (5, "a" * 51, 1.0, "too_long"),
        (6, "a", 1.0, "repeated_id"),
        (6, "b", -math.inf, "not_finite"),
    ]
    df = create_df(
        spark, [row[:3] for row in expected], "id bigint, code string, rate double"
    )
    assert to_multiset(with_violation(df)) == to_multiset(expected)
    assert audit_constraints(df).collect() == [(7, 1, 2, 1, 1, 1)]
