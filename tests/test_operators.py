"""Tests that skew-resistant operators match naive implementations and distribute hot keys."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from tests.rows import df_from_columns
from tests.support import sort_rows, get_physical_plan, collect_tuples
from tillhouse.operators import ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_co_occurrences
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import settings


@pytest.fixture
def dice():
    return random.Random(13)


def make_skewed_keys(rng, count: int) -> list[str]:
    return ["hot" if n % 2 else f"key-{rng.randrange(60)}" for n in range(count)]


def max_partition_share(df, partition_col) -> float:
    sizes = [size for _, size in collect_tuples(df.groupBy(partition_col).count())]
    return max(sizes) / sum(sizes)


def test_hot_keys_must_meet_frequency_and_row_count_thresholds(spark, dice):
    df = df_from_columns(spark, key=make_skewed_keys(dice, 1000) + [None] * 1000)
    assert find_hot_keys(df, "key") == {}
    with settings(spark, {"spark.tillhouse.hotKeyRows": "100"}):
        assert find_hot_keys(df, "key") == {"hot": 0.5}


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("200000", True), ("100000", False)]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, limit, is_broadcast):
    lookup_df = df_from_columns(spark, key=list(range(100)), text=["x" * 1000] * 100)
    with settings(spark, {"spark.tillhouse.broadcastBytes": limit}):
        joined_df = Lookup(lookup_df, "key").join(df_from_columns(spark, key=[1, 2, 2]))
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_salts_hot_key_across_partitions(spark, dice, as_if_large, how):
    keys = make_skewed_keys(dice, 2000) + [None] * 50
    labels = {key: key.upper() for key in ("hot", "key-1", "key-2", "unused")}
    lookup_df = df_from_columns(spark, key=list(labels), label=list(labels.values()))
    joined_df = Lookup(lookup_df, "key").join(
        df_from_columns(spark, key=keys, n=list(range(len(keys)))), how
    )
    expected = [(key, n, labels.get(key)) for n, key in enumerate(keys)]
    assert collect_tuples(joined_df) == sort_rows(
        row for row in expected if row[2] or how == "left"
    )
    with_partition_id_df = joined_df.withColumn("task", F.spark_partition_id())
    assert max_partition_share(with_partition_id_df.filter("key = 'hot'"), "task") < 0.7


@pytest.mark.parametrize("hot_key_rows", ["5", "1000000"])
def test_running_measures_match_naive_per_group_scan(
    spark, dice, as_if_large, hot_key_rows
):
    rows = [
        (key, n, dice.randint(-50, 50))
        for n, key in enumerate(make_skewed_keys(dice, 1500))
    ]
    keys, positions, values = zip(*rows, *rows[:40], *[rows[701]] * 800)

    def add_measures(group_df, scan):
        value = F.col("value")
        return scan(
            group_df,
            count=ordered.rows_before(),
            total=ordered.sum_before(value),
            highest=ordered.max_before(value),
            last=ordered.previous(value),
            next=ordered.following(value),
        )

    expected = []
    for key, position, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < position]
        following = [v for k, p, v in rows if k == key and p > position]
        lag_and_lead = preceding[-1] if preceding else None, (
            following[0] if following else None
        )
        running_aggregates = (
            len(preceding),
            sum(preceding),
            max(preceding, default=None),
        )
        expected.append((key, position, value, *running_aggregates, *lag_and_lead))
    with settings(spark, {"spark.tillhouse.hotKeyRows": hot_key_rows}):
        df = df_from_columns(spark, key=keys, place=positions, value=values)
        assert collect_tuples(
            ordered.apply_over_groups(df, "key", ["place"], add_measures)
        ) == sort_rows(expected)


def test_single_group_is_split_into_balanced_slices(spark, as_if_large):
    df = df_from_columns(spark, key=["hot"] * 4000, place=[n**3 for n in range(4000)])
    assert (
        max_partition_share(
            ordered.assign_slices(df, ["key"], ["place"]), ordered.SLICE
        )
        < 0.4
    )


def test_exact_quantiles_match_sorted_list_reference(spark, dice, as_if_large):
    groups = {
        "wide": [
            dice.choice([-1, 1]) * 10 ** dice.uniform(-300, 300) for _ in range(500)
        ],
        "narrow": [1000 + dice.random() for _ in range(501)],
        "tied": [float(dice.randint(-1, 1)) for _ in range(2000)],
        "single": [7.0],
        None: [2.0, 1.0],
    }
    keys, values = zip(
        *((key, value) for key, group in groups.items() for value in group)
    )
    probabilities = {
        "low": Fraction(1, 1000),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    quantiles_df = exact_quantiles(
        df_from_columns(spark, key=keys, value=values), ["key"], "value", probabilities
    )
    assert collect_tuples(quantiles_df) == sort_rows(
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(q * len(group)) - 1]
                for q in probabilities.values()
            ),
        )
        for key, group in groups.items()
    )


@pytest.mark.parametrize("batch_size", ["1", "40", "10000"])
def test_connected_components_on_chain_star_and_random_edges(
    spark, dice, as_if_large, batch_size
):
    edges = [(f"chain-{n}", f"chain-{n + 1}") for n in range(200)]
    edges += [(f"ray-{n}", "hub") for n in range(300)] * 2
    edges += [
        (f"left-{dice.randrange(90)}", f"right-{dice.randrange(60)}") for _ in range(60)
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    src_nodes, dst_nodes = zip(*edges, ("hub", "hub"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        components_df = connected_components(
            df_from_columns(spark, node=src_nodes, other=dst_nodes)
        )
    nodes_by_label = defaultdict(list)
    for node, label in collect_tuples(components_df):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == sorted(map(sorted, expected))
    assert all(label in members for label, members in nodes_by_label.items())
    # A plan size estimate that multiplies with each iteration would stall planning on a large graph.
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**200
    )


@pytest.mark.parametrize("tile", [3, 1024])
def test_co_occurrences_match_naive_pair_counts(spark, dice, tile):
    labels = ["", "é", "😀", *"abcdefgh"]
    baskets = [dice.sample(labels, dice.randrange(6)) for _ in range(300)] + [labels]
    pair_counts = Counter()
    for basket in baskets:
        pair_counts.update(combinations_with_replacement(sorted(basket), 2))
    co_occurrences_df = count_co_occurrences(
        df_from_columns(spark, basket=baskets), tile
    )
    assert collect_tuples(co_occurrences_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_salted_lookup_supports_map_columns(spark, as_if_large):
    df = spark.range(30).selectExpr(
        "0L AS key", "id", "struct(map('a', id)) AS details"
    )
    lookup = Lookup(spark.range(1).selectExpr("id AS key", "'found' AS note"), "key")
    assert collect_tuples(lookup.join(df), "id", "note") == [
        (n, "found") for n in range(30)
    ]
