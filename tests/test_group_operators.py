"""Tests that compare running aggregates, graph searches and pair counts with brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.frames import create_df
from tillhouse.operators import graph, pairs
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.running import with_running_aggregates


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
def test_blockwise_running_aggregates_match_single_window_per_key(
    spark, backwards, include_current
):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 2, None]), position, rng.choice([None, None, *range(5)]))
        for position in range(-20, 80)
    ]
    df = create_df(spark, "key int, place int, value int", rows)
    aggregates = {
        agg_fn.__name__: (agg_fn, F.col("value")) for agg_fn in (F.sum, F.min, F.max)
    }
    window = Window.partitionBy("key").orderBy(
        F.desc("place") if backwards else "place"
    )
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    actual_df = with_running_aggregates(
        df,
        aggregates,
        keys=["key"],
        order=["place"],
        block=F.floor(F.col("place") / 7),
        include_current=include_current,
        backwards=backwards,
    )
    assert_same_rows(
        actual_df,
        df.select(
            "*",
            *(agg_fn(column).over(window) for agg_fn, column in aggregates.values()),
        ),
    )


def make_edge_case_graph(seed):
    """Return an edge list with a long chain of shuffled IDs, a hub, and random edges with self-loops and duplicates."""
    rng = random.Random(seed)
    chain = rng.sample(range(-30, 30), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 90)),
        (7000, 7000),
        (None, 5),
    ]
    return (
        edges
        + [(rng.randrange(100, 140), rng.randrange(100, 140)) for _ in range(45)] * 2
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_brute_force_merging(spark, seed):
    edges, components = make_edge_case_graph(seed), []
    for edge in (set(edge) for edge in edges if None not in edge):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        graph.connected_components(create_df(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_nearest_sources_match_breadth_first_search_at_any_depth(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_STORED_STEPS", 2)
    edges = make_edge_case_graph(3)
    sources = [edges[0][0], 99, 101, 101, 120, 130, 5000]
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = sorted(
            (frontier[a][0] + 1, frontier[a][1], b)
            for a, b in edges
            if a in frontier and b not in visited
        )
        frontier = {node: (hops, source) for hops, source, node in reversed(candidates)}
        visited = visited | frontier
    actual_df = graph.find_nearest_sources(
        create_df(spark, "a int, b int", edges), create_df(spark, "n int", zip(sources))
    )
    assert_same_rows(actual_df, [(node, *nearest) for node, nearest in visited.items()])


@pytest.mark.parametrize(
    ("min_baskets", "tile_items", "giants"),
    [(3, 100, 63), (3, 3, 63), (1, 4, 63), (2, 1, 63), (6, 4, 7), (7, 20, 63)],
)
def test_pair_counts_are_exact_for_baskets_of_every_size(
    spark, monkeypatch, min_baskets, tile_items, giants
):
    monkeypatch.setattr(pairs, "GIANTS", giants)
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(25), size))
        for size in [1, 1, 2, 2, 3, 3, 3, 4, 5, 8, 8, 12, 20, 20, 25] * 2
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, support[a], support[b], n * len(baskets) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = create_df(spark, "basket int, item int", rows * 2)
    assert_same_rows(
        find_frequent_pairs(basket_items_df, min_baskets, tile_items), expected
    )


def test_oversized_baskets_are_counted_without_enumerating_pairs(spark):
    """Enumerating all item pairs in these two baskets would produce 40 billion rows."""
    oversized_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    basket_items_df = oversized_df.union(
        create_df(spark, "basket bigint, item bigint", [(7, 1), (7, 2)])
    )
    single_item_df = spark.range(200_000).selectExpr("id + 100 AS basket", "id AS item")
    assert_same_rows(
        find_frequent_pairs(basket_items_df.union(single_item_df), 3).drop("lift"),
        [(1, 2, 3, 4, 4)],
    )
