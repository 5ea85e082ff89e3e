"""Check that the hub optimization does not change two-hop rankings."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize
from kithwork.plans.two_hop import best_two_hop, find_hubs, paths_between
from tests.support import make_follows, rows


def brute_force_top_targets(first_hop, second_hop, k, min_paths, excluded):
    adjacency = defaultdict(list)
    counts = defaultdict(Counter)
    for via, target in second_hop:
        adjacency[via].append(target)
    for source, via in first_hop:
        counts[source].update(
            t for t in adjacency[via] if t != source and (source, t) not in excluded
        )
    return sorted(
        (source, rank, target, n)
        for source, target_counts in counts.items()
        for rank, (target, n) in enumerate(
            sorted(target_counts.items(), key=lambda e: (-e[1], e[0])), 1
        )
        if rank <= k and n >= min_paths
    )


def network(seed, n_hubs):
    """Generate a sparse edge set with hubs and a few users who already follow all the lowest IDs."""
    rng, users = random.Random(seed), range(200)
    edges = {(rng.choice(users), rng.choice(users)) for _ in range(250)}
    for hub in rng.sample(users, n_hubs):
        degree = rng.choice([20, 60, 190]) if n_hubs < 10 else 20
        edges |= {(hub, neighbor) for neighbor in rng.sample(users, degree)}
        edges |= {(neighbor, hub) for neighbor in rng.sample(range(260), degree)}
        edges |= {(hub, -i) for i in range(1, 20)}
    edges |= {(user, -i) for user in range(200, 220) for i in range(220 - user, 20)}
    return {(a, b) for a, b in edges if a != b}


def make_edges(spark, edges):
    return materialize(make_follows(spark, edges).select("follower_id", "followee_id"))


@pytest.mark.parametrize(("n_hubs", "min_paths"), [(1, 1), (4, 1), (4, 2), (80, 1)])
def test_ranking_with_excluded_targets(spark, n_hubs, min_paths):
    edges = network(n_hubs, n_hubs)
    edges_df = make_edges(spark, edges)
    result = best_two_hop(
        edges_df, edges_df, 3, min_paths=min_paths, barred=edges_df, hub_paths=1
    )
    assert rows(result) == brute_force_top_targets(edges, edges, 3, min_paths, edges)


@pytest.mark.parametrize(("n_hubs", "min_paths"), [(1, 1), (4, 2), (80, 2)])
def test_symmetric_ranking(spark, no_broadcast, n_hubs, min_paths):
    edges = network(n_hubs, n_hubs)
    reversed_edges = {(b, a) for a, b in edges}
    result = best_two_hop(
        make_edges(spark, reversed_edges),
        make_edges(spark, edges),
        3,
        min_paths=min_paths,
        symmetric=True,
        hub_paths=1,
    )
    assert rows(result) == brute_force_top_targets(
        reversed_edges, edges, 3, min_paths, set()
    )


@pytest.mark.parametrize("hub_paths", [50_000, 10**9], ids=["one_hub", "no_hubs"])
def test_long_adjacency_lists_and_high_fanout_sources(spark, no_broadcast, hub_paths):
    edges = network(4, 4) | {(7, neighbor) for neighbor in range(8, 900)}
    edges |= {(8, neighbor) for neighbor in range(500, 1000)} | {
        (neighbor, 8) for neighbor in range(9, 300)
    }
    edges_df = make_edges(spark, edges)
    result = best_two_hop(edges_df, edges_df, 3, barred=edges_df, hub_paths=hub_paths)
    assert rows(result) == brute_force_top_targets(edges, edges, 3, 1, edges)


def test_symmetric_pair_can_be_excluded_in_one_direction(spark):
    edges = network(4, 4)
    reversed_edges = {(b, a) for a, b in edges}
    edges_df = make_edges(spark, edges)
    result = best_two_hop(
        make_edges(spark, reversed_edges),
        edges_df,
        3,
        barred=edges_df,
        symmetric=True,
        hub_paths=10**9,
    )
    assert rows(result) == brute_force_top_targets(reversed_edges, edges, 3, 1, edges)


def test_hubs_on_billions_of_paths_are_not_expanded(spark):
    hub_edges = spark.range(10, 60_010).select(
        "id", F.explode(F.lit([1, 2]).cast("array<bigint>"))
    )
    edges_df = materialize(hub_edges.union(hub_edges.select("col", "id")))
    result = best_two_hop(edges_df, edges_df, 2, barred=edges_df).filter(
        "source IN (1, 10, 500)"
    )
    assert rows(result) == [
        (1, 1, 2, 60_000),
        (10, 1, 11, 2),
        (10, 2, 12, 2),
        (500, 1, 10, 2),
        (500, 2, 11, 2),
    ]


def test_two_hundred_hubs_are_not_expanded(spark):
    # Expanding just the 137 hubs that do not fit in one 64-bit mask would produce 1.2 billion paths.
    pages = spark.range(1000, 4000).select(F.col("id").alias("source"))
    first_hop = materialize(
        pages.withColumn("via", F.explode(F.expr("sequence(0L, 199L)")))
    )
    second_hop = first_hop.select("via", F.col("source").alias("target"))
    assert find_hubs(first_hop, second_hop, depth=3).measures == {"n": 200}
    result = best_two_hop(first_hop, second_hop, 2, symmetric=True).filter(
        "source IN (1001, 3999)"
    )
    assert rows(result) == [
        (1001, 1, 1000, 200),
        (1001, 2, 1002, 200),
        (3999, 1, 1000, 200),
        (3999, 2, 1001, 200),
    ]


@pytest.mark.parametrize("n_hubs", [12, 90])
def test_ranking_with_distinct_hub_bitmasks(spark, n_hubs):
    rng = random.Random(n_hubs)
    edges = {
        (hub, page)
        for hub in range(n_hubs)
        for page in range(300)
        if rng.random() < 0.3
    }
    reversed_edges = {(b, a) for a, b in edges}
    result = best_two_hop(
        make_edges(spark, reversed_edges),
        make_edges(spark, edges),
        5,
        symmetric=True,
        hub_paths=1,
    )
    assert rows(result) == brute_force_top_targets(reversed_edges, edges, 5, 1, set())


def test_paths_between_given_pairs(spark, no_broadcast):
    edges = network(7, 4)
    edges_df = make_edges(spark, edges)
    column_pairs = ["source", "target"], ["source", "via"], ["via", "target"]
    result = paths_between(*(edges_df.toDF(*names) for names in column_pairs))
    expected = [
        (a, b, c) for a, b in edges for via, c in edges if via == b and (a, c) in edges
    ]
    assert rows(result.select("source", "via", "target")) == sorted(expected) != []


@pytest.mark.parametrize("hub_paths", [1, 10**9], ids=["hubs", "no_hubs"])
def test_counts_paths_for_requested_pairs_and_top_k(spark, hub_paths):
    edges, rng = network(4, 4), random.Random(0)
    requested = [
        (*rng.choices(range(-20, 270), k=2), rng.randrange(3)) for _ in range(3000)
    ]
    # Request enough pairs for one source that it is split across tasks.
    requested += [(7, target, 1) for target in range(-20, 9000)]
    ranked = brute_force_top_targets(edges, edges, len(edges), 1, edges)
    counts = {(source, target): n for source, _, target, n in ranked}
    tags = {(source, target): None for source, rank, target, _ in ranked if rank <= 3}
    tags |= {
        (a, b): tag for a, b, tag in sorted(requested) if a != b and (a, b) not in edges
    }

    edges_df = make_edges(spark, edges)
    requested_df = make_follows(spark, requested).select(
        "follower_id", "followee_id", "follow_time"
    )
    result = best_two_hop(
        edges_df,
        edges_df,
        3,
        barred=edges_df,
        wanted=materialize(requested_df),
        hub_paths=hub_paths,
    )
    assert result.columns == ["source", "target", "n_paths", "tag"]
    assert rows(result) == [
        (*pair, counts.get(pair, 0), tags[pair]) for pair in sorted(tags)
    ]
