"""PageRank scores are shuffled once per iteration, regardless of how many tasks read them."""

import random

import pytest

from kithwork.graph import edges, influence
from tests.graph import brute_force
from tests.support import make_follows, make_profiles, recorded_plans, rows


def network():
    rng = random.Random(0)
    random_edges = (rng.choices(range(200), k=2) for _ in range(900))
    return brute_force.clean_links(random_edges) | {(user, 200) for user in range(200)}


def test_edge_partitions_reuse_score_shuffle(spark, monkeypatch):
    follows = make_follows(spark, network())
    baseline = dict(rows(influence.influence_rank(follows)))
    monkeypatch.setattr(edges, "_BYTES_PER_SIDE", 10_000, raising=False)
    with recorded_plans(spark) as plans:
        partitioned = dict(rows(influence.influence_rank(follows)))
    iteration_plans = [plan for plan in plans if "partial_sum((score" in plan]
    assert iteration_plans
    assert all("ReusedExchange" in plan for plan in iteration_plans)
    assert partitioned == pytest.approx(baseline, rel=1e-12)
    assert partitioned == pytest.approx(brute_force.page_rank(network()), rel=0.01)


def test_hobby_influence_is_independent_of_edge_partitioning(spark, monkeypatch):
    follows = make_follows(spark, network())
    fans = make_profiles(spark, [(user, "a", "b", 1, "Hockey") for user in (1, 2, 999)])
    baseline = dict(rows(influence.hobby_influence(follows, fans, steps=3)))
    monkeypatch.setattr(edges, "_BYTES_PER_SIDE", 10_000)
    partitioned = dict(rows(influence.hobby_influence(follows, fans, steps=3)))
    assert partitioned == pytest.approx(baseline, rel=1e-12)
