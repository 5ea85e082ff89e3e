"""Graph topologies that stress iterative algorithms: long chains, cycles, hubs and near ties."""

import random
from fractions import Fraction
from itertools import pairwise, permutations

import pytest

from kithwork.graph import communities, cores, groups, influence, lookalikes, paths
from tests.graph import brute_force
from tests.support import make_follows, make_profiles, rows


def shuffled(ids):
    return random.Random(0).sample(list(ids), len(ids))


def make_ring(ids):
    return set(pairwise([*ids, ids[0]]))


def test_disjoint_random_graphs_match_brute_force(spark):
    rng, ids = random.Random(1), shuffled(range(3000))
    links = brute_force.clean_links(
        rng.choices(ids[start : start + 12], k=2)
        for start in range(0, 3000, 12)
        for _ in range(rng.choice([6, 12, 18, 25, 60]))
    )
    follows = make_follows(spark, links)
    users = brute_force.get_users(links)
    components = groups.connected_groups(follows, make_profiles(spark, []))
    assert rows(components) == brute_force.connected_components(links, users)
    assert rows(
        groups.strong_groups(follows)
    ) == brute_force.strongly_connected_components(links)
    assert rows(cores.core_numbers(follows)) == brute_force.core_numbers(links)


def test_long_chain_is_one_connected_component(spark):
    follows = make_follows(spark, pairwise(range(3000)))
    result = groups.connected_groups(follows, make_profiles(spark, []))
    assert rows(result) == [(user, 0, 3000) for user in range(3000)]


def test_cycles_linked_one_way_are_separate_strong_components(spark):
    ids = shuffled(range(700))
    links = make_ring(ids[:500]) | make_ring(ids[500:600]) | set(pairwise(ids[499:]))
    result = groups.strong_groups(make_follows(spark, links))
    assert rows(result) == brute_force.strongly_connected_components(links)


def test_shortest_paths_have_no_hop_limit_and_break_ties_by_lowest_id(spark):
    links = set(pairwise(range(100, 0, -1))) | {
        (200, 1),
        (300, 200),
        (300, 2),
        (1, 400),
    }
    result = rows(paths.hops_to_top_owner(make_follows(spark, links)))
    assert result == brute_force.hops_to_top_owner(links)
    assert {(100, 99, 99), (300, 2, 2), (400, None, None), (1, 0, None)} <= set(result)


def test_core_numbers_for_clique_with_long_tail(spark):
    links = (
        set(permutations(range(6), 2))
        | set(pairwise(range(5, 120)))
        | make_ring(range(200, 230))
    )
    assert rows(
        cores.core_numbers(make_follows(spark, links))
    ) == brute_force.core_numbers(links)


def test_pagerank_propagates_from_hub_to_end_of_chain(spark):
    links = (
        {(follower, 0) for follower in range(100, 1500)}
        | set(pairwise(range(45)))
        | {(44, 43)}
    )
    scores = dict(rows(influence.influence_rank(make_follows(spark, links))))
    assert scores == pytest.approx(brute_force.page_rank(links), rel=0.01)


def test_isolated_seed_users_retain_all_pagerank_mass(spark):
    profiles = make_profiles(spark, [(user, "a", "b", 1, "Hockey") for user in (1, 2)])
    result = influence.hobby_influence(make_follows(spark, [(3, 4), (1, 1)]), profiles)
    assert rows(result) == [(1, 0.5), (2, 0.5)]


def test_hub_does_not_merge_communities(spark):
    cliques = [range(start, start + 6) for start in range(1, 121, 6)]
    links = {link for clique in cliques for link in permutations([0, *clique], 2)}
    result = rows(communities.friend_communities(make_follows(spark, links)))
    community = {user: label for user, _, label in result}
    assert all(len({community[user] for user in clique}) == 1 for clique in cliques)
    assert len(set(community.values())) >= len(cliques)


def test_chain_with_ascending_ids_splits_into_communities(spark):
    links = set(pairwise(range(1000))) | set(pairwise(range(999, -1, -1)))
    result = rows(communities.friend_communities(make_follows(spark, links)))
    assert (
        brute_force.modularity(links, {user: label for user, _, label in result}) >= 0.6
    )


def test_mutual_pair_forms_one_community(spark):
    result = communities.friend_communities(
        make_follows(spark, [(1, 2), (2, 1), (2, 3)])
    )
    assert rows(result) == [(1, 1, 1), (2, 1, 1)]


def test_lookalikes_match_within_and_across_groups_of_identical_accounts(spark):
    page_sets = [range(10), range(12), range(50, 60), range(9)]
    links = {(user, page) for user in range(1000, 1080) for page in page_sets[user % 4]}
    result = rows(lookalikes.lookalike_followers(make_follows(spark, links)))
    assert result == brute_force.find_similar_pairs(links)
    assert len(result) == 40 * 39 // 2 + 20 * 19 // 2


@pytest.mark.parametrize(
    ("threshold", "min_links"), [(Fraction(3, 5), 10), (Fraction(1, 2), 1)]
)
def test_finds_all_lookalikes_near_threshold(spark, threshold, min_links):
    rng = random.Random(3)
    links = {
        (user, page)
        for user in range(1000, 1250)
        for page in rng.sample(
            range(user % 4 * 9, user % 4 * 9 + 20), rng.randint(1, 19)
        )
    }
    result = lookalikes.lookalike_followers(
        make_follows(spark, links), float(threshold), min_links
    )
    expected = brute_force.find_similar_pairs(links, threshold, min_links)
    assert float(threshold) in {similarity for *_, similarity in expected}
    assert rows(result) == expected
