"""Graph queries match the brute-force reference implementations on full datasets."""

from collections import Counter

import pytest

from kithwork.graph import queries
from tests.graph import brute_force
from tests.support import rows, fetch_sql_rows


@pytest.fixture
def edges(data):
    return fetch_sql_rows(data, "SELECT follower_id, followee_id FROM follow_edges")


@pytest.fixture
def links(edges):
    return brute_force.clean_links(edges)


def test_influence_rank(spark, data, links):
    scores = dict(rows(queries.influence_rank(spark, data)))
    assert scores == pytest.approx(brute_force.page_rank(links), rel=0.01)
    assert not links or sum(scores.values()) == pytest.approx(1)


def test_hobby_influence(spark, data, links):
    fans = fetch_sql_rows(
        data, "SELECT page_id FROM user_profiles WHERE hobby = 'Hockey'"
    )
    expected = brute_force.attention_scores(links, [fan for (fan,) in fans])
    assert dict(rows(queries.hobby_influence(spark, data))) == pytest.approx(
        expected, rel=1e-9
    )


def test_connected_groups(spark, data, edges, links):
    profiles = fetch_sql_rows(data, "SELECT page_id FROM user_profiles")
    users = {user for ids in edges + profiles for user in ids} - {None}
    assert rows(
        queries.connected_groups(spark, data)
    ) == brute_force.connected_components(links, users)


def test_strong_groups(spark, data, links):
    assert rows(
        queries.strong_groups(spark, data)
    ) == brute_force.strongly_connected_components(links)


def test_hops_to_top_owner(spark, data, links):
    assert rows(
        queries.hops_to_top_owner(spark, data)
    ) == brute_force.hops_to_top_owner(links)


def test_core_numbers(spark, data, links):
    assert rows(queries.core_numbers(spark, data)) == brute_force.core_numbers(links)


def test_triangle_counts(spark, data, links):
    assert rows(queries.triangle_counts(spark, data)) == [
        (user, degree, count, pytest.approx(2 * count / max(degree * (degree - 1), 1)))
        for user, degree, count in brute_force.count_triangles(links)
    ]


def test_lookalike_followers(spark, data, links):
    assert rows(
        queries.lookalike_followers(spark, data)
    ) == brute_force.find_similar_pairs(links)


def test_friend_communities(spark, data, links):
    result = rows(queries.friend_communities(spark, data))
    mutual = links & brute_force.reverse_links(links)
    assert [row[:2] for row in result] == sorted(Counter(a for a, _ in mutual).items())

    community = {user: label for user, _, label in result}
    component = {
        user: label
        for user, label, _ in brute_force.connected_components(mutual, community)
    }
    for user, label in community.items():
        assert community[label] == label <= user
        assert component[label] == component[user]
    if len(result) >= 1000:
        assert brute_force.modularity(links, community) >= 0.8
