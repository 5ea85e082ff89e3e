"""Tests that two-hop rankings shuffle adjacency lists, not single paths, and keep tasks small."""

import re

from kithwork import session
from kithwork.operators.affinity import co_visited_pages, follow_suggestions
from tests.support import (
    make_activity,
    make_follows,
    get_query_plan,
    rows,
    get_shuffle_partition_counts,
)

# 500 users, each linked to the next ten, giving 50,000 two-hop paths.
RING = [(user, (user + step) % 500) for user in range(500) for step in range(1, 11)]


def shuffles_pairs(df):
    return bool(re.search(r"hashpartitioning\(source#\w+, target#", get_query_plan(df)))


def test_suggestions_partition_by_user_and_scale_with_path_count(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 2000)
    result = follow_suggestions(make_follows(spark, RING), k=2)
    assert not shuffles_pairs(result)
    assert get_shuffle_partition_counts([get_query_plan(result)], "source") == [26]
    assert rows(result.filter("user_id = 0")) == [(0, 1, 11, 10), (0, 2, 12, 9)]


def test_suggestions_partition_by_pair_for_skewed_user(spark):
    bot_edges = [(-2, -1), (-2, 1000), *((-1, page) for page in range(1000, 21_000))]
    result = follow_suggestions(make_follows(spark, RING + bot_edges), k=2)
    assert shuffles_pairs(result)
    assert rows(result.filter("user_id = -2")) == [(-2, 1, 1001, 1), (-2, 2, 1002, 1)]


def test_suggestions_ignore_nulls_duplicates_and_self_follows(spark):
    invalid = [(1, None), (None, 2), (2, None), (None, None), (1, 1), (2, 2)]
    follows = make_follows(
        spark, [(1, 2), (2, 1), (2, 3), (2, 4), (1, 4), *invalid] * 2
    )
    assert rows(follow_suggestions(follows)) == [(1, 1, 3, 1)]
    assert rows(follow_suggestions(make_follows(spark, invalid))) == []


def test_co_visits_partition_by_page_and_scale_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 2000)
    result = co_visited_pages(make_activity(spark, RING), k=3)
    assert not shuffles_pairs(result)
    assert 13 in get_shuffle_partition_counts([get_query_plan(result)], "source")
    assert rows(result.filter("page_id = 7")) == [
        (7, 1, 6, 9),
        (7, 2, 8, 9),
        (7, 3, 5, 8),
    ]


def test_co_visits_partition_by_pair_for_skewed_page(spark):
    visits = RING + [(user, 250) for user in range(500)]
    result = co_visited_pages(make_activity(spark, visits), k=1)
    assert shuffles_pairs(result)
    assert rows(result) == [
        (page, 1, 0 if page == 250 else 250, 10) for page in range(500)
    ]


def test_co_visits_ignore_nulls_and_duplicates(spark):
    invalid = [(None, 1), (None, 2), (None, 3), (1, None), (2, None), (None, None)]
    activity = make_activity(
        spark, [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), *invalid] * 2
    )
    assert rows(co_visited_pages(activity)) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert rows(co_visited_pages(make_activity(spark, invalid))) == []
