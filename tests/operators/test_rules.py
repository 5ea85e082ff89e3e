"""Operator edge cases, using datasets small enough to verify by hand."""

from kithwork.functions.sql import ONE_WAY_EDGES
from kithwork.operators import (
    adjacency,
    attribution,
    engagement,
    followers,
    pages,
    reciprocity,
)
from kithwork.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    make_activity,
    make_follows,
    make_profiles,
    rows,
)


def test_session_continues_after_two_hour_gap_and_ends_after_three(spark):
    activity_df = make_activity(
        spark, [(1, 7, 10), (1, 7, 10), (1, 8, 12), (1, None, 15), (1, 9, None)]
    )
    sessions = engagement.activity_sessions(activity_df.union(activity_df))
    assert rows(sessions) == [(1, 10, 12, 3, 2), (1, 15, 15, 1, 0)]


def test_rolling_active_users_expire_at_window_boundary(spark):
    user_days = [(1, 0), (2, 29), (2, 30), (3, 89), (3, 90)]
    activity_df = make_activity(
        spark, [(user, None, day * 24) for user, day in user_days]
    )
    assert rows(engagement.rolling_active_users(activity_df)) == [
        (0, 1, 1, 1),
        (29, 1, 2, 2),
        (30, 1, 1, 2),
        (89, 1, 1, 3),
        (90, 1, 1, 2),
    ]


def test_follow_bursts_count_distinct_pages_in_24_hour_window(spark):
    events = [(1, 10, 0), (1, 11, 23), (1, 12, 100), (1, 13, 100)]
    events += [(2, 10, 0), (2, 11, 24), (2, 10, 24), (2, 2, 24)]
    assert rows(
        followers.follow_bursts(make_follows(spark, events), min_follows=2)
    ) == [(1, 0, 2)]


def test_follow_is_attributed_to_latest_visit_at_or_before_follow_time(spark):
    follows = make_follows(
        spark, [(1, 2, 4), (1, 2, 5), (1, 2, 8), (1, 2, 8), (2, 1, 9)]
    )
    activity_df = make_activity(spark, [(1, 2, 5), (1, 2, 5), (1, 2, 9), (1, 2, None)])
    assert rows(
        attribution.visit_before_follow(follows, activity_df).drop("action_type")
    ) == [
        (1, None, None),
        (2, 2, 0),
        (3, 2, 3),
        (4, 2, 3),
        (5, None, None),
    ]


def test_top_pages_pads_with_unvisited_profiles_in_id_order(spark):
    profiles = make_profiles(spark, [(user, " a ", None, 1, "c") for user in (5, 3, 4)])
    assert rows(
        pages.top_pages(make_activity(spark, [(1, 9), (1, 5)]), profiles, k=3)
    ) == [
        (1, 5, "a", "UNKNOWN", 1),
        (2, 9, "UNKNOWN", "UNKNOWN", 1),
        (3, 3, "a", "UNKNOWN", 0),
    ]


def test_shards_respect_size_limit_and_merge_into_full_adjacency_lists(
    spark, awkward_data
):
    follows = Tables(spark, awkward_data).follows
    shards = rows(adjacency.adjacency_shards(follows, shard_size=100))
    assert (
        max(len(following) + len(followed) for *_, following, followed in shards) <= 100
    )
    assert len({shard[:2] for shard in shards}) == len(shards)
    unsharded = rows(adjacency.adjacency_lists(follows, shard_size=10**9))
    assert rows(adjacency.adjacency_lists(follows, shard_size=100)) == unsharded


def test_single_plan_one_way_followers_matches_sql(spark, data):
    tables = Tables(spark, data)
    expected_sql = (
        f"SELECT DISTINCT follower_id AS user_id, nickname FROM ({ONE_WAY_EDGES})"
    )
    result = reciprocity.one_way_followers(tables.follows, tables.profiles)
    assert_matches_sql(result, data, expected_sql)


def test_one_way_variants_match_without_duplicates_or_unknown_regions(
    spark, sample_data
):
    tables = Tables(spark, sample_data)
    edges = reciprocity.same_region_edges(tables.follows, tables.profiles)
    counted = rows(reciprocity.one_way_followers_counted(edges, tables.profiles))
    assert counted == rows(reciprocity.one_way_followers(edges, tables.profiles)) != []
