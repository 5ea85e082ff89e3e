"""Tests that each operator matches its reference SQL query."""

from kithwork.operators import queries, sql
from tests.support import assert_matches_sql, parametrize_queries

CASES = {
    queries.page_access_counts: sql.PAGE_ACCESS_COUNTS,
    queries.top_pages_by_region: sql.TOP_PAGES_BY_REGION,
    queries.trending_pages: sql.TRENDING_PAGES,
    queries.in_degrees: sql.IN_DEGREES,
    queries.follower_counts: sql.FOLLOWER_COUNTS,
    queries.average_followers: sql.AVERAGE_FOLLOWERS,
    queries.above_average_owners_all: sql.ABOVE_AVERAGE_OWNERS_ALL,
    queries.degree_distribution: sql.DEGREE_DISTRIBUTION,
    queries.follower_growth: sql.FOLLOWER_GROWTH,
    queries.follow_bursts: sql.FOLLOW_BURSTS,
    queries.adjacency_lists: sql.ADJACENCY_LISTS,
    queries.pair_edge_counts: sql.PAIR_EDGE_COUNTS,
    queries.mutual_follows: sql.MUTUAL_FOLLOWS,
    queries.same_region_follows: sql.SAME_REGION_FOLLOWS,
    queries.one_way_follows: sql.ONE_WAY_FOLLOWS,
    queries.one_way_rule_differences: sql.ONE_WAY_RULE_DIFFERENCES,
    queries.region_follow_matrix: sql.REGION_FOLLOW_MATRIX,
    queries.last_activity: sql.LAST_ACTIVITY,
    queries.inactive_users_all: sql.INACTIVE_USERS_ALL,
    queries.inactive_follower_share: sql.INACTIVE_FOLLOWER_SHARE,
    queries.inactivity_by_region_hobby: sql.INACTIVITY_BY_REGION_HOBBY,
    queries.activity_sessions: sql.ACTIVITY_SESSIONS,
    queries.rolling_active_users: sql.ROLLING_ACTIVE_USERS,
    queries.cohort_retention: sql.COHORT_RETENTION,
    queries.follower_visit_share: sql.FOLLOWER_VISIT_SHARE,
    queries.visit_before_follow: sql.VISIT_BEFORE_FOLLOW,
    queries.follow_suggestions: sql.FOLLOW_SUGGESTIONS,
    queries.co_visited_pages: sql.CO_VISITED_PAGES,
    queries.hobby_affinity: sql.HOBBY_AFFINITY,
    queries.dangling_references: sql.DANGLING_REFERENCES,
    queries.user_scorecard: sql.USER_SCORECARD,
    queries.activity_feed: sql.ACTIVITY_FEED,
    queries.engagement_funnel: sql.ENGAGEMENT_FUNNEL,
}


@parametrize_queries(CASES)
def test_matches_sql(spark, data, query, statement):
    assert_matches_sql(query(spark, data), data, statement)
