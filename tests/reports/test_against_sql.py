"""Check that each report matches its reference SQL query."""

from kithwork.reports import queries, sql
from tests.support import assert_matches_sql, parametrize_queries

CASES = {
    queries.hobby_frequency: sql.HOBBY_FREQUENCY,
    queries.top_pages: sql.TOP_PAGES,
    queries.profiles_by_hobby: sql.PROFILES_BY_HOBBY,
    queries.profiles_by_hobby_short: sql.PROFILES_BY_HOBBY_SHORT,
    queries.following_counts: sql.FOLLOWING_COUNTS,
    queries.user_activity_summary: sql.USER_ACTIVITY_SUMMARY,
    queries.above_average_owners: sql.ABOVE_AVERAGE_OWNERS,
    queries.inactive_users: sql.INACTIVE_USERS,
    queries.inactive_users_floor: sql.INACTIVE_USERS_FLOOR,
    queries.one_way_followers: sql.ONE_WAY_FOLLOWERS,
    queries.one_way_followers_counted: sql.ONE_WAY_FOLLOWERS_COUNTED,
    queries.word_count: sql.WORD_COUNT,
    queries.one_way_followers_resume: sql.ONE_WAY_FOLLOWS_PER_USER,
}


@parametrize_queries(CASES)
def test_matches_sql(spark, data, query, statement):
    assert_matches_sql(query(spark, data), data, statement)
