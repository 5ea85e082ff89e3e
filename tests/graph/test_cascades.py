"""Follow cascades are traced exactly, regardless of depth."""

from kithwork.graph import queries, sql
from kithwork.graph.cascades import follow_cascades
from tests.support import assert_matches_sql, make_follows, rows


def test_matches_sql(spark, data):
    assert_matches_sql(queries.follow_cascades(spark, data), data, sql.FOLLOW_CASCADES)


def test_long_chain_resolves_to_root(spark):
    edges = [(user, 0, user) for user in range(1, 40)] + [
        (n + 1, n, 0) for n in range(1, 39)
    ]
    result = follow_cascades(make_follows(spark, edges)).filter("page_id = 0")
    assert rows(result) == [
        (0, user, user - 1 or None, 1, user - 1) for user in range(1, 40)
    ]


def test_parent_is_latest_strictly_earlier_adopter(spark):
    user_follows = [(9, 1, 1), (9, 2, 1), (9, 3, 1), (9, 4, 1), (9, 5, 50)]
    adoptions = [
        (1, 0, 10),
        (2, 0, 20),
        (3, 0, 20),
        (4, 0, 50),
        (5, 0, 30),
        (9, 0, 50),
        (9, 0, 99),
    ]
    result = follow_cascades(make_follows(spark, user_follows + adoptions))
    assert rows(result.filter("page_id = 0 AND user_id = 9")) == [(0, 9, 2, 2, 1)]
