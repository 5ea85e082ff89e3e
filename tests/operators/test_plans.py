"""Tests for the query plan properties that scalability depends on."""

import pytest

from kithwork.operators import queries
from tests.support import get_query_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(queries.inactive_users_all(spark, small_data), "formatted")
    assert "GreaterThan(action_time,997840)" in plan
    assert "ReadSchema: struct<by_who:bigint,action_time:bigint>" in plan


@pytest.mark.parametrize("query", [queries.mutual_follows, queries.one_way_follows])
def test_reciprocity_queries_use_single_shuffle(spark, small_data, query):
    assert (
        get_query_plan(query(spark, small_data)).count("Exchange hashpartitioning") == 1
    )
