"""Tests for ranking and row numbering."""

import pytest
from pyspark.sql import functions as F

from kithwork.plans import ranking
from kithwork.session import using_settings
from tests.support import get_query_plan, rows


def test_top_k_applies_group_limit_before_shuffle(spark):
    ranked = ranking.top_k_per_group(
        spark.range(99).selectExpr("id % 2 AS g", "id"), "g", ["id"], 2
    )
    assert rows(ranked) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    assert "Partial" in get_query_plan(ranked).partition("Exchange")[2]


@pytest.mark.parametrize("max_broadcast_runs", [0, 100])
def test_row_numbers_follow_sort_order_across_partitions(
    spark, no_broadcast, monkeypatch, max_broadcast_runs
):
    monkeypatch.setattr(ranking, "_MAX_BROADCAST_RUNS", max_broadcast_runs)
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ranking.add_row_numbers(spark.range(5000), [F.desc("id")], "no")
    assert rows(numbered) == [
        (row_number, 5000 - row_number) for row_number in range(1, 5001)
    ]


def test_is_above_mean_does_not_lose_precision(spark):
    counts = spark.range(2).selectExpr(f"id + {2**60} AS n")
    assert rows(counts.filter(ranking.is_above_mean(counts, "n"))) == [(2**60 + 1,)]
    equal_counts = spark.range(3).selectExpr("5L AS n")
    assert rows(equal_counts.filter(ranking.is_above_mean(equal_counts, "n"))) == []
