"""Samples and broadcast lookup tables respect their size limits."""

import pytest
from pyspark.sql import functions as F

from kithwork.llm import corpus
from tests.support import get_query_plan, rows


@pytest.mark.parametrize("n_distinct", [0, 30, 50_000])
def test_bounded_sample_returns_distinct_rows_with_lowest_hashes(spark, n_distinct):
    duplicated_df = spark.range(3 * n_distinct).select(
        (F.col("id") % n_distinct).alias("id")
    )
    expected = duplicated_df.distinct().orderBy(F.xxhash64("id")).limit(100)
    assert rows(corpus.bounded_sample(duplicated_df, F.xxhash64("id"), 100)) == rows(
        expected
    )


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_small_lookup_tables(
    spark, no_broadcast, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_VALUES", 10)
    joined_df = spark.range(100).join(
        corpus.materialize_lookup_table(spark.range(n_rows)), "id"
    )
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast
