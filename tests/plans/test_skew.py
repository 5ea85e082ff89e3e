"""Check that skew-aware joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from kithwork.plans.skew import (
    HotKeys,
    join_dimension,
    join_large_dimension,
    tiled_join,
)
from tests.support import largest_partition_share, get_query_plan, recorded_plans, rows


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id % 1000 END"
    return spark.range(60_000).selectExpr(f"{key_expr} AS key", "id")


@pytest.fixture
def dimension(spark):
    return spark.range(500).selectExpr("CAST(id AS INT) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, facts, dimension, how):
    assert rows(join_dimension(facts, dimension, "key", how)) == rows(
        facts.join(dimension, "key", how)
    )


def test_join_dimension_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full join"):
        join_dimension(facts, dimension, "key", "full")


def test_hot_and_null_keys_are_distributed_across_partitions(
    no_broadcast, facts, dimension
):
    assert largest_partition_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(join_dimension(facts, dimension, "key", "left")) < 0.2
    )


def test_only_small_dimensions_are_broadcast(spark, facts, dimension):
    assert "BroadcastHashJoin" in get_query_plan(
        join_dimension(facts, dimension, "key", "left")
    )
    large_dimension = spark.range(10**10).toDF("key")
    assert "Broadcast" not in get_query_plan(
        join_dimension(facts, large_dimension, "key", "left")
    )


def test_small_fact_table_prefilters_dimension_with_semi_join(spark, dimension):
    small_facts = spark.range(498, 502).toDF("key")
    assert rows(join_large_dimension(small_facts, dimension, "key")) == rows(
        small_facts.join(dimension, "key", "left")
    )
    plan = get_query_plan(
        join_large_dimension(small_facts, spark.range(10**10).toDF("key"), "key")
    )
    assert "LeftSemi, BuildRight" in plan


def test_tiled_join_splits_key_skewed_on_both_sides(spark):
    left = spark.range(600).selectExpr("if(id < 500, 7, id % 10) AS key", "id AS a")
    right = spark.range(300).selectExpr("if(id < 200, 7, id % 20) AS key", "id AS b")
    tiled = tiled_join(left, right, "key", tile_rows=20)
    assert rows(tiled) == rows(left.join(right, "key"))
    assert largest_partition_share(tiled) < 0.3


def test_salt_count_is_proportional_to_key_frequency(spark):
    keys = spark.range(200_000).selectExpr(
        "if(id % 10 < 4, -1, if(id % 10 = 4, -2, id)) AS key"
    )
    replicated = HotKeys(keys).replicate(spark.range(-2, 1).toDF("key"), ["key"])
    assert rows(replicated.groupBy("key").count()) == [(-2, 4), (-1, 16), (0, 1)]


def test_joins_can_share_one_hot_key_detection_query(
    spark, no_broadcast, facts, dimension
):
    with recorded_plans(spark) as plans:
        hot_keys = HotKeys.at_either_end(facts)
        for join_key in facts.columns:
            join_dimension(
                facts, dimension.toDF(join_key, "value"), join_key, skewed_like=hot_keys
            )
    assert len(plans) == 1


def test_salted_join_supports_map_columns(no_broadcast, facts, dimension):
    tagged = facts.withColumn("tags", F.create_map("id", "id"))
    assert join_dimension(tagged, dimension, "key", "left").count() == facts.count()
