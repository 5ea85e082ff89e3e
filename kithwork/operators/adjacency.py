"""Adjacency lists of each user's followers and followees."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize
from kithwork.functions.numbers import ceil_div
from kithwork.functions.rows import explode_rows, all_not_null
from kithwork.operators.links import ENDPOINT_COLUMNS
from kithwork.plans.skew import join_dimension

_LIST_COLUMNS = ["following_ids", "follower_ids"]
_LOG_ODDS = math.log(1e9)


def adjacency_shards(follows: DataFrame, shard_size: int = 10_000) -> DataFrame:
    """Return each user's sorted lists as ``n_shards`` rows of at most ``shard_size`` ids each.

    Most users fit in shard 0. Prefer this format for storage and serving, because row and task
    sizes do not grow with a user's degree. Duplicate follows are preserved. Ids are
    hash-partitioned with headroom, so that fewer than one shard in a billion exceeds the size.
    """
    # Find the mean size m at which Bernstein's bound, exp(-d^2 / (2m + 2d/3)), gives those odds.
    headroom = (
        math.sqrt(4 * _LOG_ODDS**2 / 9 + 2 * _LOG_ODDS * shard_size) - 2 * _LOG_ODDS / 3
    )
    target_size = int(shard_size - headroom)
    if target_size < 1:
        raise ValueError("shard_size must be at least 18")
    null_id = F.lit(None).cast("bigint")
    directions = explode_rows(
        ["user_id", *_LIST_COLUMNS],
        ["follower_id", "followee_id", null_id],
        ["followee_id", null_id, "follower_id"],
    )
    endpoints = follows.filter(all_not_null(*ENDPOINT_COLUMNS)).select(
        "rel_id", directions
    )
    hot_users = materialize(
        endpoints.groupBy("user_id")
        .count()
        .filter(F.col("count") > shard_size)
        .select("user_id", ceil_div(F.col("count"), target_size).alias("n_shards"))
    )
    return (
        join_dimension(endpoints, hot_users, "user_id", "left")
        .fillna({"n_shards": 1})
        .groupBy(
            "user_id",
            F.pmod(F.xxhash64("rel_id"), "n_shards").alias("shard_no"),
            "n_shards",
        )
        .agg(
            *(F.sort_array(F.collect_list(name)).alias(name) for name in _LIST_COLUMNS)
        )
    )


def adjacency_lists(follows: DataFrame, shard_size: int = 10_000) -> DataFrame:
    """Return one row per user with both complete adjacency lists, in ascending order.

    The lists are collected per shard, so the final aggregation only merges arrays. A Spark row is
    still limited to 2 GB, about 250 million ids. Use ``adjacency_shards`` for larger lists.
    """

    def merge_shards(name: str) -> Column:
        return F.sort_array(F.flatten(F.collect_list(name))).alias(name)

    return (
        adjacency_shards(follows, shard_size)
        .groupBy("user_id")
        .agg(*map(merge_shards, _LIST_COLUMNS))
    )
