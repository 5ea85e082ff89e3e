"""Graph views of the follow records.

A *link* is a deduplicated edge from follower to followee, excluding self-follows. A *pair* is an
unordered pair of users. Both are plain aggregations, so partial aggregation combines duplicate
records before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.functions.rows import all_not_null

ENDPOINT_COLUMNS = ["follower_id", "followee_id"]


def distinct_user_ids(follows: DataFrame) -> DataFrame:
    """Return each distinct non-null endpoint as ``user_id``.

    Self-follows and records whose other endpoint is null are included.
    """
    endpoints = follows.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("user_id"))
    return endpoints.filter(all_not_null("user_id")).distinct()


def filter_valid_follows(follows: DataFrame) -> DataFrame:
    """Drop self-follows and records with a null endpoint."""
    return follows.filter(F.col("follower_id") != F.col("followee_id"))


def links(follows: DataFrame) -> DataFrame:
    """Return the deduplicated ``follower_id`` and ``followee_id`` of valid follows."""
    return filter_valid_follows(follows).select(*ENDPOINT_COLUMNS).distinct()


def timed_links(follows: DataFrame) -> DataFrame:
    """Return each link with its earliest ``follow_time``, dropping links with no timestamp."""
    timestamped_follows = filter_valid_follows(follows).filter(
        all_not_null("follow_time")
    )
    return timestamped_follows.groupBy(*ENDPOINT_COLUMNS).agg(
        F.min("follow_time").alias("follow_time")
    )


def with_pair_key(follows: DataFrame) -> DataFrame:
    """Add the pair key (``lo_id``, ``hi_id``) and ``is_up``, true if the follower is ``lo_id``."""
    return follows.filter(all_not_null(*ENDPOINT_COLUMNS)).withColumns(
        {
            "lo_id": F.least(*ENDPOINT_COLUMNS),
            "hi_id": F.greatest(*ENDPOINT_COLUMNS),
            "is_up": F.col("follower_id") <= F.col("followee_id"),
        }
    )


def aggregate_pairs(follows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count records per pair: ``n_up`` from ``lo_id`` to ``hi_id`` and ``n_down`` in reverse.

    One aggregation covers both directions, whereas a self-join would shuffle the records twice.
    Self-follows count toward ``n_up``. ``extra_aggs`` are additional aggregate expressions over
    the output of ``with_pair_key``.
    """
    is_up = F.col("is_up")
    return (
        with_pair_key(follows)
        .groupBy("lo_id", "hi_id")
        .agg(
            F.count_if(is_up).alias("n_up"),
            F.count_if(~is_up).alias("n_down"),
            *extra_aggs
        )
    )


def aggregate_timed_pairs(follows: DataFrame) -> DataFrame:
    """Return ``aggregate_pairs`` with each direction's first hour, ``up_time`` and ``down_time``."""
    is_up = F.col("is_up")
    follow_time = F.col("follow_time")
    return aggregate_pairs(
        follows,
        F.min(F.when(is_up, follow_time)).alias("up_time"),
        F.min(F.when(~is_up, follow_time)).alias("down_time"),
    )


def is_mutual() -> Column:
    """Return a predicate matching ``aggregate_pairs`` rows with records in both directions."""
    return F.least("n_up", "n_down") > 0


def one_way_endpoints() -> list[Column]:
    """Return ``follower_id`` and ``followee_id`` columns for non-mutual ``aggregate_pairs`` rows."""
    is_up = F.col("n_up") > 0
    lo_id = F.col("lo_id")
    hi_id = F.col("hi_id")
    return [
        F.when(is_up, lo_id).otherwise(hi_id).alias("follower_id"),
        F.when(is_up, hi_id).otherwise(lo_id).alias("followee_id"),
    ]


def undirected_pairs(follows: DataFrame) -> DataFrame:
    """Return ``lo_id`` and ``hi_id`` of each undirected edge, excluding self-follows."""
    return aggregate_pairs(filter_valid_follows(follows)).select("lo_id", "hi_id")


def mutual_pairs(follows: DataFrame) -> DataFrame:
    """Return ``lo_id`` and ``hi_id`` of users who follow each other."""
    return aggregate_pairs(follows).filter(is_mutual()).select("lo_id", "hi_id")
