"""Entry points that run the graph algorithms on a data directory's typed tables."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.graph import (
    cascades,
    communities,
    cores,
    groups,
    influence,
    lookalikes,
    paths,
    triangles,
)
from kithwork.sources.tables import Tables


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every linked user by PageRank."""
    return influence.influence_rank(Tables(spark, data_dir).follows)


def hobby_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by personalised PageRank seeded with hockey fans."""
    tables = Tables(spark, data_dir)
    return influence.hobby_influence(tables.follows, tables.profiles)


def connected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the follow graph."""
    tables = Tables(spark, data_dir)
    return groups.connected_groups(tables.follows, tables.profiles)


def strong_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the follow graph."""
    return groups.strong_groups(Tables(spark, data_dir).follows)


def hops_to_top_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's shortest path to the most followed page."""
    return paths.hops_to_top_owner(Tables(spark, data_dir).follows)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number."""
    return cores.core_numbers(Tables(spark, data_dir).follows)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each user belongs to."""
    return triangles.triangle_counts(Tables(spark, data_dir).follows)


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities among mutual followers."""
    return communities.friend_communities(Tables(spark, data_dir).follows)


def lookalike_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that follow nearly the same pages."""
    return lookalikes.lookalike_followers(Tables(spark, data_dir).follows)


def follow_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each follow of a page back to the root of its cascade."""
    return cascades.follow_cascades(Tables(spark, data_dir).follows)
