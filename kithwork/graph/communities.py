"""Community detection on the mutual-follow graph."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.functions.draws import KeyedRandom
from kithwork.graph.edges import (
    EdgeSet,
    to_bidirectional_edges,
    count_degrees,
    is_own,
    build_self_loops,
)
from kithwork.operators.links import mutual_pairs
from kithwork.plans.skew import join_dimension


@tidy
def friend_communities(follows: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return ``n_friends`` and ``community_id`` (lowest member id) for users with a mutual follow.

    Uses modularity-based label propagation (Barber and Clark, "Detecting network communities by
    propagating labels under constraints", 2009). Each user joins the community where their friend
    count most exceeds the count expected for its size, which prevents a hub from collapsing the
    graph into one community. Iteration stops when modularity improves by at most ``min_gain``.
    """
    pairs = MaterializedTable(mutual_pairs(follows), n=F.count("*"))
    n_ends = 2 * pairs.measures["n"]
    degrees = materialize(count_degrees(pairs.rows, "n_friends"))
    if not n_ends:
        return degrees.withColumn("community_id", F.col("user_id"))

    friend_edges = join_dimension(
        to_bidirectional_edges(pairs.rows), degrees.toDF("dst", "n_friends"), "dst"
    )
    # Labels break ties, so randomize them: ids that increase along a path might only shift along it.
    singletons = MaterializedTable(
        degrees.withColumn("label", KeyedRandom(F.col("user_id")).bits("label"))
    )
    with EdgeSet(
        friend_edges.unionByName(build_self_loops(degrees, "n_friends"))
    ) as edges:
        members = _optimize_modularity(singletons, edges, n_ends, min_gain)
    community_ids = members.groupBy("label").agg(F.min("user_id").alias("community_id"))
    return join_dimension(members, community_ids, "label").select(
        "user_id", "n_friends", "community_id"
    )


@tidy
def _optimize_modularity(
    members: MaterializedTable, edges: EdgeSet, n_ends: int, min_gain: float
) -> DataFrame:
    """Iterate until modularity converges, and return the better of the last two assignments."""
    prev_members, modularity = None, -math.inf
    for iteration in itertools.count():
        next_members = MaterializedTable(
            _reassign_labels(members.rows, edges, n_ends, iteration),
            total=F.sum("surplus"),
        )
        prev_modularity = modularity
        modularity = next_members.measures["total"] / n_ends
        if modularity <= prev_modularity + min_gain:
            return (members if modularity >= prev_modularity else prev_members).rows
        if prev_members:
            prev_members.discard()
        prev_members, members = members, next_members


def _reassign_labels(
    members: DataFrame, edges: EdgeSet, n_ends: int, iteration: int
) -> DataFrame:
    """Return each user's next label and pre-update modularity contribution (``surplus``)."""
    volumes = members.groupBy("label").agg(F.sum("n_friends").alias("volume"))
    messages = join_dimension(members.select("user_id", "label"), volumes, "label")
    candidates = (
        edges.send(messages)
        .groupBy("user_id", "n_friends", "label", "volume")
        .agg(
            F.count_if(~is_own()).alias("n_inside"),
            F.bool_or(is_own()).alias("is_home"),
        )
    )

    def modularity_contribution(volume: Column) -> Column:
        return F.col("n_inside") - F.col("n_friends") * (volume / n_ends)

    is_current = F.col("is_home")
    volume = F.col("volume")
    volume_without_user = F.when(is_current, volume - F.col("n_friends")).otherwise(
        volume
    )
    # Break near ties in favor of the larger community so small ones merge in few iterations.
    score = F.floor(10 * modularity_contribution(volume_without_user) + 0.5)
    sort_key = F.struct("volume", "label")
    best_candidates = candidates.groupBy("user_id", "n_friends").agg(
        F.max_by(sort_key, F.struct(score, sort_key)).alias("best"),
        F.max(F.when(is_current, sort_key)).alias("home"),
        F.max(F.when(is_current, modularity_contribution(volume))).alias("surplus"),
    )

    # Updates are synchronous, so restrict moves to a smaller community to prevent oscillation:
    # two neighbors would otherwise swap labels indefinitely.
    best, current = F.col("best"), F.col("home")
    has_other_members = current.volume > F.col("n_friends")
    can_move_to_smaller = has_other_members & KeyedRandom(
        F.col("user_id"), iteration
    ).coin("move")
    label = F.when((best > current) | can_move_to_smaller, best.label).otherwise(
        current.label
    )
    return best_candidates.select(
        "user_id", "n_friends", label.alias("label"), "surplus"
    )
