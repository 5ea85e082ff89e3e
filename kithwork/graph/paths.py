"""Shortest paths in the follow graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.graph.edges import EdgeSet, count_degrees, is_own, build_self_loops
from kithwork.operators.links import links
from kithwork.plans.skew import join_dimension

_MAX_STEPS_PER_PASS = 16


@tidy
def hops_to_top_owner(follows: DataFrame) -> DataFrame:
    """Run ``hops_to`` for the page with the most distinct followers, breaking ties by lowest id."""
    stored_links = materialize(links(follows))
    top_page = (
        stored_links.groupBy("followee_id")
        .count()
        .orderBy(F.desc("count"), "followee_id")
        .limit(1)
    )
    return hops_to(stored_links, top_page.select(F.col("followee_id").alias("user_id")))


@tidy
def hops_to(stored_links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each linked user's minimum ``hops`` to any of ``targets``, and the path's ``next_id``.

    ``next_id`` is the lowest followee id that is one hop closer. Both are null if no path exists.

    Runs a breadth-first search from the targets toward their followers. Most users are reached in
    the first few hops, and their edges are then pruned. Later passes work on the small remaining
    graph and cover more hops at a time.
    """
    null_next_id = F.lit(None).cast("bigint").alias("next_id")
    frontier = materialize(
        targets.select("user_id", F.lit(0).alias("hops"), null_next_id)
    )
    visited, depth = [frontier], 0
    reversed_edges = stored_links.select("followee_id", "follower_id").toDF(
        "src", "dst"
    )
    remaining_edges = MaterializedTable(_exclude_edges_into(reversed_edges, frontier))
    while True:
        n_steps = min(3 ** len(visited), _MAX_STEPS_PER_PASS)
        depth += n_steps
        unvisited = remaining_edges.rows.select(
            F.col("dst").alias("user_id")
        ).distinct()
        with EdgeSet(remaining_edges.rows.union(build_self_loops(unvisited))) as edges:
            for _ in range(n_steps):
                frontier = _expand_frontier(edges, frontier)
            layers = MaterializedTable(frontier, deepest=F.max("hops"))
        visited.append(layers.rows)
        if layers.measures["deepest"] != depth:
            break
        remaining_edges.replace(_exclude_edges_into(remaining_edges.rows, layers.rows))
        frontier = layers.rows.filter(F.col("hops") == depth)
    remaining_edges.discard()
    users = count_degrees(stored_links, "n_links").select("user_id")
    return users.join(reduce(DataFrame.union, visited), "user_id", "left")


def _expand_frontier(edges: EdgeSet, frontier: DataFrame) -> DataFrame:
    """Advance one hop. All senders that first reach a user in the same step are equidistant."""
    hops = F.min(F.col("hops") + (~is_own()).cast("int"))
    next_id = F.coalesce(F.min(F.when(is_own(), F.col("next_id"))), F.min("src"))
    return (
        edges.send(frontier)
        .groupBy("user_id")
        .agg(hops.alias("hops"), next_id.alias("next_id"))
    )


def _exclude_edges_into(edges: DataFrame, users: DataFrame) -> DataFrame:
    excluded = users.select(F.col("user_id").alias("dst"))
    return join_dimension(edges, excluded, "dst", "left_anti").select("src", "dst")
