"""K-core decomposition: a user's core number is the largest k whose k-core contains the user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.graph.edges import (
    EdgeSet,
    to_bidirectional_edges,
    count_degrees,
    is_own,
    build_self_loops,
)
from kithwork.operators.links import undirected_pairs
from kithwork.session import small_shuffle_conf

_INITIAL_STEPS = 6
_PEELING_STEPS = 40
# Keep query plans short: each task reports metrics for all preceding steps in its plan.
_STEPS_PER_BLOCK = 5


@tidy
def core_numbers(follows: DataFrame) -> DataFrame:
    """Return the exact ``core_number`` and ``n_neighbours`` of every non-isolated user.

    Each user's level starts at their degree and is repeatedly replaced by the h-index of their
    neighbours' levels, converging to the core number (Montresor, De Pellegrini and Miorandi,
    "Distributed k-core decomposition", 2013). Large decreases happen in the first iterations. The
    rest is a long cascade of single-level demotions, which ``_propagate_demotions`` handles far
    more cheaply. From then on, only demoted users and those who lost support are recomputed.
    """
    spark = follows.sparkSession
    pairs = MaterializedTable(undirected_pairs(follows), n=F.count("*"))
    users = materialize(count_degrees(pairs.rows, "n_neighbours"))
    n_unsupported = F.count_if(F.col("spare") < 0)
    all_edges = to_bidirectional_edges(pairs.rows).union(build_self_loops(users))
    with small_shuffle_conf(spark, 2 * pairs.measures["n"]), EdgeSet(
        all_edges
    ) as edges:
        state = MaterializedTable(
            _estimate_core_levels(edges.send(users.toDF("user_id", "level")))
        )
        for _ in range(_INITIAL_STEPS):
            levels = state.rows.select("user_id", "level")
            state.replace(
                _estimate_core_levels(edges.send(levels)), n_short=n_unsupported
            )
        while state.measures["n_short"]:
            demoted = _propagate_demotions(edges, state.rows)
            state.replace(
                _update_core_levels(edges, state.rows, demoted), n_short=n_unsupported
            )
    cores = state.rows.select(
        "user_id", F.col("level").cast("int").alias("core_number")
    )
    return users.join(cores, "user_id")


def _estimate_core_levels(messages: DataFrame) -> DataFrame:
    """Return each user's new ``level``, previous level (``held``) and its surplus support (``spare``).

    The new level is the h-index: the largest h such that h neighbours have level h or higher. The
    window runs over a histogram, and a graph with E edges has only O(sqrt(E)) distinct levels.
    """
    level = F.col("level")
    support = F.col("support")
    is_held = F.col("is_held")
    level_desc_window = Window.partitionBy("user_id").orderBy(level.desc())
    return (
        messages.groupBy("user_id", "level")
        .agg(F.count_if(~is_own()).alias("n"), F.bool_or(is_own()).alias("is_held"))
        .withColumn("support", F.sum("n").over(level_desc_window))
        .groupBy("user_id")
        .agg(
            F.max(F.least(level, support)).alias("level"),
            F.max(F.when(is_held, level)).alias("held"),
            F.max(F.when(is_held, support - level)).alias("spare"),
        )
    )


def _update_core_levels(
    edges: EdgeSet, assessed: DataFrame, demoted: DataFrame
) -> DataFrame:
    """Lower the levels of ``demoted`` users and recompute estimates for affected users only."""
    new_level = F.least("level", F.col("held") - F.col("drop"))
    flagged = assessed.join(demoted.withColumn("drop", F.lit(1)), "user_id", "left")
    levels = flagged.select("user_id", new_level.alias("level"), "held", "spare")
    demotions = levels.filter("level < held").selectExpr(
        "user_id", "level AS bottom", "held AS top"
    )
    affected = materialize(
        edges.send(demotions)
        .select("user_id", "bottom", "top", is_own().alias("is_own"))
        .distinct()
        .join(levels, "user_id")
        .filter("is_own OR (bottom < level AND level <= top)")
        .select("user_id")
        .distinct()
    )
    recomputed = _estimate_core_levels(
        edges.fetch(affected, levels.select("user_id", "level"))
    )
    return recomputed.union(assessed.join(affected, "user_id", "left_anti"))


@tidy
def _propagate_demotions(edges: EdgeSet, assessed: DataFrame) -> DataFrame:
    """Return users lacking support for their level, plus those demoted in the next peeling steps.

    A single-level demotion removes support only from neighbours at the same level, so only edges
    within the affected levels are needed and only demoted users send messages.
    """
    unsupported = assessed.filter(F.col("spare") < 0)
    # Safe to collect: a graph with E edges has only O(sqrt(E)) distinct levels.
    affected_levels = [
        row.held for row in unsupported.select("held").distinct().collect()
    ]
    at_risk = assessed.filter(F.col("held").isin(affected_levels)).drop("level")
    messages = edges.fetch(at_risk, at_risk.selectExpr("user_id", "held AS peer_held"))
    same_level = messages.filter("held = peer_held").selectExpr(
        "src", "user_id AS dst", "spare"
    )
    peers = MaterializedTable(same_level, n=F.count("*"))

    demoted = MaterializedTable(unsupported.select("user_id"), n=F.count("*"))
    with small_shuffle_conf(assessed.sparkSession, peers.measures["n"]), EdgeSet(
        peers.rows
    ) as peer_edges:
        for _ in range(_PEELING_STEPS // _STEPS_PER_BLOCK):
            current, n_before = demoted.rows, demoted.measures["n"]
            for _ in range(_STEPS_PER_BLOCK):
                remaining_spare = (F.max("spare") - F.count("*")).alias("left")
                affected = (
                    peer_edges.send(current).groupBy("user_id").agg(remaining_spare)
                )
                current = affected.filter(F.col("left") < 0).select("user_id")
            demoted.replace(current, n=F.count("*"))
            if demoted.measures["n"] == n_before:
                break
    return demoted.rows
