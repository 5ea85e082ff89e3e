"""Influence scores based on PageRank and personalised PageRank over the follow graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.functions.rows import explode_rows
from kithwork.graph.edges import EdgeGrid, build_self_loops
from kithwork.operators.links import links
from kithwork.operators.profiles import DEFAULT_HOBBY
from kithwork.plans.skew import join_dimension
from kithwork.session import shuffle_cleanup_conf

DAMPING = 0.85

_STEPS_PER_PASS = 4
# Each step retains a tenth of the previous score. This leaves the fixed point unchanged but stops
# scores from oscillating between users who follow only each other.
_MOMENTUM = 0.1


@tidy
def influence_rank(
    follows: DataFrame, damping: float = DAMPING, accuracy: float = 0.01
) -> DataFrame:
    """Return each linked user's PageRank ``score``, to within the relative error ``accuracy``.

    Redistributing the mass of dangling nodes would only scale all scores uniformly. It is skipped
    and the scores are normalised at the end instead, so no step needs a global total.
    """
    if not (0 <= damping < 1 and accuracy > 0):
        raise ValueError(
            "PageRank converges only for 0 <= damping < 1 and accuracy > 0"
        )
    transitions, users = _build_transition_graph(follows)
    scores = MaterializedTable(
        users.select("user_id", F.lit(1.0).alias("score")), n=F.count("*")
    )
    if not scores.measures["n"]:
        return scores.rows
    # A change keeps propagating for the length of the walks that contribute to a score. Walks longer
    # than about ln(N) / reset_prob steps carry less than a single user's initial weight.
    reset_prob = (1 - _MOMENTUM) * (1 - damping)
    decay_passes = (1 + math.log(scores.measures["n"])) / (reset_prob * _STEPS_PER_PASS)
    tolerance = accuracy / (1 + decay_passes)

    damped_edges = transitions.withColumn(
        "share", F.col("share") * damping * (1 - _MOMENTUM)
    )
    spark = follows.sparkSession
    checkpoint = MaterializedTable(scores.rows.limit(0))
    all_edges = damped_edges.union(build_self_loops(users, F.lit(_MOMENTUM)))
    new_score = (F.sum(F.col("score") * F.col("share")) + reset_prob).alias("score")
    with shuffle_cleanup_conf(spark), EdgeGrid(
        all_edges, scores.measures["n"]
    ) as edges:
        while scores.measures.get("change", math.inf) > tolerance:
            current = scores.rows
            for step in range(_STEPS_PER_PASS):
                if step and edges.n_bands > 1:
                    checkpoint.replace(current)
                    current = checkpoint.rows
                current = edges.gather(current, new_score)
            previous = scores.rows.select("user_id", F.col("score").alias("before"))
            scores.replace(
                current.join(previous, "user_id"),
                change=F.max(F.abs(F.col("score") / F.col("before") - 1)),
                total=F.sum("score"),
            )
    return scores.rows.select(
        "user_id", (F.col("score") / scores.measures["total"]).alias("score")
    )


@tidy
def hobby_influence(
    follows: DataFrame,
    profiles: DataFrame,
    hobby: str = DEFAULT_HOBBY,
    steps: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Run ``steps`` iterations of personalised PageRank, seeded with the users who have ``hobby``.

    Any score not propagated along an edge teleports back to the seed users. Only users reached so
    far take part in an iteration, and only reached users are returned.
    """
    has_hobby = F.col("hobby") == hobby
    seeds = MaterializedTable(
        profiles.filter(has_hobby).select("page_id").toDF("user_id"), n=F.count("*")
    )

    def distribute_to_seeds(total: float) -> DataFrame:
        return seeds.rows.withColumn(
            "score", F.lit(total / max(seeds.measures["n"], 1))
        )

    scores = distribute_to_seeds(1.0)
    if not seeds.measures["n"]:
        return scores
    propagated = MaterializedTable(scores.limit(0))
    transitions, users = _build_transition_graph(follows)
    with shuffle_cleanup_conf(follows.sparkSession), EdgeGrid(
        transitions, users.count()
    ) as edges:
        for _ in range(steps):
            incoming_score = F.sum(F.col("score") * F.col("share")) * damping
            propagated.replace(
                edges.gather(scores, incoming_score.alias("score")),
                total=F.coalesce(F.sum("score"), F.lit(0.0)),
            )
            scores = propagated.rows.union(
                distribute_to_seeds(1 - propagated.measures["total"])
            )
    return scores.groupBy("user_id").agg(F.sum("score").alias("score"))


def _build_transition_graph(follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges, weighted by ``share`` (1 / the follower's out-degree), and the users."""
    edges = materialize(links(follows).toDF("src", "dst"))
    users = materialize(
        edges.select(
            explode_rows(["user_id", "n_out"], ["src", F.lit(1)], ["dst", F.lit(0)])
        )
        .groupBy("user_id")
        .agg(F.sum("n_out").alias("n_out"))
    )
    weights = users.filter(F.col("n_out") > 0).select("user_id", 1 / F.col("n_out"))
    return join_dimension(edges, weights.toDF("src", "share"), "src"), users
