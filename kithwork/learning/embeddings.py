"""Low-dimensional graph embeddings that place users of the same community close together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import MaterializedTable, materialize, tidy
from kithwork.functions.draws import KeyedRandom
from kithwork.functions.rows import explode_rows
from kithwork.graph.edges import EdgeGrid, build_self_loops
from kithwork.operators.links import (
    ENDPOINT_COLUMNS,
    filter_valid_follows,
    distinct_user_ids,
    aggregate_pairs,
)
from kithwork.plans.skew import join_dimension
from kithwork.session import shuffle_cleanup_conf


@tidy
def user_embeddings(
    follows: DataFrame,
    activity: DataFrame,
    size: int = 32,
    steps: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute a unit-length ``embedding`` for every id in either input; compare by dot product.

    Vectors are initialized randomly and iteratively replaced by the normalized weighted mean of
    their neighbors' vectors, so each community converges on its own direction (Chen et al., "Fast
    and accurate network embeddings via very sparse random projection", 2019). A neighbor's weight
    increases with the pair's interaction count and decreases with the neighbor's weighted degree.
    """
    dims = [f"x{i}" for i in range(size)]
    rng = KeyedRandom(F.col("user_id"), seed)
    initial_values = [(rng.bits(dim) / 2.0**63).alias(dim) for dim in dims]
    weighted_sums = [F.expr(f"sum({dim} * pull) AS {dim}") for dim in dims]
    with shuffle_cleanup_conf(follows.sparkSession):
        weighted_edges, users = _build_weighted_graph(follows, activity)
        vectors, checkpoint = users.select(
            "user_id", *initial_values
        ), MaterializedTable(users.limit(0))
        with EdgeGrid(weighted_edges, users.count(), size) as edge_grid:
            for step in range(steps):
                if step:
                    checkpoint.replace(vectors)
                    vectors = checkpoint.rows
                vectors = _normalize_vectors(
                    edge_grid.gather(vectors, *weighted_sums), dims
                )
            embedding = F.array(*dims).cast("array<float>").alias("embedding")
            return materialize(vectors.select("user_id", embedding))


def _build_weighted_graph(
    follows: DataFrame, activity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges, with their source-degree-normalized weight as ``pull``, and all users."""
    actions = (
        activity.select("by_who", "what_page", "action_id").distinct().drop("action_id")
    )
    interactions = follows.select(*ENDPOINT_COLUMNS).union(actions)
    weight = (F.log1p("n_up") + F.log1p("n_down")).alias("weight")
    pairs = materialize(
        aggregate_pairs(filter_valid_follows(interactions)).select(
            "lo_id", "hi_id", weight
        )
    )
    ids = follows.select(*ENDPOINT_COLUMNS).union(
        activity.select("by_who", "what_page")
    )
    users = materialize(distinct_user_ids(ids))

    both_directions = explode_rows(
        ["src", "dst"], ["lo_id", "hi_id"], ["hi_id", "lo_id"]
    )
    edges = pairs.select(both_directions, "weight").union(
        build_self_loops(users, F.lit(1.0))
    )
    weighted_degrees = materialize(
        edges.groupBy("src").agg(F.sum("weight").alias("strength"))
    )
    normalized_weight = (F.col("weight") / F.sqrt("strength")).alias("pull")
    return (
        join_dimension(edges, weighted_degrees, "src").select(
            "src", "dst", normalized_weight
        ),
        users,
    )


def _normalize_vectors(vectors: DataFrame, dims: list[str]) -> DataFrame:
    sum_of_squares = " + ".join(f"{dim} * {dim}" for dim in dims)
    with_norm = vectors.withColumn("length", F.expr(f"sqrt({sum_of_squares})"))
    return with_norm.selectExpr(
        "user_id", *(f"{dim} / length AS {dim}" for dim in dims)
    )
