"""Triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.graph.edges import count_degrees
from kithwork.operators.links import undirected_pairs
from kithwork.plans.skew import join_dimension


@tidy
def triangle_counts(follows: DataFrame) -> DataFrame:
    """Return each user's degree, exact triangle count and local clustering coefficient.

    Each edge is oriented toward its higher-degree endpoint (Suri and Vassilvitskii, "Counting
    triangles and the curse of the last reducer", 2011). Out-degrees are then at most sqrt(2 E), and
    near zero for hubs, so adjacency lists stay small. Each triangle is found once by intersecting
    the adjacency lists of an edge's endpoints, without generating neighbour pairs.
    """
    pairs = materialize(undirected_pairs(follows))
    users = materialize(count_degrees(pairs, "n_neighbours"))
    with_degrees = join_dimension(pairs, users.toDF("lo_id", "n_lo"), "lo_id")
    with_degrees = join_dimension(
        with_degrees, users.toDF("hi_id", "n_hi"), "hi_id", skewed_like=pairs
    )
    lo_is_src = F.col("n_lo") <= F.col("n_hi")
    lo_id = F.col("lo_id")
    hi_id = F.col("hi_id")
    adjacency = materialize(
        with_degrees.groupBy(
            F.when(lo_is_src, lo_id).otherwise(hi_id).alias("src")
        ).agg(
            F.collect_list(F.when(lo_is_src, hi_id).otherwise(lo_id)).alias("src_list")
        )
    )

    edges = adjacency.withColumn("dst", F.explode("src_list"))
    third_vertex = F.explode(F.array_intersect("src_list", "dst_list")).alias("third")
    triangles = join_dimension(edges, adjacency.toDF("dst", "dst_list"), "dst").select(
        "src", "dst", third_vertex
    )

    degree = F.col("n_neighbours").cast("double")
    clustering = F.when(
        degree > 1, 2 * F.col("n_triangles") / (degree * (degree - 1))
    ).otherwise(0.0)
    return (
        users.join(count_degrees(triangles, "n_triangles"), "user_id", "left")
        .fillna({"n_triangles": 0})
        .withColumn("clustering", clustering)
    )
