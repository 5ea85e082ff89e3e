"""Cluster profiles by their follower, following, action and page access counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.files.scratch import materialize, tidy
from kithwork.operators.scorecard import role_counts

_COUNT_ALIASES = {
    "n_as_followee": "n_followers",
    "n_as_follower": "n_following",
    "n_as_visitor": "n_actions",
    "n_as_page": "n_accesses",
}


@tidy
def user_segments(
    profiles: DataFrame,
    follows: DataFrame,
    activity: DataFrame,
    k: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return each profile's four counts and its ``segment`` from k-means on the log counts.

    Segments are numbered from least to most active. Many profiles have the same four counts, so
    the model is fitted on the distinct combinations, weighted by frequency.
    """
    counts = role_counts(follows, activity).withColumnsRenamed(
        {"user_id": "page_id", **_COUNT_ALIASES}
    )
    count_cols = list(_COUNT_ALIASES.values())
    profile_counts = profiles.join(counts, "page_id", "left").select(
        "page_id", *count_cols
    )
    users = materialize(profile_counts.fillna(0))
    features = [F.log1p(name) for name in count_cols]
    points = (
        users.groupBy(*count_cols)
        .count()
        .select(F.array(features).alias("point"), "count")
    )
    centroids = sorted(_fit_centroids(materialize(points), k, seed), key=sum)
    if not centroids:
        return users.withColumn("segment", F.lit(0))

    def squared_distance(centroid: list[float]) -> Column:
        return sum((x - c) * (x - c) for x, c in zip(features, centroid))

    distances = F.array(*map(squared_distance, centroids))
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return the k-means centroids, or the points themselves if there are at most ``k``."""
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [row.point for row in first_rows]
    k_means = KMeans(k=k, seed=seed, weightCol="count", maxIter=40, tol=0.01)
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]
