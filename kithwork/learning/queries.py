"""Machine learning queries over the typed tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.learning import (
    churn,
    embeddings,
    follow_back,
    recommendations,
    regions,
    segments,
)
from kithwork.sources.tables import Tables


def predict_inactivity(spark: SparkSession, data: str) -> DataFrame:
    """Predict each user's churn risk as of 90 days ago."""
    return churn.predict_inactivity(Tables(spark, data).activity)


def predict_follow_back(spark: SparkSession, data: str) -> DataFrame:
    """Predict which follows from the last 90 days will be reciprocated."""
    tables = Tables(spark, data)
    return follow_back.predict_follow_back(tables.follows, tables.profiles)


def recommend_pages(spark: SparkSession, data: str) -> DataFrame:
    """Recommend ten unvisited pages per user, based on visits up to 90 days ago."""
    return recommendations.recommend_pages(Tables(spark, data).activity)


def user_segments(spark: SparkSession, data: str) -> DataFrame:
    """Cluster profiles into eight segments by their follow and visit counts."""
    tables = Tables(spark, data)
    return segments.user_segments(tables.profiles, tables.follows, tables.activity)


def infer_region(spark: SparkSession, data: str) -> DataFrame:
    """Infer each profile's region from its neighbors in the follow graph."""
    tables = Tables(spark, data)
    return regions.infer_region(tables.profiles, tables.follows)


def user_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """Compute embeddings that place users of the same community close together."""
    tables = Tables(spark, data)
    return embeddings.user_embeddings(tables.follows, tables.activity)
