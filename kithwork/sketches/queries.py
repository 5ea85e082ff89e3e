"""Entry points for approximate queries on the typed tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kithwork.files.parquet import write_table
from kithwork.files.scratch import scratch_path
from kithwork.sketches import audience, frequencies
from kithwork.sources.tables import Tables


def approx_page_visitors(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the number of distinct visitors per page."""
    return audience.estimate_page_visitors(Tables(spark, data).activity)


def approx_region_audience(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write a visitor sketch per region and period, then estimate audience sizes from them."""
    tables = Tables(spark, data)
    output = output or scratch_path(spark, "audience_summaries")
    sketches = write_table(
        audience.build_region_sketches(tables.activity, tables.profiles), output
    )
    return audience.region_audience(sketches)


def approx_three_hop_reach(spark: SparkSession, data: str) -> DataFrame:
    """Estimate how many users are within three hops of each page in the follow graph."""
    return audience.follower_reach(Tables(spark, data).follows)


def approx_heavy_pages(spark: SparkSession, data: str) -> DataFrame:
    """Find the pages that account for at least 0.5% of all accesses."""
    return frequencies.find_heavy_hitter_pages(Tables(spark, data).activity)


def approx_return_gap_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate per-region quantiles of the time between a user's actions."""
    tables = Tables(spark, data)
    return frequencies.estimate_return_gap_quantiles(tables.activity, tables.profiles)
